"""Tests for merging change feed updates: ordering, duplicates, restarts and stable IDs."""

import random
from datetime import datetime

import pytest

from rosterworks.changes import queries
from rosterworks.changes.history import employee_history, headcount_as_of
from rosterworks.crosscheck import SqlStatementRegistry
from rosterworks.schema import ROSTER_UPDATES_SCHEMA
from tests.support import (
    edit,
    frame,
    record,
    collect_sorted_rows,
)

STATEMENTS = SqlStatementRegistry()


def make_updates_df(spark, *updates):
    return frame(spark, updates, ROSTER_UPDATES_SCHEMA)


def test_employee_history_builds_scd2_versions(spark):
    updates_df = make_updates_df(
        spark,
        edit(1, "a", "2025-01-01", zip="not tracked"),
        edit(3, "a", "2025-02-01", department="Lab"),
        edit(2, "a", "2025-02-01", department="Outvoted"),
        edit(4, "a", "2025-03-01", change_type="delete"),
        edit(5, "a", "2025-04-01", change_type="delete"),
        edit(6, "a", "2025-05-01", department="Lab"),
    )
    history_df = employee_history(
        frame(spark, [record("a")]), updates_df, tracked=["department"]
    )
    assert collect_sorted_rows(history_df) == [
        ("a", 1, None, datetime(2025, 2, 1), "Assembly"),
        ("a", 2, datetime(2025, 2, 1), datetime(2025, 3, 1), "Lab"),
        ("a", 3, datetime(2025, 5, 1), None, "Lab"),
    ]


def test_bitemporal_headcount_with_late_arriving_updates(spark):
    updates_df = make_updates_df(
        spark,
        edit(1, "a", "2025-01-31T23:59:59", sent_at="2025-02-01", department="Lab"),
        edit(2, "b", "2025-02-10", sent_at="2025-03-05", termd=1),
        edit(3, "c", "2025-02-11"),
    )
    assert collect_sorted_rows(
        headcount_as_of(frame(spark, [record("a"), record("b")]), updates_df)
    ) == [
        ("2025-01", "Assembly", 1, 2),
        ("2025-01", "Lab", 1, 0),
        ("2025-02", "Assembly", 1, 2),
        ("2025-02", "Lab", 1, 1),
    ]
