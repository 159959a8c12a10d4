"""Test data builders and assertion helpers. All employee data is fictional."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterworks.operators.features import prepare_employees
from rosterworks.schema import (
    RAW_ROSTER_SCHEMA,
    ROSTER_DATE,
    ROSTER_LINES_SCHEMA,
    ROSTER_UPDATES_SCHEMA,
)

TABLE_SCHEMAS = {
    "raw_employees": RAW_ROSTER_SCHEMA,
    "roster_updates": ROSTER_UPDATES_SCHEMA,
    "roster_lines": ROSTER_LINES_SCHEMA,
}
HEADER = ",".join(RAW_ROSTER_SCHEMA.names)

# Disable automatic broadcasts to exercise salted joins, and use a time zone that observes DST.
LARGE_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

_RECORD_DEFAULTS = {
    "employee_name": None,
    "salary": "50000",
    "termd": 0,
    "position": "Fitter",
    "sex": "F",
    "racedesc": "Avrenic",
    "dateofhire": "1/15/2020",
    "employmentstatus": "Employed",
    "department": "Assembly",
    "managername": "Ola Brenn",
    "performancescore": "Meets goals",
    "engagementsurvey": "4",
    "empsatisfaction": "3",
}


def record(empid, **values) -> dict:
    """Build a raw record for a valid, active employee, with ``values`` overriding the defaults."""
    assert set(values) <= set(RAW_ROSTER_SCHEMA.names)
    return {
        **dict.fromkeys(RAW_ROSTER_SCHEMA.names),
        **_RECORD_DEFAULTS,
        "empid": str(empid),
        **values,
    }


def edit(
    update_id, empid, changed_at, sent_at=None, change_type="upsert", **values
) -> dict:
    """Build a change feed row. Timestamps are ISO strings; a delete's payload is only the key."""
    payload = (
        {"empid": str(empid)} if change_type == "delete" else record(empid, **values)
    )
    return {
        "update_id": update_id,
        "change_type": change_type,
        "changed_at": datetime.fromisoformat(changed_at),
        "sent_at": datetime.fromisoformat(sent_at or changed_at),
        **payload,
    }


def csv_line(row: dict) -> str:
    """Format a record as a CSV line, with every value quoted and nulls left empty."""
    values = (row[name] for name in RAW_ROSTER_SCHEMA.names)
    return ",".join(
        "" if v is None else '"' + str(v).replace('"', '""') + '"' for v in values
    )


def arrow_table(rows, schema: StructType) -> pa.Table:
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def frame(spark, rows, schema: StructType | str = RAW_ROSTER_SCHEMA) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def employees(spark, records) -> DataFrame:
    return prepare_employees(frame(spark, records), ROSTER_DATE)


def write_data_dir(data_dir: Path, roster=(), updates=(), lines=()) -> str:
    """Write the three input tables as Parquet in the HR system's layout and return the directory."""
    for (name, schema), rows in zip(TABLE_SCHEMAS.items(), (roster, updates, lines)):
        table = arrow_table(rows, schema)
        ordered_columns = sorted(
            table.column_names, key=lambda column: column != "empid"
        )
        pq.write_table(table.select(ordered_columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_delivery(
    path: Path, *lines: str, header: str = HEADER, ending: str = "\n"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(line + ending for line in (header, *lines)), "utf-8", newline=""
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def run_sql(sql: str, data_dir) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        relation = connection.sql(sql)
        return list(relation.columns), relation.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


def assert_same_rows(actual, expected) -> None:
    """Assert rows match in any order: floats within 1e-9, all else by exact value and type."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stages_run(spark):
    """Yield a list that is filled on exit with ``(rows read, rows shuffled)`` for each stage run.

    Unlike the final query plan, this includes jobs that ran while the plan was being built.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stage_metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stage_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    for stage in map(store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)):
        stage_metrics.append((stage.inputRecords(), stage.shuffleWriteRecords()))


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def _sort_key(row: tuple) -> list:
    return [(0, 0) if value is None else (1, value) for value in row]
