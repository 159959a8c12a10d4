"""Test date, number and CSV parsing on known cases, and fuzz it against Python references."""

import csv
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from rosterworks.functions.parsing import (
    parse_date,
    parse_number,
    register_sql_functions,
)
from rosterworks.schema import RAW_ROSTER_SCHEMA
from rosterworks.sources.deliveries import parse_records
from tests.support import csv_line, frame, record, settings

JULY_5 = date(2011, 7, 5)
DATES = {
    **dict.fromkeys(
        ["7/5/2011", "2011-7-5", "7-5-2011", " 2011.07.05", "7 5 2011"], JULY_5
    ),
    **dict.fromkeys(["7/5/2011 0:00", "2011-07-05T08:30", "0007/0005/2011"], JULY_5),
    "03/04/2011": date(2011, 3, 4),
    "13/05/2011": date(2011, 5, 13),
    "07/10/83": date(83, 7, 10),
    "16/02/29": date(16, 2, 29),
    "15/02/29": date(29, 2, 15),
    "10/10/1582": date(1582, 10, 10),
    **dict.fromkeys(
        ["02/30/2011", "07/10/00", "7/5/20111", "\t7/5/2011", "7//5/2011"], None
    ),
    **dict.fromkeys(["July 5, 2011", "20110705", "n/a", "  ", "", None], None),
}
NUMBERS = {
    "$62,506.50": Decimal("62506.5"),
    "-12": Decimal(-12),
    ".5": Decimal("0.5"),
    "5.": Decimal(5),
    "(500)": Decimal(500),
    "1e3": Decimal(13),
    "65K": Decimal(65),
    "4/5": Decimal(45),
    "1.234,56": Decimal("1.23456"),
    "-0.0000005": Decimal("-0.000001"),
    "99999999999999.9999994": Decimal("99999999999999.999999"),
    **dict.fromkeys(["99999999999999.9999995", "1" + "0" * 14, "9" * 400], None),
    **dict.fromkeys(["1.2.3", "10-20", "-", ".", "abc", "", None], None),
}


def parse_all(spark, parser, texts) -> dict:
    df = frame(spark, [(text,) for text in texts], "`raw text` string")
    return dict(df.select("`raw text`", parser("raw text")).collect())


def reference_parse_date(text: str) -> date | None:
    match = re.match(r" *([0-9]+)[-/. ]([0-9]+)[-/. ]([0-9]+)", text)
    if not match or max(map(len, match.groups())) > 4:
        return None
    a, b, c = map(int, match.groups())
    for year, month, day in ((c, a, b), (a, b, c), (c, b, a)):
        try:
            return date(year, month, day)
        except ValueError:
            continue
    return None


def reference_parse_number(text: str) -> Decimal | None:
    numeric_text = "".join(char for char in text if char in "0123456789.-")
    if not re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", numeric_text):
        return None
    value = Decimal(numeric_text).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    return value if abs(value) < 10**14 else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_return_expected_values(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_all(spark, parse_date, DATES) == DATES
        assert parse_all(spark, parse_number, NUMBERS) == NUMBERS


def test_sql_functions_return_expected_values(spark):
    register_sql_functions(spark)
    register_sql_functions(spark)
    for function, expected in (("safe_date", DATES), ("safe_numeric", NUMBERS)):
        texts_df = frame(spark, [(text,) for text in expected], "text string")
        result_df = spark.sql(
            f"SELECT text, {function}(text) FROM {{texts}}", texts=texts_df
        )
        assert dict(result_df.collect()) == expected


def test_parse_date_matches_reference_on_random_input(spark):
    rng = random.Random(0)
    numbers = [
        *range(33),
        0,
        2,
        2,
        29,
        30,
        31,
        99,
        100,
        400,
        1900,
        2000,
        2023,
        9999,
        10000,
    ]

    def random_date_part() -> str:
        return str(rng.choice(numbers)).zfill(rng.choice([1, 1, 2, 2, 3, 4, 5]))

    texts = {
        rng.choice(["", "", " ", "x"])
        + "".join(random_date_part() + rng.choice("///--. :") for _ in range(3))
        for _ in range(20_000)
    }
    assert parse_all(spark, parse_date, texts) == {
        text: reference_parse_date(text) for text in texts
    }


def test_parse_number_matches_reference_on_random_input(spark):
    rng = random.Random(0)
    texts = {
        "".join(rng.choices("00123455999.-$ ,e", k=rng.randrange(20)))
        for _ in range(8_000)
    }
    assert parse_all(spark, parse_number, texts) == {
        text: reference_parse_number(text) for text in texts
    }


def test_random_csv_fields_round_trip(spark):
    rng = random.Random(0)
    values = {
        "".join(rng.choices('a ,""\\\té', k=rng.randrange(7))) for _ in range(2_000)
    }
    values.add('a,"' * 50_000)
    lines = [(csv_line(record("1", termreason=value)),) for value in values]
    parsed_rows = parse_records(frame(spark, lines, "line_text string")).collect()
    assert {row.termreason for row in parsed_rows} == values
    assert not any(row.fault for row in parsed_rows)
    for row in parsed_rows:
        if len(row.line_text) < 1_000:
            fields = [
                "" if row[name] is None else str(row[name])
                for name in RAW_ROSTER_SCHEMA.names
            ]
            assert fields == next(csv.reader([row.line_text]))
