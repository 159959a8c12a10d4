"""Lenient parsers for the free-text dates and numbers that HR systems export.

Each parser is defined once as a SQL expression, shared by the DataFrame API and the named SQL
functions that analysts use. Unparseable text returns null and never raises an error.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rosterworks.schema import NUMBER

# Date field orders, by precedence. The first that yields a valid date is used.
DATE_FORMATS = {"month_first": "mdy", "year_first": "ymd", "day_first": "dmy"}

# Each field is a complete sequence of one to four digits. Years are literal: '83' is the year 83.
_FIELD_PATTERNS = {
    "y": r"((?=0*[1-9])\d{1,4})",
    "m": r"0{0,2}(0?[1-9]|1[0-2])",
    "d": r"0{0,2}(0?[1-9]|[12]\d|3[01])",
}
_SEPARATOR = "[-/. ]"

# Characters to strip from a number: everything except digits, the decimal point and the minus sign.
NON_NUMERIC_PATTERN = "[^0-9.-]+"


def parse_date(column: str) -> Column:
    """Parse a string column as a date, trying month-day-year, year-month-day, then day-month-year.

    Fields may be unpadded and separated by '/', '-', '.' or a space; trailing text is ignored.
    """
    return F.expr(_date_sql(_quote_identifier(column)))


def parse_date_as(column: str, format_name: str) -> Column:
    """Parse a string column as a date using a single format from ``DATE_FORMATS``."""
    return F.expr(
        _date_format_sql(_quote_identifier(column), DATE_FORMATS[format_name])
    )


def parse_number(column: str) -> Column:
    """Parse a string column as a decimal, stripping currency, grouping and other characters."""
    return F.expr(_number_sql(_quote_identifier(column)))


def register_sql_functions(spark: SparkSession) -> None:
    """Register the parsers as the SQL functions ``safe_date(text)`` and ``safe_numeric(text)``."""
    for name, build_sql in (("safe_date", _date_sql), ("safe_numeric", _number_sql)):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(raw STRING) RETURN {build_sql('raw')}"
        )


def _date_sql(text: str) -> str:
    return f"coalesce({', '.join(_date_format_sql(text, order) for order in DATE_FORMATS.values())})"


def _date_format_sql(text: str, field_order: str) -> str:
    # A failed cast costs a JVM exception, so prefilter by regex; only nonexistent dates still fail.
    fields_regex = _SEPARATOR.join(_FIELD_PATTERNS[field] for field in field_order)
    pattern = rf"r'(?s)^ *{fields_regex}(?!\d).*'"
    # The cast requires a year of four to seven digits, which three leading zeros guarantee.
    iso_template = "000" + "-".join(
        f"${field_order.index(field) + 1}" for field in "ymd"
    )
    return (
        f"CASE WHEN {text} RLIKE {pattern} "
        f"THEN try_cast(regexp_replace({text}, {pattern}, '{iso_template}') AS DATE) END"
    )


def _number_sql(text: str) -> str:
    cleaned = f"regexp_replace({text}, '{NON_NUMERIC_PATTERN}', '')"
    return f"CASE WHEN {text} RLIKE '[0-9]' THEN try_cast({cleaned} AS {NUMBER.simpleString()}) END"


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"
