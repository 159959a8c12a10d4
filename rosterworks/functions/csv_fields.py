"""Strict parsing of a single CSV line.

Spark's CSV reader is too permissive for validating deliveries: it drops blank lines, accepts
stray quotes and reads both an empty field and ``""`` as null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType

# Matches a field and its comma, anchored to the previous match. A field is either fully quoted with
# inner quotes doubled, or has no commas or quotes. Possessive quantifiers prevent backtracking.
_NEXT_FIELD = r'\G("(?:[^"]++|"")*+"|[^,"]*+),'
_INTEGER = r"\A *[+-]?[0-9]+ *\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first malformed field."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD))


def is_well_formed(line: Column, fields: Column, expected_count: int) -> Column:
    """Check that ``split_fields`` consumed the whole line and found the expected field count."""
    return (F.size(fields) == expected_count) & (F.array_join(fields, ",") == line)


def unquote(field: Column) -> Column:
    """Unquote a field. An empty field becomes null if unquoted, or an empty string if quoted."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def parse_field(array_col: str, index: int, data_type: DataType) -> Column:
    """Parse an array element as a string or 32-bit integer, returning null if it is invalid."""
    field_sql = f"get(`{array_col}`, {index})"
    if data_type != IntegerType():
        return F.expr(field_sql)
    return F.expr(
        f"CASE WHEN {field_sql} RLIKE r'{_INTEGER}' THEN try_cast({field_sql} AS INT) END"
    )
