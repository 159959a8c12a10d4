"""Column expressions shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Spark regexes, whitespace is only the ASCII space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"
FINGERPRINT_BYTES = 16

_SURROGATE_ID_BASE = 1 << 62


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def fingerprint(text: Column) -> Column:
    """Return a truncated SHA-256 hash, wide enough to make collisions negligible in any corpus."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, FINGERPRINT_BYTES)


def document_key() -> Column:
    """Return ``doc_id``, falling back to a very large surrogate id hashed from the text."""
    surrogate_id = (
        F.pmod(F.xxhash64(sanitize_text()), F.lit(_SURROGATE_ID_BASE))
        + _SURROGATE_ID_BASE
    )
    return F.coalesce(F.col("doc_id").cast("long"), surrogate_id)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct only once."""
    temp_col = unique_column_name(rows, "fields")
    rows = rows.withColumn(temp_col, struct)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def pack(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to add ``extra_cols`` without name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *[extra_cols[name].alias(name) for name in extra_cols]
    )


def unpack(packed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Reverse ``pack``, keeping ``extra_cols``, which overwrite input columns of the same name."""
    input_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return packed_df.select(
        *[F.col("row")[name].alias(name) for name in input_cols], *extra_cols
    )
