"""Column helpers that prevent name collisions between an operator's working columns and its input columns."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    sha2,
    struct,
    translate,
    unhex,
)


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(col_name), lit(""))


def doc_id_sort_key() -> Column:
    """Return a sort key that orders documents by ``doc_id``, nulls last."""
    return struct(isnull("doc_id").alias("without_id"), "doc_id")


def sha256(data: Column) -> Column:
    """Return the SHA-256 digest as 32 raw bytes, half the size of the hex string."""
    return unhex(sha2(data, 256))


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def nest_row(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct alongside the working columns, to avoid name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items())
    )


def unnest_row(nested_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, which replace any original columns of the same name."""
    replaced_cols = {name.lower() for name in extra_cols}
    passthrough_cols = [
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in replaced_cols
    ]
    return nested_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *extra_cols
    )
