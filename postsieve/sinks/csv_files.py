"""RFC 4180 CSV: UTF-8, a header in every file, quotes escaped by doubling, and CRLF line endings.

Spark's CSV writer replaces line breaks inside values with its line separator, which would alter diagnostics. To avoid
this, rows are serialized with column expressions and written as text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit, when
from pyspark.sql.types import StructType

LINE_TERMINATOR = "\r\n"

# The lower 33 bits of monotonically_increasing_id are the row index within a partition; each partition is one file.
_IS_FIRST_ROW_IN_FILE = f"monotonically_increasing_id() % {2**33} = 0"


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV to a new directory, preserving row order within and across files. Nulls become empty fields."""
    header = ",".join(rows.columns)
    line = expr(f"concat_ws(',', {', '.join(map(_escape_field, rows.columns))})")
    lines = rows.select(
        concat(
            when(expr(_IS_FIRST_ROW_IN_FILE), header + LINE_TERMINATOR).otherwise(""),
            line,
        )
    )
    lines.write.options(lineSep=LINE_TERMINATOR, maxRecordsPerFile=0).text(path)

    spark = rows.sparkSession
    if spark.read.text(path).isEmpty():
        spark.range(0, 1, numPartitions=1).select(lit(header)).write.mode(
            "append"
        ).text(path, lineSep=LINE_TERMINATOR)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``. Empty string fields are returned as ''."""
    return spark.read.csv(
        path, schema, header=True, multiLine=True, lineSep=LINE_TERMINATOR, escape='"'
    ).fillna("")


def _escape_field(column: str) -> str:
    text = f"coalesce(string(`{column}`), '')"
    return rf"""IF({text} RLIKE '[",\r\n]', concat('"', replace({text}, '"', '""'), '"'), {text})"""
