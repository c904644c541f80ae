"""Tables as CSV files that other tools can read, without changing a value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Every value is quoted and quotes are doubled, so commas, line breaks, backslashes and
# outer white space need no rule of their own.
FORMAT = {
    "header": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
# A file with line breaks in its values is read by one task; this keeps files small.
ROWS_PER_FILE = 200_000


def write_csv(table: DataFrame, path: str) -> None:
    """Write a table of texts and numbers. Null and empty text are written alike."""
    table.write.options(**FORMAT, quoteAll=True, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header. Values may be of any length; empty ones are null."""
    rows = spark.read.schema(schema).options(**FORMAT, multiLine=True, maxCharsPerColumn=-1, mode="FAILFAST").csv(path)
    texts = {f.name for f in schema if isinstance(f.dataType, StringType)}
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in texts else F.col(c) for c in rows.columns])
