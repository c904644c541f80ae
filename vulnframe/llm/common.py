"""What the operators share: the definition of a word, and tables cut from their lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vulnframe.session import work_dir

#: A word is a run of characters other than the six ASCII white-space characters.
#: ``bytes.split()`` in Python cuts UTF-8 text at exactly the same places.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words (null text: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str, codec: str = "snappy") -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and read back.

    A lost executor then rereads files instead of repeating the work, several readers
    share one computation, and Spark plans later joins with the table's true size: it
    broadcasts the table only while that lies under the session's threshold. Once the table
    is written, Spark removes the shuffle files behind it, which nothing reads again.
    """
    path, conf = work_dir(df.sparkSession, job), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression=codec)
    finally:
        conf.unset(SHUFFLE_CLEANUP) if before is None else conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def extended(schema: StructType, columns: str) -> StructType:
    """A schema with more columns, given as in ``a long, b array<binary>``."""
    return StructType([*schema.fields, *StructType.fromDDL(columns).fields])


def hashed_sample(df: DataFrame, place: Column, most: int) -> DataFrame:
    """About ``most`` rows of ``df``, or all if there are fewer, chosen by the hash ``place``.

    A filter picks them, so no task and no driver ever holds more than the sample, as it
    would with a sort and a limit.
    """
    rows, slots = df.count(), 1 << 40
    return df if rows <= most else df.where(F.pmod(place, F.lit(slots)) < int(slots * most / rows))
