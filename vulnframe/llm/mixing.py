"""Mix sources to target weights by repeating documents.

The words of each source are summed, a target per source is derived from the weights,
and target / size is the source's repetition rate. A document is then emitted
floor(rate) times, plus once more if a number drawn from a hash of the document falls
under the fraction of the rate. Only built-in functions run; what is shuffled is one
row per source and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnframe.llm.common import stored, word_count


def cyclic_weights(sources: DataFrame, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights in turn.

    ``sources`` has one row per source, so the one task that numbers them is small.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(cycle, place % len(weights)))


def source_targets(sources: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Add ``target`` and ``rate`` to a table (source, source_size, weight).

    The targets share the total size by weight. None exceeds ``max_repeats`` times its
    source; what that cuts off is shared again by weight among the others until no
    target is above its limit. Sorted by limit / weight, the limited sources are a
    prefix, so one running sum finds them all. A source without words gets 0.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(F.col("fill_level"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    ranked = (
        sources.withColumn("limit", limit)
        .withColumn("fill_level", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
    )
    # The level rises while sources are limited and falls after the first that is not.
    target = F.least(F.col("limit"), F.col("weight") * F.max("level").over(everything))
    return ranked.withColumn("target", target).select(
        "source",
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
    )


def copies(rate: Column, *identity: Column, seed: int = 17) -> Column:
    """floor(rate), plus 1 with probability equal to the fraction. The draw is a hash
    of the identifying columns, so reruns and retried tasks agree."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3.0) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target, copies.

    Null or blank texts have size 0 and a null source is a source of its own. Rows that
    repeat are documents of their own, with the same draw. An empty table gives no rows.
    """
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            F.xxhash64("doc_id", "text").alias("draw_key"),
        ),
        "mixing/sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(cyclic_weights(sources, weights), max_repeats), "mixing/targets")
    t = targets.withColumnRenamed("source", "target_source")
    return sized.join(t, F.col("source").eqNullSafe(F.col("target_source"))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies(F.col("rate"), F.col("draw_key")).alias("copies"),
    )


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3.0) -> DataFrame:
    """The mixed documents: every column of ``docs``, each row as often as the plan says."""
    sources = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
    targets = stored(source_targets(cyclic_weights(sources, weights), max_repeats), "mixing/targets")
    rates = targets.select(F.struct(F.col("source").alias("name"), "rate").alias("__mix"))
    n = copies(F.col("__mix.rate"), F.xxhash64("doc_id", "text"))
    joined = docs.join(rates, F.col("source").eqNullSafe(F.col("__mix.name")))
    repeated = joined.withColumn("__mix", F.explode(F.array_repeat(F.lit(1), n)))
    return repeated.select(*[docs[c] for c in docs.columns])
