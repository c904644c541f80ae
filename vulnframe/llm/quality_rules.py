"""Reject odd documents by thresholds that follow each language and source.

Every text is measured once. Fixed base rules reject hopeless texts. The others are
compared with their own kind: quantile sketches of each measure are kept per language
and source, merged into one per language and one for all, and a document is rejected
when a measure lies far above the middle of its group. A group with few documents takes
the thresholds of its language, and a small language those of all. No threshold exceeds
twice that of the language or of all, so a source full of poor texts cannot excuse them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnframe.llm.common import stored

FACTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_echoes"]
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes that continue a character in UTF-8
WINDOW = 5

#: Measures that speak against a text when high: what is counted, and out of how many.
MEASURES: dict[str, tuple[str, str]] = {
    "symbols": ("n_symbols", "greatest(word_chars, 1)"),
    "repeated_lines": ("n_dup_lines", "greatest(n_lines, 1)"),
    "echoes": ("n_echoes", "greatest(n_words, 1)"),
    "capitals": ("n_capitals", "greatest(word_chars, 1)"),
}


def _without(text: bytes, drop: bytes) -> int:
    return len(text.translate(None, drop))


def repeated_window_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more."""
    if len(words) <= window:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter(map(number.setdefault, words, count()), np.int64, len(words))
    codes, bound, width = ids, len(words), len(words)
    for k in range(1, window):
        if bound > (1 << 62) // width:  # number the codes anew before they overflow
            codes = np.unique(codes, return_inverse=True)[1]
            bound = len(codes)
        codes = codes[:-1] * width + ids[k:]
        bound *= width
    _, place, times = np.unique(codes, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[place] > 1)
    if not len(starts):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_facts(text: bytes) -> tuple[int, ...]:
    """The values of FACTS for one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    characters = text.translate(None, SPACES + CONTINUATION)
    return (
        len(words),
        len(characters),
        len(characters) - _without(characters, SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        len(characters) - _without(characters, CAPITALS),
        sum(map(eq, words, words[1:])),
    )


def measure(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` with the FACTS of each text (null: none)."""
    kept = docs.select(*keep, F.col("text").cast("binary").alias("__text"))
    schema = kept.drop("__text").schema
    for fact in FACTS:
        schema = schema.add(fact, "long")

    def facts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_facts(t.as_py() or b"") for t in batch.column(len(keep))]
            columns = zip(*found) if found else [[] for _ in FACTS]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], *[pa.array(c, pa.int64()) for c in columns]], [*keep, *FACTS]
            )

    return kept.mapInArrow(facts, schema)


def group_thresholds(measured: DataFrame, spread: float = 4.0, enough: int = 100, above: float = 2.0) -> DataFrame:
    """One row per (lang, source) with an upper threshold for the share in every measure.

    A threshold is the 0.6 quantile plus ``spread`` times its distance from the 0.2
    quantile: as far out as the usual three quartile distances for evenly spread texts, but
    unmoved while less than two fifths are poor. It is at least one occurrence in a text
    of average size (or in 20, if texts are shorter), since smaller shares cannot be told
    from none, and at most ``above`` times the threshold of the language and of all documents. Sketches merge, so the corpus
    is read once and the larger groups come from the smaller ones.
    """
    names = list(MEASURES)
    sizes = [f"{m}_size" for m in names]
    groups = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(F.expr(f"cast({k} / {size} as double)")).alias(m) for m, (k, size) in MEASURES.items()],
        *[F.sum(F.expr(size)).alias(f"{m}_size") for m, (_, size) in MEASURES.items()],
    )
    groups = stored(groups, "quality_rules/sketches")

    def limits(sketches: DataFrame, *keys: Column) -> DataFrame:
        def limit(m: str) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.2, 0.6))
            return F.greatest(high + (high - low) * spread, F.least(F.col("n") / F.col(f"{m}_size"), F.lit(0.05))).alias(m)

        return sketches.select(*keys, F.struct("n", *[limit(m) for m in names]).alias("limit"))

    def merged(*keys: str) -> DataFrame:
        return groups.groupBy(*keys).agg(
            F.sum("n").alias("n"),
            *[F.kll_merge_agg_double(m).alias(m) for m in names],
            *[F.sum(size).alias(size) for size in sizes],
        )

    languages = limits(merged("lang"), F.col("lang").alias("key_lang")).withColumnRenamed("limit", "by_lang")
    all_documents = limits(merged().where("n > 0")).withColumnRenamed("limit", "by_all")

    def chosen(m: str) -> Column:
        own, language, everything = (F.col(f"{level}.{m}") for level in ("limit", "by_lang", "by_all"))
        language = F.when(F.col("by_lang.n") >= enough, F.least(language, everything * above)).otherwise(everything)
        return F.when(F.col("limit.n") >= enough, F.least(own, language * above, everything * above)).otherwise(language)

    return (
        limits(groups, F.col("lang"), F.col("source"))
        .join(languages, F.col("lang").eqNullSafe(F.col("key_lang")))
        .join(all_documents)  # one row
        .select(F.struct("lang", "source", *[chosen(m).alias(m) for m in names]).alias("__limit"))
    )


def judge(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id``, the columns ``keep``, the FACTS, base_failed and kept.

    base_failed: fewer than 10 words, or over a fifth of the words in repeated windows;
    null and empty texts therefore fail. Null languages and sources form groups of their
    own. Repeated rows are judged alike, and an empty table gives no rows.

    A count may exceed what its threshold makes of the text's size by three standard
    deviations of chance, and one occurrence is never too many.
    """
    columns = list(dict.fromkeys(["doc_id", "lang", "source", *keep]))
    measured = stored(measure(docs, *columns), "quality_rules/measured")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    limits = stored(group_thresholds(measured.where("NOT base_failed")), "quality_rules/thresholds")
    within = F.lit(True)
    for name, (found, size) in MEASURES.items():
        expected = F.expr(size) * F.col(f"__limit.{name}")
        within = within & (F.col(found) <= F.greatest(expected + 3 * F.sqrt(expected), F.lit(1.0)))
    same = F.col("lang").eqNullSafe(F.col("__limit.lang")) & F.col("source").eqNullSafe(F.col("__limit.source"))
    judged = measured.join(limits, same, "left")
    kept = ~F.col("base_failed") & F.coalesce(within, F.lit(True))
    return judged.withColumn("kept", kept).drop("__limit")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    whole_row = F.struct(*[docs[c] for c in docs.columns])
    return judge(docs.withColumn("__row", whole_row), "__row").where("kept").select("__row.*")
