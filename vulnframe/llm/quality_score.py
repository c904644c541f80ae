"""Score texts by how well they compress with a good and with a bad dictionary.

Two zstandard dictionaries are built from labelled texts, one from the good and one
from the bad. Every text is compressed with each, in blocks so that the dictionaries
matter throughout a long text. The difference of the two sizes, divided by their sum,
says which kind the text resembles; how far it compresses at all says how repetitive
it is. A logistic curve fitted to labelled texts outside the dictionaries turns both
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnframe.llm.common import hashed_sample

BLOCK = 512
LEVEL = 3
DICTIONARY_BYTES = 110_000


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries and the weights of the logistic curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = ()


def blocks_of(text: bytes) -> list[bytes]:
    return [text[i : i + BLOCK] for i in range(0, len(text), BLOCK)]


class Comparer:
    """Measures texts with the two dictionaries of a model."""

    def __init__(self, model: QualityModel):
        import zstandard as zstd

        def sizes(dictionary: bytes):
            params = zstd.ZstdCompressionParameters.from_level(
                LEVEL, write_checksum=False, write_content_size=False, write_dict_id=False
            )
            d = zstd.ZstdCompressionDict(dictionary)
            d.precompute_compress(compression_params=params)
            return zstd.ZstdCompressor(dict_data=d, compression_params=params).compress

        self._good, self._bad = sizes(model.good), sizes(model.bad)

    def features(self, text: bytes) -> tuple[float, ...]:
        """1, the normalised difference of the sizes, the share of the text that remains,
        and the text's shortness. An empty text gives (1, 0, 0, 1)."""
        good = bad = 0
        for block in blocks_of(text):
            good += len(self._good(block))
            bad += len(self._bad(block))
        if not text:
            return (1.0, 0.0, 0.0, 1.0)
        return (1.0, (bad - good) / (bad + good), min(good, bad) / len(text), 1 / (1 + len(text) / 64))


def build_dictionary(blocks: list[bytes]) -> bytes:
    """A zstandard dictionary of what the blocks have in common. Where there are too few
    blocks to train one, they are the dictionary themselves."""
    import zstandard as zstd

    size = min(DICTIONARY_BYTES, sum(map(len, blocks)) // 10)
    try:
        return zstd.train_dictionary(size, blocks, level=LEVEL).as_bytes()
    except (zstd.ZstdError, ValueError):
        return b"".join(blocks)[:DICTIONARY_BYTES]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-6, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) / len(y) + ridge * w
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + ridge * np.eye(len(w))
        move = np.linalg.solve(curve, slope)
        w = w - move
        if np.abs(move).max() < 1e-8:
            break
    return w


def sampled_labels(labels: DataFrame, most: int = 12_000) -> DataFrame:
    """About ``most`` rows of each label (1 and 0) of columns doc_id and label, chosen by hash,
    so that only their texts are read and moved."""
    chosen = [hashed_sample(labels.where(F.col("label") == v), F.xxhash64("doc_id"), most) for v in (1, 0)]
    return chosen[0].unionByName(chosen[1])


def fit(labelled: DataFrame, dictionary_blocks: int = 12_000, calibration_texts: int = 4000) -> QualityModel:
    """Fit the model to columns doc_id, text, label (1 good, 0 bad).

    The labelled rows are halved by a hash: one half fills the dictionaries with about
    ``dictionary_blocks`` blocks of BLOCK bytes of each label, the other calibrates the
    score with about ``calibration_texts`` whole texts, measured on the executors. Both
    bounds keep the model small however many labels there are; the rows are chosen by
    hash, so reruns agree. Null texts and labels are left out.
    """
    rows = labelled.where("label IS NOT NULL AND text IS NOT NULL").select(
        F.col("text").cast("binary").alias("text"),
        F.col("label").cast("int").alias("label"),
        F.xxhash64("doc_id", "text").alias("place"),
    )
    half = F.col("place") % 2 == 0
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(BLOCK))
    pieces = (
        rows.where(half)
        .select("label", "place", "text", F.explode(starts).alias("start"))
        .select("label", F.expr(f"substring(text, start, {BLOCK})").alias("block"), F.xxhash64("place", "start").alias("o"))
    )
    dictionaries = {}
    for label in (1, 0):
        chosen = hashed_sample(pieces.where(F.col("label") == label), F.col("o"), dictionary_blocks).toPandas()
        dictionaries[label] = build_dictionary([bytes(b) for b in chosen.sort_values("o")["block"]])
    model = QualityModel(dictionaries[1], dictionaries[0])

    sample = hashed_sample(rows.where(~half), F.shiftright("place", 1), calibration_texts)
    names = ["f0", "f1", "f2", "f3"]
    measured = _with_features(sample, model, ["label"], names).toPandas()
    if measured["label"].nunique() < 2:  # nothing to tell apart
        share = float(measured["label"].mean()) if len(measured) else 0.5
        return QualityModel(model.good, model.bad, (float(np.log((share + 0.01) / (1.01 - share))), 0.0, 0.0, 0.0))
    weights = fit_logistic(measured[names].to_numpy(), measured["label"].to_numpy(dtype=float))
    return QualityModel(model.good, model.bad, tuple(float(w) for w in weights))


def _with_features(docs: DataFrame, model: QualityModel, keep: list[str], names: list[str]) -> DataFrame:
    """``keep`` and the features of the binary column text, in the order given."""
    kept = docs.select(*keep, F.col("text").alias("__text"))
    schema = kept.drop("__text").schema
    for name in names:
        schema = schema.add(name, "double")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        comparer = Comparer(model)
        for batch in batches:
            found = [comparer.features(t.as_py() or b"") for t in batch.column(len(keep))]
            columns = zip(*found) if found else [[] for _ in names]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], *[pa.array(c, pa.float64()) for c in columns]], [*keep, *names]
            )

    return kept.mapInArrow(compare, schema)


def score(docs: DataFrame, model: QualityModel, *keep: str) -> DataFrame:
    """``doc_id``, the columns ``keep`` and ``score``: the probability that a text is good.

    Only the text counts. Null and empty texts get the same defined score, repeated rows
    equal ones, and an empty table gives no rows.
    """
    columns = list(dict.fromkeys(["doc_id", *keep]))
    names = ["__f0", "__f1", "__f2", "__f3"]
    measured = _with_features(docs.withColumn("text", F.col("text").cast("binary")), model, columns, names)
    logit: Column = sum((F.col(n) * F.lit(w) for n, w in zip(names, model.weights)), F.lit(0.0))
    return measured.select(*columns, (1 / (1 + F.exp(-logit))).alias("score"))
