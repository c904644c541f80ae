"""Score texts for several categories with a chain of linear models.

The categories are predicted one after the other. Each model sees which words a text
holds and the probabilities of the categories before it. In training those are
out-of-fold predictions, so that a later model learns from probabilities as uncertain as
the ones it will meet. The models are sparse: only words that clearly go with a category have
a weight, and scoring a text is a set intersection.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnframe.llm.common import hashed_sample
from vulnframe.llm.quality_score import fit_logistic

LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    """The different runs of letters of a text, in lower case."""
    return set(LETTERS.findall((text or "").lower()))


@dataclass(frozen=True)
class Link:
    """The model of one category: a weight for each word and each earlier category."""

    category: str
    bias: float
    words: dict[str, float]
    earlier: tuple[float, ...]


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


@dataclass(frozen=True)
class Incidence:
    """Which words each text holds, as pairs of a text and a word, both by position."""

    texts: int
    vocabulary: int
    text: np.ndarray
    word: np.ndarray

    @classmethod
    def of(cls, words: Sequence[Sequence[int]], vocabulary: int) -> Incidence:
        text = np.repeat(np.arange(len(words)), [len(w) for w in words])
        return cls(len(words), vocabulary, text, np.array([i for w in words for i in w], np.int64))

    def dense(self, chosen: np.ndarray) -> np.ndarray:
        """A 0/1 column for each chosen word."""
        place = np.full(self.vocabulary, -1)
        place[chosen] = np.arange(len(chosen))
        hit = place[self.word] >= 0
        found = np.zeros((self.texts, len(chosen)))
        found[self.text[hit], place[self.word[hit]]] = 1.0
        return found

    def telling(self, y: np.ndarray, used: np.ndarray, least_z: float, most: int) -> np.ndarray:
        """The words that go with the label, in the texts used, far more or far less than
        chance has it: their count lies ``least_z`` standard deviations off."""
        share = y[used].mean() if used.any() else 0.0
        inside = used[self.text]
        word, text = self.word[inside], self.text[inside]
        count = np.bincount(word, minlength=self.vocabulary)
        excess = np.abs(np.bincount(word, y[text] - share, self.vocabulary))
        z = excess / np.sqrt(np.maximum(count * share * (1 - share), 1e-9))
        best = np.lexsort((np.arange(self.vocabulary), -z))[:most]
        return np.sort(best[z[best] >= least_z])


def fit_chain(
    texts: pd.DataFrame, vocabulary: Sequence[str], categories: Sequence[str], folds: int = 5, least_z: float = 6.0, most_words: int = 200
) -> list[Link]:
    """Fit the chain to rows (fold, words: positions in the vocabulary, one 0/1 column for
    each category)."""
    fold = texts["fold"].to_numpy() % folds
    held_words = Incidence.of(list(texts["words"]), len(vocabulary))
    earlier = np.ones((len(texts), 1))
    chain = []

    def train(used: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chosen = held_words.telling(y, used, least_z, most_words)
        x = np.hstack([earlier, held_words.dense(chosen)])
        weights = fit_logistic(x[used], y[used])
        return chosen, weights, _probability(x @ weights)

    for category in categories:
        y = texts[category].to_numpy(dtype=float)
        chosen, w, _ = train(np.ones(len(texts), bool), y)
        known = earlier.shape[1]
        weights = {vocabulary[i]: float(v) for i, v in zip(chosen, w[known:])}
        chain.append(Link(category, float(w[0]), weights, tuple(map(float, w[1:known]))))
        unseen = np.zeros(len(texts))
        for k in range(folds):
            unseen[fold == k] = train(fold != k, y)[2][fold == k]
        earlier = np.column_stack([earlier, unseen])
    return chain


def fit(labelled: DataFrame, categories: Sequence[str], most_texts: int = 5000, least_texts: int = 5) -> list[Link]:
    """Fit the chain to columns doc_id, text and one 0/1 column for each category.

    About ``most_texts`` labelled texts are used, chosen by hash; the bound keeps what
    reaches the driver small. Of near copies, which share their smallest word hashes, one
    is enough. Words that fewer than ``least_texts`` texts hold are left out, and so are
    rows without a label in every category.
    """
    rows = labelled.dropna(subset=list(categories)).select(
        F.xxhash64("doc_id", "text").alias("place"), "text", *[F.col(c).cast("int").alias(c) for c in categories]
    )
    sample = hashed_sample(rows, F.col("place"), most_texts).toPandas().sort_values("place")
    sample["words"] = [words_of(t) for t in sample.pop("text")]
    sample["sketch"] = [tuple(sorted(crc32(w.encode()) for w in words)[:4]) for words in sample["words"]]
    sample = sample.drop_duplicates(["sketch", *categories]).reset_index(drop=True)
    texts = Counter(w for words in sample["words"] for w in words)
    vocabulary = sorted(w for w, n in texts.items() if n >= least_texts)
    position = {w: i for i, w in enumerate(vocabulary)}
    sample["words"] = [[position[w] for w in words if w in position] for words in sample["words"]]
    sample["fold"] = range(len(sample))
    return fit_chain(sample, vocabulary, categories)


def score(docs: DataFrame, chain: Sequence[Link]) -> DataFrame:
    """``doc_id`` and the probability of each category.

    A null or empty text has no words and gets the models' base probabilities. Repeated
    rows score alike, other columns are ignored and an empty table gives no rows.
    """
    rows = docs.select("doc_id", "text")
    schema = rows.select("doc_id").schema
    for link in chain:
        schema = schema.add(link.category, "double")
    vocabulary = frozenset(w for link in chain for w in link.words)

    def probabilities(text: str | None) -> list[float]:
        words, found = words_of(text) & vocabulary, []
        for link in chain:
            logit = link.bias + sum(link.words.get(w, 0.0) for w in sorted(words)) + sum(map(float.__mul__, link.earlier, found))
            found.append(float(_probability(logit)))
        return found

    def score_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [probabilities(t.as_py()) for t in batch.column(1)]
            columns = zip(*found) if found else [[] for _ in chain]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.float64()) for c in columns]], schema.names)

    return rows.mapInArrow(score_texts, schema)
