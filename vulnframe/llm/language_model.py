"""Score texts with a log-bilinear neural language model.

The corpus is counted in full. Its most frequent words are symbols of their own; all
other words are grouped into symbols by their endings. A log-bilinear model predicts the
next symbol from the two before it; inside a group, words are as likely as their counts
say. Together that is a normalised distribution over all words and one unknown word for
each group.

The model is trained in numpy with noise-contrastive estimation, on every task's own
part of the corpus, and the tasks' weights are averaged. Batched matrix products give the
normalised probabilities of all symbols after all contexts, once for each task. The counts of frequent words travel with the
tasks; rarer words are looked up by a join, so that no task needs the whole vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnframe.llm.common import extended, stored

END = 0  # the symbol after the last word, and before the first
OWN = 191  # words with a symbol of their own
GROUPS = 64  # symbols for all other words
SYMBOLS = 1 + OWN + GROUPS
SIZE = 24  # numbers in a symbol's vector
ENDING = 3  # bytes of a word that choose its group


def words_of(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case."""
    return (text or "").encode().lower().split()


def group_of(word: bytes) -> int:
    return crc32(word[-ENDING:]) % GROUPS


@dataclass
class Vocabulary:
    """The frequent words with their counts, and the totals of all others by group."""

    words: list[bytes]
    counts: np.ndarray
    group_tokens: np.ndarray
    group_words: np.ndarray
    train_tokens: int
    train_words: int
    texts: int
    index: dict[bytes, int] = field(default_factory=dict, repr=False)

    def places(self, words: list[bytes]) -> np.ndarray:
        """The position of each frequent word; -1 - group for the others."""
        if not self.index:
            self.index = FrequentWords(zip(self.words, range(len(self.words))))
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))

    def symbols(self, places: np.ndarray) -> np.ndarray:
        own = 1 + np.minimum(places, OWN)
        if not hasattr(self, "_group"):
            self._group = np.array([group_of(w) for w in self.words], np.int64)
        grouped = np.where(places >= 0, self._group[np.maximum(places, 0)] if len(self.words) else 0, -1 - places)
        return np.where((places >= 0) & (places < OWN), own, 1 + OWN + grouped)

    def symbol_counts(self) -> np.ndarray:
        own = np.zeros(OWN)
        own[: min(OWN, len(self.counts))] = self.counts[:OWN]
        return np.concatenate([[self.texts], own, self.group_tokens])


class FrequentWords(dict):
    """Positions of frequent words; any other word answers with its group."""

    def __missing__(self, word: bytes) -> int:
        return -1 - group_of(word)


def add_rows(table: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each of ``rows`` to the row of ``table`` that ``at`` names, repeats included."""
    order = np.argsort(at, kind="stable")
    at = at[order]
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    table[at[starts]] += np.add.reduceat(rows[order], starts)


class LogBilinear:
    """Scores of the next symbol: (a * r[before last] + c * r[last]) . q + b."""

    def __init__(self, symbol_counts: np.ndarray, flat: np.ndarray | None = None):
        share = (symbol_counts + 1) / (symbol_counts + 1).sum()
        self.noise = share
        if flat is None:
            rng = np.random.default_rng(7)
            flat = np.concatenate(
                [rng.normal(0, 0.3, SYMBOLS * SIZE), rng.normal(0, 0.05, SYMBOLS * SIZE), np.ones(2 * SIZE), np.log(share)]
            )
        self.flat = flat.astype(np.float64)
        n = SYMBOLS * SIZE
        self.r, self.q = self.flat[:n].reshape(SYMBOLS, SIZE), self.flat[n : 2 * n].reshape(SYMBOLS, SIZE)
        self.c, self.b = self.flat[2 * n : 2 * n + 2 * SIZE].reshape(2, SIZE), self.flat[2 * n + 2 * SIZE :]

    def train(self, contexts: np.ndarray, targets: np.ndarray, noise: int = 64, batch: int = 1024, rate: float = 0.05) -> None:
        """One pass of noise-contrastive estimation over rows of two context symbols and
        their next symbol, with step sizes that shrink where gradients were large."""
        rng = np.random.default_rng(11)
        seen = np.full_like(self.flat, 1e-2)
        gradient = LogBilinear(self.noise, np.zeros_like(self.flat))
        log_noise = np.log(noise * self.noise)
        for at in range(0, len(targets), batch):
            first, last = contexts[at : at + batch].T
            y = targets[at : at + batch]
            h = self.c[0] * self.r[first] + self.c[1] * self.r[last]
            drawn = rng.choice(SYMBOLS, noise, p=self.noise)
            good = 1 / (1 + np.exp((h * self.q[y]).sum(1) + self.b[y] - log_noise[y]))  # 1 - P(from the data)
            false = 1 / (1 + np.exp(log_noise[drawn] - h @ self.q[drawn].T - self.b[drawn]))
            gradient.flat[:] = 0
            add_rows(gradient.q, y, good[:, None] * h)
            np.add.at(gradient.q, drawn, -false.T @ h)
            np.add.at(gradient.b, y, good)
            np.add.at(gradient.b, drawn, -false.sum(0))
            back = good[:, None] * self.q[y] - false @ self.q[drawn]
            add_rows(gradient.r, first, back * self.c[0])
            add_rows(gradient.r, last, back * self.c[1])
            gradient.c[0] += (back * self.r[first]).sum(0)
            gradient.c[1] += (back * self.r[last]).sum(0)
            step = gradient.flat / len(y)
            seen += step * step
            self.flat += rate * step / np.sqrt(seen)

    def log10_table(self) -> np.ndarray:
        """Normalised log10 probabilities of every symbol after every context: one row for
        each pair of symbols, by batched matrix products. 64 MB at 256 symbols."""
        table = np.empty((SYMBOLS, SYMBOLS, SYMBOLS), np.float32)
        for first in range(SYMBOLS):
            logits = (self.c[0] * self.r[first] + self.c[1] * self.r) @ self.q.T + self.b
            logits -= logits.max(1, keepdims=True)
            table[first] = (logits - np.log(np.exp(logits).sum(1, keepdims=True))) / np.log(10)
        return table


def contexts_of(symbols: np.ndarray) -> np.ndarray:
    """The two symbols before each symbol of a text; before its start stand ends."""
    padded = np.concatenate([[END, END], symbols])
    return np.column_stack([padded[:-2], padded[1:-1]])


def count_words(docs: DataFrame, training: Column) -> DataFrame:
    """Every word of the column text with its count in all rows and in training rows."""
    most = 500_000  # words counted before a task passes them on

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())

        def release() -> pa.RecordBatch:
            words = list(counts[0].keys() | counts[1].keys())
            train = [counts[1][w] for w in words]
            every = [counts[0][w] + n for w, n in zip(words, train)]
            counts[0].clear(), counts[1].clear()
            return pa.record_batch({"word": pa.array(words, pa.binary()), "n": pa.array(every, pa.int64()), "c": pa.array(train, pa.int64())})

        for batch in batches:
            for text, is_training in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[bool(is_training)].update(words_of(text.as_py()))
                if len(counts[0]) + len(counts[1]) > most:
                    yield release()
        yield release()

    partial = docs.select("text", training.alias("t")).mapInArrow(count, "word binary, n long, c long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


def build_vocabulary(counted: DataFrame, texts: int, frequent: int = 200_000) -> Vocabulary:
    """The most frequent words, ``frequent`` at most, and totals by group for the others.

    Both are bounded, whatever the corpus: the words are counted by the logarithm of their
    frequency first, and only the levels that fit are fetched.
    """
    level = F.floor(F.log("n") * 50)
    least, fit = 1 << 30, 0
    for n, words in counted.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        fit += words
        if fit > frequent:
            break
        least = n
    top = counted.where(level >= least).select("word", "c", "n").toPandas()
    top = top.sort_values(["n", "word"], ascending=[False, True])
    group = F.crc32(F.substring("word", -ENDING, ENDING)) % GROUPS
    totals = counted.groupBy(group.alias("g")).agg(F.sum("c").alias("c"), F.sum((F.col("c") > 0).cast("long")).alias("v"))
    tokens, kinds = np.zeros(GROUPS), np.zeros(GROUPS)
    for g, c, v in totals.collect():
        tokens[g], kinds[g] = c, v
    train_tokens, train_words = int(tokens.sum()) + texts, int(kinds.sum()) + (texts > 0)
    words, counts = [bytes(w) for w in top["word"]], top["c"].to_numpy(np.int64)
    for w, c in zip(words[:OWN], counts[:OWN]):
        tokens[group_of(w)] -= c
        kinds[group_of(w)] -= c > 0
    return Vocabulary(words, counts, tokens, kinds, train_tokens, train_words, texts)


def train(docs: DataFrame, vocabulary: Vocabulary, batch_tokens: int = 200_000) -> np.ndarray:
    """Weights of the model, averaged over the tasks by what each has read.

    Every position of every text is learnt from, so the work grows with the corpus.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, read = shared.value, 0
        model = LogBilinear(known.symbol_counts())
        contexts, targets, waiting = [], [], 0

        def pass_on() -> None:
            model.train(np.concatenate(contexts), np.concatenate(targets))
            contexts.clear(), targets.clear()

        for batch in batches:
            for text in batch.column(0):
                symbols = np.append(known.symbols(known.places(words_of(text.as_py()))), END)
                contexts.append(contexts_of(symbols))
                targets.append(symbols)
                read, waiting = read + len(symbols), waiting + len(symbols)
                if waiting > batch_tokens:
                    pass_on()
                    waiting = 0
        if waiting:
            pass_on()
        if read:
            yield pa.record_batch({"n": [float(read)], "weights": pa.array([model.flat], pa.list_(pa.float64()))})

    learnt = docs.select("text").mapInArrow(learn, "n double, weights array<double>")
    mean = (
        learnt.select("n", F.posexplode("weights").alias("i", "w"))
        .groupBy("i")
        .agg((F.sum(F.col("n") * F.col("w")) / F.sum("n")).alias("w"))
        .toPandas()
        .sort_values("i")
    )
    return mean["w"].to_numpy() if len(mean) else LogBilinear(vocabulary.symbol_counts()).flat


class TextScorer:
    """Scores texts as far as the frequent words allow; rare words are passed on."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray):
        self.known = vocabulary
        self.table = LogBilinear(vocabulary.symbol_counts(), weights).log10_table()
        self.log_counts = np.append(np.log10(vocabulary.counts + 1), 0.0)  # the last stands for rare words
        self.is_known = np.append(vocabulary.counts > 0, False)
        self.log_groups = np.log10(vocabulary.group_tokens + vocabulary.group_words + 1)

    def score(self, texts: list[list[bytes]]) -> tuple:
        """For each text: tokens, known tokens, base score, model score and rare words.
        log10(count + 1) of each rare word is still to be added to both scores."""
        known = self.known
        sizes = np.array([len(t) for t in texts])
        places = known.places([w for t in texts for w in t])
        ends = np.cumsum(sizes)
        text = np.repeat(np.arange(len(texts)), sizes)
        n = len(texts)
        seen = np.bincount(text, self.is_known[places.clip(-1)], n) + (known.texts > 0)
        counts = np.bincount(text, self.log_counts[places.clip(-1)], n) + np.log10(known.texts + 1)
        base = counts - (sizes + 1) * np.log10(known.train_tokens + known.train_words + 1)

        symbols = np.insert(known.symbols(places), ends, END)  # an end after each text
        contexts = contexts_of(symbols)
        firsts = (ends + np.arange(n) + 1)[:-1]
        contexts[firsts] = END
        seconds = firsts + 1
        contexts[seconds[seconds < len(symbols)], 0] = END
        model = np.bincount(np.repeat(np.arange(n), sizes + 1), self.table[contexts[:, 0], contexts[:, 1], symbols], n)
        grouped = (places < 0) | (places >= OWN)
        words = known.symbols(places[grouped]) - 1 - OWN
        inside = self.log_counts[places[grouped].clip(-1)] - self.log_groups[words]
        model += np.bincount(text[grouped], inside, n)
        rare = [[t[i] for i in np.flatnonzero(places[end - len(t) : end] < 0)] for t, end in zip(texts, ends)]
        return sizes + 1, seen.astype(np.int64), base, model, rare


SCORED = "n_tokens long, n_known long, base double, model double, row long, rare array<binary>"
SCORED_ARROW = pa.schema(
    {
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base": pa.float64(),
        "model": pa.float64(),
        "row": pa.int64(),
        "rare": pa.list_(pa.binary()),
    }
)


def score(docs: DataFrame, training: Column) -> DataFrame:
    """``doc_id``, ``in_training``, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words and one end. base_score adds up log10((c + 1) / (N + V + 1)) with
    a token's count c among N training tokens of V kinds; score is the log10 probability
    by the model. A null or empty text is the end alone. Repeated rows score alike, a null
    doc_id stays null and an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text", training.alias("in_training"))
    counted = stored(count_words(docs, F.col("in_training")), "language_model/words")
    vocabulary = build_vocabulary(counted, docs.where("in_training").count())
    weights = train(docs.where("in_training"), vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights))
    keep = ["doc_id", "in_training"]
    schema = extended(docs.select(*keep).schema, SCORED)

    def score_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, row = TextScorer(*shared.value), TaskContext.get().partitionId() << 33
        for batch in batches:
            at, texts, tokens = 0, [], 0
            for k, text in enumerate(batch.column("text"), 1):
                texts.append(words_of(text.as_py()))
                tokens += len(texts[-1])
                if tokens > 200_000 or k == batch.num_rows:
                    kept = [batch.column(n).slice(at, len(texts)) for n in keep]
                    found = scorer.score(texts)
                    rows = np.arange(row, row + len(texts))
                    arrays = [pa.array(c, f.type) for c, f in zip([*found[:4], rows, found[4]], SCORED_ARROW)]
                    yield pa.RecordBatch.from_arrays([*kept, *arrays], schema.names)
                    at, row, texts, tokens = k, row + len(texts), [], 0

    scored = stored(docs.select(*keep, "text").mapInArrow(score_texts, schema), "language_model/scored")
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counted.where("c > 0"), "word")
        .groupBy("row")
        .agg(F.sum(F.log10(F.col("c") + 1)).alias("more"), F.count("*").alias("known"))
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        *keep,
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"),
        (F.col("model") + more).alias("score"),
    )
