"""The operators applied to the tables of a data folder, one function per query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnframe.llm import (
    best_fit,
    centroids,
    language_model,
    mixing,
    nearest,
    packing,
    personal_data,
    quality_rules,
    quality_score,
    resampling,
    toxicity,
    url_filter,
)
from vulnframe.llm.common import stored

#: Host, path and action of the rules for crawled pages.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a mix of all sources weighted 5, 2, 1 in turn."""
    plan = mixing.plan_mix(_table(spark, data_dir, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack(_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, action string")
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that decide it."""
    return quality_rules.judge(_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def _in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold: the CRC-32 of its id, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be of good quality; a fifth is held out of fitting."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    chosen = quality_score.sampled_labels(labels.where(~_in_fold(5, 0)))
    model = quality_score.fit(stored(docs.join(F.broadcast(chosen), "doc_id"), "quality_score/labelled"))
    scores = quality_score.score(docs, model)
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scores.select("doc_id", _in_fold(5, 0).alias("held_out"), "score", predicted)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data. Spans read kind:start:end, in code points."""
    found = personal_data.find(_table(spark, data_dir, "documents"))

    def written(*kinds: str) -> Column:
        texts = [
            F.transform(k, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
            for k in kinds
        ]
        return F.array_join(F.concat(*texts), ",")

    kinds = list(personal_data.KINDS)
    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(written(*kinds), 256).alias("base_sha256"),
        written(*kinds, "learned").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be poor and to be toxic; a fifth is held out of fitting."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    chain = toxicity.fit(docs.where(~_in_fold(5, 0)).join(labels, "doc_id"), ["poor", "toxic"])
    return toxicity.score(docs, chain).select(
        "doc_id",
        _in_fold(5, 0).alias("held_out"),
        F.col("poor").alias("poor_score"),
        F.col("toxic").alias("score"),
        (F.col("toxic") >= 0.5).cast("int").alias("predicted"),
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of each document, by word counts and by the neural model; a
    seventh of the documents is held out of training."""
    scored = language_model.score(_table(spark, data_dir, "documents"), ~_in_fold(7, 2))
    held_out = (~F.col("in_training")).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest.search(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def whole_document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in as few sequences of 1024 tokens as can be found."""
    pieces = best_fit.pack(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every 64-component embedding, after ten rounds from eight of them."""
    placed = centroids.cluster(_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    return placed.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter of the documents drawn because they read like the benchmark."""
    drawn = resampling.draw(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
