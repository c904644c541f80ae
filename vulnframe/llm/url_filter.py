"""Judge URLs by allow and block rules for hosts and path prefixes.

A URL is expanded into every pair of a host suffix and a path prefix that some rule
could name. The expressions meet the rules in an equi-join on the first bytes of their
SHA-256 digests; the whole digest then confirms the match, and the longest rule wins.
Each distinct host and path is judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnframe.llm.common import stored

#: Hexadecimal digits of a digest that the join compares first.
PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digested(df: DataFrame) -> DataFrame:
    digest = F.sha2(F.concat_ws("\n", "host_part", "path_part"), 256)
    return df.withColumn("digest", digest).withColumn("digest_prefix", F.substring("digest", 1, PREFIX_DIGITS))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    ``rules`` has columns host, path and action (``allow`` or ``block``). A rule fits its
    host and all subdomains when the URL's path starts with the rule's path. Of several
    that fit, the longest host and path wins; of equal rules, ``block``. Where none fits,
    rule is null and the verdict is ``default``. A null URL, or one without ``://``, has
    an empty host and path and fits no rule. Repeated pages keep their rows.

    The distinct lengths of rules (labels of the host, characters of the path) are
    collected: there are few however many the rules are, and they bound the expansion.
    """
    rules = stored(
        _digested(
            rules.select(
                F.lower("host").alias("host_part"),
                F.coalesce("path", F.lit("")).alias("path_part"),
                "action",
            ).where("host_part IS NOT NULL AND host_part <> ''")
        ),
        "url_filter/rules",
    )
    shape = rules.select(
        F.size(F.split("host_part", r"\.")).alias("labels"), F.length("path_part").alias("chars")
    ).distinct()
    shapes = sorted((r.labels, r.chars) for r in shape.collect())
    parsed = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    if not shapes:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    labels = F.size(F.split("host", r"\."))
    sizes = F.array(*[F.struct(F.lit(a).alias("labels"), F.lit(b).alias("chars")) for a, b in shapes])
    expressions = (
        parsed.select("host", "path")
        .distinct()
        .withColumn("shape", F.explode(sizes))
        .where((F.col("shape.labels") <= labels) & (F.col("shape.chars") <= F.length("path")))
        .select(
            "host",
            "path",
            F.expr("substring_index(host, '.', -shape.labels)").alias("host_part"),
            F.expr("substring(path, 1, shape.chars)").alias("path_part"),
        )
    )
    e, r = _digested(expressions).alias("e"), rules.alias("r")
    hits = e.join(r, F.col("e.digest_prefix") == F.col("r.digest_prefix")).where("e.digest = r.digest")
    order = F.struct(
        F.length("r.host_part") + F.length("r.path_part"), F.length("r.host_part"), F.col("r.action") == "block"
    )
    verdicts = hits.groupBy("e.host", "e.path").agg(
        F.max_by(
            F.struct(F.concat("r.host_part", "r.path_part").alias("rule"), F.col("r.action").alias("verdict")), order
        ).alias("__found")
    )
    v = verdicts.select(F.struct("host", "path", "__found").alias("__v"))
    return (
        parsed.join(v, (F.col("host") == F.col("__v.host")) & (F.col("path") == F.col("__v.path")), "left")
        .withColumns(
            {
                "rule": F.col("__v.__found.rule"),
                "verdict": F.coalesce(F.col("__v.__found.verdict"), F.lit(default)),
            }
        )
        .drop("__v")
    )
