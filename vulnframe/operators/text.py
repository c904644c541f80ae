"""Text operators over advisory descriptions: security phrases, identifier
stripping, domain-aware English tokens, term vocabulary with document
frequencies, and the lookup of ``tfidf_<index>`` features back to their words.

All matching is done with Java regular expressions inside Catalyst
(``regexp_extract_all`` / ``regexp_replace``). ``(?U)`` makes ``\\b``, ``\\s``,
``\\S`` and ``\\d`` Unicode-aware, as Python 3's ``re`` is for text.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnframe.functions.columns import is_blank

# Security phrase patterns, matched on lower-cased text in this order. Each yields
# its first group, except the cross-site scripting pattern which yields both.
PHRASE_PATTERNS = [
    r"\b(sql|nosql|command|code|os|ldap|xml|xpath|template)\s+injection\b",
    r"\b(cross[- ]site|stored|reflected|dom)\s+(xss|scripting)\b",
    r"\b(buffer|stack|heap|integer)\s+overflow\b",
    r"\b(path|directory)\s+traversal\b",
    r"\b(remote|arbitrary)\s+code\s+execution\b",
    r"\b(privilege|permission)\s+escalation\b",
    r"\b(authentication|authorization)\s+bypass\b",
    r"\b(server[- ]side|client[- ]side)\s+request\s+forgery\b",
    r"\b(xml|xxe)\s+external\s+entity\b",
    r"\b(denial|distributed)\s+of\s+service\b",
    r"\b(deserialization|unserialize)\s+vulnerability\b",
]
TWO_GROUP_PATTERNS = {1}

URL_PATTERN = r"(?U)https?://\S+"
EMAIL_RUN_PATTERN = r"(?U)(?<!\S)[^\s@]*@\S*"
ADVISORY_ID_PATTERN = r"(?U)cve-\d{4}-\d+"
WORD_PATTERN = r"(?U)\b[a-z]{3,}\b"


def lower_text(c: str = "description") -> Column:
    return F.lower(F.coalesce(F.col(c), F.lit("")))


def phrase_list(text: Column) -> Column:
    """Security phrases of one text, pattern by pattern, each in text order."""
    parts = []
    for i, p in enumerate(PHRASE_PATTERNS):
        pat = F.lit("(?U)" + p)
        if i in TWO_GROUP_PATTERNS:
            a = F.regexp_extract_all(text, pat, 1)
            b = F.regexp_extract_all(text, pat, 2)
            parts.append(F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), lambda z: F.concat_ws(" ", z["a"], z["b"])))
        else:
            parts.append(F.regexp_extract_all(text, pat, 1))
    return F.concat(*parts)


def technical_phrases(records: DataFrame) -> DataFrame:
    r = records.where(~is_blank(F.col("cve_id")))
    return r.select("cve_id", phrase_list(lower_text()).alias("phrases"))


def stripped(text: Column) -> Column:
    t = F.regexp_replace(text, URL_PATTERN, "")
    t = F.regexp_replace(t, EMAIL_RUN_PATTERN, "")
    return F.regexp_replace(t, ADVISORY_ID_PATTERN, "")


def strip_identifiers(records: DataFrame) -> DataFrame:
    r = records.where(~is_blank(F.col("cve_id")))
    return r.select("cve_id", stripped(lower_text()).alias("clean_text"))


def token_list(text: Column) -> Column:
    """Security phrases, then every word of three letters or more that is not one of
    Spark's English stop words. How telling a word is, is left to its weight."""
    stops = StopWordsRemover.loadDefaultStopWords("english")
    words = F.regexp_extract_all(stripped(text), F.lit(WORD_PATTERN), 0)
    return F.concat(phrase_list(text), F.filter(words, lambda w: ~w.isin(stops)))


def english_tokens(records: DataFrame) -> DataFrame:
    r = records.where(~is_blank(F.col("cve_id")))
    return r.select("cve_id", token_list(lower_text()).alias("tokens"))


def tfidf_terms(tokens: DataFrame, min_df: int = 1) -> DataFrame:
    """Every term that ``min_df`` documents hold, numbered alphabetically, with the
    smoothed inverse document frequency idf = ln((1 + n) / (1 + df)) + 1.

    Terms are numbered in groups that share their first three characters, each group
    starting where the one before it ends, so no task sorts the whole vocabulary."""
    docs = tokens.select(F.array_distinct("tokens").alias("t"))
    n = docs.agg(F.count(F.lit(1)).alias("n_docs"))
    df = docs.select(F.explode("t").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
    df = df.where(F.col("doc_freq") >= min_df).withColumn("start", F.substring("term", 1, 3))
    before = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy("start").agg(F.count(F.lit(1)).alias("terms"))
    starts = starts.select("start", F.coalesce(F.sum("terms").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("start").orderBy("term")) - 1
    numbered = df.withColumn("place", place).join(starts, "start")
    return numbered.crossJoin(n).select(  # n is one row
        (F.col("first") + F.col("place")).cast("int").alias("term_index"), "term", F.col("doc_freq").cast("bigint"), "n_docs",
        (F.log((1.0 + F.col("n_docs")) / (1.0 + F.col("doc_freq"))) + 1.0).alias("idf"),
    )


# Words that weigh nothing in advisories, and short ones that do.
PLAIN_WORDS = (
    "allow allows allowed provide provides provided input output data information system systems user users file files "
    "could might would should this that these those were been being have does will shall must need needs uses used using"
).split()
SHORT_TERMS = "xss sql rce lfi rfi xxe cve cwe dos".split()
LETTER_RUN = r"(?<![\p{L}\p{N}_])[a-z]+(?![\p{L}\p{N}_])"


def term_counts(records: DataFrame) -> DataFrame:
    """(document, cve_id, term, tf): how often each description holds each security phrase
    and telling word. A document is a row, repeated rows included."""
    text = lower_text()
    words = F.filter(
        F.regexp_extract_all(stripped(text), F.lit(LETTER_RUN), 0),
        lambda w: w.isin(SHORT_TERMS) | ((F.length(w) >= 4) & ~w.isin(PLAIN_WORDS)),
    )
    rows = records.where(~is_blank(F.col("cve_id"))).withColumn("document", F.monotonically_increasing_id())
    terms = rows.select("document", "cve_id", F.explode(F.concat(phrase_list(text), words)).alias("term"))
    return terms.groupBy("document", "cve_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def tfidf_weights(counts: DataFrame, documents: int) -> DataFrame:
    """(cve_id, term, tf, weight) from a written table of ``term_counts``, which is read twice.

    weight = tf * (1 + ln((1 + n) / (1 + df))), with n ``documents`` and df those that hold the
    term; the squared weights of a document sum to 1."""
    held = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    raw = F.col("tf") * (1 + F.log((1.0 + documents) / (1 + F.col("df"))))
    length = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("document")))
    return counts.join(held, "term").withColumn("raw", raw).select("cve_id", "term", "tf", (F.col("raw") / length).alias("weight"))


def term_lookup(importance: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Importance rows of ``tfidf_<i>`` features with the vocabulary word at index i
    ('UNKNOWN' when the index is outside the vocabulary)."""
    t = importance.distinct().where(F.col("feature").rlike(r"^tfidf_\d+$")).withColumn(
        "term_index", F.regexp_extract("feature", r"^tfidf_(\d+)$", 1).cast("int")
    )
    out = t.join(vocabulary.select("term_index", "term"), "term_index", "left")
    return out.select(
        "run_id", "segment", "model", "feature", "term_index", F.coalesce("term", F.lit("UNKNOWN")).alias("term"), "importance"
    )
