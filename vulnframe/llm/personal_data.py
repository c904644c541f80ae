"""Find personal data: by fixed patterns, and by the contexts in which it stands.

Mail addresses, IP addresses, card and phone numbers are found by pattern and check.
They are the seeds of a bootstrap: the one or two words before them are lexical patterns, scored
by how many different seeds they introduce and how rarely anything else. Patterns and
the words that they introduce raise each other's confidence for some rounds; words that
hold a digit and follow a trusted pattern are then personal data as well.

Everything runs in built-in functions. Only seeds, words with digits and what stands
before them leave the rows, never whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnframe.llm.common import stored

#: Kinds in the order of reports. Each has a cheap test that a text must pass first, its
#: pattern and the check of a match ``m``. The patterns find what the plain forms below
#: find, but cannot backtrack over long runs of characters:
#:   email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#:   ip     [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)       parts up to 255
#:   card   [0-9]([\x20-]?[0-9])+                      13 to 19 digits, Luhn sum right
#:   phone  \+[0-9][\x20().0-9-]+[0-9]                 9 to 15 digits
PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
KINDS = {
    "email": (
        "contains(text, '@')",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        r"text rlike r'[0-9]\.[0-9]++\.[0-9]++\.[0-9]'",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        rf"m rlike r'^{PART}(?:\.{PART}){{3}}$'",
    ),
    "card": (
        "text rlike r'[0-9](?:[ -]?[0-9]){12}'",
        "[0-9](?:[ -]?[0-9])++",
        "length(translate(m, ' -', '')) between 13 and 19 and luhn_check(translate(m, ' -', ''))",
    ),
    "phone": (
        "contains(text, '+')",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "length(translate(m, '+ ().-', '')) between 9 and 15",
    ),
}
#: A word that holds a digit.
IDENTIFIER = r"(?<![^ \x09-\x0D])[^ \x09-\x0D0-9]*+[0-9][^ \x09-\x0D]*+"
#: The last two words, or the only one, before the word in which a stretch of text ends.
BEFORE = r"((?:[^ \x09-\x0D]++[ \x09-\x0D]++)?[^ \x09-\x0D]++)[ \x09-\x0D]++[^ \x09-\x0D]*+$"
LAST_WORD = r"[^ \x09-\x0D]++$"


def _matches(kind: str, test: str, pattern: str, check: str, before: bool = False) -> Column:
    """Leftmost non-overlapping matches of the column text that pass the check, as an
    array of (kind, start, end), in code points with the end exclusive; with ``before``
    also the match and the one or two words before it, whatever they are."""
    extra = f", x.m as word, lower(regexp_extract(right(concat(a.tail, x.gap), 200), r'{BEFORE}', 1)) as context" if before else ""
    tail = "right(concat(a.tail, x.gap, coalesce(x.m, '')), 200)" if before else "''"
    empty = "array<struct<kind:string,start:bigint,end:bigint" + (",word:string,context:string" if before else "") + ">>"
    start = "a.at + length(x.gap)"
    found = f"struct('{kind}' as kind, {start} as start, {start} + length(x.m) as end{extra})"
    ok = check.replace("m ", "x.m ", 1) if check.startswith("m ") else check.replace("(m,", "(x.m,")
    return F.expr(
        f"""case when {test} then aggregate(
              zip_with(split(text, r'{pattern}', -1), regexp_extract_all(text, r'{pattern}', 0), (g, m) -> struct(g as gap, m as m)),
              struct(0L as at, '' as tail, cast(array() as {empty}) as found),
              (a, x) -> struct(
                a.at + length(x.gap) + coalesce(length(x.m), 0) as at,
                {tail} as tail,
                case when x.m is not null and {ok} then cast(concat(a.found, array({found})) as {empty}) else a.found end as found),
              a -> a.found)
            else cast(array() as {empty}) end"""
    )


def base_spans() -> dict[str, Column]:
    """For each kind, its spans in the column text, with what they hold and their contexts."""
    return {kind: _matches(kind, *how, before=True) for kind, how in KINDS.items()}


def trusted_contexts(
    candidates: DataFrame, rounds: int = 2, least_seeds: int = 20, least_trust: float = 0.8
) -> DataFrame:
    """Contexts that introduce personal data, from rows (context, word, is_seed).

    A context's trust is the mean confidence of the different words that it introduces;
    it counts only with ``least_seeds`` different ones. A word's confidence is 1 for a
    seed, else the highest trust of its contexts.
    """
    pairs = stored(
        candidates.where("context <> ''").groupBy("context", "word").agg(F.max(F.col("is_seed").cast("double")).alias("seed")),
        "personal_data/pairs",
    )
    confidence = pairs.select("context", "word", F.col("seed").alias("confidence"))
    contexts = None
    for _ in range(rounds):
        contexts = stored(
            confidence.groupBy("context")
            .agg(F.avg("confidence").alias("trust"), F.sum("confidence").alias("support"))
            .where((F.col("support") >= least_seeds) & (F.col("trust") >= least_trust))
            .select("context", "trust"),
            "personal_data/contexts",
        )
        learned = pairs.join(contexts, "context").groupBy("word").agg(F.max("trust").alias("trust"))
        confidence = pairs.join(learned, "word", "left").select(
            "context", "word", F.greatest("seed", F.coalesce("trust", F.lit(0.0))).alias("confidence")
        )
    return contexts


def find(docs: DataFrame, **bootstrap: float) -> DataFrame:
    """``doc_id``, ``key`` (a hash of doc_id and text) and arrays of spans (kind, start,
    end): one for each of KINDS and ``learned``, of kind ``id``.

    Null and empty texts have none. Repeated rows are searched alike, a null doc_id stays
    null and an empty table gives no rows.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    identifiers = _matches("id", "text rlike '[0-9]'", IDENTIFIER, "true", before=True)
    searched = rows.select("*", *[c.alias(k) for k, c in base_spans().items()], identifiers.alias("words"))
    spans = f"concat({', '.join(KINDS)})"
    candidates = f"""concat(
        transform({spans}, s -> struct(s.start as start, s.end as end, s.context as context, true as is_seed, s.word as word)),
        transform(filter(words, w -> not exists({spans}, s -> s.start < w.end and s.end > w.start)),
          w -> struct(w.start as start, w.end as end, w.context as context, false as is_seed, w.word as word)))"""
    places = [F.expr(f"transform({k}, s -> struct(s.kind as kind, s.start as start, s.end as end))").alias(k) for k in KINDS]
    found = stored(searched.select("doc_id", "key", *places, F.expr(candidates).alias("words")), "personal_data/found")

    both = F.expr(f"array_distinct(array(context, regexp_extract(context, r'{LAST_WORD}', 0)))")
    words = found.select("key", F.explode("words").alias("w")).select("key", "w.*").withColumn("context", F.explode(both))
    contexts = trusted_contexts(words.select("context", "word", "is_seed"), **bootstrap)
    learned = (
        words.where("NOT is_seed")
        .join(contexts, "context")
        .select("key", F.struct(F.lit("id").alias("kind"), "start", "end").alias("span"))
        .distinct()
        .groupBy("key")
        .agg(F.array_sort(F.collect_list("span")).alias("learned"))
    )
    learned = stored(learned, "personal_data/learned")
    none = F.expr("cast(array() as array<struct<kind:string,start:bigint,end:bigint>>)")
    return found.drop("words").join(learned, "key", "left").withColumn("learned", F.coalesce("learned", none))


def redact(docs: DataFrame, **bootstrap: float) -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind, as in ``<email>``.

    Overlapping spans become one. All columns and rows stay; texts without personal data
    are unchanged and null texts stay null.
    """
    found = find(docs, **bootstrap)
    spans = F.array_sort(
        F.transform(
            F.concat(*[F.col(k) for k in [*KINDS, "learned"]]),
            lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")),
        )
    )
    hits = stored(
        found.select("key", spans.alias("spans")).where("size(spans) > 0").dropDuplicates(["key"]),
        "personal_data/hits",
    ).select(F.struct("key", "spans").alias("__hit"))
    cleaned = F.expr(
        """aggregate(__hit.spans, struct(0L as at, cast(array() as array<string>) as parts),
             (a, s) -> case when s.start < a.at then struct(greatest(a.at, s.end) as at, a.parts as parts)
               else struct(s.end as at, concat(a.parts, array(
                 substring(text, cast(a.at + 1 as int), cast(s.start - a.at as int)), concat('<', s.kind, '>'))) as parts) end,
             a -> concat(array_join(a.parts, ''), substring(text, cast(a.at + 1 as int))))"""
    )
    joined = docs.join(hits, F.xxhash64("doc_id", "text") == F.col("__hit.key"), "left")
    return joined.withColumn("text", F.when(F.col("__hit").isNull(), F.col("text")).otherwise(cleaned)).drop("__hit")
