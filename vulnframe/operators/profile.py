"""Descriptive profiles of classified advisories: label rates by dimension, top
values, distinct counts, coverage, diversity, medians, quantiles, top weakness
ids, contingency tables and score histograms.

Everything is a grouped aggregation with partial (map-side) aggregation. Exact
medians are taken from a value histogram, (group, value) -> count, which is tiny
for severity scores (one decimal between 0 and 10) and is split across tasks by
group, so no single task ever buffers all scores of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnframe.functions.columns import fill_missing, is_blank, missing_to_null, parse_utc, safe_div, split_trimmed, to_number

DIMENSIONS = ["vendor", "product", "year", "attack_vector", "base_severity", "assigner_short_name"]


def rate_by_dimension(classified: DataFrame, dim: str = "vendor") -> DataFrame:
    """Positive-label rate per value of ``dim`` (missing tokens and nulls left out)."""
    value = missing_to_null(F.col(dim).cast("string"))
    g = (
        classified.select(value.alias("value"), "label")
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("total"), F.sum("label").cast("bigint").alias("positives"))
    )
    return g.select(
        F.lit(dim).alias("dim"), "value", "total", "positives", safe_div(F.col("positives"), F.col("total")).alias("rate")
    ).orderBy(F.desc("rate"), F.desc("total"), F.asc("value"))


def top_values(classified: DataFrame, col: str = "vendor", n: int = 10) -> DataFrame:
    """The n most frequent values among positives with their share of positives."""
    pos = classified.where(F.col("label") == 1).select(fill_missing(F.col(col)).alias("value"))
    counts = pos.groupBy("value").agg(F.count(F.lit(1)).alias("records"))
    total = pos.agg(F.count(F.lit(1)).alias("n"))
    # The aggregate has one row per distinct value; only its top n are ranked.
    top = counts.orderBy(F.desc("records"), F.asc("value")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("records"), F.asc("value"))))
    return ranked.crossJoin(total).select(  # total is a single row
        F.col("rank").cast("int"), "value", "records", (100.0 * safe_div(F.col("records"), F.col("n"))).alias("pct")
    )


def distinct_counts(classified: DataFrame, cols: Sequence[str] = ("vendor", "product")) -> DataFrame:
    parts = []
    for c in cols:
        v = missing_to_null(F.col(c))
        parts.append(
            classified.agg(
                F.count_distinct(F.when(F.col("label") == 1, v)).alias("positive"),
                F.count_distinct(v).alias("all"),
            ).select(F.lit(c).alias("col"), F.explode(F.array(
                F.struct(F.lit("positive").alias("scope"), F.col("positive").alias("distinct_values")),
                F.struct(F.lit("all").alias("scope"), F.col("all").alias("distinct_values")),
            )).alias("x")).select("col", "x.scope", F.col("x.distinct_values").cast("bigint").alias("distinct_values"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct_counts(records: DataFrame, log2_registers: int = 14) -> DataFrame:
    """HyperLogLog estimates of distinct vendors and products per year, exact while the
    numbers are small."""
    r = records.where(~is_blank(F.col("cve_id")) & F.col("year").isNotNull())
    return r.groupBy("year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(missing_to_null(F.col("vendor")), log2_registers)).alias("distinct_vendors"),
        F.hll_sketch_estimate(F.hll_sketch_agg(missing_to_null(F.col("product")), log2_registers)).alias("distinct_products"),
    )


def vendor_coverage(classified: DataFrame, cols: Sequence[str] = ("vendor", "product")) -> DataFrame:
    out = None
    for c in cols:
        v = missing_to_null(F.col(c))
        part = classified.agg(
            F.count_distinct(v).alias("values"), F.count_distinct(F.when(F.col("label") == 1, v)).alias("covered")
        ).select(
            F.lit(c).alias("col"), F.col("values").cast("bigint"), F.col("covered").cast("bigint"),
            (100.0 * safe_div(F.col("covered"), F.col("values"))).alias("coverage_pct"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def diversity_completeness(classified: DataFrame, cols: Sequence[str] = ("vendor", "product")) -> DataFrame:
    pos = classified.where(F.col("label") == 1)
    out = None
    for c in cols:
        v = missing_to_null(F.col(c))
        part = pos.groupBy("segment").agg(
            F.count(F.lit(1)).alias("positives"), F.count_distinct(v).alias("d"), F.count(v).alias("nn")
        ).select(
            "segment", F.lit(c).alias("col"), F.col("positives").cast("bigint"),
            (100.0 * safe_div(F.col("d"), F.col("positives"))).alias("diversity"),
            (100.0 * safe_div(F.col("nn"), F.col("positives"))).alias("completeness_pct"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def vendor_product_report(classified: DataFrame, cols: Sequence[str] = ("vendor", "product"), n: int = 10) -> DataFrame:
    out = None
    for c in cols:
        rows = classified.select("segment", "label", fill_missing(F.col(c)).alias("value"))
        per_value = rows.groupBy("segment", "value").agg(
            F.sum("label").alias("pos_rows"), F.count(F.lit(1)).alias("rows")
        )
        seg = per_value.groupBy("segment").agg(
            F.sum("pos_rows").cast("bigint").alias("positives"),
            F.sum(F.when(F.col("pos_rows") > 0, 1).otherwise(0)).cast("bigint").alias("distinct_positive"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_all"),
        )
        w = Window.partitionBy("segment").orderBy(F.desc("pos_rows"), F.asc("value"))
        top = per_value.where(F.col("pos_rows") > 0).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
        part = top.join(seg, "segment").select(
            "segment", F.lit(c).alias("col"), F.col("rank").cast("int"), "value",
            F.col("pos_rows").cast("bigint").alias("records"),
            (100.0 * safe_div(F.col("pos_rows"), F.col("positives"))).alias("pct"),
            "positives", "distinct_positive", "distinct_all",
            (100.0 * safe_div(F.col("distinct_positive"), F.col("distinct_all"))).alias("coverage_pct"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def exact_median(values: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Exact median per group (mean of the two middle values for even counts),
    computed from a (group, value) -> count histogram and cumulative counts."""
    keys = list(keys)
    hist = values.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*keys).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    wn = Window.partitionBy(*keys)
    h = hist.withColumn("cum", F.sum("c").over(w)).withColumn("n", F.sum("c").over(wn))
    lo_pos = F.floor((F.col("n") + 1) / 2)
    hi_pos = F.floor(F.col("n") / 2) + 1
    g = h.groupBy(*keys).agg(
        F.first("n").alias("scored"),
        F.min(F.when(F.col("cum") >= lo_pos, F.col(value_col))).alias("m1"),
        F.min(F.when(F.col("cum") >= hi_pos, F.col(value_col))).alias("m2"),
    )
    return g.select(*keys, F.col("scored").cast("bigint"), ((F.col("m1") + F.col("m2")) / 2.0).alias("median"))


def scored_rows(records: DataFrame) -> DataFrame:
    return records.where(~is_blank(F.col("cve_id"))).select("year", to_number(F.col("cvss_base_score")).alias("score"))


def score_median_by_year(records: DataFrame) -> DataFrame:
    s = scored_rows(records)
    # The null year is its own group: key it by a flag so that it survives grouping.
    by_year = exact_median(s.withColumn("k", F.coalesce(F.col("year"), F.lit(-1))), ["k"], "score")
    years = s.select(F.coalesce(F.col("year"), F.lit(-1)).alias("k"), "year").distinct()
    per_year = years.join(by_year, "k", "left").select(
        F.lit("year").alias("scope"), "year", F.coalesce("scored", F.lit(0)).cast("bigint").alias("scored"), "median"
    )
    overall = exact_median(s.withColumn("k", F.lit(0)), ["k"], "score")
    one = s.agg(F.count(F.lit(1)).alias("_n")).crossJoin(overall.drop("k")).select(  # one-row frames
        F.lit("all").alias("scope"), F.lit(None).cast("int").alias("year"),
        F.coalesce("scored", F.lit(0)).cast("bigint").alias("scored"), "median",
    )
    return per_year.unionByName(one)


def approx_score_quantiles(tagged: DataFrame, qs: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketches per segment (rank error <= n / accuracy)."""
    s = tagged.where(F.col("score").isNotNull())
    g = s.groupBy("segment").agg(F.percentile_approx("score", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    return g.select("segment", F.explode(pairs).alias("x")).select("segment", "x.q", "x.value")


def cwe_tokens(records: DataFrame) -> DataFrame:
    return records.where(~is_blank(F.col("cve_id"))).select(F.explode(split_trimmed(F.col("cwe_ids"))).alias("cwe_id"))


def top_cwe_tokens(records: DataFrame, n: int = 20) -> DataFrame:
    counts = cwe_tokens(records).groupBy("cwe_id").agg(F.count(F.lit(1)).alias("occurrences"))
    top = counts.orderBy(F.desc("occurrences"), F.asc("cwe_id")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("occurrences"), F.asc("cwe_id"))))
    return ranked.select(F.col("rank").cast("int"), "cwe_id", F.col("occurrences").cast("bigint"))


def contingency_by_label(classified: DataFrame, col: str = "base_severity") -> DataFrame:
    value = F.when(is_blank(F.col(col)), F.lit("Unknown")).otherwise(F.col(col))
    g = classified.select(value.alias("value"), "label").groupBy("value").pivot("label", [0, 1]).agg(F.count(F.lit(1)))
    return g.select(
        "value", F.coalesce(F.col("0"), F.lit(0)).cast("bigint").alias("label_0"),
        F.coalesce(F.col("1"), F.lit(0)).cast("bigint").alias("label_1"),
    )


def score_histogram(classified: DataFrame, bins: int = 20) -> DataFrame:
    s = classified.select(F.coalesce(to_number(F.col("cvss_base_score")), F.lit(0.0)).alias("s"), "label")
    rng = s.agg(F.min("s").alias("lo"), F.max("s").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("s") - F.col("lo")) / w) + 1, F.lit(bins))
    ).cast("int")
    binned = s.crossJoin(rng).withColumn("bin", b)  # rng is one row (global min/max)
    g = binned.groupBy("bin", "label", "lo", "hi").agg(F.count(F.lit(1)).alias("records"))
    return g.select(
        "bin", "label",
        (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_low"),
        (F.col("lo") + F.col("bin") * w).alias("bin_high"),
        F.col("records").cast("bigint"),
    )


def dataset_summary(records: DataFrame) -> DataFrame:
    ncols = len(records.columns)
    return records.agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_set("year")).alias("years"),
    ).select("records", "years", F.lit(ncols).cast("int").alias("columns"))


def vendor_year_trend(classified: DataFrame) -> DataFrame:
    """Positive rate of every vendor, segment and year, and what the vendor adds to the
    rate of its segment and year. ``classified`` carries vendor. Vendors are ranked by
    rows; only the table of one row per vendor is sorted."""
    rows = classified.where(F.col("year").isNotNull()).withColumn("vendor", fill_missing(F.col("vendor")))
    cells = rows.groupBy("vendor", "segment", "year").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("label").cast("long")).alias("positives")
    )
    vendors = cells.groupBy("vendor").agg(F.sum("records").alias("n"))
    rank = F.row_number().over(Window.orderBy(F.desc("n"), "vendor")).cast("int")
    totals = cells.groupBy("segment", "year").agg(F.sum("records").alias("total"))
    return (
        cells.join(vendors.select("vendor", rank.alias("vendor_rank")), "vendor")
        .join(totals, ["segment", "year"])
        .select(
            "vendor", "segment", "year", "vendor_rank", "records", "positives",
            (F.col("positives") / F.col("records")).alias("rate"),
            (F.col("positives") / F.col("total")).alias("contribution"),
        )
    )


def assigner_profile(classified: DataFrame) -> DataFrame:
    """Advisories, positives and Japan share of each assigning organisation.
    ``classified`` carries assigner_org_id and assigner_short_name."""
    org = fill_missing(F.col("assigner_org_id"))
    g = classified.groupBy(org.alias("assigner_org_id")).agg(
        F.min(missing_to_null(F.col("assigner_short_name"))).alias("short_name"),
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("label").cast("long")).alias("positives"),
        F.sum((F.col("segment") == "japan").cast("long")).alias("japan_records"),
    )
    return g.select(
        "assigner_org_id",
        F.when(F.col("assigner_org_id") != "Unknown", F.col("short_name")).alias("short_name"),
        "records", "positives", (F.col("positives") / F.col("records")).alias("rate"),
        "japan_records", (F.col("japan_records") / F.col("records")).alias("japan_share"),
    )


def list_lag_days(current: DataFrame, listed: DataFrame) -> DataFrame:
    """Days from publication to the first listing, per segment. ``current`` has one row per
    advisory with its segment, ``listed`` one row per id with first_added."""
    lag = F.date_diff("first_added", F.to_date(parse_utc(F.col("date_published"))))
    rows = current.join(listed.select("id", "first_added"), "id").select("segment", lag.cast("long").alias("lag"))
    return rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count("lag").alias("dated"),
        F.count_if(F.col("lag") < 0).alias("early"),
        F.min("lag").alias("min_days"),
        F.median("lag").alias("median_days"),
        F.avg("lag").alias("mean_days"),
        F.max("lag").alias("max_days"),
    )
