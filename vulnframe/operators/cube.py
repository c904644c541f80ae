"""Segment x status count cubes over classified advisories.

Each report is one partial/final hash aggregation of the classified rows (a
single shuffle of at most a few hundred groups); everything after it - zero
filling, shares, totals, pivots - runs on that tiny aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnframe.functions.columns import safe_div
from vulnframe.operators.classify import SEGMENTS, STATUSES


PAIRS = [(seg, st) for seg in SEGMENTS for st in STATUSES]


def _cell(seg: str, st: str) -> str:
    return f"{seg}|{st}"


def cell_counts(classified: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The six segment-status counts side by side, per ``keys`` (or overall).

    One conditional aggregation: a single scan, partial counts per task before
    the shuffle, and one output row per key however skewed the rows are. With no
    keys it is a global aggregate, so it yields its one row (all zeros) even for
    empty input."""
    keys = keys or []
    counts = [
        F.count(F.when((F.col("segment") == seg) & (F.col("status") == st), F.lit(1))).alias(_cell(seg, st))
        for seg, st in PAIRS
    ]
    return classified.groupBy(*keys).agg(*counts)


def _seg_total(seg: str) -> Column:
    return sum((F.col(f"`{_cell(seg, st)}`") for st in STATUSES), F.lit(0))


def _all_total() -> Column:
    return sum((_seg_total(seg) for seg in SEGMENTS), F.lit(0))


def _long(wide: DataFrame, keys: list[str], cells: list[tuple[str, str, Column, Column]]) -> DataFrame:
    """Unpivot the wide counts into (keys, segment, status, records, pct) rows."""
    rows = F.array(*[
        F.struct(F.lit(seg).alias("segment"), F.lit(st).alias("status"),
                 rec.cast("bigint").alias("records"), (100.0 * safe_div(rec, den)).alias("pct"))
        for seg, st, rec, den in cells
    ])
    return wide.select(*keys, F.inline(rows))


def cube_cells() -> list[tuple[str, str, Column, Column]]:
    cells = [(seg, st, F.col(f"`{_cell(seg, st)}`"), _seg_total(seg)) for seg, st in PAIRS]
    cells += [(seg, "total", _seg_total(seg), _seg_total(seg)) for seg in SEGMENTS]
    return cells + [("all", "total", _all_total(), _all_total())]


def status_cube(classified: DataFrame) -> DataFrame:
    """Six segment-status counts (zero-filled), per-segment totals and a grand total,
    each with its share of the segment (or of everything for the grand total)."""
    return _long(cell_counts(classified), [], cube_cells())


def status_counts(classified: DataFrame, by_year: bool = False) -> DataFrame:
    keys = (["year"] if by_year else []) + ["segment", "status"]
    rows = classified.where(F.col("year").isNotNull()) if by_year else classified
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"))


def status_by_year(classified: DataFrame) -> DataFrame:
    """Per year: six segment-status counts with shares of the year's segment, plus a
    year total row (segment 'all', status 'total', pct 100)."""
    wide = cell_counts(classified.where(F.col("year").isNotNull()), ["year"])
    cells = [(seg, st, F.col(f"`{_cell(seg, st)}`"), _seg_total(seg)) for seg, st in PAIRS]
    cells.append(("all", "total", _all_total(), _all_total()))
    return _long(wide, ["year"], cells)


WIDE_COLUMNS = [f"{s}_{t}" for s in SEGMENTS for t in STATUSES]


def status_by_year_wide(classified: DataFrame) -> DataFrame:
    """One row per year with the six counts side by side and derived totals."""
    counts = status_counts(classified, by_year=True).withColumn(
        "pair", F.concat_ws("_", "segment", "status")
    )
    wide = counts.groupBy("year").pivot("pair", WIDE_COLUMNS).agg(F.sum("records"))
    for c in WIDE_COLUMNS:
        wide = wide.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    jp = sum((F.col(f"japan_{t}") for t in STATUSES), F.lit(0))
    nj = sum((F.col(f"non_japan_{t}") for t in STATUSES), F.lit(0))
    wide = (
        wide.withColumn("japan_total", jp.cast("bigint"))
        .withColumn("non_japan_total", nj.cast("bigint"))
        .withColumn("total", (F.col("japan_total") + F.col("non_japan_total")).cast("bigint"))
        .withColumn("japan_pct", 100.0 * safe_div(F.col("japan_total"), F.col("total")))
    )
    return wide.select("year", *WIDE_COLUMNS, "japan_total", "non_japan_total", "total", "japan_pct").orderBy("year")


def status_summary_document(classified: DataFrame) -> DataFrame:
    """One JSON document: per segment the status counts, shares and total, overall
    and for every year, plus the grand total."""
    cube = status_cube(classified)
    by_year = status_by_year(classified)

    def seg_map(df: DataFrame, keys: list[str]) -> DataFrame:
        per_seg = (
            df.where(F.col("segment") != "all")
            .groupBy(*keys, "segment")
            .agg(
                F.map_from_entries(
                    F.collect_list(F.struct("status", F.struct(F.col("records").alias("count"), F.round("pct", 2).alias("pct"))))
                ).alias("statuses")
            )
        )
        return per_seg.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("segment", "statuses"))).alias("segments"))

    overall = seg_map(cube, []).select("segments")
    grand = cube.where(F.col("segment") == "all").select(F.col("records").alias("total_records"))
    yearly = seg_map(by_year, ["year"]).join(
        by_year.where(F.col("segment") == "all").select("year", F.col("records").alias("total")), "year"
    )
    entries = F.collect_list(F.struct(F.col("year").cast("string").alias("k"), F.struct("total", "segments").alias("v")))
    by_key = F.array_sort(entries, lambda a, b: F.when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1).otherwise(0))
    years = yearly.agg(F.map_from_entries(by_key).alias("by_year"))
    doc = overall.crossJoin(grand).crossJoin(years)  # three one-row frames
    return doc.select(
        F.to_json(F.struct(F.col("total_records"), F.col("segments").alias("summary"), F.col("by_year"))).alias("document")
    )


def segment_label_rate(classified: DataFrame) -> DataFrame:
    """Per segment: rows, positives and positive rate."""
    return classified.groupBy("segment").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("label").cast("bigint").alias("positives"),
    ).withColumn("rate", safe_div(F.col("positives"), F.col("records")))
