"""Audits of the store: per-ticker summary, missing series and missing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from panelforge.functions.keys import normalize_slashes, wide_file_path

# How many missing keys or files a report lists before it only counts the rest.
REPORT_LIMIT = 25


def series_spans(store: DataFrame, registry: DataFrame) -> DataFrame:
    """Per (expression, ticker, xcat, metric) as stored: first and last stored date.

    Registered series without store rows get null dates. Repeated store rows do
    not change a span, so the raw store is read without deduplication; the first
    aggregate cuts the rows to about one per series (partial aggregation runs
    before the shuffle) before anything is grouped by ticker.
    """
    points = store.select("expression", "ticker", "xcat", "metric", "real_date")
    registered = registry.select(
        "expression", "ticker", "xcat", "metric", F.lit(None).cast("date").alias("real_date")
    )
    return (
        points.unionByName(registered)
        .groupBy("expression", "ticker", "xcat", "metric")
        .agg(F.min("real_date").alias("start_date"), F.max("real_date").alias("end_date"))
    )


def summarize(spans: DataFrame) -> DataFrame:
    """One row per ticker: path, date span, sorted metrics, column count, sorted keys."""
    per_ticker = (
        spans.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(
            F.max("xcat").alias("xcat"),
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sort_array(F.collect_set("metric")).alias("metrics"),
            F.sort_array(F.collect_set("expression")).alias("expressions"),
        )
    )
    return per_ticker.select(
        "ticker",
        wide_file_path("xcat", "ticker").alias("path"),
        "start_date",
        "end_date",
        "metrics",
        (F.size("metrics") + 1).cast("long").alias("n_cols"),
        "expressions",
    )


def stored_expressions(summary: DataFrame) -> DataFrame:
    """Distinct series keys across the summary's expression lists."""
    return summary.select(F.explode("expressions").alias("expression")).distinct()


def missing_expressions(requested: DataFrame, stored: DataFrame) -> DataFrame:
    """Requested keys (exact text, distinct) that the store does not hold."""
    return requested.select("expression").distinct().join(stored.select("expression"), "expression", "left_anti")


def first_with_totals(missing: DataFrame, column: str, limit: int = REPORT_LIMIT) -> DataFrame:
    """The first ``limit`` values of ``column`` in ascending order, with the totals.

    ``n_missing`` counts all distinct values and ``n_omitted`` those left out. The
    top values come from a distributed top-k; the one-row total is broadcast to them.
    """
    distinct = missing.select(column).distinct()
    totals = distinct.agg(F.count(F.lit(1)).cast("long").alias("n_missing")).withColumn("_k", F.lit(1))
    first = distinct.orderBy(column).limit(limit).withColumn("_k", F.lit(1))
    return first.join(F.broadcast(totals), "_k").select(
        column,
        "n_missing",
        F.greatest(F.col("n_missing") - F.lit(limit), F.lit(0).cast("long")).alias("n_omitted"),
    )


def manifest_files(manifest: DataFrame) -> DataFrame:
    """Manifest rows with forward slashes only, distinct."""
    return manifest.select("expression", normalize_slashes("file").alias("file")).distinct()


def missing_files(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Distinct (expression, file) of the manifest whose file is not listed."""
    listed = listing.select(F.col("path").alias("file"))
    return manifest_files(manifest).join(listed, "file", "left_anti").select("expression", "file")


def approx_distinct_tickers(store: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per cross-section, a HyperLogLog estimate of its distinct tickers.

    The sketch is merged map-side, so the shuffle carries one small sketch per
    partition and cross-section, however many rows one cross-section holds.
    """
    return (
        store.where(F.col("cid").isNotNull())
        .groupBy("cid")
        .agg(F.approx_count_distinct("ticker", rsd).cast("double").alias("n_tickers_est"))
    )

