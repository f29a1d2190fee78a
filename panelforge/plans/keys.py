"""Jobs that build, parse and place series keys, tickers, dates and file names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelforge.functions import dates, keys
from panelforge.sources.tables import Tables


def build_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Every cross-section with every category of the registry (their full product).

    The product is the point of this job; both sides are the distinct values of one
    column each, so it grows with the number of names, not with the stored rows.
    """
    reg = Tables(spark, folder).registry
    cids = reg.where(F.col("cid").isNotNull()).select("cid").distinct()
    xcats = reg.where(F.col("xcat").isNotNull()).select("xcat").distinct()
    return cids.crossJoin(xcats).select("cid", "xcat", F.concat_ws("_", "cid", "xcat").alias("ticker"))


def build_expressions(
    spark: SparkSession,
    folder: str,
    group: str = keys.DEFAULT_GROUP,
    metrics: Sequence[str] = keys.DEFAULT_METRICS,
) -> DataFrame:
    """Series keys of every registered ticker times each metric, ``DB(group,ticker,metric)``."""
    unique = list(dict.fromkeys(metrics))
    tickers = Tables(spark, folder).registry.where(F.col("ticker").isNotNull()).select("ticker").distinct()
    per_metric = tickers.select("ticker", F.explode(F.array(*[F.lit(m) for m in unique])).alias("metric"))
    return per_metric.select("ticker", "metric", keys.format_expression("ticker", "metric", group).alias("expression"))


def format_expression(spark: SparkSession, folder: str, group: str = keys.DEFAULT_GROUP) -> DataFrame:
    """Each registry key next to the key formatted from its ticker and metric."""
    reg = Tables(spark, folder).registry
    return reg.select("expression", keys.format_expression("ticker", "metric", group).alias("formatted"))


def parse_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Group, ticker and metric of every distinct requested or registered key."""
    t = Tables(spark, folder)
    texts = t.series_requests.select("expression").unionByName(t.registry.select("expression")).distinct()
    group, ticker, metric = keys.expression_parts("expression")
    return texts.select("expression", group.alias("group_name"), ticker.alias("ticker"), metric.alias("metric"))


def split_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-section and category of every registered ticker, split at the first underscore."""
    tickers = Tables(spark, folder).registry.where(F.col("ticker").isNotNull()).select("ticker").distinct()
    cid, xcat = keys.split_ticker("ticker")
    return tickers.select("ticker", cid.alias("cid"), xcat.alias("xcat"))


def format_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct stored date with its ``yyyy-MM-dd`` text."""
    d = Tables(spark, folder).store_points.select("real_date").distinct()
    return d.select("real_date", dates.format_date("real_date").alias("date_text"))


def series_path(spark: SparkSession, folder: str) -> DataFrame:
    """Relative wide-file and per-expression file paths of every registered series."""
    reg = Tables(spark, folder).registry
    return reg.select(
        "expression",
        keys.wide_file_path("xcat", "ticker").alias("wide_file"),
        keys.flat_file_path("expression").alias("flat_file"),
    )


def key_from_path(spark: SparkSession, folder: str) -> DataFrame:
    """File name and key (name without a final ``.csv``) of every landed or listed path."""
    t = Tables(spark, folder)
    paths = t.csv_lines.select(F.col("file_path").alias("path")).unionByName(t.file_listing.select("path")).distinct()
    name = keys.file_name_of("path")
    return paths.select("path", name.alias("file_name"), keys.key_from_file_name(name).alias("key"))
