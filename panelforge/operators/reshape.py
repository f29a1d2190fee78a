"""Layouts of the long store: wide panels and nested records.

The wide layout puts a ticker's metrics side by side, one row per ticker and date.
It is built with conditional aggregates over one ``groupBy('ticker', 'real_date')``,
which plans a single exchange; ``pivot`` would plan two and, without a value list,
run an extra job to find the metrics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from panelforge.functions.keys import format_expression

# The four metrics a ticker carries by default, in the column (name) order of wide layouts.
PANEL_METRICS = ("eop_lag", "grading", "mop_lag", "value")

POINT = T.StructType([T.StructField("real_date", T.DateType()), T.StructField("value", T.DoubleType())])
POINTS = T.ArrayType(POINT)


def own_key() -> Column:
    """Whether a row's series key is the default one of its ticker and metric.

    Keys of other groups may share both; in wide layouts the default key's value then counts,
    even a null one, and without it the greatest.
    """
    return F.coalesce(F.col("expression") == format_expression("ticker", "metric"), F.lit(False))


def to_wide(long: DataFrame, metrics: Sequence[str] = PANEL_METRICS, by: str = "ticker") -> DataFrame:
    """One row per ``(ticker, real_date)`` where one of ``metrics`` has a row.

    ``long`` needs ``expression, ticker, metric, real_date, value`` with one row per series
    and date (see :func:`panelforge.operators.store.dedupe_store`). Each metric becomes a
    column holding its value on that date, null when it has no row or a null value.
    Rows of other metrics and of null tickers are left out. Where several keys share ticker
    and metric, :func:`own_key` decides.
    """
    metrics = sorted(set(metrics))
    rows = long.where(F.col(by).isNotNull() & F.col("metric").isin(*metrics)).withColumn("_own", own_key())

    def cell(metric: str) -> Column:
        # Plain maxima, as those of structs would have all rows sorted.
        here = F.col("metric") == metric
        own = F.max(F.when(here & F.col("_own"), F.col("value")))
        return F.when(F.max(here & F.col("_own")), own).otherwise(F.max(F.when(here, F.col("value"))))

    return rows.groupBy(by, "real_date").agg(*[cell(m).alias(m) for m in metrics])


def drop_empty_dates(wide: DataFrame, metrics: Sequence[str] = PANEL_METRICS) -> DataFrame:
    """Keep rows where at least one metric column is not null."""
    return wide.dropna(how="all", subset=list(metrics))


def to_nested(long: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One record per expression with its points sorted by date (null values kept).

    ``keys``, when given, lists expressions that must appear even without rows
    (registered but empty series); they get an empty array. The points of one
    expression are bounded by its calendar (about ten thousand daily dates), so
    collecting them per expression is safe.
    """
    nested = long.groupBy("expression").agg(
        F.sort_array(F.collect_list(F.struct("real_date", "value"))).cast(POINTS).alias("points")
    )
    if keys is None:
        return nested
    return keys.select("expression").distinct().join(nested, "expression", "full").select(
        "expression", F.coalesce("points", F.array().cast(POINTS)).alias("points")
    )


def from_nested(nested: DataFrame) -> DataFrame:
    """Flatten nested records back to long rows ``real_date, expression, value``."""
    return nested.select("expression", F.explode("points").alias("p")).select(
        "p.real_date", "expression", "p.value"
    )
