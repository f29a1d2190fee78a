"""Jobs about the past of stored series: vintages, gaps and scores without hindsight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.operators import history
from panelforge.plans.common import records, store
from panelforge.session import cut_lineage
from panelforge.sources.tables import Tables


def value_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Every value each stored or landed observation ever had, for research as of a past moment.

    Keep the rows with ``known_from`` up to that moment, take the last version of each date and
    drop the removed ones.
    """
    t = Tables(spark, folder)
    return history.value_vintages(t.store_points, records(t))


def normalized_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Every value scored against its category's history up to that date, without later data."""
    return history.normalized_panel(store(Tables(spark, folder), "real_date"))


def history_gaps(spark: SparkSession, folder: str, min_days: int = 35) -> DataFrame:
    """Holes of more than ``min_days`` inside stored series, and series that stopped.

    The default is just above the longest step of a monthly series.
    """
    ends = history.last_or_before_gap(store(Tables(spark, folder)), min_days)
    return history.history_gaps(cut_lineage(spark, ends), min_days)
