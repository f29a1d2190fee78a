"""Read-only views of the store: cleaned rows, date windows, panels and calendars.

Each job takes ``(spark, folder)``, reads the tables of that folder and returns a
lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelforge.operators import calendar as cal
from panelforge.operators import reshape, store as st
from panelforge.plans.common import FIRST_DAY, chosen_request, request_rows, store, store_tasks, today
from panelforge.sources.tables import Tables


def _aligned_store(t: Tables, calendar: str = "weekdays", carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw store rows aligned to a calendar, resolving repeated dates on the way.

    Repeated ``(expression, real_date)`` rows are resolved by the calendar step as it
    goes through each series by date (latest ``stored_at``, then greatest value), which
    gives the same rows as deduplicating first but saves a whole shuffle.
    """
    raw = st.clean_values(t.store_points).withColumn("_order", F.struct("stored_at", "value"))
    return cal.align_calendar(raw, calendar, carry=carry, order="_order")


def dedupe_store(spark: SparkSession, folder: str) -> DataFrame:
    """The store with one row per (expression, real_date), the most recently stored."""
    return store(Tables(spark, folder)).select(
        "expression", "real_date", "value", "cid", "xcat", "ticker", "metric", "stored_at"
    )


def duplicate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Store keys held more than once, with the number of distinct values among them."""
    t = Tables(spark, folder)
    return st.duplicate_observations(t.store_points, store_tasks(t))


def sort_series(spark: SparkSession, folder: str) -> DataFrame:
    """All store rows as they are (repeats and NaN included) ordered by expression, then date."""
    rows = Tables(spark, folder).store_points.select(*st.LONG_COLUMNS)
    return st.sort_series(rows)


def filter_dates(
    spark: SparkSession, folder: str, start_date: str = FIRST_DAY, end_date: str | None = None
) -> DataFrame:
    """Deduplicated store rows inside an inclusive date window, by default up to today (UTC)."""
    rows = store(Tables(spark, folder)).select(*st.LONG_COLUMNS)
    return st.filter_dates(rows, start_date, end_date or today())


def select_series(spark: SparkSession, folder: str, request_id: str | None = None) -> DataFrame:
    """Deduplicated store rows of the expressions one request asked for."""
    t = Tables(spark, folder)
    rows = store(t).select(*st.LONG_COLUMNS)
    return st.select_series(rows, request_rows(t, request_id))


def to_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The four default metrics of every ticker side by side, per ticker and date."""
    wide = reshape.to_wide(store(Tables(spark, folder), "real_date"))
    return wide.select("ticker", "real_date", *reshape.PANEL_METRICS)


def drop_empty_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The wide panel without dates on which every metric is null."""
    return reshape.drop_empty_dates(to_wide(spark, folder))


def ticker_panel(
    spark: SparkSession,
    folder: str,
    cid: str | None = None,
    start_date: str = FIRST_DAY,
    end_date: str | None = None,
) -> DataFrame:
    """One cross-section's tickers, four metrics, between two dates, by default up to today (UTC).

    Without ``cid`` the cross-section with the most stored rows is shown (ties by
    the smaller name), found with a one-row aggregate that is joined, not collected.
    The date filter is applied to the store rows before the wide aggregate, so it
    reaches the Parquet scan.
    """
    t = Tables(spark, folder)
    rows = st.filter_dates(store(t, "real_date"), start_date, end_date or today())
    if cid is None:
        top = (
            t.store_points.groupBy("cid")
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.min_by("cid", F.struct(-F.col("n"), F.col("cid"))).alias("cid"))
        )
        chosen = rows.join(F.broadcast(top), "cid", "left_semi")
    else:
        chosen = rows.where(F.col("cid") == cid)
    wide = reshape.drop_empty_dates(reshape.to_wide(chosen))
    return wide.select("ticker", "real_date", *reshape.PANEL_METRICS)


def align_calendar(spark: SparkSession, folder: str, calendar: str = "weekdays") -> DataFrame:
    """Every series on a regular calendar between its first and last observation."""
    return _aligned_store(Tables(spark, folder), calendar).select(*st.LONG_COLUMNS)


def fill_missing(spark: SparkSession, folder: str, nan_treatment: str = "none") -> DataFrame:
    """Weekday-aligned series with nulls filled forward, backward, with zero, or left."""
    aligned = _aligned_store(Tables(spark, folder))
    return cal.fill_missing(aligned, nan_treatment).select(*st.LONG_COLUMNS)


def resample(spark: SparkSession, folder: str, frequency: str = "day") -> DataFrame:
    """Weekday-aligned series bucketed by period, keeping each bucket's last value."""
    aligned = _aligned_store(Tables(spark, folder))
    return cal.resample(aligned, frequency, "last").select(*st.LONG_COLUMNS)


def convert_period(spark: SparkSession, folder: str, conversion: str = "last") -> DataFrame:
    """Weekday-aligned series reduced to months by last, first, mean or sum."""
    aligned = _aligned_store(Tables(spark, folder))
    return cal.resample(aligned, "month", conversion).select(*st.LONG_COLUMNS)


def monthly_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticker's four metrics at month ends (last value), one row per ticker and month."""
    t = Tables(spark, folder)
    monthly = cal.resample(_aligned_store(t), "month", "last")
    # Ticker and metric come from the deduplicated rows of each expression; the
    # distinct parts are one row per series, a small side of the join.
    parts = store(t).select("expression", "ticker", "metric").distinct()
    wide = reshape.to_wide(monthly.join(parts, "expression"))
    return wide.select("ticker", "real_date", *reshape.PANEL_METRICS)


__all__ = [
    "chosen_request",
    "dedupe_store",
    "duplicate_observations",
    "sort_series",
    "filter_dates",
    "select_series",
    "to_wide",
    "drop_empty_dates",
    "ticker_panel",
    "align_calendar",
    "fill_missing",
    "resample",
    "convert_period",
    "monthly_panel",
]
