"""Calendar alignment, gap filling and frequency conversion of long series.

All three steps run per series and are keyed by the series columns (``expression``
by default; ``request_id, expression`` when many requests are answered at once).
Options may be Python strings, applied to every row, or column names, read per row,
so that one plan answers many requests with different options.

The chain shuffles once: :func:`align_calendar` sorts each series by date and makes the
missing days between neighbouring observations. The window of :func:`fill_missing` and the
aggregate of :func:`resample` are keyed by the same series columns, so they reuse that
partitioning. No step holds a whole series in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

# Option values understood by the operators.
CALENDARS = ("weekdays", "all_days")
FILLS = ("none", "forward", "backward", "zero")
FREQUENCIES = ("day", "week", "month", "quarter", "year")
CONVERSIONS = ("last", "first", "mean", "sum")


def _option(value: str | Column) -> Column:
    """A fixed option as a literal, or a per-row option from a column."""
    return value if isinstance(value, Column) else F.lit(value)


def _check(value: str | Column, allowed: Sequence[str], what: str) -> None:
    if isinstance(value, str) and value not in allowed:
        raise ValueError(f"unknown {what} {value!r}; expected one of {', '.join(allowed)}")


def is_weekday(d: Column) -> Column:
    """Monday to Friday (``dayofweek`` counts 1 = Sunday to 7 = Saturday)."""
    return ~F.dayofweek(d).isin(1, 7)


def align_calendar(
    df: DataFrame,
    calendar: str | Column = "weekdays",
    keys: Sequence[str] = ("expression",),
    carry: Sequence[str] = (),
    order: str | None = None,
) -> DataFrame:
    """One row per calendar day between each series' first and last kept date.

    ``df`` holds ``*keys, real_date, value``. With ``weekdays`` the weekend rows are
    dropped first and the calendar runs Monday to Friday; ``all_days`` keeps every
    day. Days without an observation get a null value. If a series repeats a date,
    the row with the greatest ``order`` column wins (any one when ``order`` is None).
    ``carry`` names per-series columns (such as request options) kept on every row.
    """
    if isinstance(calendar, str):
        _check(calendar, CALENDARS, "calendar")
    cal = _option(calendar)

    def on_calendar(d: Column) -> Column:
        return (cal == F.lit("all_days")) | is_weekday(d)

    day = Window.partitionBy(*keys).orderBy("real_date", *([order] if order else []), "value")
    following = F.lead("real_date").over(day)
    kept = df.where(F.col("real_date").isNotNull() & on_calendar(F.col("real_date"))).withColumn("_next", following)
    # Of a repeated date only the last row is followed by another date. Each row left makes
    # the days up to the next one, so no task holds more than the days of one gap.
    last = kept.where(F.col("_next").isNull() | (F.col("_next") > F.col("real_date")))
    until = F.coalesce(F.date_sub("_next", 1), "real_date")
    days = last.withColumn("_day", F.explode(F.sequence("real_date", until))).where(on_calendar(F.col("_day")))
    value = F.when(F.col("_day") == F.col("real_date"), F.col("value")).alias("value")
    return days.select(*keys, *carry, F.col("_day").alias("real_date"), value)


def fill_missing(
    df: DataFrame, nan_treatment: str | Column = "none", keys: Sequence[str] = ("expression",)
) -> DataFrame:
    """Fill null values within each series: ``none``, ``forward``, ``backward`` or ``zero``.

    Forward takes the latest non-null value on an earlier date, backward the earliest
    on a later date; neither crosses into another series or outside the rows given.
    """
    if isinstance(nan_treatment, str):
        _check(nan_treatment, FILLS, "nan_treatment")
        if nan_treatment == "none":
            return df
        if nan_treatment == "zero":
            return df.withColumn("value", F.coalesce("value", F.lit(0.0)))
    opt = _option(nan_treatment)
    w = Window.partitionBy(*keys).orderBy("real_date")
    ahead = F.last("value", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # A frame reaching to the end of the partition is recomputed for every row, so
    # the backward fill runs as a running frame over the reversed date order.
    back = Window.partitionBy(*keys).orderBy(F.col("real_date").desc())
    behind = F.last("value", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    if isinstance(nan_treatment, str):
        filled = ahead if nan_treatment == "forward" else behind
    else:
        filled = (
            F.when(opt == "forward", ahead)
            .when(opt == "backward", behind)
            .when(opt == "zero", F.coalesce("value", F.lit(0.0)))
            .otherwise(F.col("value"))
        )
    return df.withColumn("value", filled)


def period_start(d: Column, frequency: str | Column) -> Column:
    """First day of the calendar period holding ``d``; weeks start on Monday."""
    f = _option(frequency)
    week = F.to_date(F.date_trunc("week", d))
    return (
        F.when(f == "day", d)
        .when(f == "week", week)
        .when(f == "month", F.trunc(d, "month"))
        .when(f == "quarter", F.trunc(d, "quarter"))
        .when(f == "year", F.trunc(d, "year"))
    )


def resample(
    df: DataFrame,
    frequency: str | Column = "day",
    conversion: str | Column = "last",
    keys: Sequence[str] = ("expression",),
) -> DataFrame:
    """One row per series and period holding a row, labelled by the period's first day.

    The value is the conversion of the period's non-null values: ``last`` (value on
    the latest date with one), ``first``, ``mean`` or ``sum``; null when all are null.
    Frequency ``day`` leaves the rows as they are.
    """
    if isinstance(frequency, str):
        _check(frequency, FREQUENCIES, "frequency")
        if frequency == "day":
            return df.select(*keys, "real_date", "value")
    if isinstance(conversion, str):
        _check(conversion, CONVERSIONS, "conversion")
    conv = _option(conversion)
    has_value = F.col("value").isNotNull()
    dated = F.when(has_value, F.col("real_date"))
    last = F.max_by("value", dated)
    first = F.min_by("value", dated)
    if isinstance(conversion, str):
        value = {"last": last, "first": first, "mean": F.avg("value"), "sum": F.sum("value")}[conversion]
    else:
        value = (
            F.when(F.col("_conversion") == "first", first)
            .when(F.col("_conversion") == "mean", F.avg("value"))
            .when(F.col("_conversion") == "sum", F.sum("value"))
            .otherwise(last)
        )
    bucket = period_start(F.col("real_date"), frequency).alias("_bucket")
    # A series has one conversion. As a key it costs nothing; an aggregated text would make Spark sort all rows.
    out = df.groupBy(*keys, conv.alias("_conversion"), bucket).agg(value.alias("value"))
    return out.select(*keys, F.col("_bucket").alias("real_date"), "value")
