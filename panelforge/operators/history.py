"""What a series' past tells: its values as they were known, its gaps, its scores over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from panelforge.functions.keys import expression_parts, split_ticker
from panelforge.functions.values import nan_to_null
from panelforge.operators.records import pick_latest, unique_points


def record_sequence(records: DataFrame) -> DataFrame:
    """The landed versions of every series: ``expression, seq, known_from, next_from, points``.

    Versions count from 1 in order of landing; ``next_from`` is when the next one landed. Of
    records that landed at one moment the greatest request and page count. A record that brings
    the same points as the one before it is left out, so that a series which lands daily and
    never changes costs no more than one that landed once.
    """
    # Dealt by series once; both steps below keep that order.
    dealt = records.where("has_series").repartition("expression")
    order = ("request_id", "page_ref", "page_hash", "pos")
    chosen = unique_points(pick_latest(dealt, ["expression", "landed_at"], order, ["points"]))
    by_time = Window.partitionBy("expression").orderBy("landed_at")
    before = F.lag("points").over(by_time)
    changed = chosen.withColumn("_same", F.coalesce(F.col("points") == before, F.lit(False))).where("not _same")
    return changed.select(
        "expression",
        F.row_number().over(by_time).alias("seq"),
        F.col("landed_at").alias("known_from"),
        F.lead("landed_at").over(by_time).alias("next_from"),
        "points",
    )


def value_vintages(store: DataFrame, records: DataFrame) -> DataFrame:
    """Every value that each date of a series had, and from when on it was known.

    Returns ``expression, real_date, version, known_from, value, removed``. The rows of
    ``store`` are a date's first versions, by ``stored_at``; of rows stored at one moment the
    greatest value counts. Each landed record then replaces its series whole, so dates that it
    lacks are removed. Versions count from 1, and one that changes nothing is no version.

    A date is only compared with the records next to those that hold it. Series and records
    are never multiplied.
    """
    landed = record_sequence(records)
    points = landed.select("expression", "seq", "known_from", "next_from", F.explode("points").alias("_p"))
    points = points.select("expression", "_p.real_date", "seq", "known_from", "next_from", "_p.value")
    first = landed.where("seq = 1").select("expression", F.col("known_from").alias("next_from"))
    stored = store.select("expression", "real_date", F.lit(0).alias("seq"), F.col("stored_at").alias("known_from"), nan_to_null("value").alias("value"))
    both = points.unionByName(stored.join(first, "expression", "left"))

    of_date = Window.partitionBy("expression", "real_date")
    rising = of_date.orderBy("seq", "known_from", "value")
    after = F.lead(F.struct("seq", "known_from")).over(rising)
    last = both.withColumn("_after", after).where(~F.struct("seq", "known_from").eqNullSafe(F.col("_after")))
    # The date vanished if the next record of the series isn't the next one that holds the date.
    gone = F.col("next_from").isNotNull() & (F.coalesce(F.col("_after.seq") > F.col("seq") + 1, F.lit(True)))
    gone = gone & ~F.coalesce(F.col("_after.seq") == F.col("seq"), F.lit(False))
    here = F.struct("known_from", "value", F.lit(False).alias("removed"))
    removal = F.struct(F.col("next_from").alias("known_from"), F.lit(None).cast("double").alias("value"), F.lit(True).alias("removed"))
    events = last.select("expression", "real_date", "seq", F.explode(F.when(gone, F.array(here, removal)).otherwise(F.array(here))).alias("_e"))
    events = events.select("expression", "real_date", "seq", "_e.*")

    in_turn = of_date.orderBy("seq", "removed", "known_from")
    state = F.struct("value", "removed")
    changes = events.withColumn("_same", state.eqNullSafe(F.lag(state).over(in_turn))).where("not _same")
    version = F.row_number().over(in_turn).cast("long")
    return changes.select("expression", "real_date", version.alias("version"), "known_from", "value", "removed")


def normalized_panel(store: DataFrame, metric: str = "value") -> DataFrame:
    """Score every value of ``metric`` against its category's history up to its date.

    ``store`` has one row per series and date. The score is the distance from the mean of all
    values of the category, over all its series, dated on or before the row's date, in sample
    standard deviations of the same values, rounded to six decimals. It is null while there are
    fewer than two values or all are equal. Series without a value or category give no rows.

    Days are summed up first, and only these moments, at most one row for each day of a
    category, are added along time. Later days therefore change no earlier score, and no task
    sorts a category's observations. The sum of squares grows by terms that are never negative,
    so values far from zero lose no digits.
    """
    _, ticker, own_metric = expression_parts("expression")
    _, xcat = split_ticker(ticker)
    rows = store.where(own_metric == metric).select("expression", "real_date", xcat.alias("xcat"), nan_to_null("value").alias("value"))
    rows = rows.where("xcat is not null and value is not null")
    days = rows.groupBy("xcat", "real_date").agg(
        F.count("*").alias("n"),
        F.sum("value").alias("total"),
        (F.var_pop("value") * F.count("*")).alias("squares"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    by_day = Window.partitionBy("xcat").orderBy("real_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumns({"all_n": F.sum("n").over(so_far), "all_total": F.sum("total").over(so_far)})
    earlier_n = F.col("all_n") - F.col("n")
    earlier_mean = F.lag(F.col("all_total") / F.col("all_n")).over(by_day)
    step = F.col("total") / F.col("n") - earlier_mean
    between = F.coalesce(step * step * earlier_n * F.col("n") / F.col("all_n"), F.lit(0.0))
    moments = days.withColumn("grown", F.col("squares") + between).select(
        "xcat",
        "real_date",
        (F.col("all_total") / F.col("all_n")).alias("mean"),
        F.when(
            (F.col("all_n") > 1) & (F.min("low").over(so_far) < F.max("high").over(so_far)),
            F.sqrt(F.sum("grown").over(so_far) / (F.col("all_n") - 1)),
        ).alias("deviation"),
    )
    score = F.round((F.col("value") - F.col("mean")) / F.col("deviation"), 6)
    return rows.join(moments, ["xcat", "real_date"]).select("expression", "real_date", "xcat", "value", score.alias("zscore"))


def last_or_before_gap(store: DataFrame, min_days: int) -> DataFrame:
    """Dates with a value after which a series pauses for over ``min_days``, or ends."""
    dated = store.where(nan_to_null("value").isNotNull()).select("expression", F.col("real_date").alias("gap_start"))
    following = F.lead("gap_start").over(Window.partitionBy("expression").orderBy("gap_start"))
    paired = dated.withColumn("gap_end", following)
    return paired.where(F.col("gap_end").isNull() | (F.datediff("gap_end", "gap_start") > min_days))


def history_gaps(ends: DataFrame, min_days: int) -> DataFrame:
    """Gaps of over ``min_days``: ``expression, gap_start, gap_end, n_days``.

    ``ends`` comes from :func:`last_or_before_gap` and is read twice. A series whose last date
    lies more than ``min_days`` before the latest date of all has an open gap, which has no end
    and counts its days up to that latest date.
    """
    latest = ends.where("gap_end is null").agg(F.max("gap_start").alias("_latest"))
    until = F.coalesce("gap_end", "_latest")
    days = F.datediff(until, "gap_start").cast("long")
    return ends.join(F.broadcast(latest)).select("expression", "gap_start", "gap_end", days.alias("n_days")).where(F.col("n_days") > min_days)
