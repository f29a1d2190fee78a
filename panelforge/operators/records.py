"""Series records of landed pages: which record to apply, flattening and reports.

A series record is ``attributes[0]`` of one instrument on a good series page (see
:mod:`panelforge.sources.pages`). Several landings may carry the same expression:
the same page landed again, retries, or later requests with revised values. The
record to apply is always one record kept whole, never a mix of points.

Picking the latest record is one ``groupBy`` with ``max_by`` over a struct of the
tie-break columns, so each partition sends at most one record per key to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from panelforge.functions.keys import expression_parts

# Message used when the source answered a null time-series without one.
STOCK_MESSAGE = "Expression not found; No message available."

# Tie-break order for "the latest record": landing time, then request, then page.
LATEST_ORDER = ("landed_at", "request_id", "page_ref", "page_hash", "pos")

RECORD_COLUMNS = (
    "request_id",
    "page_ref",
    "landed_at",
    "page_hash",
    "pos",
    "expression",
    "message",
    "has_series",
    "n_points",
    "n_null",
    "points",
)


def pick_latest(
    records: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = LATEST_ORDER,
    columns: Sequence[str] = RECORD_COLUMNS,
) -> DataFrame:
    """The one row per ``keys`` that is greatest by ``order``, with ``columns`` kept whole."""
    keep = [c for c in columns if c not in keys]
    picked = records.groupBy(*keys).agg(
        F.max_by(F.struct(*keep), F.struct(*order)).alias("_r")
    )
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in keep])


def latest_series_versions(records: DataFrame, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Per expression, the latest landed record whose time-series is not null.

    Name the ``columns`` that are needed where the points aren't: they are most of a record.
    """
    return pick_latest(records.where("has_series"), ["expression"], columns=columns)


def available_series(records: DataFrame) -> DataFrame:
    """Per (request, expression) with data (empty included): points of its latest landing."""
    return pick_latest(records.where("has_series"), ["request_id", "expression"], columns=["n_points"]).select(
        "request_id", "expression", "n_points"
    )


def unavailable_series(records: DataFrame) -> DataFrame:
    """Per (request, expression) answered with a null time-series: its message and report."""
    picked = pick_latest(records.where(~F.col("has_series")), ["request_id", "expression"], columns=["message"])
    message = F.coalesce(F.col("message"), F.lit(STOCK_MESSAGE))
    return picked.select(
        "request_id",
        "expression",
        message.alias("message"),
        F.concat_ws(" - ", F.col("expression"), message).alias("report"),
    )


def explode_points(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Long rows ``real_date, expression, value`` of every point of every record."""
    return records.select(*keep, "expression", F.explode("points").alias("_p")).select(
        *keep, "_p.real_date", "expression", "_p.value"
    )


def to_long(records: DataFrame) -> DataFrame:
    """The canonical long table of the latest record of every expression."""
    return explode_points(latest_series_versions(records))


def union_batches(records: DataFrame) -> DataFrame:
    """Every point of every landing row, repeats included: a plain concatenation."""
    return explode_points(records.where("has_series"), keep=["request_id"]).select(
        "request_id", "real_date", "expression", "value"
    )


def drop_null_observations(long: DataFrame) -> DataFrame:
    """Drop rows whose date or value is null (NaN is already null)."""
    return long.where(F.col("real_date").isNotNull() & F.col("value").isNotNull())


def distinct_tickers(series: DataFrame) -> DataFrame:
    """Distinct tickers parsed from the expressions; keys that do not parse are left out."""
    _, ticker, _ = expression_parts("expression")
    return series.select(ticker.alias("ticker")).where(F.col("ticker").isNotNull()).distinct()


def series_states(requests: DataFrame, records: DataFrame) -> DataFrame:
    """For every requested (request, expression): which kind of missing applies, or data.

    States: ``absent`` (no record), ``unavailable`` (null time-series), ``empty`` (``[]``),
    ``with_nulls`` (some value null or NaN) and ``complete``.
    """
    wanted = requests.select("request_id", "expression").distinct()
    latest = pick_latest(records, ["request_id", "expression"], columns=["has_series", "n_points", "n_null"])
    state = (
        F.when(F.col("has_series").isNull(), F.lit("absent"))
        .when(~F.col("has_series"), F.lit("unavailable"))
        .when(F.col("n_points") == 0, F.lit("empty"))
        .when(F.col("n_null") > 0, F.lit("with_nulls"))
        .otherwise(F.lit("complete"))
    )
    return wanted.join(latest, ["request_id", "expression"], "left").select(
        "request_id", "expression", state.alias("state")
    )


def coverage(states: DataFrame) -> DataFrame:
    """Per request: requested, obtained (data or empty), empty, unavailable and absent counts."""

    def n(*values: str) -> Column:
        return F.count_if(F.col("state").isin(*values)).cast("long")

    return states.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_requested"),
        n("complete", "with_nulls", "empty").alias("n_obtained"),
        n("empty").alias("n_empty"),
        n("unavailable").alias("n_unavailable"),
        n("absent").alias("n_absent"),
    ).withColumn("share_obtained", F.col("n_obtained") / F.col("n_requested"))


def revision_report(new_long: DataFrame, landed: DataFrame, old_long: DataFrame, stored: DataFrame) -> DataFrame:
    """Dated values that the latest landings add, remove or change against the store.

    Only expressions in both ``landed`` and ``stored`` are compared. Those are keys, so a
    series that landed empty removes all its dates. Null equals null; null against a
    number is a change.
    """
    new = new_long.join(stored, "expression", "left_semi").select(
        "expression", "real_date", F.col("value").alias("new_value"), F.lit(True).alias("_in_new")
    )
    old = old_long.join(landed, "expression", "left_semi").select(
        "expression", "real_date", F.col("value").alias("old_value"), F.lit(True).alias("_in_old")
    )
    both = old.join(new, ["expression", "real_date"], "full_outer")
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), F.lit("changed"))
    )
    return both.select("expression", "real_date", "old_value", "new_value", change.alias("change")).where(
        F.col("change").isNotNull()
    )


def unique_points(df: DataFrame, column: str = "points") -> DataFrame:
    """Replace a record's points by one entry per date, the one with the greatest value.

    Null counts as the lowest value, and entries with an unreadable date are dropped. Works
    inside the array: sort by date and value, pair every entry with the next one and keep the
    entries whose next entry has another date. No shuffle is needed.
    """
    ordered = df.withColumn("_ordered", F.sort_array(F.filter(column, lambda p: p["real_date"].isNotNull())))
    o = F.col("_ordered")
    pairs = F.arrays_zip(o.alias("cur"), F.slice(o, 2, F.greatest(F.size(o), F.lit(1))).alias("nxt"))
    last = F.filter(pairs, lambda x: x["nxt"].isNull() | (x["nxt"]["real_date"] != x["cur"]["real_date"]))
    return ordered.withColumn(column, F.transform(last, lambda x: x["cur"])).drop("_ordered")


def incoming_series(chosen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Long rows and keys of chosen records, ready to replace stored series.

    Returns ``(rows, keys)``: rows ``expression, real_date, value`` with one row per
    date, and one key row per record, so that empty series are keys without rows.
    """
    deduped = unique_points(chosen.select("expression", "points"))
    rows = deduped.select("expression", F.explode("points").alias("_p")).select(
        "expression", "_p.real_date", "_p.value"
    )
    return rows, chosen.select("expression").distinct()
