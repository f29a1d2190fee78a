"""Operators over the long store: deduplication, selection, parts of keys.

The store holds one row per observation: ``expression, real_date, value`` plus the
key parts ``cid, xcat, ticker, metric``. Raw store rows may repeat a key
``(expression, real_date)``; :func:`dedupe_store` resolves that before any layout
that assumes one value per date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from panelforge.functions.keys import expression_parts, split_ticker
from panelforge.functions.values import nan_to_null

STORE_COLUMNS = ["expression", "real_date", "value", "cid", "xcat", "ticker", "metric"]
LONG_COLUMNS = ["expression", "real_date", "value"]


def clean_values(store: DataFrame) -> DataFrame:
    """Read NaN values as null, as every operator of the package does."""
    return store.withColumn("value", nan_to_null("value"))


def dedupe_store(store: DataFrame, by: Sequence[str] = ("expression",), tasks: int | None = None) -> DataFrame:
    """One row per ``(expression, real_date)``: the most recently stored one.

    Ties on ``stored_at`` go to the greater value, null lowest. Few rows repeat, so they are
    dealt out before any is compared, and sorted once. They are dealt by ``by``, one or both
    columns of that key: a later grouping that includes them needs no shuffle. Name the number
    of ``tasks`` for large stores, so that each can sort its part in memory.
    """
    cleaned = clean_values(_dealt(store.select(*STORE_COLUMNS, "stored_at"), by, tasks))
    # Struct order compares fields left to right and puts null first, so the
    # maximum is the latest stored row and, among those, the greatest value.
    # Rows equal on both may still differ in their key parts; the remaining fields
    # break the tie, so the pick does not depend on partitioning.
    pick = F.max(F.struct("stored_at", "value", "cid", "xcat", "ticker", "metric"))
    return (
        cleaned.groupBy("expression", "real_date")
        .agg(pick.alias("_row"))
        .select(
            "expression",
            "real_date",
            "_row.value",
            "_row.cid",
            "_row.xcat",
            "_row.ticker",
            "_row.metric",
            "_row.stored_at",
        )
    )


def _dealt(rows: DataFrame, by: Sequence[str], tasks: int | None) -> DataFrame:
    return rows.repartition(tasks, *by) if tasks else rows.repartition(*by)


def duplicate_observations(store: DataFrame, tasks: int | None = None) -> DataFrame:
    """Keys ``(expression, real_date)`` stored more than once, and whether they conflict.

    Rows are dealt by series once, to ``tasks`` if given, which serves both counts.
    """
    cleaned = clean_values(_dealt(store.select(*LONG_COLUMNS), ["expression"], tasks))
    # count_distinct skips nulls, so a null among the values adds one value.
    n_distinct = F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))
    return (
        cleaned.groupBy("expression", "real_date")
        .agg(F.count(F.lit(1)).alias("n_rows"), n_distinct.cast("long").alias("n_distinct"))
        .where(F.col("n_rows") > 1)
        .select(
            "expression",
            "real_date",
            "n_rows",
            "n_distinct",
            (F.col("n_distinct") > 1).alias("conflicting"),
        )
    )


def with_key_parts(df: DataFrame, expression: str = "expression") -> DataFrame:
    """Add ``cid, xcat, ticker, metric`` parsed from the series key."""
    _, ticker, metric = expression_parts(expression)
    cid, xcat = split_ticker(ticker)
    return df.withColumn("ticker", ticker).withColumn("metric", metric).withColumn("cid", cid).withColumn("xcat", xcat)


def registration(keys: DataFrame) -> DataFrame:
    """Registry rows for the series in ``keys``, registered now."""
    parts = with_key_parts(keys.select("expression"))
    return parts.select(
        "expression",
        "cid",
        "xcat",
        "ticker",
        "metric",
        F.lit(None).cast("long").alias("run_id"),
        F.current_timestamp().alias("registered_at"),
    )


def filter_dates(df: DataFrame, start_date: str | Column, end_date: str | Column) -> DataFrame:
    """Rows with ``start_date <= real_date <= end_date`` (both ends inclusive)."""
    start = F.lit(start_date).cast("date") if isinstance(start_date, str) else start_date
    end = F.lit(end_date).cast("date") if isinstance(end_date, str) else end_date
    return df.where(F.col("real_date").between(start, end))


def select_series(df: DataFrame, requested: DataFrame) -> DataFrame:
    """Rows whose expression is in ``requested.expression`` (exact text, a set).

    A left semi join never multiplies rows, whatever repeats the request holds.
    """
    return df.join(requested.select("expression"), "expression", "left_semi")


def sort_series(df: DataFrame) -> DataFrame:
    """Order rows by expression (binary order) then date; a range-partitioned sort."""
    return df.orderBy("expression", "real_date")


def replace_series(old: DataFrame, incoming: DataFrame, incoming_keys: DataFrame) -> DataFrame:
    """Each incoming expression replaces that expression's whole stored history.

    ``old`` and ``incoming`` are long rows; ``incoming_keys`` holds one row per
    incoming expression, including empty series, which therefore erase what was
    stored. Old rows of other expressions stay as they are.
    """
    kept = old.join(incoming_keys.select("expression"), "expression", "left_anti")
    return kept.unionByName(incoming)
