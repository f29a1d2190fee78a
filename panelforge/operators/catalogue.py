"""Catalogue integrity: item ordinals of a group must run exactly from 1 to n."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


class InvalidCatalogueError(RuntimeError):
    """Raised when a catalogue group fails the ordinal check."""


def check_catalogue(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per group with a good catalogue page: counts and the validity flag.

    ``entries`` holds ``group_id, item, ticker``; ``groups`` lists every group that has
    a good page, so that an empty group is reported (and invalid). Counts are exact:
    a hash aggregate per group, with partial aggregation before the shuffle.
    """
    stats = entries.groupBy("group_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_entries"),
        F.min("item").alias("min_item"),
        F.max("item").alias("max_item"),
        F.count_distinct("item").cast("long").alias("n_distinct_items"),
    )
    n = F.coalesce(F.col("n_entries"), F.lit(0).cast("long"))
    valid = (
        (n > 0)
        & (F.col("min_item") == 1)
        & (F.col("max_item") == n)
        & (F.col("n_distinct_items") == n)
    )
    return groups.select("group_id").distinct().join(stats, "group_id", "left").select(
        "group_id",
        n.alias("n_entries"),
        "min_item",
        "max_item",
        F.coalesce(F.col("n_distinct_items"), F.lit(0).cast("long")).alias("n_distinct_items"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def valid_entries(entries: DataFrame, checks: DataFrame) -> DataFrame:
    """Entries of the groups whose check passed."""
    passing = checks.where("valid").select("group_id")
    return entries.join(passing, "group_id", "left_semi").select("group_id", "item", "ticker")


def require_valid(checks: DataFrame, groups: list[str] | None = None) -> None:
    """Stop with an error naming every failing group (of ``groups`` when given).

    Only the failing group names reach the driver; the number of catalogue groups is
    small (one per requested catalogue), never one per series.
    """
    failing = checks.where(~F.col("valid"))
    if groups is not None:
        failing = failing.where(F.col("group_id").isin(*groups))
    names = [r.group_id for r in failing.select("group_id").orderBy("group_id").collect()]
    if names:
        raise InvalidCatalogueError("catalogue groups fail the ordinal check: " + ", ".join(names))
