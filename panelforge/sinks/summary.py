"""The per-ticker summary saved as CSV under a run timestamp."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

SUMMARY_SCHEMA = "ticker STRING, start_date DATE, end_date DATE, metrics STRING, n_cols BIGINT, expressions STRING"

# Lists are JSON text in their cells, and quotes within a cell are doubled.
CSV_OPTIONS = {"header": "true", "escape": '"'}


def run_stamp() -> str:
    """UTC run timestamp used as a folder name."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def write_summary(spark: SparkSession, summary: DataFrame, root: str, stamp: str | None = None) -> str | None:
    """Save the summary as CSV under ``<root>/_summary_<stamp>``; nothing when it is empty.

    The folder name starts with an underscore, so scans of the store skip it. Lists
    are written as JSON, so any name comes back whole. Returns the folder written, or None.
    """
    if summary.isEmpty():
        return None
    target = f"{root.rstrip('/')}/_summary_{stamp or run_stamp()}"
    flat = summary.select(
        "ticker",
        "start_date",
        "end_date",
        F.to_json("metrics").alias("metrics"),
        "n_cols",
        F.to_json("expressions").alias("expressions"),
    )
    flat.write.mode("error").options(**CSV_OPTIONS).csv(target)
    return target


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved summary back with its lists as arrays."""
    flat = spark.read.schema(SUMMARY_SCHEMA).options(**CSV_OPTIONS).csv(path)
    return flat.withColumns({name: F.from_json(name, "array<string>") for name in ("metrics", "expressions")})
