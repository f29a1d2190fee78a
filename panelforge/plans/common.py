"""Shared inputs of the jobs: cleaned store, parsed landings, chosen request."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelforge.operators.records import LATEST_ORDER, pick_latest
from panelforge.operators.store import dedupe_store
from panelforge.session import cut_lineage
from panelforge.sources.pages import parse_pages, series_records
from panelforge.sources.tables import Tables

# Stored rows that a task sorts, on average: about 200 MB in memory.
ROWS_PER_TASK = 1 << 20
# The first day that series can have.
FIRST_DAY = "1990-01-01"


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` kept in executor memory (spilling to disk) for the block, then released.

    Used where one derived input feeds several writes, such as the chosen records of
    a store change, whose rows and keys would otherwise each parse the pages again.
    """
    kept = df.persist()
    try:
        yield kept
    finally:
        kept.unpersist()


def store_tasks(t: Tables) -> int:
    """Over how many tasks to deal the stored rows, so that each can sort its part in memory."""
    return max(2 * t.spark.sparkContext.defaultParallelism, 1 + t.store_points.count() // ROWS_PER_TASK)


def store(t: Tables, *by: str) -> DataFrame:
    """The store with NaN read as null and one row per (expression, real_date).

    Rows are dealt by ``by``, by default the series; see :func:`dedupe_store`.
    """
    return dedupe_store(t.store_points, by or ("expression",), store_tasks(t))


def pages(t: Tables, request: DataFrame | None = None) -> DataFrame:
    """Every landing row, or those of one ``request``, parsed and labelled (see :func:`parse_pages`)."""
    landed = t.landing
    if request is not None:
        landed = landed.join(F.broadcast(request), "request_id", "left_semi")
    return parse_pages(landed)


def records(t: Tables) -> DataFrame:
    """Series records of good series pages, one row per instrument and landing row."""
    return series_records(pages(t))


def today() -> str:
    """The current day in UTC."""
    return dt.datetime.now(dt.timezone.utc).date().isoformat()


def chosen_request(t: Tables, request_id: str | None = None) -> DataFrame:
    """One row ``request_id``: the given one, or else the first logged request.

    The first logged request is the one with the earliest ``requested_at`` (ties by
    the smaller id). It is found with a one-row aggregate and joined, not collected.
    """
    requests = t.series_requests
    if request_id is not None:
        return requests.where(F.col("request_id") == request_id).select("request_id").distinct()
    first = requests.agg(F.min_by("request_id", F.struct("requested_at", "request_id")).alias("request_id"))
    return first.where(F.col("request_id").isNotNull())


def request_rows(t: Tables, request_id: str | None = None) -> DataFrame:
    """The logged rows of the chosen request (all its requested expressions)."""
    return t.series_requests.join(chosen_request(t, request_id), "request_id", "left_semi")


def expression_list(t: Tables, expressions: list[str] | None) -> DataFrame:
    """The listed series keys, each once, exactly as written; without a list all logged ones."""
    if expressions is None:
        return t.series_requests.select("expression").distinct()
    return t.spark.createDataFrame([(e,) for e in set(expressions)], "expression string")


def listed_series(t: Tables, wanted: DataFrame) -> DataFrame:
    """What landed for each of ``wanted``: ``expression, has_series, message, points``.

    That is the latest record with data, or else the latest one without. The result is written
    to the checkpoint folder, so pages are parsed once however often it is read.
    """
    found = records(t).join(wanted, "expression", "left_semi")
    return cut_lineage(t.spark, pick_latest(found, ["expression"], ("has_series", *LATEST_ORDER), ["has_series", "message", "points"]))
