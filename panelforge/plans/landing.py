"""Jobs over landed response pages: labels, instruments, series records and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelforge.functions.dates import parse_date as parse_date_text
from panelforge.functions.keys import expression_parts
from panelforge.operators import catalogue as cat
from panelforge.operators import pagechain, records as rec
from panelforge.operators.store import LONG_COLUMNS
from panelforge.plans.common import chosen_request, pages, records, store
from panelforge.session import fresh_folder
from panelforge.sinks.files import write_quarantine
from panelforge.sources import pages as pg
from panelforge.sources.tables import Tables


def classify_responses(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Every distinct landing row labelled good, no_content or invalid.

    Pages that are not good are written to a quarantine folder (``quarantine``, or a
    fresh folder under the checkpoint location) with their request and page_ref.
    """
    parsed = pages(Tables(spark, folder))
    write_quarantine(parsed, quarantine or fresh_folder(spark, "quarantine"))
    return pg.classify_responses(parsed)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every instrument of every distinct good page, with the page it came from."""
    return pg.read_responses(pages(Tables(spark, folder)))


def extract_series(spark: SparkSession, folder: str) -> DataFrame:
    """The series record (attributes[0]) of every instrument of good series pages."""
    return pg.extract_series(pages(Tables(spark, folder)))


def available_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per request and expression with data (empty included): the number of points."""
    return rec.available_series(records(Tables(spark, folder)))


def unavailable_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per request and expression answered with a null time-series: message and report."""
    return rec.unavailable_series(records(Tables(spark, folder)))


def latest_series_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Per expression, the latest landed record with data, and its point counts."""
    shown = ["request_id", "page_ref", "landed_at", "n_points", "n_null"]
    latest = rec.latest_series_versions(records(Tables(spark, folder)), shown)
    return latest.select("expression", "request_id", "page_ref", "landed_at", "n_points", "n_null")


def to_long(spark: SparkSession, folder: str) -> DataFrame:
    """The long table ``real_date, expression, value`` of the latest record of every expression."""
    return rec.to_long(records(Tables(spark, folder)))


def drop_null_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The long table without rows whose date or value is null."""
    return rec.drop_null_observations(to_long(spark, folder))


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every point of every landed series page, repeats and re-landings included."""
    return rec.union_batches(records(Tables(spark, folder)))


def distinct_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tickers among the expressions that came back with data."""
    latest = rec.latest_series_versions(records(Tables(spark, folder)))
    return rec.distinct_tickers(latest)


def series_states(spark: SparkSession, folder: str) -> DataFrame:
    """For every requested series: absent, unavailable, empty, with_nulls or complete."""
    t = Tables(spark, folder)
    return rec.series_states(t.series_requests, records(t))


def coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: how many requested series came back, empty, unavailable or not at all."""
    return rec.coverage(series_states(spark, folder)).select(
        "request_id", "n_requested", "n_obtained", "n_empty", "n_unavailable", "n_absent", "share_obtained"
    )


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct date text of landed series with the date it reads as."""
    recs = pg.series_records(pages(Tables(spark, folder)), keep_raw_dates=True)
    texts = recs.select(F.explode("date_texts").alias("date_text")).distinct()
    return texts.select("date_text", parse_date_text("date_text").alias("real_date"))


def incomplete_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that name a next page of their request that never landed as a good page."""
    return pagechain.incomplete_requests(pg.good_pages(pages(Tables(spark, folder))))


def page_chain_order(spark: SparkSession, folder: str) -> DataFrame:
    """Position of every good page along its request's chain of next-page links."""
    return pagechain.page_chain_order(spark, pg.good_pages(pages(Tables(spark, folder))))


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Entries (group, item, ticker) of landed catalogue pages, before any check."""
    return pg.catalogue_entries(pages(Tables(spark, folder))).select("group_id", "item", "ticker")


def check_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue group: entry counts, ordinal range and whether it is valid."""
    parsed = pages(Tables(spark, folder))
    return cat.check_catalogue(pg.catalogue_entries(parsed), pg.catalogue_groups(parsed))


def load_catalogue(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Entries of the catalogue groups that pass the check.

    With ``strict`` the job stops with an error naming every failing group instead
    of leaving those groups out.
    """
    parsed = pages(Tables(spark, folder))
    entries = pg.catalogue_entries(parsed)
    checks = cat.check_catalogue(entries, pg.catalogue_groups(parsed))
    if strict:
        cat.require_valid(checks)
    return cat.valid_entries(entries, checks)


def revision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dated values that the latest landings add, remove or change against the store."""
    t = Tables(spark, folder)
    new, landed = rec.incoming_series(rec.latest_series_versions(records(t), ["points"]))
    old = store(t, "expression", "real_date").select(*LONG_COLUMNS)
    return rec.revision_report(new, landed, old, t.store_points.select("expression").distinct())


def replaced_series(spark: SparkSession, folder: str, request_id: str | None = None) -> DataFrame:
    """Stored (ticker, metric) series that applying one request would overwrite."""
    t = Tables(spark, folder)
    recs = records(t).where("has_series").join(chosen_request(t, request_id), "request_id", "left_semi")
    _, ticker, metric = expression_parts("expression")
    incoming = recs.select(ticker.alias("ticker"), metric.alias("metric")).where(
        F.col("ticker").isNotNull()
    ).distinct()
    stored = t.registry.select("ticker", "metric").where(F.col("ticker").isNotNull() & F.col("metric").isNotNull())
    return incoming.intersect(stored)
