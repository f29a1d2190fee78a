"""Audit jobs: store summary, missing series and files, request checks, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelforge.operators import audit
from panelforge.operators.requests import request_problems
from panelforge.sources.tables import Tables


def _summary(t: Tables) -> DataFrame:
    return audit.summarize(audit.series_spans(t.store_points, t.registry))


def summarize_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: wide file path, first and last date, metrics, column count and keys."""
    return _summary(Tables(spark, folder))


def stored_expressions(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct series key that the store holds (rows or registration)."""
    return audit.stored_expressions(_summary(Tables(spark, folder)))


def missing_expressions(spark: SparkSession, folder: str) -> DataFrame:
    """Requested series keys that the store does not hold."""
    t = Tables(spark, folder)
    return audit.missing_expressions(t.series_requests, audit.stored_expressions(_summary(t)))


def missing_report(spark: SparkSession, folder: str, limit: int = audit.REPORT_LIMIT) -> DataFrame:
    """The first missing keys in ascending order, with the total and the number left out."""
    return audit.first_with_totals(missing_expressions(spark, folder), "expression", limit)


def missing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest entries whose file is not in the listing of the store folder."""
    t = Tables(spark, folder)
    return audit.missing_files(t.manifest, t.file_listing)


def audit_manifest_files(spark: SparkSession, folder: str, limit: int = audit.REPORT_LIMIT) -> DataFrame:
    """The first missing manifest files in ascending order, with the totals."""
    t = Tables(spark, folder)
    return audit.first_with_totals(audit.missing_files(t.manifest, t.file_listing), "file", limit)


def approx_distinct_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct tickers per cross-section (HyperLogLog)."""
    return audit.approx_distinct_tickers(Tables(spark, folder).store_points)


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of logged requests: malformed or repeated keys, unknown options, inverted ranges."""
    return request_problems(Tables(spark, folder).series_requests)
