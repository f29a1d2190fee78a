"""Jobs that answer logged requests from landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelforge.functions.keys import wide_file_path
from panelforge.operators import answer, calendar as cal, exchange, pagechain, records as rec
from panelforge.operators.requests import runnable_requests
from panelforge.operators.reshape import POINTS
from panelforge.operators.store import filter_dates, with_key_parts
from panelforge.plans.common import FIRST_DAY, chosen_request, expression_list, listed_series, pages, today
from panelforge.session import fresh_folder
from panelforge.sinks.files import read_json_records, write_json_records, write_quarantine
from panelforge.sinks.named_files import write_named_files
from panelforge.sources.pages import good_pages, series_records
from panelforge.sources.tables import Tables

NESTED_SCHEMA = "expression STRING, message STRING, points ARRAY<STRUCT<real_date: DATE, value: DOUBLE>>"


def _received(t: Tables, request_id: str | None = None, every_request: bool = False):
    parsed = pages(t)
    specs = answer.request_specs(t.series_requests)
    if not every_request:
        specs = specs.join(chosen_request(t, request_id), "request_id", "left_semi")
    n_series = t.series_requests.count() if every_request else None
    received = answer.received_series(series_records(answer.last_landings(parsed)), specs, n_series)
    return parsed, series_records(parsed), specs, received


def run_requests(spark: SparkSession, folder: str, hold_back: bool = False) -> DataFrame:
    """Every logged request answered at once, each with its own range and options.

    With ``hold_back`` requests in which any row has a problem are not run; see
    :func:`panelforge.operators.requests.request_problems`.
    """
    _, _, specs, received = _received(Tables(spark, folder), every_request=True)
    if hold_back:
        specs = specs.join(runnable_requests(Tables(spark, folder).series_requests).select("request_id").distinct(), "request_id", "left_semi")
    return answer.answer_requests(received, specs).select("request_id", "expression", "real_date", "value")


def query_series_long(
    spark: SparkSession, folder: str, request_id: str | None = None, reports: str | None = None
) -> DataFrame:
    """One request answered as a long table (the first logged request by default).

    Pages of the request that are not good are quarantined and its unavailable
    series are reported, both as Parquet under ``reports`` (or a fresh folder).
    """
    t = Tables(spark, folder)
    parsed, recs, specs, received = _received(t, request_id)
    out = reports or fresh_folder(spark, "request-reports")
    mine = parsed.join(specs.select("request_id").distinct(), "request_id", "left_semi")
    write_quarantine(mine, f"{out}/quarantine")
    unavailable = rec.unavailable_series(recs.join(specs.select("request_id", "expression"), ["request_id", "expression"], "left_semi"))
    unavailable.write.mode("overwrite").parquet(f"{out}/unavailable")
    return answer.answer_requests(received, specs).select("real_date", "expression", "value")


def query_series_nested(
    spark: SparkSession, folder: str, request_id: str | None = None, path: str | None = None
) -> DataFrame:
    """One request's received series as nested records, written as JSON lines and read back."""
    _, _, _, received = _received(Tables(spark, folder), request_id)
    nested = received.select(
        "expression",
        "message",
        F.sort_array("points").cast(POINTS).alias("points"),
    )
    target = path or fresh_folder(spark, "nested")
    write_json_records(nested, target)
    return read_json_records(spark, target, NESTED_SCHEMA)


def query_expressions(
    spark: SparkSession,
    folder: str,
    expressions: list[str] | None = None,
    start_date: str = FIRST_DAY,
    end_date: str | None = None,
    calendar: str = "weekdays",
    nan_treatment: str = "none",
    frequency: str = "day",
    conversion: str = "last",
    drop_na: bool = False,
    root: str | None = None,
    reports: str | None = None,
) -> DataFrame:
    """Answer a list of series keys from the landed pages, without a logged request.

    Each series is answered by its latest landed record, between the dates (by default up to
    today, UTC) and after the options. Listed series that are unavailable or unknown are
    reported below ``reports`` with the source's message. With ``root`` the answer is also saved
    as one wide CSV file for each ticker; ``drop_na`` leaves out of these files the dates on
    which every metric is null. Without a list all series that were ever requested are answered.
    """
    t = Tables(spark, folder)
    wanted = expression_list(t, expressions)
    found = listed_series(t, wanted)
    silent = wanted.join(found, "expression", "left").where("has_series is null or not has_series")
    state = F.when(F.col("has_series").isNull(), "unknown").otherwise("unavailable")
    silent.select("expression", state.alias("state"), "message").write.mode("overwrite").parquet(f"{reports or fresh_folder(spark, 'query-reports')}/unanswered")

    points = filter_dates(rec.explode_points(found.where("has_series")), start_date, end_date or today())
    aligned = cal.fill_missing(cal.align_calendar(points, calendar), nan_treatment)
    rows = cal.resample(aligned, frequency, conversion).select("real_date", "expression", "value")
    if root:
        parts = with_key_parts(rows).where("xcat is not null")
        metrics = with_key_parts(found.where("has_series")).where("xcat is not null").groupBy("ticker")
        metrics = metrics.agg(F.max("xcat").alias("xcat"), F.sort_array(F.collect_set("metric")).alias("metrics"))
        texts = exchange.wide_file_texts(parts.select("expression", "ticker", "metric", "real_date", "value"), metrics, drop_na)
        write_named_files(spark, texts.select(wide_file_path("xcat", "ticker").alias("path"), "content"), root)
    return rows


def backfill_requests(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """What to fetch again: every requested series that is absent or unavailable.

    Each row has the options of its request, and ``broken_pages``: pages of the request that
    others point to but that never landed well. The list is saved as JSON lines at ``path``,
    where the next download run can read it.
    """
    t = Tables(spark, folder)
    parsed = pages(t)
    states = rec.series_states(t.series_requests, series_records(parsed)).where("state in ('absent', 'unavailable')")
    unreached = pagechain.incomplete_requests(good_pages(parsed)).select("request_id", F.col("next_ref").alias("page"))
    landed = parsed.groupBy("request_id", F.col("page_ref").alias("page")).agg(F.max(F.col("status") == "good").alias("good"))
    broken = unreached.unionByName(landed.where("not good").select("request_id", "page")).groupBy("request_id")
    broken = broken.agg(F.sort_array(F.collect_set("page")).alias("broken_pages"))
    options = ["start_date", "end_date", "calendar", "frequency", "conversion", "nan_treatment"]
    asked = t.series_requests.select("request_id", "expression", *options).dropDuplicates(["request_id", "expression"])
    rows = states.join(asked, ["request_id", "expression"]).join(broken, "request_id", "left")
    pages_or_none = F.coalesce("broken_pages", F.array().cast("array<string>")).alias("broken_pages")
    todo = rows.select("request_id", "expression", "state", pages_or_none, *options)
    target = path or fresh_folder(spark, "fetch-again")
    write_json_records(todo, target)
    return read_json_records(spark, target, todo.schema)
