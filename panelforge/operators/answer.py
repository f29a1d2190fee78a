"""Answer logged requests from landed pages, each with its own options.

A request names expressions, an inclusive date range and four options: calendar,
nan_treatment, frequency and conversion. :func:`answer_requests` answers any number
of requests in one plan: options travel as columns and every step reads them per
row, so there is no loop over requests on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from panelforge.functions.dates import utc_date
from panelforge.operators import calendar as cal
from panelforge.operators.records import pick_latest

OPTIONS = ("calendar", "nan_treatment", "frequency", "conversion")
KEYS = ("request_id", "expression")
# Series that a task answers, on average. Each may become a row for every day of its range, many
# times the size of its record, which Spark can't know when it deals the records out.
SERIES_PER_TASK = 64


def request_specs(requests: DataFrame) -> DataFrame:
    """One row per (request, expression) with the request's range and options.

    A null end date means the UTC date on which the request was logged.
    """
    end = F.coalesce(F.col("end_date"), utc_date("requested_at"))
    return requests.select(
        "request_id", "expression", "start_date", end.alias("end_date"), *OPTIONS
    ).dropDuplicates(["request_id", "expression"])


def last_landings(pages: DataFrame) -> DataFrame:
    """The good pages as they landed last; equal landing times all stay.

    Pages are parsed once and ranked; earlier landings go before the shuffle where one task
    holds several, so a page that lands often isn't gathered.
    """
    good = F.col("status") == "good"
    rank = F.rank().over(Window.partitionBy("request_id", "page_ref").orderBy(F.desc(good), F.desc("landed_at")))
    # Good pages are ranked first and chosen last: a filter before the ranking would parse all twice.
    return pages.withColumn("_rank", rank).where((F.col("_rank") == 1) & good).drop("_rank")


def received_series(records: DataFrame, specs: DataFrame, n_series: int | None = None) -> DataFrame:
    """Per requested (request, expression): the record it received, time-series not null.

    ``records`` are those of :func:`last_landings`, as only the last landing of each page of a
    request counts. Keys match exactly, so a padded key matches nothing. With ``n_series``, about
    how many series are asked for, they are dealt over so many tasks that each has few.
    """
    wanted = records.where("has_series").join(specs.select(*KEYS), list(KEYS), "left_semi")
    if n_series is not None:
        wanted = wanted.repartition(1 + n_series // SERIES_PER_TASK, *KEYS)
    return pick_latest(wanted, list(KEYS))


def answer_requests(received: DataFrame, specs: DataFrame) -> DataFrame:
    """Rows ``request_id, expression, real_date, value`` after every request's options.

    A date that a record repeats keeps its greatest value. Order per series: date range, calendar, fill, then frequency with conversion. The
    calendar step sorts each series once; fill and resampling reuse that partitioning.
    """
    points = received.select(*KEYS, F.explode("points").alias("_p")).select(
        *KEYS, "_p.real_date", "_p.value"
    )
    ranged = points.join(specs, list(KEYS)).where(
        F.col("real_date").between(F.col("start_date"), F.col("end_date"))
    )
    aligned = cal.align_calendar(ranged, F.col("calendar"), keys=KEYS, carry=OPTIONS)
    filled = cal.fill_missing(aligned, F.col("nan_treatment"), keys=KEYS)
    return cal.resample(filled, F.col("frequency"), F.col("conversion"), keys=KEYS)
