"""Checks on logged requests before they are run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from panelforge.functions.keys import expression_parts
from panelforge.operators.calendar import CALENDARS, CONVERSIONS, FILLS, FREQUENCIES


def request_problems(requests: DataFrame) -> DataFrame:
    """One row per distinct (request_id, expression, problem) found in the log.

    Problems: ``unparsable`` key, ``repeated`` key within a request, ``unknown_option``
    and ``inverted_range``. The repeat count is a window over (request, expression),
    so no row is collected and the log is scanned once.
    """
    _, ticker, _ = expression_parts("expression")
    per_key = Window.partitionBy("request_id", "expression")
    unknown = (
        ~F.col("calendar").isin(*CALENDARS)
        | ~F.col("frequency").isin(*FREQUENCIES)
        | ~F.col("conversion").isin(*CONVERSIONS)
        | ~F.col("nan_treatment").isin(*FILLS)
    )
    flagged = requests.select(
        "request_id",
        "expression",
        F.array(
            F.when(ticker.isNull(), F.lit("unparsable")),
            F.when(F.count(F.lit(1)).over(per_key) > 1, F.lit("repeated")),
            F.when(F.coalesce(unknown, F.lit(True)), F.lit("unknown_option")),
            F.when(F.col("end_date") < F.col("start_date"), F.lit("inverted_range")),
        ).alias("_problems"),
    )
    return (
        flagged.select("request_id", "expression", F.explode("_problems").alias("problem"))
        .where(F.col("problem").isNotNull())
        .distinct()
    )


def runnable_requests(requests: DataFrame) -> DataFrame:
    """Logged rows of the requests that have no problem at all."""
    bad = request_problems(requests).select("request_id").distinct()
    return requests.join(bad, "request_id", "left_anti")
