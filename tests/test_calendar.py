"""Calendar, fill and frequency operators on small series built in the test."""

from __future__ import annotations

import datetime as dt

import brute
import pytest

from panelforge.operators import calendar as cal

D = dt.date


@pytest.fixture(scope="module")
def series(spark):
    # made up for the test: a weekday series with a weekend row, a null and a NaN,
    # a second series with a repeated date, and a one-point series
    rows = [
        ("a", D(2024, 1, 4), 1.0),
        ("a", D(2024, 1, 6), 5.0),
        ("a", D(2024, 1, 9), 3.0),
        ("a", D(2024, 1, 15), None),
        ("a", D(2024, 2, 1), 7.0),
        ("b", D(2023, 12, 29), 2.0),
        ("b", D(2024, 1, 2), None),
        ("b", D(2024, 3, 29), 4.0),
        ("c", D(2024, 1, 7), 9.0),
        ("d", D(2024, 5, 1), 6.0),
    ]
    return rows, spark.createDataFrame(rows, "expression string, real_date date, value double")


def expected(rows, calendar, fill, freq, conv):
    out = []
    for e in sorted({r[0] for r in rows}):
        pts = [(d, v) for k, d, v in rows if k == e]
        out += [(e, d, v) for d, v in brute.answer(pts, D(1990, 1, 1), D(2030, 1, 1), calendar, fill, freq, conv)]
    return sorted(out)


@pytest.mark.parametrize("calendar", ["weekdays", "all_days"])
@pytest.mark.parametrize("fill", ["none", "forward", "backward", "zero"])
def test_align_and_fill(series, calendar, fill):
    rows, df = series
    got = cal.fill_missing(cal.align_calendar(df, calendar), fill)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, calendar, fill, "day", "last")


@pytest.mark.parametrize("freq", ["week", "month", "quarter", "year"])
@pytest.mark.parametrize("conv", ["last", "first", "mean", "sum"])
def test_resample(series, freq, conv):
    rows, df = series
    got = cal.resample(cal.align_calendar(df, "weekdays"), freq, conv)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, "weekdays", "none", freq, conv)


def test_weekend_only_series_gives_no_rows(series):
    _, df = series
    got = cal.align_calendar(df, "weekdays").where("expression = 'c'")
    assert got.count() == 0


def test_unknown_option_is_refused(series):
    _, df = series
    with pytest.raises(ValueError):
        cal.resample(df, "hour")


def test_more_requested_series_are_answered_by_more_tasks(spark):
    """Made-up records of 1000 series: no task gets a share that grows with the log of requests."""
    from panelforge.operators import answer
    from panelforge.operators.records import RECORD_COLUMNS

    made = spark.range(1000).selectExpr("concat('r', id % 3) as request_id", "concat('DB(MACRO,USD_C', id, ',value)') as expression", "true as has_series")
    records = made.selectExpr("*", *(f"0 as {c}" for c in RECORD_COLUMNS if c not in made.columns))
    received = answer.received_series(records, made, 1000)
    held = received.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(held) == 1000 and max(held) < 2 * answer.SERIES_PER_TASK
