"""Jobs over the store shuffle its rows once, before they are compared."""

from __future__ import annotations

import datetime as dt

import pytest

from panelforge.operators import store as st
from panelforge.operators.reshape import to_nested, to_wide
from panelforge.plans.common import chosen_request, pages
from panelforge.sources.tables import Tables

DAY = dt.date(2024, 1, 2)


@pytest.fixture(scope="module")
def stored(spark):
    """One date stored three times, made up for the test: the latest null loses to a number stored with it."""
    at = [dt.datetime(2024, 2, d) for d in (1, 2, 2)]
    rows = [("DB(MACRO,AUD_X,value)", DAY, v, "AUD", "X", "AUD_X", "value", t) for v, t in zip((9.0, None, 2.0), at)]
    rows.append(("DB(OTHER,AUD_X,value)", DAY, 5.0, "AUD", "X", "AUD_X", "value", at[0]))
    return spark.createDataFrame(rows, "expression string, real_date date, value double, cid string, xcat string, ticker string, metric string, stored_at timestamp")


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_wide_panel_shuffles_once(stored):
    wide = to_wide(st.dedupe_store(stored, ["real_date"], 3), ["value"])
    assert shuffles(wide) == 1
    assert [tuple(r) for r in wide.collect()] == [("AUD_X", DAY, 2.0)]


def test_repeats_are_counted_after_one_shuffle(stored):
    found = st.duplicate_observations(stored, 3)
    assert shuffles(found) == 1
    assert [tuple(r) for r in found.collect()] == [("DB(MACRO,AUD_X,value)", DAY, 3, 3, True)]


def test_nested_records_include_series_without_rows(spark, stored):
    keys = spark.createDataFrame([("DB(MACRO,AUD_X,value)",), ("DB(MACRO,AUD_Y,value)",)], "expression string")
    nested = to_nested(st.dedupe_store(stored), keys)
    assert {r.expression: len(r.points) for r in nested.collect()} == {
        "DB(MACRO,AUD_X,value)": 1,
        "DB(OTHER,AUD_X,value)": 1,
        "DB(MACRO,AUD_Y,value)": 0,
    }


def test_only_pages_of_the_request_are_parsed(spark, small):
    t = Tables(spark, small)
    first = chosen_request(t)
    landed = t.landing.join(first, "request_id", "left_semi").count()
    assert 0 < landed < t.landing.count()
    assert pages(t, first).count() == landed
