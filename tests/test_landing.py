"""Landing jobs against plain-Python statements of the same definitions."""

from __future__ import annotations

import datetime as dt
import json

import brute
import pytest
from oracle import _norm

from panelforge.plans import landing


def rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def plain(values):
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


CASES = [
    "latest_series_versions",
    "to_long",
    "union_batches",
    "available_series",
    "unavailable_series",
    "series_states",
    "incomplete_requests",
    "check_catalogue",
    "page_chain_order",
]


@pytest.mark.parametrize("name", CASES)
def test_matches_plain_python(spark, folder, name):
    got = rows(getattr(landing, name)(spark, folder))
    want = plain(getattr(brute, name)(folder))
    assert got == want


def test_status_labels(spark, folder):
    got = rows(landing.classify_responses(spark, folder))
    want = plain(
        {
            (r["request_id"], r["page_ref"], brute._utc(r["landed_at"]), brute.status(r["body"]))
            for r in brute.distinct_rows(brute.load(folder, "landing"))
        }
    )
    assert got == want


def test_catalogue_entries(spark, folder):
    got = rows(landing.read_catalogue(spark, folder))
    want = plain(brute.catalogue_entries(folder)[0])
    assert got == want


def test_load_catalogue_keeps_only_valid_groups(spark, folder):
    valid = {c[0] for c in brute.check_catalogue(folder) if c[5]}
    got = rows(landing.load_catalogue(spark, folder))
    want = plain(e for e in brute.catalogue_entries(folder)[0] if e[0] in valid)
    assert got == want


def test_strict_catalogue_names_failing_groups(spark, folder):
    failing = sorted(c[0] for c in brute.check_catalogue(folder) if not c[5])
    if not failing:
        pytest.skip("every group is valid")
    with pytest.raises(Exception, match=failing[0]):
        landing.load_catalogue(spark, folder, strict=True)


def test_drop_null_observations_is_to_long_minus_nulls(spark, folder):
    got = rows(landing.drop_null_observations(spark, folder))
    want = plain(r for r in brute.to_long(folder) if r[0] is not None and r[2] is not None)
    assert got == want


def test_run_requests_matches_plain_python(spark, folder):
    from panelforge.plans import requests

    got = rows(requests.run_requests(spark, folder))
    want = plain(brute.run_requests(folder))
    assert got == want


def test_requests_with_problems_can_be_held_back(spark, folder):
    from panelforge.plans import audit, requests

    bad = {r.request_id for r in audit.validate_requests(spark, folder).collect()}
    got = rows(requests.run_requests(spark, folder, hold_back=True))
    assert got == plain(r for r in brute.run_requests(folder) if r[0] not in bad)


def test_coverage_counts_states(spark, folder):
    states = {}
    for request, _, state in brute.series_states(folder):
        states.setdefault(request, []).append(state)
    want = []
    for request, own in states.items():
        obtained = sum(s in ("complete", "with_nulls", "empty") for s in own)
        want.append((request, len(own), obtained, own.count("empty"), own.count("unavailable"), own.count("absent"), obtained / len(own)))
    assert rows(landing.coverage(spark, folder)) == plain(want)


def test_tickers_that_came_back(spark, folder):
    tickers = {brute.key_parts(e)[2] for e in brute.incoming_latest(folder)} - {None}
    assert rows(landing.distinct_tickers(spark, folder)) == plain((t,) for t in tickers)


def test_replaced_series_of_the_first_request(spark, folder):
    first = min((r["requested_at"], r["request_id"]) for r in brute.load(folder, "series_requests"))[1]
    landed = [r for r in brute.records(brute.load(folder, "landing")) if r["request_id"] == first and r["points"] is not None]
    incoming = {brute.key_parts(r["expression"])[2:] for r in landed} - {(None, None)}
    stored = {(r["ticker"], r["metric"]) for r in brute.load(folder, "registry")}
    assert rows(landing.replaced_series(spark, folder)) == plain(incoming & stored)


def test_series_records_and_instruments(spark, folder):
    records = brute.records(brute.load(folder, "landing"))
    want = [(r["request_id"], r["page_ref"], r["landed_at"], r["expression"], None if r["points"] is None else len(r["points"])) for r in records]
    got = landing.extract_series(spark, folder).selectExpr("request_id", "page_ref", "landed_at", "expression", "if(points is null, null, size(points))")
    assert rows(got) == plain(want)
    pages = brute.good_pages(folder)
    instruments = [(p["request_id"], p["page_ref"], i.get("item"), i.get("instrument-name"), len(i.get("attributes") or [])) for p in pages for i in json.loads(p["body"])["instruments"]]
    assert rows(landing.read_responses(spark, folder).select("request_id", "page_ref", "item", "instrument_name", "n_attributes")) == plain(instruments)


PAIRS = '[["20240102",1.5],["2024-01-03",null],["20240104", NaN ]]'
SERIES = '{"instruments":[{"item":%s,"attributes":[{"expression":"A","time-series":%s}%s]}]}'
PAGES = {  # made up for the test
    SERIES % (1, PAIRS, ""): "good",
    "\n " + SERIES % (1, PAIRS, "") + " \n": "good",
    SERIES % ('"1"', PAIRS, ""): "good",
    SERIES % (1, PAIRS, ',{"expression":"B","time-series":[1,2]}'): "good",
    SERIES % (1, PAIRS, ',{"expression":"B","time-series":[["20240102","x"]]}, 7'): "good",
    SERIES % (1, "null", ""): "good",
    SERIES % (1, "[]", ""): "good",
    SERIES % (1, PAIRS, "") + SERIES % (1, PAIRS, ""): "invalid",
    SERIES % (1, PAIRS, "") + "," + SERIES % (1, PAIRS, ""): "invalid",
    SERIES % (1, PAIRS, "") + " and more": "invalid",
    SERIES % (1, '[["20240102","1.5"]]', ""): "invalid",
    SERIES % (1, '[["20240102","NaN"]]', ""): "invalid",
    SERIES % (1, "[[20240102,1.5]]", ""): "invalid",
    SERIES % (1, '[["20240102",1.5,2]]', ""): "invalid",
    SERIES % (1, '[["20240102"]]', ""): "invalid",
    SERIES % (1, "[1,2]", ""): "invalid",
    SERIES % (1, '{"a":1}', ""): "invalid",
    SERIES % (1, '"text"', ""): "invalid",
    (SERIES % (1, PAIRS, ""))[:-3]: "invalid",
    '{"instruments":[]}': "good",
    '{"instruments":[{"item":1,"instrument-name":"USD_X"}]}': "good",
    '{"instruments":5,"info":{"code":204}}': "no_content",
    '{"info":{"code":204}}': "no_content",
    '{"info":{"code":"204"}}': "no_content",
    '{"info":{"code":204}': "invalid",
    '{"info":{"code":500}}': "invalid",
    '[{"info":{"code":204}}]': "invalid",
    "{}": "invalid",
    "": "invalid",
    "null": "invalid",
}


def test_page_labels_and_series_of_made_up_bodies(spark):
    from panelforge.sources import pages as pg

    rows = [(f"r{i}", "p", None, dt.datetime(2024, 1, 1), body) for i, body in enumerate(PAGES)]
    landing = spark.createDataFrame(rows, "request_id string, page_ref string, group_id string, landed_at timestamp, body string")
    parsed = pg.parse_pages(landing)
    got = {r.request_id: r.status for r in parsed.collect()}
    assert {body: got[f"r{i}"] for i, body in enumerate(PAGES)} == PAGES
    series = {r.request_id: r for r in pg.extract_series(parsed).collect()}
    days = [(dt.date(2024, 1, 2), 1.5), (dt.date(2024, 1, 3), None), (dt.date(2024, 1, 4), None)]
    for request in ("r0", "r1", "r2", "r3", "r4"):
        assert (series[request].expression, [tuple(p) for p in series[request].points]) == ("A", days)
    assert (series["r5"].points, series["r6"].points) == (None, [])
    assert {r.request_id: r.item for r in pg.read_responses(parsed).collect()}["r2"] == 1


def test_a_date_that_a_record_repeats_keeps_its_greatest_value(spark):
    from panelforge.operators.records import unique_points

    points = [(dt.date(2024, 1, d), v) for d, v in ((2, 3.0), (1, None), (2, 2.0), (1, 1.0))]
    row = unique_points(spark.createDataFrame([(points,)], "points array<struct<real_date: date, value: double>>")).first()
    assert [p.value for p in row.points] == [1.0, 3.0]


def test_series_records_parse_each_page_once(spark, small):
    from panelforge.plans.common import records
    from panelforge.sources.tables import Tables

    plan = records(Tables(spark, small)).where("has_series")._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" in plan and not [x for x in plan.splitlines() if "Filter" in x and "from_json" in x]
