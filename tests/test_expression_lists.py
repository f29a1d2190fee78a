"""Jobs over a list of series keys, and the list of what to fetch again, by plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import brute
from oracle import _norm

from panelforge.plans import landing, requests
from panelforge.session import fresh_folder


def rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def plain(values):
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def listed(folder):
    """Requested expressions and the points of those that landed with data."""
    asked = {r["expression"] for r in brute.load(folder, "series_requests")}
    return asked, {e: p for e, p in brute.incoming_latest(folder).items() if e in asked}


def test_a_list_is_answered_without_a_request(spark, folder):
    start, end = dt.date(2020, 1, 25), dt.date(2023, 2, 5)
    want = [(d, e, v) for e, points in listed(folder)[1].items() for d, v in brute.answer(points.items(), start, end, "weekdays", "none", "day", "last")]
    assert rows(requests.query_expressions(spark, folder, start_date=str(start), end_date=str(end))) == plain(want)


def test_two_series_with_options_files_and_reports(spark, small):
    _, found = listed(small)
    two = sorted(e for e, points in found.items() if points and brute.key_parts(e)[1])[:2]
    root, reports = fresh_folder(spark, "wide"), fresh_folder(spark, "reports")
    got = requests.query_expressions(spark, small, [*two, two[0], "no such key"], frequency="month", nan_treatment="forward", drop_na=True, root=root, reports=reports)
    ends = dt.date(1990, 1, 1), dt.date.today()
    assert rows(got) == plain((d, e, v) for e in two for d, v in brute.answer(found[e].items(), *ends, "weekdays", "forward", "month", "last"))
    assert rows(spark.read.parquet(f"{reports}/unanswered")) == [("no such key", "unknown", None)]
    tickers = {brute.key_parts(e)[2] for e in two}
    assert {f.path.split("/")[-1] for f in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root).collect()} == {f"{t}.csv" for t in tickers}


def plain_summary(stored):
    """``stored``: (expression, ticker, xcat, metric, date or None) of rows and registrations."""
    tickers = defaultdict(list)
    for row in stored:
        if row[1] is not None:
            tickers[row[1]].append(row)
    for ticker, own in tickers.items():
        expressions, _, xcats, metrics, dates = ({x for x in column if x is not None} for column in zip(*own, strict=True))
        path = f"{max(xcats)}/{ticker}.csv" if xcats else None
        yield ticker, path, min(dates, default=None), max(dates, default=None), sorted(metrics), len(metrics) + 1, sorted(expressions)


def test_what_to_fetch_again(spark, folder):
    landed = brute.distinct_rows(brute.load(folder, "landing"))
    good = {(r["request_id"], r["page_ref"]) for r in landed if brute.status(r["body"]) == "good"}
    broken = defaultdict(set)
    for r in landed:
        if (r["request_id"], r["page_ref"]) not in good:
            broken[r["request_id"]].add(r["page_ref"])
    for r in landing.incomplete_requests(spark, folder).collect():
        broken[r.request_id].add(r.next_ref)
    states = {(r[0], r[1]): r[2] for r in brute.series_states(folder)}
    names = ("start_date", "end_date", "calendar", "frequency", "conversion", "nan_treatment")
    asked = {(r["request_id"], r["expression"]): [r[n] for n in names] for r in brute.load(folder, "series_requests")}
    want = [(*k, s, sorted(broken[k[0]]), *asked[k]) for k, s in states.items() if s in ("absent", "unavailable")]
    assert rows(requests.backfill_requests(spark, folder)) == plain(want)
