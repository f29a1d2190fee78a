"""Vintages, scores and gaps against plain Python over whole tables and made-up series."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

import brute
import pytest
from oracle import _norm, duck

from panelforge.operators import history as ops
from panelforge.plans import history
from panelforge.plans.sql import oracle_text


def rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def plain(values):
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def deduped(folder):
    sql = f"SELECT expression, real_date, value FROM ({oracle_text('dedupe_store')})"
    return duck(folder).execute(sql).fetchall()


def plain_vintages(store, records):
    """``store``: (expression, date, value, stored_at); ``records``: dicts of landed series."""
    seen = defaultdict(list)
    for e, d, v, at in sorted(store, key=lambda r: (r[3], r[2] is not None, r[2] or 0)):
        if seen[e, d] and seen[e, d][-1][0] == at:
            seen[e, d].pop()
        seen[e, d].append((at, v, False))
    last = {}
    for r in sorted(records, key=lambda r: (r["request_id"], r["page_ref"])):
        last[r["expression"], r["landed_at"]] = r["points"]
    for (e, at), points in sorted(last.items(), key=lambda x: x[0][1]):
        values = {d: v for d, v in brute.rising(points) if d is not None}
        for key, found in seen.items():
            if key[0] == e and key[1] not in values and not found[-1][2]:
                found.append((at, None, True))
        for d, v in values.items():
            seen[e, d].append((at, v, False))
    for (e, d), found in seen.items():
        kept = [x for i, x in enumerate(found) if not i or x[1:] != found[i - 1][1:]]
        yield from ((e, d, i + 1, at, v, gone) for i, (at, v, gone) in enumerate(kept))


def test_vintages_match_plain_python(spark, folder):
    records = [r for r in brute.records(brute.load(folder, "landing")) if r["points"] is not None]
    landed = {r["expression"] for r in records}
    store = [
        (r["expression"], r["real_date"], brute.value(r["value"]), brute._utc(r["stored_at"]))
        for r in brute.load(folder, "store_points")
        if r["expression"] in landed
    ]
    got = history.value_vintages(spark, folder).where("expression is not null")
    got = [r for r in rows(got) if r[0] in landed]
    assert got == plain(plain_vintages(store, records))


def test_vintages_of_a_made_up_series(spark):
    """Dates 1 to 3 of one series: stored twice, then landed five times, twice unchanged."""
    day, at = (lambda d: dt.date(2024, 1, d)), (lambda h: dt.datetime(2024, 2, 1, h))
    store = [("A", day(1), 1.0, at(1)), ("A", day(1), 1.5, at(9)), ("A", day(1), 1.0, at(9)), ("A", day(3), math.nan, at(1))]
    landed = [[(1, 1.5), (2, 2.0)], [(1, 1.5), (2, 2.0)], [(2, 2.0)], [], [(1, 1.5), (2, None)]]
    landed = [("r", "p", at(2 + i), 0, 0, "A", True, [(day(d), v) for d, v in points]) for i, points in enumerate(landed)]
    schema = "request_id string, page_ref string, landed_at timestamp, page_hash long, pos int, expression string, has_series boolean"
    records = spark.createDataFrame(landed, f"{schema}, points array<struct<real_date: date, value: double>>")
    table = spark.createDataFrame(store, "expression string, real_date date, value double, stored_at timestamp")
    got = [(r.real_date.day, r.version, r.known_from.hour, r.value, r.removed) for r in ops.value_vintages(table, records).collect()]
    assert sorted(got) == [
        (1, 1, 1, 1.0, False), (1, 2, 9, 1.5, False), (1, 3, 4, None, True), (1, 4, 6, 1.5, False),
        (2, 1, 2, 2.0, False), (2, 2, 5, None, True), (2, 3, 6, None, False),
        (3, 1, 1, None, False), (3, 2, 2, None, True),
    ]


def test_scores_match_plain_python(spark, folder):
    by_category = defaultdict(list)
    for e, d, v in deduped(folder):
        _, xcat, _, metric = brute.key_parts(e)
        if metric == "value" and xcat is not None and brute.value(v) is not None:
            by_category[xcat].append((d, e, v))
    got = {(r.expression, r.real_date): (r.xcat, r.value, r.zscore) for r in history.normalized_panel(spark, folder).collect()}
    assert len(got) == sum(map(len, by_category.values()))
    for xcat, found in by_category.items():
        found.sort()
        for d in sorted({d for d, _, _ in found})[:: max(1, len(found) // 25)]:
            known = [v for day, _, v in found if day <= d]
            for _, e, v in (x for x in found if x[0] == d):
                same, value, score = got[e, d]
                assert (same, value) == (xcat, v)
                if len(known) < 2 or min(known) == max(known):
                    assert score is None
                else:
                    assert score == pytest.approx((v - statistics.fmean(known)) / statistics.stdev(known), abs=2e-6)


def test_scores_ignore_later_days_scale_and_offset(spark):
    days = "sequence(date'2020-01-01', date'2020-03-01', interval 1 day)"
    made = spark.sql(f"select explode({days}) as real_date, explode(array('A', 'B')) as cid")
    made = made.selectExpr("concat('DB(MACRO,', cid, '_X,value)') as expression", "real_date", "sin(hash(cid, real_date)) as value")
    whole = {(r.expression, r.real_date): r.zscore for r in ops.normalized_panel(made).collect()}
    early = {(r.expression, r.real_date): r.zscore for r in ops.normalized_panel(made.where("real_date < '2020-02-01'")).collect()}
    assert early.items() <= whole.items() and len(early) == 62
    for change in ("value * 1024", "value + 1e6"):
        other = {(r.expression, r.real_date): r.zscore for r in ops.normalized_panel(made.selectExpr("expression", "real_date", f"{change} as value")).collect()}
        assert other == pytest.approx(whole, abs=2e-6)


@pytest.mark.parametrize("min_days", [35, 3])
def test_gaps_match_plain_python(spark, folder, min_days):
    dates = defaultdict(list)
    for e, d, v in deduped(folder):
        if brute.value(v) is not None:
            dates[e].append(d)
    latest, want = max(map(max, dates.values())), []
    for e, found in dates.items():
        found.sort()
        want += [(e, a, b, (b - a).days) for a, b in zip(found, found[1:]) if (b - a).days > min_days]
        if (latest - found[-1]).days > min_days:
            want.append((e, found[-1], None, (latest - found[-1]).days))
    assert rows(history.history_gaps(spark, folder, min_days)) == plain(want)
