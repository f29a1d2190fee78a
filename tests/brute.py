"""Plain-Python statements of the landing jobs, for small test tables.

They parse every body with the standard JSON module and follow the definitions
row by row, so they share no code with the Spark jobs they check.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow.parquet as pq

STOCK = "Expression not found; No message available."


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def parse_body(body: str):
    try:
        return json.loads(body)
    except ValueError:
        return None


def _number(v) -> bool:
    return v is None or (isinstance(v, (int, float)) and not isinstance(v, bool))


def status(body: str) -> str:
    j = parse_body(body)
    if not isinstance(j, dict):
        return "invalid"
    inst = j.get("instruments")
    if isinstance(inst, list):
        ok = True
        for i in inst:
            if not isinstance(i, dict):
                ok = False
                break
            attrs = i.get("attributes")
            if attrs:
                ts = attrs[0].get("time-series")
                if ts is None:
                    continue
                if not isinstance(ts, list) or not all(
                    isinstance(p, list) and len(p) == 2 and isinstance(p[0], str) and _number(p[1]) for p in ts
                ):
                    ok = False
                    break
        if ok:
            return "good"
    info = j.get("info")
    if isinstance(info, dict) and info.get("code") in (204, "204"):
        return "no_content"
    return "invalid"


def parse_date(text):
    if not isinstance(text, str):
        return None
    for fmt, n in (("%Y%m%d", 8), ("%Y-%m-%d", 10)):
        if len(text) == n and text.replace("-", "").isdigit():
            try:
                d = dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
            if (n == 8 and "-" not in text) or (n == 10 and text[4] == "-" and text[7] == "-"):
                return d
    return None


def value(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return float(v)


def distinct_rows(landing: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in landing:
        k = (r["request_id"], r["page_ref"], r["group_id"], r["landed_at"], r["body"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def records(landing: list[dict], distinct: bool = True) -> list[dict]:
    """Series records of good series pages; one per instrument with attributes."""
    rows = distinct_rows(landing) if distinct else landing
    out = []
    for r in rows:
        if r["group_id"] is not None or status(r["body"]) != "good":
            continue
        for pos, i in enumerate(json.loads(r["body"])["instruments"]):
            attrs = i.get("attributes")
            if not attrs:
                continue
            a = attrs[0]
            ts = a.get("time-series")
            points = None if ts is None else [(parse_date(p[0]), value(p[1])) for p in ts]
            out.append(
                dict(
                    request_id=r["request_id"],
                    page_ref=r["page_ref"],
                    landed_at=_utc(r["landed_at"]),
                    pos=pos,
                    expression=a.get("expression"),
                    message=a.get("message"),
                    points=points,
                )
            )
    return out


def latest(recs: list[dict], key) -> dict:
    best = {}
    for r in recs:
        k = key(r)
        o = (r["landed_at"], r["request_id"], r["page_ref"], r["pos"])
        if k not in best or o > best[k][0]:
            best[k] = (o, r)
    return {k: v[1] for k, v in best.items()}


def latest_series_versions(folder):
    recs = [r for r in records(load(folder, "landing")) if r["points"] is not None]
    out = []
    for e, r in latest(recs, lambda r: r["expression"]).items():
        pts = r["points"]
        out.append((e, r["request_id"], r["page_ref"], r["landed_at"], len(pts), sum(1 for p in pts if p[1] is None)))
    return out


def to_long(folder):
    recs = [r for r in records(load(folder, "landing")) if r["points"] is not None]
    return [(d, e, v) for e, r in latest(recs, lambda r: r["expression"]).items() for d, v in r["points"]]


def union_batches(folder):
    recs = records(load(folder, "landing"), distinct=False)
    return [(r["request_id"], d, r["expression"], v) for r in recs if r["points"] for d, v in r["points"]]


def available_series(folder):
    recs = [r for r in records(load(folder, "landing")) if r["points"] is not None]
    return [(k[0], k[1], len(r["points"])) for k, r in latest(recs, lambda r: (r["request_id"], r["expression"])).items()]


def unavailable_series(folder):
    recs = [r for r in records(load(folder, "landing")) if r["points"] is None]
    out = []
    for k, r in latest(recs, lambda r: (r["request_id"], r["expression"])).items():
        m = r["message"] if r["message"] is not None else STOCK
        out.append((k[0], k[1], m, f"{k[1]} - {m}"))
    return out


def series_states(folder):
    recs = latest(records(load(folder, "landing")), lambda r: (r["request_id"], r["expression"]))
    out = set()
    for q in load(folder, "series_requests"):
        k = (q["request_id"], q["expression"])
        r = recs.get(k)
        if r is None:
            s = "absent"
        elif r["points"] is None:
            s = "unavailable"
        elif not r["points"]:
            s = "empty"
        elif any(p[1] is None for p in r["points"]):
            s = "with_nulls"
        else:
            s = "complete"
        out.add((k[0], k[1], s))
    return sorted(out)


def good_pages(folder):
    return [r for r in distinct_rows(load(folder, "landing")) if status(r["body"]) == "good"]


def next_ref(body):
    links = json.loads(body).get("links") or []
    if len(links) > 1 and isinstance(links[1], dict) and isinstance(links[1].get("next"), str):
        return links[1]["next"]
    return None


def incomplete_requests(folder):
    good = good_pages(folder)
    refs = {(r["request_id"], r["page_ref"]) for r in good}
    out = set()
    for r in good:
        n = next_ref(r["body"])
        if n is not None and (r["request_id"], n) not in refs:
            out.add((r["request_id"], r["page_ref"], n))
    return sorted(out)


def catalogue_entries(folder):
    good = [r for r in good_pages(folder) if r["group_id"] is not None]
    last = {}
    for r in good:
        k = (r["group_id"], r["page_ref"])
        if k not in last or r["landed_at"] > last[k]["landed_at"]:
            last[k] = r
    out = []
    for (g, _), r in last.items():
        for i in json.loads(r["body"])["instruments"]:
            out.append((g, i.get("item"), i.get("instrument-name")))
    return out, sorted({r["group_id"] for r in good})


def check_catalogue(folder):
    entries, groups = catalogue_entries(folder)
    out = []
    for g in groups:
        items = [e[1] for e in entries if e[0] == g]
        n = len(items)
        lo = min(items) if items else None
        hi = max(items) if items else None
        nd = len(set(i for i in items if i is not None))
        out.append((g, n, lo, hi, nd, n > 0 and lo == 1 and hi == n and nd == n))
    return out


def page_chain_order(folder):
    good = good_pages(folder)
    nodes = {}
    for r in sorted(good, key=lambda r: r["landed_at"]):
        nodes[(r["request_id"], r["page_ref"])] = next_ref(r["body"])
    pred = {}
    for (q, p), n in sorted(nodes.items()):
        if n is not None and (q, n) in nodes and (q, n) not in pred:
            pred[(q, n)] = p
    out = []
    for (q, p), n in nodes.items():
        cur, steps, seen = p, 0, {p}
        while (q, cur) in pred:
            cur = pred[(q, cur)]
            steps += 1
            if cur in seen:
                cur, steps = None, None
                break
            seen.add(cur)
        out.append((q, p, None if steps is None else steps + 1, cur, n is None))
    return out


def _utc_date(ts):
    return _utc(ts).date()


def _bucket(d, freq):
    if freq == "day":
        return d
    if freq == "week":
        return d - dt.timedelta(days=d.weekday())
    if freq == "month":
        return d.replace(day=1)
    if freq == "quarter":
        return d.replace(month=(d.month - 1) // 3 * 3 + 1, day=1)
    return d.replace(month=1, day=1)


def rising(points):
    """Points by value, null first, so that a date's greatest value comes last."""
    return sorted(points, key=lambda p: (p[1] is not None, p[1] or 0.0))


def answer(points, start, end, calendar, fill, freq, conv):
    """One series through range, calendar, fill and frequency conversion."""
    values = {}
    for d, v in rising(points):
        if d is not None and start <= d <= end and (calendar == "all_days" or d.weekday() < 5):
            values[d] = v
    if not values:
        return []
    days, d = [], min(values)
    while d <= max(values):
        if calendar == "all_days" or d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    vals = [values.get(d) for d in days]
    if fill == "forward":
        last = None
        for i, v in enumerate(vals):
            last = v if v is not None else last
            vals[i] = last
    elif fill == "backward":
        nxt = None
        for i in range(len(vals) - 1, -1, -1):
            nxt = vals[i] if vals[i] is not None else nxt
            vals[i] = nxt
    elif fill == "zero":
        vals = [0.0 if v is None else v for v in vals]
    if freq == "day":
        return list(zip(days, vals))
    buckets = {}
    for d, v in zip(days, vals):
        buckets.setdefault(_bucket(d, freq), []).append(v)
    out = []
    for b, vs in buckets.items():
        have = [v for v in vs if v is not None]
        if not have:
            out.append((b, None))
        elif conv == "last":
            out.append((b, have[-1]))
        elif conv == "first":
            out.append((b, have[0]))
        elif conv == "mean":
            out.append((b, sum(have) / len(have)))
        else:
            out.append((b, sum(have)))
    return out


def run_requests(folder):
    landing = load(folder, "landing")
    good = [r for r in distinct_rows(landing) if status(r["body"]) == "good"]
    last = {}
    for r in good:
        k = (r["request_id"], r["page_ref"])
        last[k] = max(last.get(k, r["landed_at"]), r["landed_at"])
    recs = [
        r
        for r in records(landing)
        if r["points"] is not None and _utc(last[(r["request_id"], r["page_ref"])]) == r["landed_at"]
    ]
    chosen = latest(recs, lambda r: (r["request_id"], r["expression"]))
    specs = {}
    for q in load(folder, "series_requests"):
        k = (q["request_id"], q["expression"])
        if k not in specs:
            end = q["end_date"] or _utc_date(q["requested_at"])
            specs[k] = (q["start_date"], end, q["calendar"], q["nan_treatment"], q["frequency"], q["conversion"])
    out = []
    for k, spec in specs.items():
        r = chosen.get(k)
        if r is None:
            continue
        for d, v in answer(r["points"], *spec):
            out.append((k[0], k[1], d, v))
    return out


KEY = __import__("re").compile(r"^DB\(([^,()]+),([^,()]+),([^,()]+)\)$")


def key_parts(expression):
    """(cid, xcat, ticker, metric) of a key; xcat None without an underscore."""
    m = KEY.match(expression or "")
    if not m:
        return None, None, None, None
    ticker, metric = m.group(2), m.group(3)
    cid, _, xcat = ticker.partition("_")
    return cid, (xcat if "_" in ticker else None), ticker, metric


def incoming_latest(folder):
    """Per expression the latest record with data, one point a date (the greatest)."""
    recs = [r for r in records(load(folder, "landing")) if r["points"] is not None]
    out = {}
    for e, r in latest(recs, lambda r: r["expression"]).items():
        pts = {}
        for d, v in rising(r["points"]):
            if d is not None:
                pts[d] = v
        out[e] = pts
    return out


def upsert_landings(folder, old_rows):
    """``old_rows``: (expression, real_date, value) of the deduplicated store."""
    incoming = incoming_latest(folder)
    rows = [(e, d, v) for e, d, v in old_rows if e not in incoming]
    rows += [(e, d, v) for e, pts in incoming.items() for d, v in pts.items()]
    return [(e, d, v, *key_parts(e)) for e, d, v in rows]
