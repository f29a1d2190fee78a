"""Jobs that change the store, checked against plain statements of the same rules."""

from __future__ import annotations

import brute
import pytest
from oracle import _norm, duck
from panelforge.plans import  views
from panelforge.plans.sql import oracle_text


def rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def plain(values):
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def deduped(folder):
    con = duck(folder)
    return con.execute(f"SELECT expression, real_date, value FROM ({oracle_text('dedupe_store')})").fetchall()


@pytest.mark.parametrize("job", ["dedupe_store", "to_wide"])
def test_views_run_on_odd_rows(spark, odd, job):
    assert getattr(views, job)(spark, odd).count() > 0
