"""Jobs whose result a DuckDB statement can state, compared row for row."""

from __future__ import annotations

import pytest
from oracle import diff, duck, rows_of_duck, rows_of_spark

from panelforge.plans import audit, keys, landing, requests, views
from panelforge.plans.sql import oracle_names, oracle_text

WINDOW = {"start_date": "2020-01-25", "end_date": "2023-02-05"}  # as in the statements
OPTIONS = {"filter_dates": WINDOW, "ticker_panel": WINDOW}
MODULES = (views, audit, keys, landing, requests)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", oracle_names())
def test_job_matches_statement(spark, folder, name):
    got = rows_of_spark(job(name)(spark, folder, **OPTIONS.get(name, {})))
    want = rows_of_duck(duck(folder), oracle_text(name))
    assert not diff(got, want)
