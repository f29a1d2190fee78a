"""Streams over a landing table of several part files give what the batch jobs give."""

from __future__ import annotations

import shutil

import pytest
from oracle import diff

from panelforge.plans import files, landing


@pytest.fixture(scope="module")
def parts(spark, small, tmp_path_factory):
    """The smallest tables with ``landing`` as a folder of three part files."""
    folder = tmp_path_factory.mktemp("parts")
    spark.read.parquet(f"{small}/landing.parquet").repartition(3).write.parquet(f"{folder}/landing.parquet")
    shutil.copy(f"{small}/store_points.parquet", folder)
    return str(folder)


def test_revisions_by_plain_rules(spark, folder):
    latest = {r.expression: r for r in landing.latest_series_versions(spark, folder).collect()}
    old: dict[tuple, float | None] = {}
    from panelforge.plans.views import dedupe_store

    for r in dedupe_store(spark, folder).collect():
        if r.expression in latest:
            old[r.expression, r.real_date] = r.value
    stored = {e for e, _ in old}
    new = {(r.expression, r.real_date): r.value for r in landing.to_long(spark, folder).collect() if r.expression in stored and r.real_date}
    want = {k: "added" if k not in old else "removed" if k not in new else "changed" for k in old | new if k not in old or k not in new or old[k] != new[k]}
    got = landing.revision_report(spark, folder).collect()
    assert len(got) == len(want) and {(r.expression, r.real_date): r.change for r in got} == want


def test_manifest_names_written_files(spark, folder, tmp_path):
    named = files.write_manifest(spark, folder, str(tmp_path)).collect()
    assert len({r.expression for r in named}) == len(named) > 0
    assert all((tmp_path / r.file).is_file() for r in named)
