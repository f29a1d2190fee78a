"""Exchange files: written files read back equal the store; headers stay per file."""

from __future__ import annotations

import os

from oracle import _norm
from pyspark.sql import functions as F

from panelforge.operators import exchange
from panelforge.plans import files
from panelforge.session import fresh_folder


def rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def test_series_files_hold_non_null_values_in_date_order(spark, small):
    root = fresh_folder(spark, "series-test")
    out = files.write_series_csv(spark, small, root).collect()
    assert out
    sample = sorted(out, key=lambda r: -r.n_lines)[0]
    with open(os.path.join(root.replace("file:", ""), sample.file)) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "real_date,value"
    dates = [line.split(",")[0] for line in lines[1:]]
    assert dates == sorted(dates) and len(dates) == sample.n_lines


def test_lines_follow_their_own_header(spark):
    # made up for the test: two files list the same metrics in different orders
    lines = spark.createDataFrame(
        [
            ("/x/A/T1_A.csv", 1, "real_date,grading,value"),
            ("/x/A/T1_A.csv", 2, "2024-01-02,1,10.5\r"),
            ("/x/B/T2_B.csv", 1, "real_date,value,grading"),
            ("/x/B/T2_B.csv", 2, "2024-01-02,20.5,"),
            ("/x/B/T2_B.csv", 3, "2024-01-03,,"),
            ("/x/summary_2024.csv", 1, "ticker,path"),
            ("/x/C/T3_C.v2.csv", 1, "real_date,value"),
        ],
        "file_path string, line_no long, line string",
    )
    got = sorted((r.ticker, r.metric, str(r.real_date), r.value) for r in exchange.read_wide_lines(lines).collect())
    assert got == [
        ("T1_A", "grading", "2024-01-02", 1.0),
        ("T1_A", "value", "2024-01-02", 10.5),
        ("T2_B", "grading", "2024-01-02", None),
        ("T2_B", "grading", "2024-01-03", None),
        ("T2_B", "value", "2024-01-02", 20.5),
        ("T2_B", "value", "2024-01-03", None),
    ]
    summary = {r.ticker: r for r in exchange.summarize_files(lines).collect()}
    assert set(summary) == {"T1_A", "T2_B", "T3_C.v2"}
    assert summary["T3_C.v2"].start_date is None and summary["T3_C.v2"].n_cols == 2


def test_flat_files_manifest_names_every_received_series(spark, small):
    root = fresh_folder(spark, "flat-test")
    manifest = files.query_series_flat_files(spark, small, root=root).collect()
    for r in manifest:
        assert r.file == r.expression + ".csv"
        assert os.path.exists(os.path.join(root.replace("file:", ""), r.file))


def test_the_default_key_fills_a_shared_column(spark):
    """Made-up keys of two groups that share ticker and metric."""
    from panelforge.operators.exchange import wide_file_texts
    from panelforge.operators.reshape import to_wide

    points = [("MACRO", "value", 1, 2.0), ("ALT", "value", 1, 9.0), ("MACRO", "value", 2, None), ("ALT", "value", 2, 9.0), ("ALT", "value", 3, 4.0), ("OLD", "value", 3, 5.0)]
    rows = spark.createDataFrame(points, "grp string, metric string, day int, value double")
    rows = rows.selectExpr("concat('DB(', grp, ',USD_X,', metric, ')') as expression", "'USD_X' as ticker", "metric", "make_date(2024, 1, day) as real_date", "value")
    assert [r.value for r in to_wide(rows, ["value"]).orderBy("real_date").collect()] == [2.0, None, 5.0]
    metrics = spark.createDataFrame([("USD_X", "X", ["value"])], "ticker string, xcat string, metrics array<string>")
    lines = ["real_date,value", "2024-01-01,2.0", "2024-01-02,", "2024-01-03,5.0"]
    assert wide_file_texts(rows, metrics).first().content.splitlines() == lines
    assert wide_file_texts(rows, metrics, drop_na=True).first().content.splitlines() == lines[:2] + lines[3:]


def test_summaries_keep_any_name(spark, tmp_path):
    """Made-up metric names with separators and quotes."""
    from panelforge.sinks.summary import read_summary, write_summary

    lists = [["a|b", 'say "x"', "c,d\\e"], []]
    schema = "ticker string, start_date date, end_date date, metrics array<string>, n_cols long, expressions array<string>"
    summary = spark.createDataFrame([(f"T{i}", None, None, x, 1, x) for i, x in enumerate(lists)], schema)
    back = read_summary(spark, write_summary(spark, summary, str(tmp_path)))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, summary.collect()))
    assert write_summary(spark, summary.limit(0), str(tmp_path)) is None


def test_long_saved_file_is_not_copied_for_each_line(spark):
    n = 60_000  # each line with the whole file would be 60 GB
    lines = F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.concat(F.date_add(F.lit("1900-01-01"), i), F.lit(","), i, F.lit(",")))
    made = spark.range(1).select(F.lit("A/USD_A.csv").alias("path"), F.concat_ws("\n", F.lit("real_date,value,grading"), lines).alias("content"))
    got = exchange.read_saved_files(made).groupBy("expression").agg(F.count("*"), F.sum("value")).collect()
    assert sorted(map(tuple, got)) == [("DB(MACRO,USD_A,grading)", n, None), ("DB(MACRO,USD_A,value)", n, n * (n + 1) / 2)]
