"""Jobs that read and write exchange files: wide ticker CSVs, per-series CSVs, JSON.

Writers put their files in the folder given (or a fresh folder under the shared
checkpoint location) and return what they wrote, read back from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelforge.functions.keys import DEFAULT_GROUP, flat_file_path, format_expression, wide_file_path
from panelforge.operators import answer, audit, exchange, records as rec
from panelforge.operators.reshape import to_nested as nest
from panelforge.operators.store import STORE_COLUMNS, with_key_parts
from panelforge.plans.common import chosen_request, pages, persisted, store
from panelforge.session import fresh_folder
from panelforge.sinks import store as sink
from panelforge.sinks.files import read_json_records, write_json_records
from panelforge.sinks.named_files import read_text_files, write_named_files
from panelforge.sinks.summary import read_summary, write_summary as save_summary
from panelforge.sources.pages import series_records
from panelforge.sources.tables import Tables

FILE_STATS = "file STRING, header STRING, n_lines BIGINT, first_date DATE, last_date DATE"


def read_wide_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Long rows of landed wide CSV ticker files, each line read with its own file's header."""
    lines = Tables(spark, folder).csv_lines
    return exchange.read_wide_lines(lines).select("ticker", "metric", "real_date", "value", "file_path")


def summarize_exchange_folder(spark: SparkSession, folder: str, summary_root: str | None = None) -> DataFrame:
    """Per ticker file of the exchange folder: path, date span, metrics, column count, keys.

    The summary is also saved under a run timestamp when it has rows.
    """
    summary = exchange.summarize_files(Tables(spark, folder).csv_lines)
    save_summary(
        spark,
        summary.select("ticker", "start_date", "end_date", "metrics", "n_cols", "expressions"),
        summary_root or fresh_folder(spark, "summaries"),
    )
    return summary


def import_exchange_csv(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Merge every series of the landed wide CSV files into the store.

    Each header metric of a file is one incoming series (``DB(MACRO,<ticker>,<metric>)``)
    replacing that series' stored history; a header-only file brings empty series,
    which erase. If two files carry the same series, the greater file path wins.
    """
    t = Tables(spark, folder)
    lines = exchange.ticker_files(t.csv_lines)
    head = exchange.headers(lines).select("file_path", "ticker", F.explode("metrics").alias("metric"))
    keyed = head.select("file_path", format_expression("ticker", "metric", DEFAULT_GROUP).alias("expression"))
    winner = keyed.groupBy("expression").agg(F.max("file_path").alias("file_path"))
    long = exchange.read_wide_lines(t.csv_lines).select(
        format_expression("ticker", "metric", DEFAULT_GROUP).alias("expression"), "real_date", "value", "file_path", "line_no"
    )
    chosen = long.join(winner, ["expression", "file_path"], "left_semi").where(F.col("real_date").isNotNull())
    rows = chosen.groupBy("expression", "real_date").agg(F.max_by("value", "line_no").alias("value"))
    path = store_path or fresh_folder(spark, "store")
    with persisted(rows) as incoming:
        sink.overwrite_with_series(spark, path, store(t), t.registry, incoming, winner.select("expression"))
    return with_key_parts(sink.read_store(spark, path).select("expression", "real_date", "value")).select(*STORE_COLUMNS)


def _ticker_metrics(t: Tables) -> DataFrame:
    """Per ticker with a category: its xcat and sorted metrics from store and registry."""
    both = t.store_points.select("ticker", "xcat", "metric").unionByName(t.registry.select("ticker", "xcat", "metric"))
    return (
        both.where(F.col("ticker").isNotNull() & F.col("metric").isNotNull())
        .groupBy("ticker")
        .agg(F.max("xcat").alias("xcat"), F.sort_array(F.collect_set("metric")).alias("metrics"))
    )


def _wide_stats(spark: SparkSession, root: str) -> DataFrame:
    """Read written wide files back: path, header, data lines and date span per file."""
    files = read_text_files(spark, root)
    lines = F.split(F.regexp_replace("content", r"\n$", ""), "\n")
    data = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    dates = F.transform(data, lambda x: F.to_date(F.substring(x, 1, 10)))
    return files.select(
        F.col("path").alias("file"),
        F.get(lines, 0).alias("header"),
        F.size(data).cast("long").alias("n_lines"),
        F.array_min(dates).alias("first_date"),
        F.array_max(dates).alias("last_date"),
    )


def write_wide_csv(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Export the store as one wide CSV per ticker at ``<xcat>/<ticker>.csv``.

    Tickers without a category are not written; they are listed in
    ``_unplaced`` (Parquet) under the target folder. Returns per file its relative
    path, header, number of data lines and first and last date, read back.
    """
    t = Tables(spark, folder)
    target = root or fresh_folder(spark, "wide")
    metrics = _ticker_metrics(t)
    metrics.where(F.col("xcat").isNull()).select("ticker").write.mode("overwrite").parquet(f"{target}/_unplaced")
    placed = metrics.where(F.col("xcat").isNotNull())
    rows = store(t, "real_date").where(F.col("xcat").isNotNull() & F.col("ticker").isNotNull())
    texts = exchange.wide_file_texts(rows.select("expression", "ticker", "metric", "real_date", "value"), placed)
    write_named_files(spark, texts.select(wide_file_path("xcat", "ticker").alias("path"), "content"), target)
    return _wide_stats(spark, target)


def write_series_csv(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Export every stored or registered series as ``<expression>.csv`` (``real_date,value``)."""
    t = Tables(spark, folder)
    target = root or fresh_folder(spark, "series")
    keys = t.store_points.select("expression").unionByName(t.registry.select("expression")).distinct()
    texts = exchange.series_file_texts(store(t).select("expression", "real_date", "value"), keys)
    write_named_files(spark, texts.select(flat_file_path("expression").alias("path"), "content"), target)
    stats = _wide_stats(spark, target)
    return stats.join(texts.select("expression", flat_file_path("expression").alias("file")), "file").select(
        "expression", "file", "n_lines", "first_date", "last_date"
    )


def write_manifest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the wide files, and next to them which of them holds each series with a category."""
    t = Tables(spark, folder)
    target = root or fresh_folder(spark, "wide")
    write_wide_csv(spark, folder, target)
    both = t.store_points.select("expression", "ticker", "xcat").unionByName(t.registry.select("expression", "ticker", "xcat"))
    series = both.where(F.col("xcat").isNotNull()).groupBy("expression").agg(F.max("ticker").alias("ticker"))
    placed = _ticker_metrics(t).select("ticker", wide_file_path("xcat", "ticker").alias("file"))
    manifest = series.join(placed, "ticker").select("expression", "file")
    manifest.write.mode("overwrite").parquet(f"{target}/_manifest")
    return spark.read.parquet(f"{target}/_manifest")


def write_summary(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Save the store summary under a run-stamped underscore folder and read it back."""
    t = Tables(spark, folder)
    summary = audit.summarize(audit.series_spans(t.store_points, t.registry)).select(
        "ticker", "start_date", "end_date", "metrics", "n_cols", "expressions"
    )
    written = save_summary(spark, summary, root or fresh_folder(spark, "summaries"))
    if written is None:
        return summary.limit(0)
    return read_summary(spark, written)


def to_nested(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every stored or registered series as one JSON record with sorted points, read back."""
    t = Tables(spark, folder)
    nested = nest(store(t).select("expression", "real_date", "value"), t.registry.select("expression"))
    target = path or fresh_folder(spark, "nested")
    write_json_records(nested, target)
    return read_json_records(spark, target, "expression STRING, points ARRAY<STRUCT<real_date: DATE, value: DOUBLE>>")


def _received(t: Tables, request_id: str | None) -> DataFrame:
    request = chosen_request(t, request_id)
    parsed = pages(t, request)
    specs = answer.request_specs(t.series_requests).join(request, "request_id", "left_semi")
    return answer.received_series(series_records(answer.last_landings(parsed)), specs)


def _wide_for_request(spark: SparkSession, t: Tables, request_id: str | None, root: str, drop_na: bool = False) -> DataFrame:
    """Write the touched tickers' merged wide files; return the received expressions."""
    with persisted(_received(t, request_id)) as received:
        return _write_wide(spark, t, received, root, drop_na)


def _write_wide(spark: SparkSession, t: Tables, received: DataFrame, root: str, drop_na: bool) -> DataFrame:
    rows, keys = rec.incoming_series(received)
    # The keys are read back from disk, so they outlive the received records.
    keys.write.mode("overwrite").parquet(f"{root}/_received")
    keys = with_key_parts(spark.read.parquet(f"{root}/_received"))
    placed_keys = keys.where(F.col("xcat").isNotNull())
    keys.where(F.col("xcat").isNull()).select("expression").write.mode("overwrite").parquet(f"{root}/_unplaced")
    touched = placed_keys.select("ticker").distinct()
    old = store(t).join(touched, "ticker", "left_semi").select("expression", "real_date", "value", "ticker", "metric", "xcat")
    # A received metric replaces the ticker's stored one whatever the groups of their keys.
    kept = old.join(placed_keys.select("ticker", "metric"), ["ticker", "metric"], "left_anti")
    new = with_key_parts(rows.join(placed_keys.select("expression"), "expression", "left_semi")).select(
        "expression", "real_date", "value", "ticker", "metric", "xcat"
    )
    merged = kept.unionByName(new)
    metrics = (
        merged.select("ticker", "xcat", "metric")
        .unionByName(placed_keys.select("ticker", "xcat", "metric"))
        .groupBy("ticker")
        .agg(F.max("xcat").alias("xcat"), F.sort_array(F.collect_set("metric")).alias("metrics"))
    )
    texts = exchange.wide_file_texts(merged.select("expression", "ticker", "metric", "real_date", "value"), metrics, drop_na)
    write_named_files(spark, texts.select(wide_file_path("xcat", "ticker").alias("path"), "content"), root)
    return keys


def _saved_series(spark: SparkSession, root: str) -> DataFrame:
    """(ticker, metric) pairs found in written wide files: file ticker and header metrics."""
    files = read_text_files(spark, root)
    header = F.split(F.regexp_replace(F.get(F.split("content", "\n"), 0), r"\r$", ""), ",", -1)
    ticker = F.regexp_replace(F.regexp_extract("path", r"([^/]*)$", 1), r"\.csv$", "")
    per_file = files.select(ticker.alias("ticker"), F.slice(header, 2, F.greatest(F.size(header) - 1, F.lit(0))).alias("metrics"))
    return per_file.select("ticker", F.explode("metrics").alias("metric"))


def _not_saved(keys: DataFrame, saved: DataFrame) -> DataFrame:
    """Received keys whose (ticker, metric) is in no written file; the group is not compared."""
    return keys.join(saved, (keys["ticker"] == saved["ticker"]) & (keys["metric"] == saved["metric"]), "left_anti")


def query_series_wide_files(
    spark: SparkSession, folder: str, request_id: str | None = None, root: str | None = None, drop_na: bool = False
) -> DataFrame:
    """Save one request's series as merged wide ticker files; return the manifest.

    With ``drop_na`` the files leave out dates on which every metric is null.

    Fails when a received series with a category was not saved. Series whose ticker
    has no category are not written and are listed in ``_unplaced``.
    """
    t = Tables(spark, folder)
    target = root or fresh_folder(spark, "wide")
    keys = _wide_for_request(spark, t, request_id, target, drop_na)
    placed = keys.where(F.col("xcat").isNotNull())
    unsaved = _not_saved(placed, _saved_series(spark, target)).limit(5).collect()
    if unsaved:
        raise sink.UnsavedSeriesError("series not saved: " + ", ".join(r.expression for r in unsaved))
    manifest = placed.select("expression", wide_file_path("xcat", "ticker").alias("file"))
    manifest.write.mode("overwrite").parquet(f"{target}/_manifest")
    return spark.read.parquet(f"{target}/_manifest")


def unsaved_expressions(spark: SparkSession, folder: str, request_id: str | None = None, root: str | None = None) -> DataFrame:
    """Received series of one request that its wide files do not hold after the write."""
    t = Tables(spark, folder)
    target = root or fresh_folder(spark, "wide")
    keys = _wide_for_request(spark, t, request_id, target)
    return _not_saved(keys, _saved_series(spark, target)).select("expression")


def query_series_flat_files(
    spark: SparkSession, folder: str, request_id: str | None = None, root: str | None = None
) -> DataFrame:
    """Save one request's series as ``<expression>.csv`` files; return the manifest."""
    t = Tables(spark, folder)
    target = root or fresh_folder(spark, "series")
    with persisted(_received(t, request_id)) as received:
        rows, keys = rec.incoming_series(received)
        texts = exchange.series_file_texts(rows, keys)
        write_named_files(spark, texts.select(flat_file_path("expression").alias("path"), "content"), target)
        manifest = keys.select("expression", flat_file_path("expression").alias("file"))
        manifest.write.mode("overwrite").parquet(f"{target}/_manifest")
    return spark.read.parquet(f"{target}/_manifest")

