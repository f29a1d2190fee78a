"""Wide CSV exchange files: lines to long rows, and long rows to file texts.

A wide file ``<xcat>/<ticker>.csv`` has the header ``real_date,<metrics>`` and one
line ``yyyy-MM-dd,<cells>`` per date, an empty cell meaning null. Files in one folder
may list different metrics in different orders, so every line is read against its
own file's header (a plain CSV reader would take one header for all files and put
values under the wrong metric).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from panelforge.functions.dates import format_date
from panelforge.functions.keys import expression_parts, file_name_of, format_expression, key_from_file_name
from panelforge.functions.values import nan_to_null
from panelforge.operators.reshape import own_key

SUMMARY_PREFIX = "summary_"


def text_to_lines(files: DataFrame) -> DataFrame:
    """Whole files ``(file_path, content)`` to numbered lines ``(file_path, line_no, line)``."""
    body = F.regexp_replace("content", r"\n$", "")
    return files.select("file_path", F.posexplode(F.split(body, "\n")).alias("_i", "line")).select(
        "file_path", (F.col("_i") + 1).cast("long").alias("line_no"), "line"
    )


def _cells(line: Column) -> Column:
    return F.split(F.regexp_replace(line, r"\r$", ""), ",", -1)


def ticker_files(lines: DataFrame) -> DataFrame:
    """Lines of ticker files only (summary files skipped), with the ticker of each file."""
    name = file_name_of("file_path")
    return lines.where(~name.startswith(SUMMARY_PREFIX)).withColumn("ticker", key_from_file_name(name))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_path, ticker, metrics`` (header names after real_date)."""
    first = lines.where(F.col("line_no") == 1)
    cells = _cells(F.col("line"))
    return first.select("file_path", "ticker", F.slice(cells, 2, F.greatest(F.size(cells) - 1, F.lit(0))).alias("metrics"))


def read_wide_lines(lines: DataFrame) -> DataFrame:
    """Long rows ``ticker, metric, real_date, value, file_path`` of wide file lines.

    Each data line is joined to its own file's header by ``file_path``; the cell at
    a header position belongs to that header's metric. All-null lines give rows with
    null values; header-only files give none.
    """
    files = ticker_files(lines)
    head = headers(files)
    data = files.where(F.col("line_no") > 1).select("file_path", "line_no", _cells(F.col("line")).alias("_cells"))
    paired = data.join(head, "file_path")
    exploded = paired.select(
        "file_path", "ticker", "line_no", "_cells", F.posexplode("metrics").alias("_pos", "metric")
    )
    cell = F.get(F.col("_cells"), F.col("_pos") + 1)
    value = nan_to_null(F.when(cell != "", cell).try_cast("double"))
    return exploded.select(
        "ticker",
        "metric",
        F.try_to_date(F.get(F.col("_cells"), 0), "yyyy-MM-dd").alias("real_date"),
        value.alias("value"),
        "file_path",
        "line_no",
    )


def read_saved_files(files: DataFrame) -> DataFrame:
    """Long rows ``file, expression, real_date, value`` of whole CSV files ``(path, content)``.

    A file named after a series key holds that series. Any other is a ticker's wide file, and
    each name in its own header is a metric. Summaries are skipped, empty cells are null, and
    files without data lines give no rows. A file is taken apart in its own row, so nothing is
    joined or shuffled.
    """
    name = file_name_of("path")
    key = key_from_file_name(name)
    _, series, _ = expression_parts(key)
    lines = F.filter(F.transform(F.split("content", "\n"), lambda x: F.regexp_replace(x, r"\r$", "")), lambda x: x != "")
    parted = files.where(~name.startswith(SUMMARY_PREFIX)).select("path", key.alias("key"), series.isNotNull().alias("flat"), lines.alias("lines"))
    metrics = F.slice(F.split(F.get("lines", 0), ",", -1), 2, F.greatest(F.size(F.split(F.get("lines", 0), ",", -1)) - 1, F.lit(0)))
    wide = F.transform(metrics, lambda m: format_expression(F.col("key"), m))
    data = F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))
    # Only the path and the names travel with each line; taken after the lines, the names would need the whole file again.
    named = parted.select("path", F.when(F.col("flat"), F.array("key")).otherwise(wide).alias("series"), data.alias("data"))
    rows = named.select("path", "series", F.explode("data").alias("line"))
    cells = rows.select("path", F.split("line", ",", -1).alias("cells"), F.posexplode("series").alias("at", "expression"))
    cell = F.get("cells", F.col("at") + 1)
    return cells.select(
        F.col("path").alias("file"),
        "expression",
        F.try_to_date(F.get("cells", F.lit(0)), "yyyy-MM-dd").alias("real_date"),
        nan_to_null(F.when(cell != "", cell).try_cast("double")).alias("value"),
    )


def summarize_files(lines: DataFrame, group: str = "MACRO") -> DataFrame:
    """Per ticker file: path, date span (all-null lines count), metrics, column count, keys."""
    files = ticker_files(lines)
    head = headers(files)
    dates = files.where(F.col("line_no") > 1).select(
        "file_path", F.try_to_date(F.get(_cells(F.col("line")), 0), "yyyy-MM-dd").alias("real_date")
    )
    spans = dates.groupBy("file_path").agg(F.min("real_date").alias("start_date"), F.max("real_date").alias("end_date"))
    metrics = F.sort_array("metrics")
    return head.join(spans, "file_path", "left").select(
        "ticker",
        F.col("file_path").alias("path"),
        "start_date",
        "end_date",
        metrics.alias("metrics"),
        (F.size("metrics") + 1).cast("long").alias("n_cols"),
        F.sort_array(F.transform(metrics, lambda m: format_expression(F.col("ticker"), m, group))).alias("expressions"),
    )


def _cell_text(v: Column) -> Column:
    return F.coalesce(v.cast("string"), F.lit(""))


def wide_file_texts(rows: DataFrame, metrics: DataFrame, drop_na: bool = False) -> DataFrame:
    """One row per ticker: ``xcat, ticker, header, n_lines, first_date, last_date, content``.

    ``rows`` holds ``expression, ticker, metric, real_date, value`` (one value per series
    and date); ``metrics`` holds ``ticker, xcat, metrics`` with the sorted metric list
    of every ticker to write, so a metric without rows still gets its column. With
    ``drop_na`` dates on which every metric is null have no line. Lines
    are built per (ticker, date), then gathered per ticker in date order: one file's
    worth, bounded by the calendar, never a whole category.
    """
    per_date = rows.groupBy("ticker", "real_date").agg(F.collect_list(F.struct("metric", own_key().alias("own"), "value")).alias("_cells"))
    with_header = per_date.join(metrics.select("ticker", "metrics"), "ticker")
    values = F.transform(
        "metrics",
        lambda m: F.array_max(F.transform(F.filter("_cells", lambda c: c["metric"] == m), lambda c: F.struct(c["own"], c["value"])))["value"],
    )
    dated = with_header.select("ticker", "real_date", values.alias("_values"))
    if drop_na:
        dated = dated.where(F.exists("_values", lambda v: v.isNotNull()))
    lines = dated.select(
        "ticker",
        "real_date",
        F.concat_ws(",", format_date("real_date"), F.concat_ws(",", F.transform("_values", _cell_text))).alias("line"),
    )
    gathered = lines.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("real_date", "line"))).alias("_lines"))
    header = F.concat_ws(",", F.lit("real_date"), F.concat_ws(",", "metrics"))
    files = metrics.join(gathered, "ticker", "left")
    body = F.coalesce(F.transform("_lines", lambda x: x["line"]), F.array().cast("array<string>"))
    return files.select(
        "xcat",
        "ticker",
        header.alias("header"),
        F.coalesce(F.size("_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.get("_lines", 0)["real_date"].alias("first_date"),
        F.get("_lines", F.size("_lines") - 1)["real_date"].alias("last_date"),
        F.concat(F.concat_ws("\n", F.concat(F.array(header), body)), F.lit("\n")).alias("content"),
    )


def series_file_texts(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per expression: ``expression, n_lines, first_date, last_date, content``.

    The file has the header ``real_date,value`` and one line per non-null value in
    date order; a key of ``keys`` without such rows gets a header-only file.
    """
    kept = rows.where(F.col("value").isNotNull() & F.col("real_date").isNotNull())
    gathered = kept.groupBy("expression").agg(
        F.sort_array(F.collect_list(F.struct("real_date", "value"))).alias("_pts")
    )
    files = keys.select("expression").distinct().join(gathered, "expression", "left")
    lines = F.coalesce(
        F.transform("_pts", lambda p: F.concat_ws(",", format_date(p["real_date"]), p["value"].cast("string"))),
        F.array().cast("array<string>"),
    )
    return files.select(
        "expression",
        F.coalesce(F.size("_pts"), F.lit(0)).cast("long").alias("n_lines"),
        F.get("_pts", 0)["real_date"].alias("first_date"),
        F.get("_pts", F.size("_pts") - 1)["real_date"].alias("last_date"),
        F.concat(F.concat_ws("\n", F.concat(F.array(F.lit("real_date,value")), lines)), F.lit("\n")).alias("content"),
    )
