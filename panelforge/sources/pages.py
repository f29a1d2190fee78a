"""Landed response pages: parse, label, and flatten to instruments and series records.

A landing row holds one page of a response as JSON text. Pages are parsed once, in
the scan stage, with an explicit schema; nothing is shuffled until a later operator
needs to group. A page is labelled

* ``good``       - one complete JSON object with an ``instruments`` array, and in every
                   instrument the first attribute's ``time-series`` is null or a list of
                   ``[date text, number or null]`` pairs;
* ``no_content`` - otherwise, a complete object whose ``info.code`` is 204 (number or text);
* ``invalid``    - everything else: truncated text, ``{}``, other codes, malformed series.

Only ``attributes[0]`` of an instrument carries its series; later attributes are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from panelforge.functions.dates import parse_date

GOOD, NO_CONTENT, INVALID = "good", "no_content", "invalid"

# Only the outline of a page is read with types. The rest stays JSON text, so that a field of
# an unexpected type, or a malformed later attribute, does not spoil the page.
INSTRUMENT = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("instrument-name", T.StringType()),
        T.StructField("attributes", T.ArrayType(T.StringType())),
    ]
)
PAGE = T.StructType([T.StructField("instruments", T.ArrayType(INSTRUMENT)), T.StructField("links", T.StringType())])
CORRUPT = T.StructField("_corrupt_record", T.StringType())
OUTLINE = T.StructType([T.StructField("pages", T.ArrayType(PAGE)), CORRUPT])
ATTRIBUTE = T.StructType(
    [
        T.StructField("expression", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("time-series", T.ArrayType(T.StringType())),
        CORRUPT,
    ]
)
INFO = T.StructType([T.StructField("pages", T.ArrayType(T.StructType([T.StructField("info", T.StringType())]))), CORRUPT])
PAGE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowNonNumericNumbers": "true",
}
# A pair of date text and number or null, as the JSON reader writes it.
PAIR = r'^\["(?:[^"\\]++|\\.)*+",(?:null|-?[0-9][0-9.eE+-]*)\]$'

POINT = T.StructType([T.StructField("real_date", T.DateType()), T.StructField("value", T.DoubleType())])

LANDING_KEY = ["request_id", "page_ref", "group_id", "landed_at", "page_hash"]


def _whole(body: Column, schema: T.StructType) -> Column:
    """The body read as the only element of a list, so that nothing may follow the object."""
    return F.from_json(F.concat(F.lit('{"pages":['), body, F.lit("]}")), schema, PAGE_OPTIONS)


def _is_one_object(read: Column) -> Column:
    return read["_corrupt_record"].isNull() & (F.size(read["pages"]) == 1)


def parse_pages(landing: DataFrame) -> DataFrame:
    """One row per landing row with its status, instruments (good pages) and next link.

    Columns: request_id, page_ref, group_id, landed_at, page_hash, status, next_ref,
    instruments. An instrument has its item, name, number of attributes and ``first``, the
    first attribute, whose series is a list of pairs in JSON. ``page_hash`` is a hash of the
    body, so that exact repeats can be found later from small columns instead of shuffling
    the bodies. Pages are megabytes long and many lie in one part of a file, so they are dealt out
    before they are parsed.
    """
    # As a value, the token NaN is a null; written as null it can't be taken for a text.
    landing = landing.repartition(4 * landing.sparkSession.sparkContext.defaultParallelism)
    plain = F.when(F.contains("body", F.lit("NaN")), F.regexp_replace("body", r'(?<!\\)"\s*,\s*NaN\s*\]', '",null]')).otherwise(F.col("body"))
    starts = F.col("body").rlike(r"^\s*\{")
    outline = landing.select(
        "request_id",
        "page_ref",
        "group_id",
        "landed_at",
        F.xxhash64("body", F.length("body")).alias("page_hash"),
        F.when(starts, _whole(plain, OUTLINE)).alias("read"),
        F.when(starts, F.col("body")).alias("body"),
    )
    page = F.get(F.col("read.pages"), 0)

    def instrument(i: Column) -> Column:
        return F.struct(
            i["item"].try_cast("bigint").alias("item"),
            i["instrument-name"].alias("instrument-name"),
            F.greatest(F.coalesce(F.size(i["attributes"]), F.lit(0)), F.lit(0)).alias("n_attributes"),
            F.from_json(F.get(i["attributes"], 0), ATTRIBUTE, PAGE_OPTIONS).alias("first"),
        )

    parsed = outline.select(
        "request_id",
        "page_ref",
        "group_id",
        "landed_at",
        "page_hash",
        "body",
        _is_one_object(F.col("read")).alias("complete"),
        F.transform(page["instruments"], instrument).alias("instruments"),
        page["links"].alias("links"),
    )

    def series_ok(i: Column) -> Column:
        pairs = F.forall(i["first"]["time-series"], lambda p: F.coalesce(p.rlike(PAIR), F.lit(False)))
        return F.coalesce(i["first"]["_corrupt_record"].isNull() & F.coalesce(pairs, F.lit(True)), F.lit(True))

    good = F.coalesce(F.col("complete") & F.forall("instruments", series_ok), F.lit(False))
    info = _whole(F.col("body"), INFO)
    no_content = _is_one_object(info) & (F.get_json_object(F.get(info["pages"], 0)["info"], "$.code") == "204")
    # Tied to the task that parses the page, so that a choice by status can't be moved before the dealing,
    # where few tasks would parse all pages to make it.
    status = F.when(F.spark_partition_id() >= 0, F.when(good, GOOD).when(no_content, NO_CONTENT).otherwise(INVALID))
    labelled = parsed.withColumn("status", status)
    is_good = F.col("status") == GOOD
    return labelled.select(
        "request_id",
        "page_ref",
        "group_id",
        "landed_at",
        "page_hash",
        "status",
        F.when(is_good, F.get_json_object("links", "$[1].next")).alias("next_ref"),
        F.when(is_good, F.col("instruments")).alias("instruments"),
    )


def pair_date(pair: Column) -> Column:
    """The date text of a landed pair, which is JSON such as ``["20240102",1.5]``."""
    return F.split_part(pair, F.lit('"'), F.lit(2))


def pair_value(pair: Column) -> Column:
    """The number of a landed pair; null for null."""
    return F.btrim(F.substring_index(pair, '"', -1), F.lit(",]")).try_cast("double")


def good_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("status") == GOOD)


def classify_responses(pages: DataFrame) -> DataFrame:
    """Label every distinct landing row (exact repeats once) as good, no_content or invalid."""
    return (
        pages.select(*LANDING_KEY, "status")
        .dropDuplicates(LANDING_KEY)
        .select("request_id", "page_ref", "landed_at", "status")
    )


def read_responses(pages: DataFrame) -> DataFrame:
    """Every instrument of every distinct good page, with the page it came from."""
    return (
        good_pages(pages)
        .select(*LANDING_KEY, F.posexplode("instruments").alias("pos", "inst"))
        .select(
            *LANDING_KEY,
            "pos",
            F.col("inst.item").alias("item"),
            F.col("inst.`instrument-name`").alias("instrument_name"),
            F.col("inst.n_attributes").alias("n_attributes"),
        )
        .dropDuplicates([*LANDING_KEY, "pos"])
        .select(
            "request_id",
            "page_ref",
            "group_id",
            "landed_at",
            "item",
            "instrument_name",
            "n_attributes",
        )
    )


def series_records(pages: DataFrame, keep_raw_dates: bool = False) -> DataFrame:
    """One row per instrument of good series pages (catalogue pages excluded).

    Columns: request_id, page_ref, landed_at, page_hash, pos, expression, message,
    has_series (time-series not null), n_points, n_null and points, an array of
    (real_date, value) in landed order with dates parsed and NaN read as null. With
    ``keep_raw_dates`` the raw date texts are kept in ``date_texts``.
    Exact repeats of a landing row are not removed here.
    """
    # Only good pages have instruments. A filter on the status, or one that Spark derives from a
    # plain column to explode, would be moved before the parsing and parse every page again.
    instruments = F.coalesce("instruments", F.array())
    exploded = (
        pages.where(F.col("group_id").isNull())
        .select("request_id", "page_ref", "landed_at", "page_hash", F.posexplode(instruments).alias("pos", "inst"))
        .where("inst.n_attributes > 0")
    )
    attr = F.col("inst.first")
    raw = attr["time-series"]
    points = F.transform(raw, lambda p: F.struct(parse_date(pair_date(p)).alias("real_date"), pair_value(p).alias("value")))
    cols = [
        "request_id",
        "page_ref",
        "landed_at",
        "page_hash",
        "pos",
        attr["expression"].alias("expression"),
        attr["message"].alias("message"),
        raw.isNotNull().alias("has_series"),
        F.size(raw).cast("long").alias("_size"),
        points.alias("points"),
    ]
    if keep_raw_dates:
        cols.append(F.transform(raw, pair_date).alias("date_texts"))
    out = exploded.select(*cols)
    return out.select(
        "*",
        F.when(F.col("has_series"), F.col("_size")).alias("n_points"),
        F.when(F.col("has_series"), F.size(F.filter("points", lambda x: x["value"].isNull())).cast("long")).alias("n_null"),
    ).drop("_size")


def extract_series(pages: DataFrame) -> DataFrame:
    """The series record of each instrument of distinct good series pages."""
    return (
        series_records(pages)
        .dropDuplicates(["request_id", "page_ref", "landed_at", "page_hash", "pos"])
        .select(
            "request_id",
            "page_ref",
            "landed_at",
            "expression",
            "message",
            F.when(F.col("has_series"), F.col("points")).cast(T.ArrayType(POINT)).alias("points"),
        )
    )


def catalogue_entries(pages: DataFrame) -> DataFrame:
    """Entries (group_id, page_ref, item, ticker) of good catalogue pages.

    A (group_id, page_ref) landed several times counts once: its latest landing.
    Catalogue pages are small (one row per ticker of a group), so a window suffices.
    """
    latest = Window.partitionBy("group_id", "page_ref").orderBy(F.col("landed_at").desc(), F.col("page_hash").desc())
    chosen = (
        good_pages(pages)
        .where(F.col("group_id").isNotNull())
        .select("group_id", "page_ref", "landed_at", "page_hash", "instruments")
        .withColumn("_rn", F.row_number().over(latest))
        .where(F.col("_rn") == 1)
    )
    return chosen.select("group_id", "page_ref", F.explode("instruments").alias("inst")).select(
        "group_id",
        "page_ref",
        F.col("inst.item").alias("item"),
        F.col("inst.`instrument-name`").alias("ticker"),
    )


def catalogue_groups(pages: DataFrame) -> DataFrame:
    """Distinct group_id values with at least one good catalogue page."""
    return good_pages(pages).where(F.col("group_id").isNotNull()).select("group_id").distinct()
