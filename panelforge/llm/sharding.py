"""Shards of about equal bytes that keep documents of like metadata together.

The documents are points in a space of metadata: source, language and length. A k-d tree
cuts the space, along its widest dimension, at the weighted median of the bytes, and goes
on within both halves until each leaf holds the target bytes. Readers that want one source
or language then open few shards.

Medians are found by Spark: each pass counts the bytes in bins of every box that is to be cut,
and the next pass looks only into the bin that holds the median. The driver sees one row for
each box, never documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from panelforge.llm.stored import numbered, scratch, stored

BINS = 2048  # bins a box and pass
SLACK = 0.001  # bytes by which a cut may miss the median, as a part of a shard


def category_position(value: Column, tie: Column) -> Column:
    """A place from 0 to 2^62 for a label: equal labels lie together, in order of ``tie``."""
    return F.shiftleft(F.xxhash64(value).bitwiseAND(F.lit(0x3FFFFFFF)), 32) + _low(tie)


def amount_position(value: Column, tie: Column) -> Column:
    """A place from 0 to 2^62 for a non-negative number, by its logarithm."""
    scaled = F.least(F.floor(F.log2(value.cast("double") + 1) * F.lit(1 << 24)), F.lit((1 << 30) - 1))
    return F.shiftleft(scaled.cast("long"), 32) + _low(tie)


def _low(tie: Column) -> Column:
    return F.xxhash64(tie).bitwiseAND(F.lit(0xFFFFFFFF))


def split_evenly(points: DataFrame, dims: list[str], size: str, shards: int, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Add ``shard`` to ``points``: its place among ``shards`` boxes of near equal ``size``.

    ``points`` is a stored table. Every level of the tree is written by ``keep`` with the box
    of each row, so a pass costs about the same for a thousand boxes as for ten.
    """
    spark, placed = points.sparkSession, points.withColumn("shard", F.lit(0))
    leaves, spans = {0: shards}, []  # boxes still to be cut, each named by its first shard
    while leaves := {box: n for box, n in leaves.items() if n > 1}:
        ends = [f(d).alias(f"{f.__name__}_{d}") for d in dims for f in (F.min, F.max)]
        search = []
        for row in placed.groupBy("shard").agg(F.sum(size).alias("total"), *ends).collect():  # a row for each box
            widths = [row[f"max_{d}"] - row[f"min_{d}"] for d in dims]
            spans = spans or [max(w, 1) for w in widths]
            if n := leaves.get(row.shard):
                dim = max(range(len(dims)), key=lambda i: widths[i] / spans[i])
                low, high = row[f"min_{dims[dim]}"], row[f"max_{dims[dim]}"]
                search.append((row.shard, dim, low, _step(low, high), row.total * (n // 2) // n, int(SLACK * row.total / n)))
        cuts = [(box, dim, cut, leaves[box] // 2) for box, dim, cut in _medians(placed, dims, size, search)]
        if not cuts:  # no box with rows is left to cut
            break
        leaves = {start: n for box, _, _, half in cuts for start, n in ((box, half), (box + half, leaves[box] - half))}
        table = F.broadcast(spark.createDataFrame(cuts, "shard int, _dim int, _cut long, _half int"))  # a row for each box
        above = F.get(F.array(*dims), F.col("_dim")) >= F.col("_cut")
        placed = placed.join(table, "shard", "left").withColumn("shard", F.when(above, F.expr("shard + _half")).otherwise(F.col("shard")))
        placed = keep(placed.select(*points.columns, "shard"), "boxes")
    return placed


def _step(low: int, high: int) -> int:
    """The width of a bin, so that ``BINS`` of them reach from ``low`` to ``high``."""
    return (high - low) // BINS + 1


def _medians(placed: DataFrame, dims: list[str], size: str, search: list[tuple]) -> Iterator[tuple[int, int, int]]:
    """For each box, the value of its dimension below which the wanted bytes lie.

    ``search`` holds (box, dimension, lowest value, bin width, wanted bytes, bytes it may miss).
    """
    names = "shard int, _dim int, _low long, _step long, _want long, _slack long"
    while search:
        table = F.broadcast(placed.sparkSession.createDataFrame(search, names))  # a row for each box
        own = placed.join(table, "shard").withColumn("_value", F.get(F.array(*dims), F.col("_dim")))
        own = own.withColumn("_bin", F.expr("(_value - _low) div _step")).where(f"_value >= _low and _bin < {BINS}")
        bins = own.groupBy("shard", "_dim", "_want", "_slack", "_bin").agg(
            F.sum(size).alias("n"), F.min("_value").alias("first"), F.max("_value").alias("last")
        )
        upto = F.sum("n").over(Window.partitionBy("shard").orderBy("_bin"))  # BINS rows at most
        reached = bins.withColumn("upto", upto).where("upto >= _want").groupBy("shard", "_dim", "_want", "_slack")
        search = []
        for row in reached.agg(F.min_by(F.struct("n", "first", "last", "upto"), "_bin").alias("bin")).collect():  # a row for each box
            n, first, last, upto = row["bin"]
            missing = row["_want"] - (upto - n)
            if n <= row["_slack"] or first == last:
                yield row["shard"], row["_dim"], last + 1 if n - missing <= missing else first
            else:
                search.append((row["shard"], row["_dim"], first, _step(first, last), missing, row["_slack"]))


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", labels: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """Give every document a ``shard`` from 0 and a gapless ``slot`` in it.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus 8; a null text has none),
    ``text_crc32``, ``shard`` and ``slot``. The bytes of shards differ by about a
    thousandth, or by a document where a single one is larger. Nulls in ``labels`` count
    as one label. Rows that share a key lie in one place and are never cut apart. An empty
    table gives no rows.
    """
    words = F.coalesce(F.col(text), F.lit(""))
    size = (F.octet_length(words) + 8).cast("long")
    points = docs.select(
        F.col(key),
        size.alias("size"),
        F.crc32(words.cast("binary")).alias("text_crc32"),
        *(category_position(F.col(c), F.col(key)).alias(f"_{c}") for c in labels),
        amount_position(size, F.col(key)).alias("_size"),
    )
    with scratch(docs.sparkSession) as keep:
        boxes = split_evenly(keep(points, "points"), [*(f"_{c}" for c in labels), "_size"], "size", shards, keep)
        placed = stored(boxes.select(key, "size", "text_crc32", "shard"), "shards")
    return numbered(placed, "shard", [key, "text_crc32"], "slot")
