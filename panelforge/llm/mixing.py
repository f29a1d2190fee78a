"""Mix sources to target weights by taking documents zero, one or more times.

Each source gets a target number of words. A document is to be taken ``target / size of
its source`` times, rarely a whole number. Pivotal rounding settles the fractions: two
documents are paired, and words are moved at random from one to the other until one of
them is taken a whole number of times. Every document keeps its expected number of copies,
and each move keeps the words of the pair, so a source ends near its target.

Spark deals the documents into cells. Each cell settles its own documents but for a few,
and a tree of further steps settles what the cells left over.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from panelforge.llm.stored import stored

CELL_ROWS = 2048  # documents settled together at first
FAN_IN = 32  # cells whose rest is settled together in the next step
HELD = 16  # short documents that each cell leaves to the end, where they fill small gaps


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float, source: str = "source", size: str = "size") -> DataFrame:
    """``source_size`` and ``target`` of every source.

    Sources are ordered by code point, null last, and take ``weights`` in turn, from the
    start again when they run out. Together they get ``share`` times all words. No target
    is above ``most`` times the size of its source; what is cut off there goes to the other
    sources by weight.
    """
    totals = stored(sizes.groupBy(source).agg(F.sum(size).alias("source_size")), "source-sizes")
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    weighed = totals.withColumn("_w", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("_cap", F.col("source_size") * float(most))
    # The level is the number of words for one unit of weight. If the sources that fill up
    # first, by words for their weight, are taken as full, the rest share what is left; the
    # highest level found in this way is the one at which all words are given out.
    filling = Window.orderBy(F.col("_cap") / F.col("_w"), F.col(source).asc_nulls_last())
    full = F.coalesce(F.sum("_cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("_w").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    leveled = weighed.withColumn("_all", F.sum("source_size").over(everything) * float(share)).withColumn("_level", (F.col("_all") - full) / rest)
    return leveled.withColumn("target", F.least("_cap", F.max("_level").over(everything) * F.col("_w"))).select(source, "source_size", "target")


def _pair_off(rows: list[dict]) -> None:
    """Settle ``rows`` two by two; at most one of them keeps a fraction."""
    one = None
    for two in rows:
        if one is None:
            one = two
            continue
        up = min((1 - one["part"]) * one["size"], two["part"] * two["size"])
        down = min(one["part"] * one["size"], (1 - two["part"]) * two["size"])
        moved = up if two["draw"] * (up + down) < down else -down
        one["part"] = _clean(one["part"] + moved / one["size"])
        two["part"] = _clean(two["part"] - moved / two["size"])
        one["touched"] = two["touched"] = True
        if one["part"] in (0.0, 1.0):
            one = two if two["part"] not in (0.0, 1.0) else None


def _finish(rows: list[dict]) -> None:
    """Settle all of ``rows``: each against all untouched documents that come after it.

    Those all have the same fraction, so one number stands for it. As the shortest come
    last, the words that stay missing or over in the end are those of a short document.
    """
    pool = sum(r["size"] for r in rows if not r["touched"])
    shared = next((r["part"] for r in rows if not r["touched"]), 0.0)
    for r in rows:
        if not r["touched"]:
            pool -= r["size"]
            r["part"] = shared
        up = min((1 - r["part"]) * r["size"], pool * shared)
        down = min(r["part"] * r["size"], pool * (1 - shared))
        if pool and up + down > 0:
            moved = up if r["draw"] * (up + down) < down else -down
            r["part"] = _clean(r["part"] + moved / r["size"])
            shared = _clean(shared - moved / pool)
        r["part"] = float(r["draw"] * 1e6 % 1 < r["part"])  # whole numbers stay as they are


def _clean(part: float) -> float:
    return 0.0 if part < 1e-9 else 1.0 if part > 1 - 1e-9 else part


def _settle_cells(last: bool):
    """Settle each run of rows with equal cell and source, also where it spans batches."""

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.to_dict("records"))
        out: list[dict] = []
        for _, run in groupby(rows, key=lambda r: (r["cell"], r["place"])):
            run = list(run)  # at most a few thousand rows: see CELL_ROWS and FAN_IN
            if last:
                _finish(run)
            else:
                held = sum(not r["touched"] for r in run[-HELD:])
                _pair_off(run[: len(run) - held])
            out += run
            if len(out) > 5000:
                yield pd.DataFrame(out)
                out = []
        if out:
            yield pd.DataFrame(out)

    return settle


def settle_copies(shares: DataFrame, key: str = "key", seed: int = 42) -> DataFrame:
    """Round ``share`` up or down for each row of ``shares(key, place, size, share)``.

    ``place`` numbers the sources and ``key`` is a number that tells rows apart. Returns
    the columns with ``copies``. The words of a source, ``size`` times ``copies``, come to
    the sum of ``size`` times ``share`` but for a short document, or for a long one that
    outweighs all others of its source. Rows of size 0 are taken ``share`` times, rounded at
    random. The same rows give the same result on any cluster.
    """
    spark = shares.sparkSession
    cells = max(1, -(-shares.count() // CELL_ROWS))
    draw = lambda step: F.pmod(F.xxhash64(key, F.lit(seed + step)), F.lit(1 << 40)) / float(1 << 40)
    whole = F.floor("share").cast("int")
    start = shares.withColumns({"copies": whole, "part": F.col("share") - whole, "touched": F.lit(False), "draw": draw(0)})
    simple = (F.col("part") == 0) | (F.col("size") == 0)
    settled = [start.where(simple).withColumn("part", (F.col("draw") < F.col("part")).cast("double"))]
    columns, open_rows, step = start.columns, start.where(~simple), 0
    while True:
        step += 1
        last = cells == 1
        dealt = open_rows.withColumns({"cell": F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(cells)), "draw": draw(step)})
        order = ["cell", "place", F.desc("touched"), F.desc("size"), key]
        parts = min(cells * 4, int(spark.conf.get("spark.sql.shuffle.partitions")))
        done = dealt.repartition(parts, "cell", "place").sortWithinPartitions(*order).mapInPandas(_settle_cells(last), dealt.schema)
        done = stored(done.select(columns), "mix-step")
        settled.append(done.where("part in (0, 1)"))
        if last:
            break
        open_rows, cells = done.where("part not in (0, 1)"), -(-cells // FAN_IN)
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    return result.withColumn("copies", F.col("copies") + F.col("part").cast("int")).drop("part", "touched", "draw")


def mix_copies(docs: DataFrame, size, weights: list[float], share: float, most: float, source: str = "source") -> DataFrame:
    """How often the mix takes each document.

    ``size`` is the column that counts a document's words. Returns ``doc_id``, ``text_key``,
    ``size``, ``source_size``, ``target`` and ``copies``. Rows with the same id, source and
    text are told apart by nothing, so they share one draw. An empty table gives no rows.
    """
    sizes = stored(
        docs.select("doc_id", F.col(source).alias("source"), F.xxhash64("text").alias("text_key"), size.cast("long").alias("size")),
        "mix-sizes",
    )
    targets = source_targets(sizes, weights, share, most)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    targets = stored(targets.withColumn("place", place), "mix-targets")
    share_of = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    joined = sizes.withColumnRenamed("source", "_source").join(targets, F.col("_source").eqNullSafe(F.col("source")))
    rows = joined.select("doc_id", "text_key", "source_size", "target", "place", "size", share_of.alias("share"))
    return settle_copies(stored(rows.withColumn("key", F.xxhash64("doc_id", "text_key", "place")), "mix-shares")).drop("key", "place", "share")


def mix_documents(docs: DataFrame, size, weights: list[float], share: float, most: float) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it (maybe never)."""
    keys = [F.xxhash64("doc_id").alias("_id"), F.col("text_key").alias("_key")]
    copies = mix_copies(docs, size, weights, share, most).groupBy(*keys).agg(F.sum("copies").alias("_copies"), F.count("*").alias("_rows"))
    own = docs.withColumns({"_id": F.xxhash64("doc_id"), "_key": F.xxhash64("text")}).join(copies.where("_copies > 0"), ["_id", "_key"])
    # Repeated rows share their copies out between them.
    turn = F.row_number().over(Window.partitionBy("_id", "_key").orderBy("_copies"))
    times = F.expr("_copies div _rows") + (F.col("_turn") <= F.col("_copies") % F.col("_rows")).cast("int")
    taken = own.withColumn("_turn", turn).withColumn("_times", times).where("_times > 0")
    return taken.withColumn("_again", F.explode(F.sequence(F.lit(1).cast("long"), "_times"))).select(docs.columns)
