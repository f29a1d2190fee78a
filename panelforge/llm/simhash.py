"""Near-copies by SimHash: fingerprints of 64 bits that differ in a few bits.

All fingerprints are compared, tile by tile, with exclusive-or and bit counts. Two numbers
that differ in at most r bits have bit counts at most r apart, and this also holds for the
sum over their quarters. So tiles hold fingerprints with equal bit counts in each quarter,
and a tile meets only those tiles whose counts are within the radius: about one pair in
twenty, and none that could link is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from panelforge.llm.components import connected_components
from panelforge.llm.stored import stored

PARTS, PART_BITS = 4, 16
TILE = 1024  # fingerprints in a tile at most, about


def simhash(text: str | None, words: int) -> int:
    """The fingerprint of one text: a bit is set if it is in over half of the shingles' hashes.

    Shingles are ``words`` consecutive words in lower case (A-Z), with repeats; a shorter
    text is one shingle, and a text without words has fingerprint 0.
    """
    own = (text or "").encode().lower().split()
    if not own:
        return 0
    shingles = map(b" ".join, zip(*(own[i:] for i in range(min(words, len(own)))), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        part = hashes[at : at + 8192].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def add_simhash(docs: DataFrame, words: int, text: str = "text") -> DataFrame:
    """``docs(doc_id, text)`` as ``doc_id``, ``fingerprint``, a signed 64-bit number, and ``text_key``, a hash."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), words) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints), batch["text_key"]], ["doc_id", "fingerprint", "text_key"])

    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    return own.mapInArrow(work, "doc_id long, fingerprint long, text_key long")


def _cell(counts: list[Column]) -> Column:
    """One number for the bit counts of the quarters."""
    cell = F.lit(0)
    for count in counts:
        cell = cell * 32 + count
    return cell


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that join all of ``prints(fingerprint)`` within ``radius`` bits.

    ``prints`` is a stored table of distinct fingerprints. Each pair of tiles gives as many
    links as are needed to connect what it finds connected, not all pairs.
    """
    bits = [F.bit_count(F.shiftrightunsigned("fingerprint", PART_BITS * i).bitwiseAND(F.lit((1 << PART_BITS) - 1))) for i in range(PARTS)]
    placed = prints.select("fingerprint", _cell(bits).alias("cell"))
    sizes = stored(placed.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("tiles")), "tile-sizes")
    tiles = placed.join(sizes, "cell").groupBy("cell", F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile"))
    tiles = stored(tiles.agg(F.collect_list("fingerprint").alias("members")), "tiles")
    near = [d for d in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, d)) <= radius and d >= (0,) * PARTS]
    steps = F.array(*(F.lit(sum(x * 32 ** (PARTS - 1 - i) for i, x in enumerate(d))) for d in near))
    left = tiles.select(F.explode(F.transform(steps, lambda s: s + F.col("cell"))).alias("cell"), F.col("cell").alias("from"), F.col("tile").alias("own"), F.col("members").alias("these"))
    met = left.join(tiles, "cell").where("cell <> from or own <= tile")
    return met.select("these", "members").mapInArrow(_compare(radius), "a long, b long")


def _compare(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links: list[tuple[int, int]] = []
            for i in range(len(batch)):
                a, b = (batch[c][i].values.to_numpy(zero_copy_only=False).view(np.uint64) for c in ("these", "members"))
                found = np.argwhere(np.bitwise_count(a[:, None] ^ b[None, :]) <= radius)
                if len(found):
                    links += _spanning(a.view(np.int64)[found[:, 0]].tolist(), b.view(np.int64)[found[:, 1]].tolist())
            a, b = zip(*links, strict=True) if links else ((), ())
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return compare


def _spanning(a: list[int], b: list[int]) -> Iterator[tuple[int, int]]:
    """Those of the links that connect something not yet connected by earlier ones."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = x = above.get(up, up)
        return x

    for x, y in zip(a, b, strict=True):
        if (p := top(x)) != (q := top(y)):
            above[p] = q
            yield x, y


def near_copies(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component_id`` and more of every row of ``docs(doc_id, text)``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits. The
    component is named by the smallest ``doc_id`` that links lead to. Texts without words
    are linked with each other like any equal texts. A null ``doc_id`` never names a
    component unless it has no other. ``root`` also tells components apart that share an id,
    and ``text_key`` is a hash of the text.
    """
    own = stored(add_simhash(docs, words), "simhash")
    prints = stored(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = connected_components(stored(fingerprint_links(prints, radius), "fingerprint-links"))
    known = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    known = stored(known, "rooted")
    names = stored(known.groupBy("root").agg(F.min("first").alias("component_id")), "component-names")
    named = stored(known.join(names, "root").select("fingerprint", "component_id", "root"), "named-fingerprints")
    return own.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id", "root", "text_key")


def keep_one(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with only one row of each group of near-copies, that of the smallest ``doc_id``.

    Rows without a ``doc_id`` are kept only where their group has no other. Different texts that
    share an id are judged apart, and of equal rows one stays.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = near_copies(docs, words, radius).groupBy("root").agg(F.min(order).alias("first"))
    first = first.select(F.xxhash64("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"))
    own = docs.withColumns({"_id": F.xxhash64("doc_id"), "_key": F.xxhash64("text")})
    return own.join(first, ["_id", "_key"], "left_semi").dropDuplicates(["_id", "_key"]).select(docs.columns)
