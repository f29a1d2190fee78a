"""Fingerprints of documents that tell how much two texts have in common.

A fingerprint is the sorted list of the ``k`` smallest hashes of a text's word shingles.
Sketches of parts merge into the sketch of the whole, and give estimates of resemblance
(shared shingles by all of both), containment and the number of distinct shingles.
Everything here is a Spark column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

SIZE = 128
WORDS = 5
TOP = float(1 << 63)
MOST_RANGES = 100_000


def _words(text: Column) -> Column:
    """Words between white space; none for an empty text."""
    plain = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    return F.filter(F.split(plain, " "), lambda w: w != "")


def sketch(text: Column, words: int = WORDS, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct hashes of the shingles of ``text``, from 0 to 2^63.

    A text of fewer than ``words`` words is one shingle; one without words has an empty sketch.
    """
    hashes = F.transform(_words(text), lambda w: F.xxhash64(w))

    def shingles(own: Column) -> Column:
        long = F.transform(F.sequence(F.lit(0), F.size(own) - words), lambda i: F.xxhash64(*(F.get(own, i + j) for j in range(words))))
        return F.when(F.size(own) >= words, long).when(F.size(own) > 0, F.array(F.xxhash64(own))).otherwise(F.array().cast("array<long>"))

    found = F.transform(F.array(hashes), shingles)[0]  # so that the hashes are made once
    positive = F.transform(found, lambda h: h.bitwiseAND(F.lit((1 << 63) - 1)))
    return F.slice(F.sort_array(F.array_distinct(positive)), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated shared shingles as a part of all shingles of both; 1 for two empty sketches."""
    both = merge(a, b, size)
    shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(own: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact where the sketch isn't full."""
    return F.when(F.size(own) < size, F.size(own).cast("double")).otherwise((size - 1) * TOP / F.element_at(own, -1))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated part of the shingles of ``a`` that are in ``b`` too; 1 for an empty ``a``."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def sketch_text(own: Column) -> Column:
    """A sketch as text: 16 hex digits for each hash."""
    return F.lower(F.array_join(F.transform(own, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def with_next(docs: DataFrame, columns: list[str], key: str = "doc_id", spread: int = 512) -> DataFrame:
    """Add to each row the ``columns`` of the next row by falling ``key``, as ``next_<name>``.

    After the last row comes the first; a single row is its own next. Null keys come last,
    and repeated keys follow each other by the hash of ``columns``. Rows are dealt into
    ranges of ``key`` of equal width, about ``spread`` rows each, and sorted within them; the
    first row of a range is also added to the range before, whose last row needs it.
    """
    ends = docs.agg(F.min(key), F.max(key), F.count("*")).first()
    low, high, rows = ends[0] or 0, ends[1] or 0, ends[2]
    ranges = min(max(1, rows // spread), MOST_RANGES)
    width = (high - low + 1) // ranges + 1
    at = F.coalesce(key, F.lit(low - 1))
    own = docs.withColumns({"_at": at, "_range": F.floor((at - low) / width)})
    heads = own.groupBy("_range").agg(F.max("_at").alias("_at"))
    before = F.lag("_range").over(Window.orderBy(F.desc("_range")))  # of a row for each range
    lowest = F.min("_range").over(Window.partitionBy(F.lit(0)))
    heads = heads.select("_at", F.coalesce(before, lowest).alias("_before"))
    dealt = own.join(F.broadcast(heads), "_at", "left")  # MOST_RANGES rows at most
    places = F.array(F.struct(F.col("_range").alias("range"), F.lit(0).alias("guest")), F.struct(F.col("_before").alias("range"), F.lit(1).alias("guest")))
    dealt = dealt.withColumn("_place", F.explode(F.filter(places, lambda p: p["range"].isNotNull())))
    order = Window.partitionBy("_place.range").orderBy("_place.guest", F.desc("_at"), F.xxhash64(*columns))
    nexts = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return dealt.withColumns(nexts).where("_place.guest = 0").drop("_at", "_range", "_before", "_place")


def edited_text(text: Column, following: Column) -> Column:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))
