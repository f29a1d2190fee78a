"""Counts of short byte sequences in a corpus, and their log probabilities under a model.

A text is read as its lower-case words (A-Z only) joined by one space, closed by a line end.
A gram of order n is a byte with the n bytes before it, kept as one number.

All counts stay in a stored table. Tasks know the frequent grams by heart; the others are
looked up where all grams stand together whose contexts end alike, so the order of a model
never depends on how many grams there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from panelforge.llm.stored import stored

CHUNK = 1 << 20  # bytes looked at together
END = b"\n"
SHORT = 2  # the order up to which a model is held whole; it has less than 2^24 grams
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so that multiplying by it loses nothing


def plain_bytes(text: str | None) -> bytes:
    """The bytes that are modelled for a text; a null text is an empty one."""
    return b" ".join((text or "").encode().lower().split()) + END


def gram_codes(data: bytes, order: int) -> Iterator[np.ndarray]:
    """The gram of every byte of ``data``, in chunks; line ends stand before the first."""
    padded = np.frombuffer(END * order + data, np.uint8)
    for at in range(0, len(data), CHUNK):
        size = min(CHUNK, len(data) - at)
        codes = np.zeros(size, np.uint64)
        for i in range(order + 1):
            codes = codes << np.uint64(8) | padded[at + i : at + i + size]
        yield codes


def summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``codes`` and the sum of ``counts`` of each."""
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.zeros(0, int)
    return codes[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def find(table: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``codes`` in the sorted ``table``, and whether they are there."""
    at = np.minimum(np.searchsorted(table, codes), max(len(table) - 1, 0))
    return at, table[at] == codes if len(table) else np.zeros(len(codes), bool)


class SortedHashes:
    """Values of codes, kept in an array sorted by hash with an index on the first bits.

    The hash is one to one, so equal hashes are equal codes.
    """

    def __init__(self, codes: np.ndarray, values: np.ndarray):
        hashes = codes * MIX
        order = np.argsort(hashes)
        self.shift = np.uint64(64 - max(1, int(len(codes)).bit_length() + 1))
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.values = np.append(values[order], 0).astype(np.float32)
        firsts = np.arange(1 << (64 - int(self.shift)), dtype=np.uint64) << self.shift
        self.starts = np.searchsorted(self.hashes[:-1], firsts).astype(np.int32)

    def get(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each code, and whether it is there."""
        hashes = codes * MIX
        at = self.starts[hashes >> self.shift]
        own = self.hashes[at]
        behind = np.flatnonzero(own < hashes)
        while len(behind):
            at[behind] += 1
            own[behind] = self.hashes[at[behind]]
            behind = behind[own[behind] < hashes[behind]]
        return self.values[at], (own == hashes) & (at < len(self.hashes) - 1)

    def known(self, codes: np.ndarray) -> np.ndarray:
        """The value of each code, NaN for those that aren't there."""
        values, there = self.get(codes)
        values[~there] = np.nan
        return values


def text_blocks(texts: Iterator[str | None]) -> Iterator[list[bytes]]:
    """The plain bytes of texts, about ``CHUNK`` of them together."""
    parts, size = [], 0
    for text in texts:
        parts.append(plain_bytes(text))
        size += len(parts[-1])
        if size >= CHUNK:
            yield parts
            parts, size = [], 0
    if parts:
        yield parts


def block_sums(parts: list[bytes], order: int, score, rest: list[np.ndarray] | None = None) -> np.ndarray:
    """For each text, the sum of ``score(gram)`` over its bytes.

    Grams that score NaN are left out of the sums; those of each text are added to ``rest``.
    """
    rest = [] if rest is None else rest
    sums = np.zeros(len(parts))
    if sum(map(len, parts)) > 4 * CHUNK:  # a very long text: chunk by chunk
        for i, part in enumerate(parts):
            left = []
            for codes in gram_codes(part, order):
                values = score(codes)
                sums[i] += np.nansum(values, dtype=float)
                left.append(codes[np.isnan(values)])
            rest.append(np.concatenate(left))
        return sums
    # One pass over all texts, each after as many line ends as a context is long.
    lead = END * order
    sizes = np.array([len(part) for part in parts])
    joined = np.frombuffer(lead + lead.join(parts), np.uint8)
    codes = np.zeros(len(joined) - order, np.uint64)
    for i in range(order + 1):
        codes = codes << np.uint64(8) | joined[i : i + len(codes)]
    values = score(codes)
    left = np.flatnonzero(np.isnan(values))
    values = np.append(np.nancumsum(values, dtype=float), 0.0)  # the last is read as "before the first"
    starts = np.cumsum(sizes + order) - sizes - order
    bounds = zip(np.searchsorted(left, starts), np.searchsorted(left, starts + sizes), strict=True)
    rest += [codes[left[first:end]] for first, end in bounds]
    return values[starts + sizes - 1] - values[starts - 1]


def count_grams(docs: DataFrame, order: int) -> DataFrame:
    """``gram`` and ``n`` for all texts of ``docs(text)``, as a stored table.

    Each task adds up its own grams before they are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for parts in text_blocks(t.as_py() for t in batch["text"]):
                here = np.concatenate([c for part in parts for c in gram_codes(part, order)])
                found, n = np.unique(here, return_counts=True)
                codes, counts = summed(np.concatenate([codes, found]), np.concatenate([counts, n]))
                if len(codes) > 4 * CHUNK:
                    yield pa.record_batch([pa.array(codes.view(np.int64)), pa.array(counts)], ["gram", "n"])
                    codes, counts = codes[:0], counts[:0]
        yield pa.record_batch([pa.array(codes.view(np.int64)), pa.array(counts)], ["gram", "n"])

    counted = docs.select("text").mapInArrow(count, "gram long, n long")
    return stored(counted.groupBy("gram").agg(F.sum("n").alias("n")), "byte-grams")


def frequent(counted: DataFrame, most: int) -> DataFrame:
    """All rows with ``n`` from some count on, ``most`` of them at most. The count is a power of two."""
    by_size = counted.groupBy(F.floor(F.log2("n")).cast("int").alias("size")).count().orderBy(F.desc("size")).collect()
    least, there = 64, 0
    for size, n in by_size:  # a row for each power of two
        there += n
        if there > most:
            break
        least = size
    return counted.where(F.col("n") >= F.lit(2.0**least))


def short_grams(grams: DataFrame, n: Column) -> tuple[np.ndarray, np.ndarray]:
    """The grams of order ``SHORT`` that the longer ``grams`` end in, sorted, and ``n`` of each."""
    ends = F.col("gram").bitwiseAND(F.lit((1 << 8 * (SHORT + 1)) - 1))
    table = grams.groupBy(ends.alias("gram")).agg(n.alias("n")).toArrow()
    return summed(table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy())


def gram_logs(grams: DataFrame, asked: DataFrame, model: Callable) -> DataFrame:
    """``gram`` and its ``log`` for every row of ``asked(gram)``, be it in ``grams(gram, n)`` or not.

    ``model(codes, counts)`` makes a model from all grams whose contexts have the same last
    ``SHORT + 1`` bytes, which is what it needs besides the shorter grams it knows. There are
    less than 2^24 such grams for one ending, so a task's memory is bounded.
    """
    mask = np.uint64((1 << 8 * (SHORT + 1)) - 1)

    def answer(codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        known, wanted = counts > 0, codes[counts == 0]
        logs = model(*summed(codes[known], counts[known])).log10(wanted) if len(wanted) else np.zeros(0)
        return pa.record_batch([pa.array(wanted.view(np.int64)), pa.array(logs, pa.float64())], ["gram", "log"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, most = [], 0, CHUNK
        for batch in batches:
            held.append((batch["gram"].to_numpy().view(np.uint64), batch["n"].to_numpy()))
            size += len(batch)
            if size < most:
                continue
            codes, counts = map(np.concatenate, zip(*held, strict=True))
            ends = codes >> np.uint64(8) & mask
            whole = int(np.argmax(ends == ends[-1]))  # the last ending may go on
            if whole:
                yield answer(codes[:whole], counts[:whole])
            held, size = [(codes[whole:], counts[whole:])], len(codes) - whole
            most = max(CHUNK, 2 * size)
        if held:
            yield answer(*map(np.concatenate, zip(*held, strict=True)))

    both = grams.select("gram", "n").union(asked.select("gram", F.lit(0).cast("long")))
    end = F.shiftright("gram", 8).bitwiseAND(F.lit(int(mask)))
    return both.repartition(end).sortWithinPartitions(end).mapInArrow(look_up, "gram long, log double")


def frequent_logs(grams: DataFrame, most: int, model: Callable) -> SortedHashes:
    """The log probabilities of the frequent ``grams``, ``most`` of them at most."""
    table = gram_logs(grams, frequent(grams, most), model).toArrow()
    return SortedHashes(table["gram"].to_numpy().view(np.uint64), table["log"].to_numpy())


def rest_logs(scored: DataFrame, grams: DataFrame, model: Callable) -> DataFrame:
    """``row`` and ``rest_log``, the sum over the grams in ``rest``, for ``scored(row, rest)`` that have any."""
    rest = scored.select("row", F.explode("rest").alias("gram")).groupBy("row", "gram").agg(F.count("*").alias("times"))
    logs = gram_logs(grams, rest.select("gram").distinct(), model)
    return rest.join(logs, "gram").groupBy("row").agg(F.sum(F.col("times") * F.col("log")).alias("rest_log"))
