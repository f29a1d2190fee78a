"""Remove passages that occur more than once in a corpus.

A window of consecutive words can only repeat if shorter windows within it repeat, so the
search goes by levels, each at twice the length of the one before, and only what repeats at one
level is looked at in the next:

* Half the length. One short window is taken from each long one, by its content alone: that
  with the smallest hash.
* The full length. Every window around a seed that occurs again is compared. Those that repeat
  are what is cut.
* Beyond the full length. From where copies begin, each passage grows by the largest step that
  still occurs again, then by half of it and so on, down to one word. This tells how long the
  copied passages are.

Rows are windows, counted with partial sums, so a passage that a third of all documents
share is no burden on a single task. Equal texts are told by a 64-bit hash and are searched
once; windows are compared by 96 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from panelforge.llm.stored import scratch, stored

Keep = Callable[[DataFrame, str], DataFrame]
BASE, CHECK_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
BASE_INVERSE = pow(BASE, -1, 1 << 64)
TEXTS = 256  # texts whose windows are looked at together
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
BLOCK = 200_000  # words looked at together


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word, as it stands."""
    words = (text or "").encode().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, length: int, base: int = BASE) -> np.ndarray:
    """A hash for every window of ``length`` words, put together from windows of 1, 2, 4 ... words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    whole, done, part, size = None, 0, words, 1
    while True:
        if length & size:
            if whole is None:
                whole = part
            else:
                rest = part[done:]
                whole = whole[: len(rest)] * np.uint64(pow(base, size, 1 << 64)) + rest
            done += size
        if done == length:
            break
        part = part[:-size] * np.uint64(pow(base, size, 1 << 64)) + part[size:]
        size *= 2
    whole = whole ^ whole >> np.uint64(32)
    whole = whole * np.uint64(0xD6E8FEB86659FD93)
    return whole ^ whole >> np.uint64(32)


def seed_places(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all half-length windows, and for each full window the place of its seed."""
    half = (window + 1) // 2
    halves = window_hashes(words, half)
    inside = window - half + 1
    if len(halves) < inside:
        return halves, np.zeros(0, np.int64)
    first = np.lib.stride_tricks.sliding_window_view(halves, inside).argmin(axis=1)
    return halves, first + np.arange(len(first))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[dict], np.ndarray, np.ndarray]]:
    """Rows with a text, their words' hashes one after another, and the row of each word."""
    rows, hashes, size = [], [], 0
    for batch in batches:
        others = batch.drop_columns(["text"]).to_pylist()
        for row, text in zip(others, batch["text"], strict=True):
            rows.append(row)
            hashes.append(word_hashes(text.as_py()))
            size += len(hashes[-1])
            if size >= BLOCK:
                yield rows, np.concatenate(hashes), np.repeat(np.arange(len(rows)), [len(h) for h in hashes])
                rows, hashes, size = [], [], 0
    if rows:
        yield rows, np.concatenate(hashes), np.repeat(np.arange(len(rows)), [len(h) for h in hashes])


def _seeds(window: int):
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, row in _blocks(batches):
            halves, places = seed_places(words, window)
            whole = row[: len(places)] == row[window - 1 :] if len(places) else np.zeros(0, bool)
            own = np.unique(places[whole])
            keys = np.array([r["key"] for r in rows], np.int64)
            yield pa.record_batch([pa.array(halves[own].view(np.int64)), pa.array(keys[row[own]])], ["hash", "key"])

    return seeds


def _windows(window: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # texts of this task
        for rows, words, row in _blocks(batches):
            halves, places = seed_places(words, window)
            starts = np.searchsorted(row, np.arange(len(rows) + 1))
            full, check = (window_hashes(words, window, base) for base in (BASE, CHECK_BASE))
            found = []
            for i, r in enumerate(rows):
                last = starts[i + 1] - window + 1
                if r["key"] in done or last <= starts[i]:
                    continue
                done.add(r["key"])
                here = places[starts[i] : last]
                at = starts[i] + np.flatnonzero(np.isin(halves[here].view(np.int64), np.array(r["hashes"], np.int64)))
                found.append((full[at], check[at], np.full(len(at), r["key"]), at - starts[i], np.full(len(at), min(r["copies"], 2))))
            if found:
                hashes, checks, keys, at, copies = map(np.concatenate, zip(*found, strict=True))
                small = [pa.array(x.astype(np.int32)) for x in ((checks >> np.uint64(32)).view(np.int64), at, copies)]
                yield pa.record_batch([pa.array(hashes.view(np.int64)), small[0], pa.array(keys), *small[1:]], ["hash", "check", "key", "at", "copies"])

    return windows


def _again(rows: DataFrame, keep: Keep, *same: str) -> DataFrame:
    """Which values of ``same`` more than one copy has, in stored ``rows(copies)``."""
    return keep(rows.groupBy(*same).agg(F.sum("copies").alias("times")).where("times > 1").select(*same), "repeated-hashes")


def repeated_windows(docs: DataFrame, window: int, keep: Keep = stored) -> DataFrame:
    """Windows of ``window`` words that begin in two places or more, with ``hash, key, at, copies``.

    ``key`` is the 64-bit hash of a text, ``at`` the word at which the window begins in it and
    ``copies`` is 1, or 2 if the text occurs more often. ``keep`` stores tables in between.
    """
    texts = docs.select(F.xxhash64("text").alias("key"), "text").where("text is not null")
    seeds = keep(texts.mapInArrow(_seeds(window), "hash long, key long"), "seeds")
    copies = texts.groupBy("key").agg(F.count("*").alias("copies"))
    open_texts = seeds.join(_again(seeds.withColumn("copies", F.lit(1)), keep, "hash"), "hash").groupBy("key").agg(F.collect_set("hash").alias("hashes"))
    open_texts = keep(open_texts.join(copies, "key"), "open-texts")
    windows = texts.join(open_texts, "key").mapInArrow(_windows(window), "hash long, check int, key long, at int, copies int")
    windows = keep(windows, "windows")
    return windows.join(_again(windows, keep, "hash", "check"), ["hash", "check"])


def _windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Some texts with the places and hashes of their repeated windows, the text of each and its number in it."""
    for batch in batches:
        for first in range(0, batch.num_rows, TEXTS):
            texts = batch.slice(first, TEXTS)
            sizes = pc.list_value_length(texts["ats"]).to_numpy(zero_copy_only=False)
            ats, hashes = (texts[name].flatten().to_numpy() for name in ("ats", "hashes"))
            yield texts, ats, hashes, np.repeat(np.arange(len(sizes)), sizes), np.arange(len(ats)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows with the one just before, if that repeats too, and how many follow without a gap."""
    for texts, ats, hashes, text, n in _windows_of(batches):
        gap = (np.diff(ats) != 1) | (np.diff(text) != 0)
        ends = np.append(np.flatnonzero(gap), len(ats) - 1)
        room = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(ats))
        before = pa.array(np.roll(hashes, 1), mask=np.append(True, gap))
        keys, copies = (texts[name].take(pa.array(text)) for name in ("key", "copies"))
        yield pa.record_batch([pa.array(hashes), before, keys, copies, pa.array(n.astype(np.int32)), pa.array(room.astype(np.int32))], ["hash", "before", "key", "copies", "n", "room"])


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Running sums of a text's window hashes, from which the hash of any row of windows is told."""
    for texts, _, hashes, _, n in _windows_of(batches):
        sums = np.cumsum(hashes.view(np.uint64) * np.power(np.uint64(BASE), n.astype(np.uint64)))
        offsets = np.append(0, np.cumsum(pc.list_value_length(texts["ats"]).to_numpy(zero_copy_only=False)))
        yield pa.record_batch([texts["key"], pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(sums.view(np.int64)))], ["key", "sums"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages with the hash of their windows after the first, the ``n``-th, from the running sums at both ends."""
    for batch in batches:
        low, high = (batch[name].fill_null(0).to_numpy().view(np.uint64) for name in ("low", "high"))
        turned = (high - low) * np.power(np.uint64(BASE_INVERSE), batch["n"].to_numpy().astype(np.uint64))
        rest = pa.array(turned.view(np.int64), mask=batch["high"].is_null().to_numpy(zero_copy_only=False))
        yield batch.drop_columns(["low", "high"]).append_column("rest", rest)


def texts_with_repeats(windows: DataFrame) -> DataFrame:
    """``key, copies, ats, hashes``: each text with its repeated windows, by place."""
    texts = windows.groupBy("key").agg(F.max("copies").alias("copies"), F.sort_array(F.collect_list(F.struct("at", "hash"))).alias("all"))
    # Copies of a text may each have brought its windows.
    once = F.filter("all", lambda w, i: (i == 0) | (w.at > F.get("all", i - 1).at))
    texts = texts.withColumn("all", F.when(F.col("copies") > 1, once).otherwise(F.col("all")))
    return texts.select("key", "copies", F.col("all.at").alias("ats"), F.col("all.hash").alias("hashes"))


def longest_repeats(texts: DataFrame, window: int, keep: Keep = stored) -> DataFrame:
    """``key`` and ``longest``, the words of the longest passage of a text that begins elsewhere too.

    ``texts`` comes from :func:`texts_with_repeats`, stored. A longest passage begins where its
    copies differ in the word before, so it is looked for from all such places. Each passage
    grows by a step if it then still occurs again, and steps are halved down to one word. Where
    passages grow together, one of them also stays behind as it was, for others to be compared
    with. Those that can't become the longest of their text are only compared with, too.
    """
    sums = keep(texts.mapInArrow(_sums, "key long, sums array<long>"), "window-sums")
    places = texts.mapInArrow(_places, "hash long, before long, key long, copies int, n int, room int")
    differ = places.groupBy("hash").agg((F.count("before") < F.count("*")).alias("new"), (F.min("before") < F.max("before")).alias("other"))
    begins = places.join(keep(differ.where("new or other").select("hash"), "passage-begins"), "hash").drop("before")
    # A text that occurs more often is itself its longest passage.
    begins = keep(begins.withColumns({"more": F.lit(0), "own": F.expr("copies = 1 or n = 0")}), "passages")

    step = 1 << (begins.agg(F.max("room")).first()[0] or 0).bit_length() >> 1
    columns, schema = begins.columns, begins.withColumn("rest", F.lit(None).cast("long")).schema
    passages = begins.where(F.col("room") >= 2 * step)  # none yet: each joins in at the first step it has room for
    best = F.max(F.when(F.col("own"), F.col("more"))).over(Window.partitionBy("key"))
    while step:
        grown = F.col("more") + step
        passages = passages.unionByName(begins.where(F.col("room").between(step, 2 * step - 1)))
        hopeful = F.least("room", grown + (step - 1)) >= best
        passages = passages.withColumn("own", F.col("own") & hopeful).where("own or more < room")
        low, high = (F.when(grown <= F.col("room"), F.get("sums", at)) for at in (F.col("n"), F.col("n") + grown))
        ends = passages.join(sums.where(F.size("sums") > step), "key", "left").select(*columns, low.alias("low"), high.alias("high"))
        tried = keep(ends.mapInArrow(_compared, schema), "tried-passages")
        groups = tried.where("rest is not null").groupBy("hash", "more", "rest").agg(
            F.sum("copies").alias("times"), F.max("own").alias("wanted"), *(F.first(name).alias(name) for name in ("key", "n", "room"))
        )
        groups = keep(groups.where("times > 1"), "repeated-passages")
        found = tried.where("rest is not null").join(groups.drop("key", "n", "room"), ["hash", "more", "rest"], "left").where("times is null or wanted")
        after = found.withColumn("more", F.when(F.col("times").isNull(), F.col("more")).otherwise(grown))
        behind = groups.select("hash", "key", "n", "room", "more", F.lit(1).alias("copies"), F.lit(False).alias("own"))
        passages = tried.where("rest is null").select(columns).unionByName(after.select(columns)).unionByName(behind)
        step //= 2
    lengths = passages.where("own").select("key", "more").unionByName(texts.select("key", F.lit(0).alias("more")))
    return lengths.groupBy("key").agg((F.max("more") + window).alias("longest"))


def cut_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed``, ``longest_repeat`` and ``kept_text``.

    A word goes if it lies in a window of ``window`` words that also begins anywhere else, in
    another text or the same one; every occurrence goes. ``kept_text`` is the text without
    these words and the white space before them; the rest keeps its line breaks. Texts of fewer
    words lose nothing. A null text has no words and stays null. ``longest_repeat`` is the
    length in words of the longest passage that also begins elsewhere, and 0 where none does.
    Repeated rows are copies of each other. Other columns and rows stay.
    """
    own = docs.drop("n_words", "n_removed", "longest_repeat", "kept_text").withColumn("_key", F.xxhash64("text"))
    with scratch(docs.sparkSession) as keep:
        texts = stored(texts_with_repeats(repeated_windows(docs, window, keep)), "repeated-windows")
        longest = stored(longest_repeats(texts, window, keep), "longest-repeats").withColumnRenamed("key", "_key")
    starts = texts.select(F.col("key").alias("_key"), F.col("ats").alias("_starts"))

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_text(t, s, window) for t, s in zip(texts, starts, strict=True)], columns=["n_words", "n_removed", "kept_text"])

    joined = own.join(starts, "_key", "left").join(longest, "_key", "left").withColumn("_cut", cut("text", "_starts"))
    length = F.when(F.col("_starts").isNull(), 0).otherwise(F.coalesce("longest", F.lit(window))).alias("longest_repeat")
    return joined.select(*own.drop("_key").columns, "_cut.n_words", "_cut.n_removed", length, "_cut.kept_text")


def cut_text(text: str | None, starts: np.ndarray | None, window: int) -> tuple[int, int, str | None]:
    """Numbers of words and of words cut, and the text without windows that begin at ``starts``."""
    if text is None:
        return 0, 0, None
    data = text.encode()
    if starts is None or not len(starts):
        return len(data.split()), 0, text
    blank = np.concatenate(([True], SPACE[np.frombuffer(data, np.uint8)], [True]))
    begins, ends = np.flatnonzero(np.diff(blank)).reshape(-1, 2).T
    steps = np.zeros(len(begins) + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.asarray(starts) + window, -1)
    gone = np.cumsum(steps[:-1]) > 0
    first, last = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])))).reshape(-1, 2).T
    kept, at = [], 0
    for a, b in zip(first.tolist(), last.tolist(), strict=True):
        kept.append(data[at : ends[a - 1] if a else 0])
        at = ends[b - 1] if a or b == len(begins) else begins[b]
    return len(begins), int(gone.sum()), b"".join([*kept, data[at:]]).decode()
