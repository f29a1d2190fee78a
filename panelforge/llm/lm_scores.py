"""How likely texts are: by partial matching over bytes, and by word frequencies.

Both models learn from chosen documents of the corpus. Frequent words and byte sequences, a
bounded number, go to every task; the others are looked up with a join, so nothing that was
counted is left out and none of it has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from panelforge.llm.byte_grams import CHUNK, END, SHORT, SortedHashes, block_sums, count_grams, frequent, frequent_logs, rest_logs, short_grams, summed, text_blocks
from panelforge.llm.ppm import PartialMatching
from panelforge.llm.stored import stored

ORDER = 5  # bytes of context
MOST_GRAMS = 8_000_000  # byte sequences that every task knows
FREQUENT = 200_000  # words that every task knows


def word_hashes(part: bytes) -> np.ndarray:
    """A hash for each word of a plain text, and for its end."""
    words = part.split()
    words.append(END)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n`` over all texts of ``docs(text)``, as a stored table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for parts in text_blocks(t.as_py() for t in batch["text"]):
                found, n = np.unique(np.concatenate([word_hashes(part) for part in parts]), return_counts=True)
                words, counts = summed(np.concatenate([words, found]), np.concatenate([counts, n]))
                if len(words) > 2 * CHUNK:
                    yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])
                    words, counts = words[:0], counts[:0]
        yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    return stored(docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


SCORED = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, common double, score double, rare array<long>, rest array<long>"


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score ``docs(doc_id, text)``; rows for which ``held_out`` is true teach nothing.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and an end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (from word counts, each with one added) and
    ``score`` (partial matching), both log probabilities to base 10. A null text is an empty
    one. Repeated rows are scored each. If all rows are held out, every byte is as likely as
    any other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where("not held_out")
    words = count_words(training)
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = frequent(words, FREQUENT).toArrow()
    common = SortedHashes(common["word"].to_numpy().view(np.uint64), common["n"].to_numpy())
    grams = count_grams(training, ORDER)
    shorter = docs.sparkSession.sparkContext.broadcast(PartialMatching(SHORT, *short_grams(grams, F.sum("n"))))

    def model(codes: np.ndarray, counts: np.ndarray) -> PartialMatching:
        return PartialMatching(ORDER, codes, counts, shorter.value)

    models = docs.sparkSession.sparkContext.broadcast((frequent_logs(grams, MOST_GRAMS, model), common))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, common = models.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            at = 0
            for parts in text_blocks(t.as_py() for t in batch["text"]):
                rest: list[np.ndarray] = []
                sums = block_sums(parts, ORDER, logs.known, rest)
                out = []
                for part, total in zip(parts, sums.tolist(), strict=True):
                    hashes = word_hashes(part)
                    n, there = common.get(hashes)
                    known = float(np.log10(n[there].astype(float) + 1).sum())
                    out.append((row, len(hashes), int(there.sum()), known, total, hashes[~there].view(np.int64)))
                    row += 1
                rows, sizes, known, common_logs, totals, rare = zip(*out, strict=True)
                here = batch.slice(at, len(parts))
                at += len(parts)
                columns = [pa.array(rows), here["doc_id"], here["held_out"], pa.array(sizes), pa.array(known), pa.array(common_logs), pa.array(totals)]
                columns += [pa.array(rare, pa.list_(pa.int64())), pa.array([r.view(np.int64) for r in rest], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in SCORED.split(", ")])

    scored = stored(docs.mapInArrow(score, SCORED), "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    found = rare.join(words, "word").groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"))
    whole = scored.drop("rare", "rest").join(found, "row", "left").join(rest_logs(scored, grams, model), "row", "left")
    return whole.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common") + F.coalesce("logs", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(tokens + kinds + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("rest_log", F.lit(0.0))).alias("score"),
    )
