"""Quality rules: simple counts, and perplexity within bands for each language.

A Kneser-Ney model of the whole corpus gives each text its perplexity a word. Junk is far
off its language's middle on either side: letter salad and symbols above, endless repeats
and boilerplate below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from panelforge.llm.byte_grams import SHORT, block_sums, count_grams, frequent_logs, rest_logs, short_grams, text_blocks
from panelforge.llm.kneser_ney import KneserNey
from panelforge.llm.stored import stored

SPACE, SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"
ORDER = 3  # bytes of context
MOST_GRAMS = 8_000_000  # byte sequences that every task knows; the others are joined
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words found more than once in the text."""
    if len(words) < 4:
        return 0
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = (own[:-2] * np.uint64(3) + own[1:-1]) * np.uint64(0x9E3779B97F4A7C15) + own[2:]
    _, back, n = np.unique(runs, return_inverse=True, return_counts=True)
    again = n[back] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i : i + len(runs)] |= again
    return int(covered.sum())


def text_counts(text: str) -> tuple[int, ...]:
    """The numbers named in ``COUNTS`` for one text."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def judge_quality(docs: DataFrame, fewest_words: int = 50, most_repeated: int = 50, width: float = 5.0) -> DataFrame:
    """Counts, ``base_failed``, ``perplexity`` and ``kept`` for every row of ``docs(doc_id, text, lang)``.

    A text fails at once if it has fewer than ``fewest_words`` or if over ``most_repeated``
    percent of its words are in repeated runs. Others are kept if the logarithm of their
    perplexity is at most ``width`` times the median deviation off the median of their
    language, where both come from the texts that didn't fail. A null text is an empty one, a
    null language is one language, and repeated rows are judged each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    grams = count_grams(docs, ORDER)
    shorter = docs.sparkSession.sparkContext.broadcast(KneserNey(SHORT, *short_grams(grams, F.count("*"))))
    times = dict(grams.where("n <= 4").groupBy("n").count().collect())
    seen = [times.get(i, 0) for i in (1, 2, 3, 4)]

    def model(codes: np.ndarray, counts: np.ndarray) -> KneserNey:
        return KneserNey(ORDER, codes, counts, shorter.value, seen)

    known = docs.sparkSession.sparkContext.broadcast(frequent_logs(grams, MOST_GRAMS, model))
    schema = "row long, doc_id long, lang string, " + ", ".join(f"{c} long" for c in COUNTS) + ", log double, rest array<long>"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = [t.as_py() or "" for t in batch["text"]]
            rest: list[np.ndarray] = []
            logs = np.concatenate([block_sums(parts, ORDER, known.value.known, rest) for parts in text_blocks(iter(texts))])
            columns = [pa.array(np.arange(row, row + len(texts))), batch["doc_id"], batch["lang"], *map(pa.array, zip(*map(text_counts, texts), strict=True))]
            columns += [pa.array(logs), pa.array([r.view(np.int64) for r in rest], pa.list_(pa.int64()))]
            row += len(texts)
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "lang", *COUNTS, "log", "rest"])

    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    scored = stored(docs.mapInArrow(measure, schema), "text-logs")
    each = -(F.col("log") + F.coalesce("rest_log", F.lit(0.0))) / F.greatest("n_words", F.lit(1))
    measured = scored.drop("rest").join(rest_logs(scored, grams, model), "row", "left")
    measured = stored(measured.select("doc_id", "lang", *COUNTS, each.alias("log_perplexity"), failed.alias("base_failed")), "text-quality")
    passed = measured.where("not base_failed").select(F.col("lang").alias("_lang"), "log_perplexity")
    middle = stored(passed.groupBy("_lang").agg(F.percentile_approx("log_perplexity", 0.5, 10_000).alias("middle")), "perplexity-middle")
    off = passed.withColumnRenamed("_lang", "_own").join(middle, F.col("_own").eqNullSafe(F.col("_lang")))
    off = off.groupBy("_lang").agg(F.max("middle").alias("middle"), F.percentile_approx(F.abs(F.col("log_perplexity") - F.col("middle")), 0.5, 10_000).alias("off"))
    bands = stored(off.select("_lang", "middle", F.greatest(width * F.col("off"), 0.05 * F.col("middle")).alias("reach")), "perplexity-bands")
    inside = F.abs(F.col("log_perplexity") - F.col("middle")) <= F.col("reach")
    judged = measured.join(bands, measured["lang"].eqNullSafe(bands["_lang"]), "left")
    return judged.select(
        "doc_id", "lang", *COUNTS, "base_failed", F.pow(F.lit(10.0), "log_perplexity").alias("perplexity"), (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept")
    )
