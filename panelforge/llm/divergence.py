"""How the words of each source differ from those of the other sources of its language.

Copies are collapsed first: equal texts of a language become one text with the number of its
copies in every source. Each such text is split into terms once, and its document frequencies
and counts are added with those numbers as weights. Terms that a source never uses all have the
same share there, so pairs of sources are compared over the terms that occur, and the others
are added in one step.

Shares are whole billionths, so all sums are exact and the same in every run.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from panelforge.llm.stored import stored

# ASCII letters in lower case; every other ASCII character parts terms, all else belongs to them.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())
MOST_COUNTS = 400_000  # counts that a task holds before it hands them on
COUNTS = "lang string, source string, term string, n long, docs long"


def terms(text: str) -> list[bytes]:
    """The terms of a text in UTF-8: runs of letters and non-ASCII characters, A-Z in lower case."""
    return text.encode().translate(TERM_BYTES).split()


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal rows of a batch as one row with their number, so that a hot text travels seldom."""
    for batch in batches:
        rows = pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([([], "count_all")])
        yield from rows.rename_columns([*batch.schema.names, "copies"]).combine_chunks().to_batches()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted counts of terms; rows with equal texts come one after another."""
    counts: dict[tuple, Counter] = defaultdict(Counter)
    docs: dict[tuple, Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            own = docs[lang, source]
            names = pa.array([t.decode() for t in found], pa.string())
            same = [pa.array([v] * len(found), pa.string()) for v in (lang, source)]
            sums = [pa.array(found.values(), pa.int64()), pa.array([own[t] for t in found], pa.int64())]
            yield pa.record_batch([*same, names, *sums], ["lang", "source", "term", "n", "docs"])
        counts.clear()
        docs.clear()

    last, words, held = None, [], 0
    for batch in batches:
        columns = (batch[name].to_pylist() for name in ("lang", "source", "copies"))
        for lang, source, copies, text in zip(*columns, batch["text"], strict=True):
            if text != last:
                last, words = text, terms(text.as_py())
            own, own_docs = counts[lang, source], docs[lang, source]
            held -= len(own)
            if copies == 1:
                own.update(words)
                own_docs.update(set(words))
            else:
                for term, n in Counter(words).items():
                    own[term] += n * copies
                    own_docs[term] += copies
            held += len(own)
            if held >= MOST_COUNTS:
                yield from flush()
                held = 0
    yield from flush()


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term`` with its occurrences ``n`` and the documents ``docs`` that hold it.

    ``docs(lang, source, text)`` has no nulls. A text is split once however often it occurs.
    """
    rows = docs.select("lang", "source", "text")
    collapsed = rows.mapInArrow(_collapse, "lang string, source string, text string, copies long")
    together = collapsed.repartition("lang", "text").withColumn("key", F.xxhash64("text")).sortWithinPartitions("lang", "key", "text")
    counted = together.drop("key").mapInArrow(_count, COUNTS)
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column | str, total: Column | str) -> Column:
    """Billionths of ``total`` smoothed occurrences, plus one; exact for every size."""
    n, total = (F.col(c) if isinstance(c, str) else c for c in (n, total))
    smoothed = F.lit(1_000_000_000).cast("decimal(10,0)") * (n + 5).cast("decimal(20,0)")
    return F.call_function("div", smoothed, F.greatest(total, F.lit(1)).cast("decimal(20,0)")) + 1


def audit_sources(docs: DataFrame, least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Returns ``lang, source, part, item, value, rank``. A language keeps the terms found in
    ``least_docs`` of its documents. In part ``pair`` the items are the language's other sources
    and the value is the sum of differences of all kept terms' shares, in billionths. In part
    ``term`` they are the up to ``most_terms`` terms whose share exceeds that in the whole
    language most. Ranks begin at 1, the greatest value first, then by item.

    Nulls in ``lang``, ``source`` and ``text`` are read as empty text. Sources without terms
    are compared too; where a language keeps no term, all its distances are 0. A language with
    one source has no pairs. An empty table gives no rows. Other columns are not read.
    """
    filled = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    of_term = Window.partitionBy("lang", "term")
    counts = count_terms(filled).withColumns({"lang_n": F.sum("n").over(of_term), "lang_docs": F.sum("docs").over(of_term)})
    kept = stored(counts.where(F.col("lang_docs") >= least_docs).drop("docs", "lang_docs"), "kept-terms")

    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = filled.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["terms", "total", "lang_total"]).withColumn("total", F.col("total") + 5 * F.col("terms"))
    groups = stored(groups.withColumn("rest", _share(F.lit(0), "total")), "sources")

    own = _share("n", "total"), _share("lang_n", F.col("lang_total") + 5 * F.col("terms"))
    shares = kept.join(groups, ["lang", "source"]).select("lang", "source", "term", own[0].alias("share"), own[1].alias("lang_share"), "rest")
    shares = stored(shares, "term-shares")

    marks = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value")
    )
    pairs = _distances(groups, shares).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    first = marks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(first)


def _distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The sum of differences of all terms' shares for every two sources of a language.

    Begins as if neither source used any term, and then corrects this for terms that one of
    them uses, and for those that both use.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("item_rest"))
    none = groups.join(other, "lang").where("source <> item").selectExpr("lang", "source", "item", "terms * abs(rest - item_rest) as value")
    alike = shares.groupBy("lang", "source", "share", "rest").count()  # terms of equal share in a source
    one = alike.join(other, "lang").where("source <> item")
    one = one.groupBy("lang", "source", "item").agg(F.expr("sum(count * (abs(share - item_rest) - abs(rest - item_rest)))").alias("value"))
    partner = shares.select("lang", "term", F.col("source").alias("item"), F.col("share").alias("item_share"), F.col("rest").alias("item_rest"))
    more = "abs(share - item_share) - abs(share - item_rest) - abs(rest - item_share) + abs(rest - item_rest)"
    both = shares.join(partner, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item").agg(F.expr(f"sum({more})").alias("value"))
    halves = one.unionByName(both)
    turned = halves.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    return none.unionByName(halves).unionByName(turned).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
