"""Toxic texts by a weighted lexicon that is learned from labelled documents.

Texts are folded first: lower case, letters that look like Latin ones, and digits that stand
for letters. The lexicon holds word beginnings that occur in toxic documents far more often
than in others. An Aho-Corasick automaton finds them all in one pass over a text. Phrases in
which such a word is harmless are exceptions: the longer match cancels the shorter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, functions as F

from panelforge.llm.stored import stored

# Letters of other scripts and digits, each above the Latin letter it is used for.
LOOKS = "аеорсухіјѕԁһԛԝοανικρτ0134578@$"
LATIN = "aeopcyxijsdhqwoavikptoieastbas"
FOLD = str.maketrans(LOOKS, LATIN)
NO_LETTERS = r"[^\p{L}\p{M}]+"  # what parts words; many scripts need the marks on their letters
STEM = range(4, 13)  # letters of a word's beginning in the lexicon; shorter words enter whole
TOXIC_SAMPLE, CLEAN_SAMPLE = 4_000, 8_000  # labelled documents to learn from at most
EVIDENCE = 11.0  # least log likelihood ratio of an entry
BETWEEN = regex.compile(NO_LETTERS)


def fold(text: str) -> str:
    """The folded words of a text, each with a space on either side."""
    return f" {BETWEEN.sub(' ', text.lower().translate(FOLD)).strip()} "


@dataclass
class Lexicon:
    """Word beginnings with weights, harmless phrases, and the score at which a text is toxic.

    A short word that must match whole ends in a space.
    """

    stems: dict[str, float]
    exceptions: list[str]
    limit: float = 1.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem, weight in self.stems.items():
            found.add_word(f" {stem}", (len(stem) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
        if len(found):
            found.make_automaton()
        return found


def weight_of(text: str | None, automaton: ahocorasick.Automaton) -> float:
    """Weights of all entries in a text, divided by the root of its number of words.

    Of entries that begin at one place the longest counts. 0 for an empty or null text.
    """
    if not text or not len(automaton):
        return 0.0
    folded = fold(text)
    hits: dict[int, float] = {}
    for end, (size, weight) in automaton.iter(folded):
        hits[end - size] = weight  # longer ones end later
    return sum(hits.values()) / math.sqrt(max(1, folded.count(" ") - 1))


def add_weight(docs: DataFrame, lexicon: Lexicon, name: str = "weight") -> DataFrame:
    """``docs`` with the weight of each ``text`` in a new column."""

    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            yield texts.map(lambda t: weight_of(t, automaton)).astype(float)

    return docs.withColumn(name, weigh("text"))


def _next_words(text: Column) -> Column:
    """Each word of a folded text with the word after it, every pair once."""
    plain = F.translate(F.lower(text), LOOKS, LATIN)
    words = F.filter(F.split(plain, NO_LETTERS), lambda w: w != "")

    def pairs(own: Column) -> Column:
        return F.transform(own, lambda w, i: F.concat(w, F.lit(" "), F.coalesce(F.get(own, i + 1), F.lit(""))))

    return F.array_distinct(F.transform(F.array(words), pairs)[0])  # so that the words are found once


def _beginnings(word: str) -> Column:
    """The entries that would find a word: its beginnings, or a short word itself and a space."""
    lengths = F.sequence(F.lit(STEM[0]), F.least(F.length(word), F.lit(STEM[-1])))
    long = F.transform(lengths, lambda n: F.substring(word, F.lit(1), n))
    return F.when(F.length(word) >= STEM[0], long).otherwise(F.array(F.concat(word, F.lit(" "))))


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn from ``labels(doc_id, toxic)`` and the texts of ``docs``.

    At most ``TOXIC_SAMPLE`` toxic and ``CLEAN_SAMPLE`` other documents are read, chosen by a
    hash of their id, and this bounds the lexicon. An occurrence counts once for each word that follows it, so that many
    copies of one document don't make all its words suspicious. Without toxic or without other
    labels the lexicon is empty.
    """
    known = labels.dropna(subset=["doc_id", "toxic"]).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    some = [known.where(c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for c, n in (("toxic = 1", TOXIC_SAMPLE), ("toxic = 0", CLEAN_SAMPLE))]
    chosen = F.broadcast(some[0].unionByName(some[1]))  # bounded by the two limits
    sample = stored(docs.select("doc_id", "text").join(chosen, "doc_id"), "labelled-texts")
    pairs = sample.select("toxic", F.explode(_next_words(F.col("text"))).alias("pair"))
    pairs = pairs.groupBy("pair").agg(F.max("toxic").alias("toxic"), F.max(1 - F.col("toxic")).alias("clean"), F.count("*").alias("texts"))
    halves = (F.substring_index("pair", " ", i).alias(name) for i, name in ((1, "word"), (-1, "after")))
    pairs = stored(pairs.select(*halves, "toxic", "clean", "texts"), "word-pairs")
    both = F.col("toxic") + F.col("clean")  # a pair found in both kinds of documents speaks for both
    toxic, every = pairs.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(both), F.lit(0))).first()
    if not 0 < toxic < every:
        return Lexicon({}, [])
    words = pairs.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(both).alias("n"))
    counted = words.select(F.explode(_beginnings("word")).alias("stem"), "t", "n").groupBy("stem").agg(F.sum("t").alias("t"), F.sum("n").alias("n"))
    share = toxic / every
    rate, clean = F.col("t") / F.col("n"), F.col("n") - F.col("t")
    gain = F.col("t") * F.log(rate / share) + F.when(clean > 0, clean * F.log((1 - rate) / (1 - share))).otherwise(0.0)
    best = counted.where(rate > 2 * share).withColumn("gain", gain).where(F.col("gain") >= EVIDENCE)
    stems: dict[str, float] = {}
    begun: set[str] = set()  # all beginnings of the entries
    for row in best.orderBy(F.desc("gain"), F.desc(F.length("stem")), "stem").collect():  # words of the sample
        parts = {row.stem[:n] for n in range(1, len(row.stem) + 1)}
        if row.stem not in begun and parts.isdisjoint(stems):  # the best of each family of beginnings
            odds = (row.t + 0.5) / (row.n - row.t + 0.5) * (1 - share) / share
            stems[row.stem] = min(math.log(odds), 6.0)
            begun |= parts
    if not stems:
        return Lexicon({}, [])
    entries = docs.sparkSession.createDataFrame([(s,) for s in stems], "stem string")
    harmless = pairs.where("toxic = 0 and texts >= 3 and after <> ''").withColumn("stem", F.explode(_beginnings("word"))).join(entries, "stem")
    exceptions = [f"{r.word} {r.after}" for r in harmless.select("word", "after").collect()]
    lexicon = Lexicon(stems, exceptions)
    seen = add_weight(sample, lexicon).select("weight", "toxic").collect()  # a number for each sampled text
    lexicon.limit = best_limit([(r.weight, r.toxic) for r in seen])
    return lexicon


def best_limit(seen: list[tuple[float, int]]) -> float:
    """The weight from which on calling texts toxic gives the best F1 on ``seen``."""
    seen = sorted(seen, reverse=True)
    everything, hits, best = sum(t for _, t in seen), 0, (0.0, 1.0)
    for i, (weight, toxic) in enumerate(seen):
        hits += toxic
        below = seen[i + 1][0] if i + 1 < len(seen) else 0.0
        if weight > below:
            best = max(best, (2 * hits / (i + 1 + everything), (weight + below) / 2))
    return best[1]


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, and ``predicted`` 1 where it is at least one half.

    Empty and null texts score 0.
    """
    weight = F.greatest("_weight", F.lit(0.0))
    scored = add_weight(docs, lexicon, "_weight").withColumn("score", weight / (weight + F.lit(lexicon.limit)))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop("_weight")
