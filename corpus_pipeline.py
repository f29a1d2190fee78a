"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents that go on, with all their
columns; the last one returns packed tokens. ``folder`` holds the tables of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelforge.llm import queries
from panelforge.llm.mixing import mix_documents
from panelforge.llm.packing import group_steps, pack_documents
from panelforge.llm.repeats import cut_repeats
from panelforge.llm.simhash import keep_one
from panelforge.llm.stored import stored
from panelforge.llm.toxicity import learn_lexicon, score_toxicity
from panelforge.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the lexicon, learned from the labels, does not call toxic."""
    lexicon = learn_lexicon(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, lexicon).where("predicted = 0").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies."""
    return keep_one(docs, words=3, radius=3)


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur again; those with nothing left go."""
    cut = cut_repeats(docs, window=35).where("n_removed = 0 or n_removed < n_words")
    changed = F.col("n_removed") > 0
    cut = cut.withColumn("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mix_documents(docs, queries.word_count(), queries.SOURCE_WEIGHTS, queries.MIX_SHARE, queries.MOST_COPIES)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences grouped into even steps, a row for each piece of a document."""
    return group_steps(stored(pack_documents(docs, queries.vocabulary_ranks(), specials=queries.SPECIAL_TOKENS), "packed-pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", drop_repeats),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
