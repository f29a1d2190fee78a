"""The corpus jobs over the tables of a folder; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelforge.llm.divergence import audit_sources
from panelforge.llm.lm_scores import score_texts
from panelforge.llm.merkle import folded_root, prove, row_digest, siblings
from panelforge.llm.mixing import mix_copies
from panelforge.llm.packing import group_steps, pack_documents
from panelforge.llm.quality import COUNTS, judge_quality
from panelforge.llm.repeats import cut_repeats
from panelforge.llm.sharding import shard_documents
from panelforge.llm.simhash import near_copies
from panelforge.llm.sketches import edited_text, resemblance, sketch, sketch_text, with_next
from panelforge.llm.stored import stored
from panelforge.llm.toxicity import learn_lexicon, score_toxicity
from panelforge.llm.url_rules import apply_url_rules
from panelforge.llm.warc import read_archives, write_archives
from panelforge.session import fresh_folder
from panelforge.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
SHARDS = 24
SPECIAL_TOKENS = {"<|endoftext|>": 50256}  # of the 50k byte-level vocabulary
SOURCE_WEIGHTS = [5, 2, 1]
MIX_SHARE, MOST_COPIES = 1.5, 2


def word_count(text: str = "text") -> Column:
    """Words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))


def vocabulary_ranks(folder: str | None = None) -> str:
    """The file of ranks of the 50k byte-level vocabulary; by default in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 24 shards of near equal bytes, like metadata together."""
    placed = shard_documents(read_table(spark, folder, "documents"), SHARDS)
    return placed.withColumns({"law": F.lit("bytes"), "shard": F.col("shard").cast("int"), "grown_shard": F.lit(None).cast("int")}).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 256 to 2048 tokens, grouped into steps."""
    pieces = pack_documents(read_table(spark, folder, "documents"), vocabulary_ranks(), specials=SPECIAL_TOKENS)
    told = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return group_steps(stored(told, "packed-pieces")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context", "step"
    )


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half corpora takes from each document."""
    copies = mix_copies(read_table(spark, folder, "documents"), word_count(), SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES)
    return copies.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the group of near-copies it belongs to."""
    found = near_copies(read_table(spark, folder, "documents").select("doc_id", "text"), words=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))).select("doc_id", "fingerprint", "component_id")


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and tell how alike they are.

    In the edited version the next document takes the place of the last half.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = with_next(docs.withColumn("sketch", sketch(F.col("text"))), ["text", "sketch"])
    edited = own.withColumn("edited", edited_text(F.col("text"), F.col("next_text")))
    edited = edited.withColumn("edited_sketch", sketch(F.col("edited")))
    return edited.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        sketch_text(F.col("sketch")).alias("fingerprint"),
        sketch_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def _part(parts: int) -> Column:
    """A number below ``parts`` that depends on the document's id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def filter_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the quality of every document by counts and by its language's perplexity band."""
    judged = judge_quality(read_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "perplexity")


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; labels of a fifth of the ids are held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(docs, read_table(spark, folder, "labels").where(_part(5) != 0))
    held_out = F.coalesce(_part(5) == 0, F.lit(False))
    return score_toxicity(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh of the ids teach the models nothing."""
    return score_texts(read_table(spark, folder, "documents").select("doc_id", "text"), _part(7) == 2)


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur again."""
    cut = cut_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), window=35)
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"), "longest_repeat")


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each language's sources lie apart, and which words mark each source."""
    return audit_sources(read_table(spark, folder, "documents"), least_docs=30, most_terms=50)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as compressed WARC records and tell what the archives hold."""
    pages = read_table(spark, folder, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload"))
    archives = fresh_folder(spark, "web-archives")
    write_archives(pages, archives, written="2024-01-01T00:00:00Z", least_bytes=100)
    held = read_archives(spark, archives, payloads=False)
    return held.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def verify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the root of all, after half of them lost their line breaks.

    The proofs are made from the whole documents. Where the id's checksum is even, the text
    that is checked against them has no line breaks, so only texts without any still pass.
    """
    docs = read_table(spark, folder, "documents")
    rest = "doc_id", "source", "lang", "n_chars"
    leaves = docs.select(
        "doc_id",
        "source",
        row_digest(*rest, "text").alias("leaf"),
        F.when(_part(2) == 0, row_digest(*rest, F.replace("text", F.lit("\n"), F.lit("")))).alias("changed"),
    )
    proved = prove(leaves, "source", ["doc_id"], arity=3)
    proved = proved.withColumn("folded_root", folded_root(F.coalesce("changed", "leaf"), "witness"))
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings("witness"), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
