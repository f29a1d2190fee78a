"""Corpus operators against plain Python, on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelforge.llm import lm_scores, mixing, packing, ppm, quality, repeats, sharding, simhash, sketches, toxicity, url_rules
from panelforge.llm.byte_grams import block_sums, gram_codes, plain_bytes, summed
from panelforge.llm.kneser_ney import KneserNey
from panelforge.llm.lm_scores import score_texts
from panelforge.llm.quality import judge_quality

SCHEMA = "doc_id long, text string, lang string, source string, size string, key string, copies string"


def made_up_texts() -> list[tuple]:
    """Invented documents: prose, a shared passage, copies, empty and null texts, null labels."""
    r = random.Random(3)
    words = ["".join(r.choices("abcdeéio", k=r.randint(2, 7))) for _ in range(400)]
    passage = " ".join(r.choices(words, k=60))
    texts = [" ".join(r.choices(words, k=r.randint(3, 300))) for _ in range(60)]
    texts += [f"{texts[0]} {passage} {texts[1]}", f"{texts[2]}\n{passage}", texts[3], texts[3], texts[4] + " end"]
    texts += ["", " \n", None, None, "one", "x " * 200, " ".join(r.choices(words, k=9000))]
    rows = [(i, t, ["en", "fr", None][i % 3], ["a", "b", None][i % 3], "clash", "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5], (None, texts[6], None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().split()]


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("a.net", "/en", "allow"), ("a.net", "/en", "block"), ("b.net", "/x/y", "allow"), (None, "/", "block")]
    urls = {
        "http://A.NET/en/1?q=/": "block", "https://www.a.net/entry": "block", "http://b.net/x/yes": "allow", "http://b.net/x/": "block",
        "http://net": "allow", "http://net/": "block", "http://planet/": "allow", "no scheme": "allow", None: "allow",
    }
    pages = spark.createDataFrame([(u, "own") for u in urls] * 2, "url string, rule string")
    found = url_rules.apply_url_rules(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert Counter((r.url, r.verdict) for r in found.collect()) == Counter({x: 2 for x in urls.items()})
    assert url_rules.apply_url_rules(pages.limit(0), found.select("host", "path", "verdict")).count() == 0


def test_url_rules_by_brute_force(spark):
    r = random.Random(5)
    hosts = [".".join(r.choices(["a", "b", "net", ""], k=r.randint(1, 4))) for _ in range(40)]
    paths = ["/".join(r.choices(["", "x", "xy", "é"], k=r.randint(1, 5))) for _ in range(40)]
    rules = {(h, p if p.startswith("/") else f"/{p}"): r.choice(["allow", "block"]) for h, p in zip(hosts[:25], paths[:25], strict=True)}
    urls = [f"http://{r.choice(hosts)}/{r.choice(paths)}{r.choice(['', '?q', '#/x'])}" for _ in range(300)] + ["http://a.net/" + "x/" * 40_000]

    def judge(url: str) -> tuple:
        host, slash, rest = url[7:].partition("/")
        path = (slash + rest).split("?")[0].split("#")[0]
        fits = [(len(h + p), len(h), h + p, v) for (h, p), v in rules.items() if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return (url, host, path, *(max(fits)[2:] if fits else (None, "unknown")))

    listed = spark.createDataFrame([(*k, v) for k, v in rules.items()], "host string, path string, verdict string")
    found = url_rules.apply_url_rules(spark.createDataFrame([(u,) for u in urls], "url string"), listed, default="unknown")
    assert Counter(map(tuple, found.select("url", "host", "path", "rule", "verdict").collect())) == Counter(map(judge, urls))
    assert url_rules.apply_url_rules(found, listed.limit(0)).where("rule is null and verdict = 'allow'").count() == len(urls)


def test_many_shards_are_even(spark):
    sizes = spark.range(6000).selectExpr("id as doc_id", "repeat('x', int(id % 50)) as text", "if(id % 3 = 0, 'hot', string(id % 40)) as source", "'en' as lang")
    found = sharding.shard_documents(sizes, 300).groupBy("shard").agg(F.sum("size").alias("n"), F.count("*").alias("rows"), F.max("slot").alias("last")).collect()
    assert sorted(r.shard for r in found) == list(range(300)) and all(r.last == r.rows - 1 for r in found)
    assert max(r.n for r in found) - min(r.n for r in found) <= 4 * 57  # 57 bytes is the largest document


def test_shards_are_even_and_slots_gapless(docs, rows, none):
    found = sharding.shard_documents(docs, 4).collect()
    plain = [(r[0], (r[1] or "").encode()) for r in rows]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((i, len(t) + 8, zlib.crc32(t)) for i, t in plain)
    bytes_of = Counter()
    for r in found:
        bytes_of[r.shard] += r.size
    largest = max(r.size for r in found)
    assert max(bytes_of.values()) - min(bytes_of.values()) <= 2 * largest
    for shard in bytes_of:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(none, 4).count() == 0


def test_packed_tokens_come_back_whole(docs, rows, none):
    path = __import__("os").environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    reader = Tokenizer.from_file(f"{path}/byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, f"{path}/byte_bpe_50k.tiktoken").collect()
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
    for own in sequences.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= own[0].context
    assert sum(sum(p.length for p in own) < own[0].context for own in sequences.values()) <= 3  # one for each partition
    for i, text, *_ in rows[:60] + rows[65:72]:
        if i == 5:  # a repeated row
            continue
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*reader.encode(text or "", add_special_tokens=False).ids, 1]
    assert packing.pack_documents(none, f"{path}/byte_bpe_50k.tiktoken").count() == 0


@pytest.mark.parametrize("text", ["a<|endoftext|>b", "x" + " " * 1_000_000 + "y", "\n" * 1_000_000, "x" + "\t" * 200_000 + " y" + " \n\u3000" * 50_000 + "z"])
def test_special_tokens_and_long_blanks_have_the_ids_of_the_vocabulary(text):
    path = __import__("os").environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    own = packing.load_encoder(f"{path}/byte_bpe_50k.tiktoken", {"<|endoftext|>": 50256})
    assert packing.token_ids(own, text) == Tokenizer.from_file(f"{path}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids


def test_pipeline_groups_sequences_into_steps(spark, docs):
    if not __import__("os").environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    steps = {r.sequence_id: (r.context, r.step) for r in pieces}
    sizes = Counter(steps.values())
    assert all(n == (1 << 16) // context or (context, step + 1) not in sizes for (context, step), n in sizes.items())
    assert sum(r.length for r in pieces) == sum(r.doc_tokens for r in pieces if r.start == 0)


def test_mix_meets_targets_and_repeats(docs, none):
    size = F.coalesce(F.length("text"), F.lit(0))
    found = mixing.mix_copies(docs, size, [5, 2, 1], 1.5, 2).collect()
    again = mixing.mix_copies(docs.repartition(7), size, [5, 2, 1], 1.5, 2).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    sources = {}
    for r in found:
        assert 0 <= r.copies <= 2
        sources.setdefault(r.target, []).append(r)
    assert sum(sources) == pytest.approx(1.5 * sum(r.size for r in found))
    for target, own in sources.items():
        longest, whole = max(r.size for r in own), own[0].source_size
        # One document may outweigh all others of its source, which then can't make up for it.
        reach = longest if longest > whole / 2 else 0.02 * target + 300
        assert abs(target - sum(r.size * r.copies for r in own)) <= reach
    mixed = mixing.mix_documents(docs, size, [5, 2, 1], 1.5, 2)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in found)
    assert mixing.mix_copies(none, size, [1], 1.5, 2).count() == 0


def test_repeated_rows_are_mixed_as_often_as_asked(docs):
    thrice = docs.unionByName(docs).unionByName(docs)
    size = F.coalesce(F.length("text"), F.lit(0))
    asked = mixing.mix_copies(thrice, size, [5, 2, 1], 1.5, 2).agg(F.sum("copies")).first()[0]
    mixed = mixing.mix_documents(thrice, size, [5, 2, 1], 1.5, 2)
    assert mixed.count() == asked and mixed.columns == docs.columns


def test_repeated_passages_go_everywhere(docs, rows, none):
    window, texts = 35, [split(r[1]) for r in rows]
    seen = Counter(tuple(w[i : i + window]) for w in texts for i in range(len(w) - window + 1))
    want = Counter()
    for (doc_id, *_), w in zip(rows, texts, strict=True):
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        want[doc_id, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)] += 1
    found = repeats.cut_repeats(docs, window)
    found_rows = found.collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(split(r.kept_text))) for r in found_rows) == want
    assert all((r.longest_repeat > 0) == (r.n_removed > 0) for r in found_rows)
    assert repeats.cut_repeats(none, window).count() == 0


def longest_by_hand(texts: list[list[str]], window: int) -> list[int]:
    """For each text the words of its longest passage that begins in two places, from ``window`` up."""
    longest, size, left = [0] * len(texts), window, set(range(len(texts)))
    while left:
        seen = Counter(tuple(texts[t][i : i + size]) for t in left for i in range(len(texts[t]) - size + 1))
        left = {t for t in left if any(seen[tuple(texts[t][i : i + size])] > 1 for i in range(len(texts[t]) - size + 1))}
        for t in left:
            longest[t] = size
        size += 1
    return longest


def test_longest_passage_is_told_to_the_word(spark, docs, rows):
    r = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    texts = [[w if i not in changed else f"n{n}" for i, w in enumerate(base)] for n in range(25) for changed in [r.sample(range(150), 1 + n % 3)]]
    texts += [["own", *base[:47], "end"], base[20:101] + base[10:60], ["a", "b"] * 60, ["b", "a"] * 41, base[:36], base[3:37]]
    made_up = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    found = repeats.cut_repeats(made_up).orderBy("doc_id").collect()
    assert [x.longest_repeat for x in found] == longest_by_hand(texts, 35)
    want = Counter(zip((x[0] for x in rows), longest_by_hand([split(x[1]) for x in rows], 35), strict=True))
    assert Counter((x.doc_id, x.longest_repeat) for x in repeats.cut_repeats(docs).collect()) == want


def test_texts_keep_their_lines_without_the_passage(spark):
    passage = " ".join(f"p{i}" for i in range(400))
    texts = [f"one\n\n{passage}\n  two", f"{passage}\nlast line\n", f"first\tline {passage}", f"\n{passage} ", "a\nb", None]
    found = repeats.cut_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.kept_text for r in found] == ["one\n  two", "last line\n", "first\tline", " ", "a\nb", None]
    assert all(300 < r.longest_repeat <= 400 for r in found[:4]) and [r.longest_repeat for r in found[4:]] == [0, 0]


@pytest.mark.parametrize("length", [1, 2, 3, 18, 35])
def test_window_hashes_tell_windows_apart(length):
    words = np.random.default_rng(1).integers(0, 3, 300).astype(np.uint64) * np.uint64(0x123456789ABCDEF1)
    hashes = repeats.window_hashes(words, length)
    windows = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
    assert len(hashes) == len(windows) and len(set(hashes.tolist())) == len(set(windows)) == len(set(zip(hashes.tolist(), windows, strict=True)))


def test_near_copies_by_brute_force(docs, rows, none):
    prints = [simhash.simhash(r[1], 3) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    found = simhash.near_copies(docs.select("doc_id", "text")).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter((r[0], least[g]) for r, g in zip(rows, group, strict=True))
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id is not null").count() == len({x for x in least.values() if x is not None})
    assert simhash.near_copies(none).count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    texts = [(1, "an apple a day keeps"), (1, "wholly other words stand here"), (2, "an apple a day keeps"), (None, "no id at all here"), (None, "no id at all here"), (1, None)]
    kept = simhash.keep_one(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([texts[0], texts[1], texts[3], texts[5]])


def test_sketches_estimate_overlap(spark):
    words = [f"w{i}" for i in range(3000)]
    pair = spark.createDataFrame([(" ".join(words[:2000]), " ".join(words[1000:])), ("", ""), ("a b", "a  b")], "a string, b string")
    a, b = sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))
    long, empty, short = pair.select(
        sketches.resemblance(a, b), sketches.containment(a, b), sketches.distinct_shingles(a), sketches.merge(a, b) == sketches.merge(b, a)
    ).collect()
    assert long[0] == pytest.approx(996 / 2996, abs=0.15) and long[1] == pytest.approx(0.5, abs=0.2) and long[2] == pytest.approx(1996, rel=0.3)
    assert empty[:2] == (1.0, 1.0) and empty[2] == 0 and short[0] == 1.0 and long[3]


def test_next_row_by_falling_key(spark):
    keys = [7, 3, 900, 12, 5000, 1, 13]
    found = sketches.with_next(spark.createDataFrame([(k, f"t{k}") for k in keys], "doc_id long, text string"), ["text"], spread=2)
    order = sorted(keys, reverse=True)
    assert {r.doc_id: r.next_text for r in found.collect()} == {k: f"t{n}" for k, n in zip(order, order[1:] + order[:1], strict=True)}


@pytest.mark.parametrize("model", [ppm.PartialMatching, KneserNey])
def test_byte_models_are_distributions(model):
    codes = np.concatenate([c for r in made_up_texts()[:30] for c in gram_codes(plain_bytes(r[1]), 3)])
    own = model(3, *summed(codes, np.ones(len(codes), np.int64)))
    for context in (b"\n\n\n", b"abc", b"\xff\xfeq", b" a\xff"):
        after = np.arange(256, dtype=np.uint64) + np.uint64(int.from_bytes(context, "big") << 8)
        assert (10.0 ** own.log10(after)).sum() == pytest.approx(1, abs=1e-4)
    parts = [b"abc\n", b"\n", b"de abc\n"]
    alone = [sum(own.log10(c).sum() for c in gram_codes(p, 3)) for p in parts]
    assert block_sums(parts, 3, own.log10) == pytest.approx(alone, rel=1e-4)


def test_language_scores(docs, rows, none):
    found = score_texts(docs, F.col("doc_id") % 5 == 0).collect()
    tokens = lambda t: [*(t or "").encode().lower().split(), b"\n"]
    counts = Counter(w for i, t, *_ in rows if i is None or i % 5 for w in tokens(t))
    whole = sum(counts.values())
    base = Counter((i, round(sum(math.log10((counts[w] + 1) / (whole + len(counts) + 1)) for w in tokens(t)), 4)) for i, t, *_ in rows)
    assert Counter((r.doc_id, round(r.base_score, 4)) for r in found) == base
    assert all(r.train_tokens == whole and r.score < 0 for r in found)
    assert score_texts(none, F.lit(False)).count() == 0 and score_texts(docs, F.lit(True)).count() == len(rows)


def test_language_scores_do_not_depend_on_what_tasks_know(docs, rows, monkeypatch):
    out = F.col("doc_id") % 5 == 0
    scores = lambda: sorted((r.doc_id is None, r.doc_id or 0, r.score) for r in score_texts(docs, out).collect())
    codes = np.concatenate([c for i, t, *_ in rows if i is None or i % 5 for c in gram_codes(plain_bytes(t), 5)])
    own = ppm.PartialMatching(5, *summed(codes, np.ones(len(codes), np.int64)))
    whole = sorted((i is None, i or 0, sum(own.log10(c).sum() for c in gram_codes(plain_bytes(t), 5))) for i, t, *_ in rows)
    for most in (lm_scores.MOST_GRAMS, 300):
        monkeypatch.setattr(lm_scores, "MOST_GRAMS", most)
        assert [s[2] for s in scores()] == pytest.approx([w[2] for w in whole], rel=1e-5)


def test_quality_bands(docs, rows, none):
    found = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert found[65].base_failed and found[70].base_failed and found[70].n_repeat_words == 200  # empty; one word again and again
    long = [r for r in found.values() if not r.base_failed]
    assert sum(r.kept for r in long) >= 0.9 * len(long)
    assert judge_quality(none).count() == 0


def test_perplexity_does_not_depend_on_what_tasks_know(docs, rows, monkeypatch):
    codes = np.concatenate([c for r in rows for c in gram_codes(plain_bytes(r[1]), 3)])
    own = KneserNey(3, *summed(codes, np.ones(len(codes), np.int64)))
    each = lambda t: -sum(own.log10(c).sum() for c in gram_codes(plain_bytes(t), 3)) / max(1, len(split(t)))
    whole = sorted(each(r[1]) for r in rows)
    for most in (quality.MOST_GRAMS, 300):
        monkeypatch.setattr(quality, "MOST_GRAMS", most)
        assert sorted(math.log10(r.perplexity) for r in judge_quality(docs).collect()) == pytest.approx(whole, rel=1e-5)


def test_toxic_words_are_learned_and_found(spark, docs, none):
    # Made-up texts: "zorgat" stands for an insult, also spelled with digits; "zorgat lamp" is harmless.
    r = random.Random(5)
    plain = lambda: " ".join(r.choices([f"word{c}{d}" for c in "abcdefgh" for d in "klmnop"], k=40))
    made = [(i, f"{plain()} {'zorgat' if i % 4 else 'Z0RG4T'} {plain()}", 1) for i in range(40)]
    made += [(i, plain() + (" zorgat lamp " if i % 9 == 0 else " ") + plain(), 0) for i in range(40, 200)]
    own = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(own, own.select("doc_id", "toxic"))
    assert any("zorgat".startswith(s) for s in lexicon.stems) and "zorgat lamp" in lexicon.exceptions
    scored = toxicity.score_toxicity(own, lexicon).collect()
    assert sum(r.predicted == r.toxic for r in scored) >= 198
    others = toxicity.score_toxicity(docs, lexicon)
    assert others.where("score is null or score < 0 or score > 1").count() == 0 and others.count() == docs.count()
    assert toxicity.learn_lexicon(none, none.selectExpr("doc_id", "1 as toxic")).stems == {}


def test_words_of_all_scripts_and_lengths_are_found(spark):
    """Made-up insults: one with combining marks, one of three letters."""
    r = random.Random(6)
    plain = lambda: " ".join(r.choices([f"word{c}{d}" for c in "abcdefgh" for d in "klmnop"], k=30))
    made = [(i, f"{plain()} {'मूर्ख' if i % 2 else 'gax'} {plain()}", 1) for i in range(80)]
    made += [(i, f"{plain()} gaxen {plain()}", 0) for i in range(80, 400)]
    own = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(own, own.select("doc_id", "toxic"))
    machine = lexicon.automaton()
    assert [(toxicity.weight_of(text, machine) > 0) == toxic for _, text, toxic in made] == [True] * 400


def test_a_lexicon_may_be_large(spark):
    """Six thousand made-up insults, each in fourteen texts."""
    r = random.Random(7)
    insults = ["".join(w) + "q" for w in r.sample(list(product("bcdfgklmnprst", repeat=4)), 6000)]
    other = [f"a{i:05d}".translate(str.maketrans("0123456789", "uvwxyzefhi")) for i in range(50_000)]
    made = [(i, " ".join(r.sample(insults, 6000)), 1) for i in range(14)] + [(100 + i, " ".join(r.sample(other, 25_000)), 0) for i in range(14)]
    own = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    machine = toxicity.learn_lexicon(own, own.select("doc_id", "toxic")).automaton()
    assert sum(toxicity.weight_of(w, machine) > 0 for w in insults) == 6000
    assert sum(toxicity.weight_of(w, machine) > 0 for w in other) == 0


def test_whole_pipeline_on_odd_rows(spark, rows, tmp_path):
    if not __import__("os").environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    made = [(*r[:4], None) for r in rows] + [(3, "another text under a known id", "en", "a", 5), (None, "x\ny " * 30, None, None, None)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, i % 2, None) for i in range(9)] * 2, "doc_id long, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == table.columns, name
    assert corpus_pipeline.run(spark, str(tmp_path)).agg(F.sum("length")).first()[0] > 0
