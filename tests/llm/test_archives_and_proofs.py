"""Source comparison, web archives and row proofs against plain Python.

All texts and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from panelforge.llm import merkle, warc
from panelforge.llm.divergence import audit_sources
from panelforge.session import fresh_folder


def plain_audit(docs, least, most):
    groups = sorted({((lang or ""), (source or "")) for lang, source, _ in docs})
    split = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")) for lang, source, text in docs]
    split = [(lang, source, [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in words]) for lang, source, words in split]
    out = []
    for lang in {g[0] for g in groups}:
        found = Counter(t for own, _, words in split if own == lang for t in set(words))
        kept = [t for t, n in found.items() if n >= least]

        def shares(of):
            n = Counter(t for own, source, words in split if own == lang and of in (None, source) for t in words)
            total = sum(n[t] for t in kept) + 5 * len(kept)
            return n, {t: 1 + 1_000_000_000 * (n[t] + 5) // total for t in kept}

        own = {source: shares(source) for other, source in groups if other == lang}
        whole = shares(None)[1]
        for source, (n, p) in own.items():
            pairs = [(o, sum(abs(p[t] - own[o][1][t]) for t in kept)) for o in own if o != source]
            marks = [(t, p[t] - whole[t]) for t in kept if n[t] and p[t] > whole[t]]
            for part, items, last in (("pair", pairs, None), ("term", marks, most)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(items[:last])]
    return sorted(out)


def test_sources_are_compared_as_plain_python_does(spark):
    rng = random.Random(5)
    words = ["Tea", "tea", "ÉTÉ", "été", "x1y", "dog_cat", "naïve", "語", "a", "b", "c", "d", "_", "9"]
    docs = [(rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "ß", None]), " ".join(rng.choices(words, k=rng.randint(0, 9)))) for _ in range(300)]
    docs += [("en", "s1", "tea for a hot dog")] * 90 + [("en", "s2", "tea for a hot dog")] * 3
    docs += [("en", "empty", None), ("en", "empty", ""), ("xx", "few", "tea tea"), ("xx", "other", "dog"), ("yy", "alone", "a")]
    docs += [("en", "s1", "word " * 50_000)]
    df = spark.createDataFrame([(*d, "clash") for d in docs], "lang string, source string, text string, term string").repartition(5)
    got = audit_sources(df, least_docs=20, most_terms=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain_audit(docs, 20, 4)
    assert audit_sources(df.limit(0)).count() == 0


PAGES = [
    (1, "http://a/", b"<p>" + b"same page " * 30),
    (2, "http://b/\r\nx: y", b"<p>" + b"same page " * 30),
    (3, None, b"short"),
    (4, "http://d/", b"short"),
    (5, "http://e/", None),
    (6, "http://f/", "é\r\n\r\nWARC/1.1\r\n\r\n".encode() * 40),
    (7, "http://g/", b"x" * 3_000_000),
    (8, "http://h/", b"x" * 3_000_000),
    (None, "http://i/", b"<p>" + b"same page " * 30),
    (None, "http://j/", b"no id " * 50),
]


@pytest.mark.parametrize("more", [0, 400])
def test_archives_give_back_every_page(spark, more):
    pages = PAGES + [(100 + i, f"http://more/{i}", b"<html><body>page %d of many, all much alike" % i * 3) for i in range(more)]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "id long, url string, payload binary, payload_digest string")
    folder = fresh_folder(spark, "archives")
    index = warc.write_archives(df.repartition(3), folder, "2024-01-01T00:00:00Z")
    assert index.agg({"records": "sum"}).first()[0] == len(pages)
    rows = warc.read_archives(spark, folder).collect()
    first = {1: None, 2: 1, 7: None, 8: 7}
    assert len(rows) == len(pages)
    by_url = {r.url: r for r in rows}
    for page_id, url, payload in pages:
        row = by_url[url and url.replace("\r\n", "%0D%0A").replace(" ", "%20")]
        refers = 1 if url == "http://i/" else first.get(page_id)
        assert (row.id, row.refers_to, row.record_type) == (page_id, refers, "revisit" if refers else "response")
        assert row.payload_bytes == len(payload or b"")
        assert row.payload_digest == hashlib.sha256(payload or b"").hexdigest()
        assert row.payload == (None if refers else payload or b"")


def test_archives_begin_with_their_dictionary(spark, tmp_path):
    pages = [(i, f"http://many/{i}", f"<html><head><title>number {i}</title></head><body>{i * i}</body>") for i in range(3000)]
    df = spark.createDataFrame(pages, "id long, url string, payload string").coalesce(1)
    (archive,) = warc.write_archives(df, str(tmp_path / "held"), "2024-01-01T00:00:00Z").collect()
    data = (tmp_path / "held" / archive.archive).read_bytes()
    assert data[:4] == warc.DICTIONARY_FRAME.to_bytes(4, "little")
    assert len(data) == archive.bytes
    alone = sum(len(warc.zstandard.compress(p[2].encode())) for p in pages)
    assert len(data) < alone + 3000 * 100  # headers of 300 bytes cost little
    assert warc.read_archives(spark, str(tmp_path / "held")).count() == 3000


def test_common_payloads_have_one_record(spark):
    df = spark.range(30_000).selectExpr("id", "'u' as url", "if(id % 3 = 0, repeat('hot', 50), repeat(cast(id div 2 as string), 60)) as payload")
    marked = warc.mark_revisits(df)
    want = {}
    for row in df.collect():
        want.setdefault(row.payload, row.id)
    got = {r.id: r.refers_to for r in marked.select("id", "refers_to").collect()}
    texts = {r.id: r.payload for r in df.collect()}
    assert got == {i: None if want[t] == i or len(t) < 100 else want[t] for i, t in texts.items()}


def test_an_empty_table_makes_an_empty_archive(spark):
    folder = fresh_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame([], "id long, url string, payload binary"), folder, "2024-01-01T00:00:00Z")
    assert warc.read_archives(spark, folder).count() == 0


def h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves, arity):
    """The root of a list of digests and, for each leaf, its siblings' digests in one text."""
    proofs, under, nodes = [""] * len(leaves), [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(i, min(i + arity, len(nodes))) for i in range(0, len(nodes), arity)]
        for run in runs:
            for node in run:
                for leaf in under[node]:
                    proofs[leaf] += "".join(nodes[i] for i in run if i != node)
        under = [sum((under[i] for i in run), []) for run in runs]
        nodes = [h(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_equal_those_of_a_plain_tree(spark, levels):
    sizes = {None: 1, "": 2, "a": 3, "b": 4, "B": 9, "é": 10, "z": 28, "hot": 100}
    rows = [(source, i if i % 7 else None, h(str(source), str(i)), "kept") for source, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "source string, id long, leaf string, total string").repartition(4)
    proved = merkle.prove(df, "source", ["id"], arity=3, levels=levels)
    proved = proved.withColumns({"folded": merkle.folded_root("leaf", "witness"), "proof": merkle.siblings("witness")})
    got = {r.leaf: (r.subroot, r.root, r.proof, r.folded, r.total) for r in proved.collect()}
    groups = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in groups:
        leaves = sorted(((i is not None, i or 0, leaf) for s, i, leaf, _ in rows if s == source))
        trees[source] = [leaf for *_, leaf in leaves], *plain_tree([leaf for *_, leaf in leaves], 3)
    root, last = plain_tree([trees[s][1] for s in groups], 3)
    want = {}
    for source, above in zip(groups, last, strict=True):
        leaves, subroot, proofs = trees[source]
        want |= {leaf: (subroot, root, proof + above, root, "kept") for leaf, proof in zip(leaves, proofs, strict=True)}
    assert got == want


def test_a_changed_leaf_does_not_fit(spark):
    leaves = [h(str(i)) for i in range(20)]
    tree = merkle.Tree(3)
    for leaf in leaves:
        tree.append(leaf)
    root = tree.close(merkle.tree_height(20, 3))
    assert all(merkle.fold(leaf, w) == root for leaf, w in zip(leaves, tree.witnesses, strict=True))
    assert all(merkle.fold(h(leaf), w) != root for leaf, w in zip(leaves, tree.witnesses, strict=True))


def test_repeated_rows_and_empty_tables_are_proved(spark):
    df = spark.createDataFrame([("s", 1, h("x"))] * 5, "source string, id long, leaf string")
    assert [merkle.fold(r.leaf, r.witness) == r.root for r in merkle.prove(df, "source", ["id"]).collect()] == [True] * 5
    assert merkle.prove(df.limit(0), "source", ["id"]).count() == 0


def test_row_digests_tell_null_from_empty(spark):
    df = spark.createDataFrame([(1, "é", None), (1, "", "-")], "a long, b string, c string")
    assert [r.d for r in df.select(merkle.row_digest("a", "b", "c").alias("d")).collect()] == [h("1:1", "2:é", "-"), h("1:1", "0:", "1:-")]
