"""Hash tree, phrase collocations and benchmark passages against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxpersist.llm import collocations, decontamination, merkle

RNG = np.random.default_rng(7)
WORDS = ["".join(RNG.choice(list("abceioräé"), 3)) for _ in range(12)]
TEXTS = [None, "", " \n.", "One", "one two", *[" ".join(RNG.choice(WORDS, 80)) + "." + " ".join(RNG.choice(WORDS, 9)) for _ in range(30)],
         "Same, same; text\tHERE" * 40, "x" * 70000, "日本 語 😀 é"]
TEXTS += TEXTS[5:8]
LANGS = ["en", None, "de", ""]
SCHEMA = "doc_id long, text string, lang string, n_chars long, place int, tree string, path string, hash string, rank int, keys string, part int, a int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, t, LANGS[i % 4 if i % 5 else 0], None if i == 4 else len(t or ""), 1, "t", "p", "h", 1, "k", 2, 3) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(level):
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.lang, row.text)])


def test_every_row_folds_to_the_root(spark, docs):
    values = [F.col(c) for c in ("doc_id", "lang", "text")]
    found = merkle.with_proofs(docs.withColumn("leaf", merkle.row_hash(values)), "doc_id", "lang").withColumn(
        "folded", merkle.fold(F.col("leaf"), F.col("path"))).withColumn("wrong", merkle.fold(F.sha2(F.lit("other"), 256), F.col("path")))
    rows, groups = found.collect(), {}
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        groups.setdefault(r.lang, []).append(_leaf(r))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: _tree(groups[g])[-1][0] for g in order}
    root = _tree([subroots[g] for g in order])[-1][0]
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert (r.leaf, r.subroot, r.root, r.folded) == (_leaf(r), subroots[r.lang], root, root) and r.wrong != root


@pytest.mark.parametrize("n", [0, 1, 2, 9, 65])
def test_trees_of_all_sizes(spark, n):
    leaves = spark.range(n).select(F.col("id"), F.lit("x").alias("g"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    rows = merkle.with_proofs(leaves, "id", "g").select("root", merkle.fold(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert len(rows) == n and all(r.root == r.folded == _tree([_hash(str(i)) for i in range(n)])[-1][0] for r in rows)


def _phrases(rows, least, top):
    count, total = {}, Counter()
    for r in rows:
        own = count.setdefault(r.lang if r.lang is not None else "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[r.lang if r.lang is not None else "und"] += len(w)
            own.update(tuple(w[i:i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    for lang, c in count.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * c[p[i:i + k]]}
        scored = []
        for p in found.keys() - inner:
            score, k = min((2000000 * c[p] // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, i, p.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("most", [collocations.TRIE_PHRASES, 40])
def test_phrases_equal_counting_all(docs, most):
    rows = docs.collect()
    found = [tuple(r) for r in collocations.collocations(docs, least=4, top=25, most=most).collect()]
    assert sorted(found) == sorted(_phrases(rows, 4, 25)) and len(found) > 30


def test_no_phrases_in_an_empty_table(docs):
    assert collocations.collocations(docs.where("doc_id < 0")).count() == 0


def test_double_array_keeps_every_phrase():
    trie, words = collocations.Trie(900), np.arange(1, 901)
    trie.add(np.full(900, collocations.ROOT), words)
    pairs = np.unique(RNG.integers(1, 901, (4000, 2)), axis=0)
    first = trie.step(np.full(len(pairs), collocations.ROOT), pairs[:, 0])
    trie.add(first, pairs[:, 1])
    states = trie.step(first, pairs[:, 1])
    assert len(np.unique(states)) == len(pairs) and (trie.phrases(states)[:, 2:] == pairs).all()
    known = set(map(tuple, pairs.tolist()))
    others = np.array([p for p in RNG.integers(1, 901, (4000, 2)).tolist() if tuple(p) not in known])
    assert not trie.step(trie.step(np.full(len(others), collocations.ROOT), others[:, 0]), others[:, 1]).any()


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 60])
def test_benchmark_words_equal_a_scan(spark, docs, part_bytes):
    long = _split(TEXTS[9])
    items = [(1, " ".join(long[5:20])), (2, "ONE-two"), (3, None), (4, "?!"), (5, " ".join(long[10:21])), (6, "not there at all"),
             (7, " ".join(_split(TEXTS[5])[-10:])), (7, "語"), (12, " ".join(long[5:20]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    index = decontamination.build_index(docs)
    found = decontamination.overlap(index, decontamination.find(index, benchmark, part_bytes=part_bytes)).collect()
    windows = [(str(i), w[a:a + 10]) for i, t in items for w in [_split(t)] for a in range(max(1, len(w) - 9) if w else 0)]
    expected = {}
    for i, text in enumerate(TEXTS):
        w, hit, ids = _split(text), set(), set()
        for item, own in windows:
            for a in range(len(w) - len(own) + 1):
                if w[a:a + len(own)] == own:
                    hit.update(range(a, a + len(own)))
                    ids.add(item)
        expected[3 * i] = (len(w), len(hit), sorted(ids))
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found} == expected and len(found) == len(TEXTS)
    assert sum(n > 0 for _, n, _ in expected.values()) > 4


def test_words_may_stand_a_few_places_off(spark):
    docs = spark.createDataFrame([(1, "alpha beta gamma delta"), (2, "alpha x beta gamma delta"), (3, "beta alpha gamma delta"),
                                  (4, "alpha beta"), (5, "gamma delta"), (6, "alpha x x x beta gamma delta")], "doc_id long, text string")
    item = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    index = decontamination.build_index(docs.coalesce(1))
    near = lambda slop: {r.doc_id for r in decontamination.find(index, item, slop=slop).collect()}
    assert (near(0), near(1), near(2)) == ({1}, {1, 2}, {1, 2, 3})


def test_empty_tables(spark, docs):
    index = decontamination.build_index(docs)
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert {(r.n_hit, len(r.item_ids)) for r in decontamination.overlap(index, decontamination.find(index, nothing)).collect()} == {(0, 0)}
    none = decontamination.build_index(docs.where("doc_id < 0"))
    assert decontamination.overlap(none, decontamination.find(none, docs.select(F.col("doc_id").alias("item_id"), "text"))).count() == 0
