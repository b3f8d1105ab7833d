"""Ranked search, filter audit and SimHash groups against plain-Python versions, over texts made up for these tests."""

import math
import re
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairwatch.llm import ranked_search, simhash_dedup
from pairwatch.llm.filter_audit import audit_filters
from pairwatch.llm.ranked_search import rank_documents
from pairwatch.llm.simhash_dedup import simhash_groups
from test_corpus import blank_words, fold, groups_of, ids, make_texts, table

DOCS = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def texts():
    return make_texts(200, 9)


def ranking(texts, queries, top):
    """The same scores, worked out document by document."""

    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", fold(text)))

    held = {d: c for d, t in texts.items() if (c := terms(t))}
    n, total = len(held), sum(sum(c.values()) for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    out = set()
    for item, query in queries:
        scores = []
        for d, c in held.items():
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t, times in terms(query).items()
                if t in c
            )
            if score > 0:
                scores.append((-score, d))
        out |= {(item, rank, d, -score) for rank, (score, d) in enumerate(sorted(scores)[:top], 1)}
    return out


@pytest.mark.parametrize("sizes", [{}, {"TREE_DOCUMENTS": 40, "LEAF_DOCUMENTS": 2}, {"BLOCK_WORDS": 50, "TREE_VALUES": 100}])
def test_ranking_equals_scoring_every_document(spark, texts, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(ranked_search, name, value)
    queries = [(i, " ".join((t or "").split()[:40])) for i, t in enumerate(texts[:25])] + [(90, None), (91, "no such terms"), (92, "!")]
    got = rank_documents(table(spark, texts), spark.createDataFrame(queries, "item_id long, text string"), top=7)
    assert {tuple(r) for r in got.collect()} == ranking(ids(texts), queries, 7)


def test_trees_leave_out_what_cannot_rank():
    """Of four kinds of documents that share no terms, a query for one kind opens none of the others."""
    rng = np.random.default_rng(0)
    n, each = 4096, 12
    terms = np.concatenate([np.append(0, np.sort(rng.choice(299, each - 1, replace=False)) + 1) + 300 * (i % 4) for i in range(n)])
    values = np.where(terms % 300, rng.integers(1, 1000, n * each), 100_000)
    tree = ranked_search.BallTree(np.arange(n), np.arange(0, n * each + 1, each), terms, values)
    seen = []
    bounds = tree.bounds
    tree.bounds = lambda nodes, *rest: seen.append(nodes) or bounds(nodes, *rest)
    best: list = []
    tree.search(np.arange(1, 6), np.full(5, 10), best, 3)
    scores = np.bincount(np.repeat(np.arange(n), each), np.where((terms > 0) & (terms < 6), 10 * values, 0))
    assert sorted(best, reverse=True) == sorted(((int(s), -i) for i, s in enumerate(scores)), reverse=True)[:3]
    assert len(seen) < tree.leaves * 0.4


def test_search_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, None)], "doc_id long, text string")
    queries = spark.createDataFrame([("x", "a"), ("x", "a"), (None, "B")], "item_id string, text string")
    got = sorted(rank_documents(docs, queries).collect(), key=str)
    assert [(r.item_id, r["rank"], r.doc_id) for r in got] == [("x", 1, 1), ("x", 2, 1), (None, 1, 1), (None, 2, 1)]
    assert rank_documents(docs.limit(0), queries).count() == 0
    assert rank_documents(docs, queries.limit(0)).count() == 0


def test_filter_audit_equals_running_every_order(spark):
    long_text = " ".join(f"w{i}" for i in range(250))
    texts = [long_text, long_text, long_text, "short", "short", None, "", "A B C", "a " * 300, long_text + " #", "$ " * 20, " \n", "Ab" * 400]
    docs = [(i, t, ["en", "fr", None][i % 3]) for i, t in enumerate(texts)]
    labels = {i: (i % 2, int(i % 4 == 0)) for i in range(0, 13, 1) if i != 5}
    seen, failed = set(), {}
    for i, text, _ in docs:
        words = blank_words(text)
        text = text or ""
        rules = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
        failed[i] = {name for name, fails in rules.items() if fails}
    expected = {}
    for part in ("en", "fr", ""):
        own = [i for i, _, lang in docs if (lang or "") == part]
        removed_by = Counter()
        rows = {}
        for order in permutations("ABCDE"):
            alive = own
            for step, name in enumerate(order, 1):
                gone = [i for i in alive if name in failed[i]]
                alive = [i for i in alive if name not in failed[i]]
                removed_by[name] += len(gone)
                rows["".join(order), step] = [
                    len(alive),
                    len(gone),
                    sum(name in failed[i] for i in own) - len(gone),
                    sum(failed[i] == {name} for i in own),
                    sum(labels.get(i, (0, 0))[0] for i in gone),
                    sum(labels.get(i, (0, 0))[1] for i in gone),
                ]
        expected |= {(part, *key): (*row, removed_by[key[0][key[1] - 1]]) for key, row in rows.items()}
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    clashing = spark.createDataFrame(docs, DOCS).withColumns({"mask": F.lit("x"), "quality": F.lit(7), "cells": F.lit(0)})
    got = audit_filters(clashing, marks.union(marks)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected
    assert audit_filters(clashing.limit(0), marks).count() == 0


def test_fingerprints_are_majority_bits(spark, texts):
    """The shingles hashed by Spark's own function, bit by bit."""
    shingles = []
    for doc_id, text in ids(texts).items():
        words = blank_words(fold(text))
        size = min(3, len(words))
        shingles += [(doc_id, " ".join(words[i : i + size])) for i in range(len(words) - size + 1) if words]
    hashed = spark.createDataFrame(shingles, "doc_id long, shingle string").select("doc_id", F.xxhash64("shingle"))
    bits: dict = {}
    for doc_id, value in hashed.collect():
        bits.setdefault(doc_id, []).append([value >> i & 1 for i in range(64)])
    expected = {
        d: sum(1 << i for i, ones in enumerate(np.sum(bits[d], axis=0)) if 2 * ones > len(bits[d])) if d in bits else 0
        for d in ids(texts)
    }
    got = {r.doc_id: r.fingerprint for r in simhash_groups(table(spark, texts)).collect()}
    assert {d: v % (1 << 64) for d, v in got.items()} == expected


def test_words_one_bit_apart_share_a_near_codeword():
    rng = np.random.default_rng(5)
    words = rng.integers(0, 1 << 23, 20_000)
    moved = words ^ (1 << rng.integers(0, 23, len(words)))
    for one, other in ((words, moved), (moved, words), (words, words)):
        assert (simhash_dedup.near_codewords(one) == simhash_dedup.near_codewords(other)[:, :1]).any(axis=1).all()


@pytest.mark.parametrize("joined_per_key", [simhash_dedup.JOINED_PER_KEY, 1, 0])
def test_groups_of_fingerprints_equal_all_pairs(spark, monkeypatch, joined_per_key):
    """With few fingerprints allowed per key, the links come from neighbours instead of the join."""
    monkeypatch.setattr(simhash_dedup, "JOINED_PER_KEY", joined_per_key)
    rng = np.random.default_rng(7)
    centres = rng.integers(-(1 << 63), 1 << 63, 40)
    prints = {int(c) for c in centres} | {0, -1, 3, -(1 << 63)}
    for c in centres.tolist():
        for n in rng.integers(1, 6, 12):
            changed = c % (1 << 64) ^ sum(1 << int(i) for i in rng.choice(64, n, replace=False))
            prints.add(changed - (1 << 64) if changed >> 63 else changed)
    links = [(a, b) for a, b in combinations(sorted(prints), 2) if ((a ^ b) % (1 << 64)).bit_count() <= 2]
    found = simhash_dedup.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 2 for a, b in found)
    assert groups_of(prints, found) == groups_of(prints, links) and len(links) > 100


def test_simhash_of_odd_tables(spark):
    docs = table(spark, [None, "", " \n", "a", "A", "a b c d e", "a  b\tc d e"])
    got = {r.doc_id: r.component_id for r in simhash_groups(docs).collect()}
    assert got == {3: 3, 10: 3, 17: 3, 24: 24, 31: 24, 38: 38, 45: 38}
    assert simhash_groups(docs.limit(0)).count() == 0
