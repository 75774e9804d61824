"""Ranked search against scoring every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from oriel.llm import ranked_search
from oriel.llm.impact_grid import ImpactGrid
from oriel.llm.ranked_search import rank_documents
from oriel.llm.texts import read_corpus

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def expected(docs, items, top=50):
    held = [(doc_id, Counter(found)) for doc_id, text in docs if (found := terms(text))]
    total, length = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, counts in held:
            norm = 50 + 50 * counts.total() * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * norm))
                for t in set(terms(text)) if t in counts)
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_rankings_of_a_corpus(spark, corpus_dir):
    docs, items = read_corpus(spark, corpus_dir), read_corpus(spark, corpus_dir, "benchmark")
    want = expected(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert sorted(map(tuple, rank_documents(docs, items).collect())) == want


@pytest.mark.parametrize("sizes", [{}, {"ITEMS": 2, "GRID_DOCS": 3}, {"GRID_PLACES": 2, "ITEM_BYTES": 1}])
def test_ties_small_blocks_and_odd_rows(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(ranked_search, name, value)
    texts = ["red fox", "Red, fox!", "fox fox den", None, "", "...", "blue sea", "red " * 5000, "füchse red"]
    docs = [(10 - i, t) for i, t in enumerate(texts)]
    items = [(1, "the RED fox"), (2, "sea"), (3, None), (4, "nothing shared"), (5, "füchse-den")]
    rows = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, score string").repartition(2)
    asked = spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, doc_id string")
    assert sorted(map(tuple, rank_documents(rows, asked, top=2).collect())) == expected(docs, items, 2)
    assert rank_documents(rows.limit(0), asked).count() == rank_documents(rows, asked.limit(0)).count() == 0


def test_documents_without_id_come_last(spark):
    docs = spark.createDataFrame([(None, "red fox"), (4, "red fox"), (4, "red fox")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "fox")], "item_id long, text string")
    found = rank_documents(docs.union(spark.createDataFrame([(9, "sea")], docs.schema)), items).orderBy("rank").collect()
    assert [(r["rank"], r.doc_id) for r in found] == [(1, 4), (2, 4), (3, None)]


def test_grid_finds_the_best_columns():
    rng = np.random.default_rng(2)
    for rows, columns, filled in [(1, 1, 1), (5, 300, 400), (40, 1000, 9000), (300, 7, 500)]:
        table = np.zeros((rows, columns), np.int64)
        table[rng.integers(0, rows, filled), rng.integers(0, columns, filled)] = rng.integers(1, 20, filled)
        at = np.nonzero(table)
        grid, names = ImpactGrid(*at, table[at], table.shape), rng.permutation(columns)
        for _ in range(10):
            asked = rng.choice(rows, min(rows, 5), replace=False)
            weights = rng.integers(0, 4, len(asked))
            scores = weights @ table[asked]
            order = [i for i in np.lexsort((names, -scores)) if scores[i] >= 3][:6]
            found, who = grid.best(asked, weights, names, 6, 3)
            assert found.tolist() == scores[order].tolist() and who.tolist() == names[order].tolist()
