"""Spelling variants against a comparison of all pairs of words."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from oriel.llm import spelling
from oriel.llm.spelling import near_pairs, spelling_variants
from oriel.llm.texts import read_corpus

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def neighbours(words):
    """Near words of every word, by trying every letter left out or replaced."""
    open_forms, known = {}, set(words)
    near = {w: set() for w in words}
    for w in words:
        for i in range(len(w)):
            open_forms.setdefault((w[:i], w[i + 1:]), set()).add(w)
            if (short := w[:i] + w[i + 1:]) in known:
                near[w].add(short)
                near[short].add(w)
    for group in open_forms.values():
        for w in group:
            near[w] |= group - {w}
    return near


def expected(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            mark = zlib.crc32(f"{doc_id}:{run}".encode())
            if mark % 199 == 0:
                at = mark % len(run)
                run = run[:at] + run[at + 1:]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near, form = neighbours(words), {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best is not None and words[best] >= 5 * words[w] else None
    out = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return out


def test_groups_of_a_corpus(spark, corpus_dir):
    docs = read_corpus(spark, corpus_dir)
    want = expected([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    got = spelling_variants(docs).collect()
    assert len(got) == len(want) > 1000 and {tuple(r) for r in got} == want
    assert any(r.form for r in got)


@pytest.mark.parametrize("tile", [1024, 7])
def test_every_near_pair_is_found_once(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    rng = np.random.default_rng(5)
    words = sorted({"".join(rng.choice(list("aeé"), rng.integers(6, 10))) for _ in range(700)})
    got = near_pairs(spark.createDataFrame([(w, 5) for w in words], "word string, n long")).collect()
    assert sorted((r.word, r.near) for r in got) == sorted((w, o) for w, others in neighbours(words).items() for o in others)


def test_chains_ties_and_odd_rows(spark, no_docs):
    counts = {"marble": 5, "marbles": 25, "marblest": 125, "harbour": 25, "herbour": 5, "hurbour": 5, "harbous": 25, "short": 90}
    text = " ".join(" ".join([w.upper()] * n) for w, n in counts.items())
    docs = spark.createDataFrame([(1, text, "a"), (2, None, "b"), (3, "", None), (None, "...", None)], "doc_id long, text string, word string")
    got = {r.word: (r.form, r.root, r.n_near) for r in spelling_variants(docs).collect()}
    assert got == {
        "marble": ("marbles", "marblest", 1), "marbles": ("marblest", "marblest", 2), "marblest": (None, "marblest", 1),
        "harbour": (None, "harbour", 3), "harbous": (None, "harbous", 1), "herbour": ("harbour", "harbour", 2),
        "hurbour": ("harbour", "harbour", 2)}
    assert spelling_variants(no_docs).count() == 0
