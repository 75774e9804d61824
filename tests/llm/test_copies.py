"""Exact and near copies against direct comparison of all texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from oriel.llm import simhash
from oriel.llm.cuckoo import CuckooIndex
from oriel.llm.exact_dedup import LIVE_SCHEMA, drop_exact_duplicates, exact_duplicates, live_digests, live_documents
from oriel.llm.simhash import close_links, covering_masks, keep_one_per_group, near_duplicates
from oriel.llm.texts import read_corpus
from oriel.operators.components import connected_components
from tests.llm.conftest import invented_text


def _normal(text):
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


@pytest.mark.parametrize("which", ["odd", "corpus"])
def test_exact_copies_match_a_dictionary_of_texts(spark, odd_docs, corpus_dir, which):
    docs = odd_docs if which == "odd" else read_corpus(spark, corpus_dir)
    groups = {}
    for r in docs.collect():
        groups.setdefault(_normal(r.text), []).append(r.doc_id)
    want = {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == want
    assert drop_exact_duplicates(docs).columns == docs.columns
    assert drop_exact_duplicates(docs).count() == len(groups)


def test_index_follows_a_set_through_inserts_and_deletes_and_grows():
    rng, index, live = random.Random(3), CuckooIndex(buckets=4), set()
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for _ in range(12_000):
        key = rng.choice(keys)
        if rng.random() < 0.6:
            index.insert(key)
            live.add(key)
        else:
            assert index.delete(key) == (key in live)
            live.discard(key)
    assert len(index) == len(live) and all((index.find(k) is not None) == (k in live) for k in keys)


def test_live_digests_are_updated_by_inserts_and_deletes(spark):
    a, b, c = (hashlib.sha256(x).digest() for x in (b"a", b"b", b"c"))
    first = spark.createDataFrame([(a, 5, 1), (a, 3, 1), (b, 4, 1)], LIVE_SCHEMA)
    live = live_digests(first)
    changes = spark.createDataFrame([(a, 5, -1), (b, 4, -1), (c, 9, 2)], LIVE_SCHEMA)
    assert {(bytes(r.digest), r.copies) for r in live_digests(live.union(changes)).collect()} == {(a, 1), (c, 2)}
    # The document that the index names goes; the other copy takes its place.
    gone = spark.createDataFrame([(a, 3, -1)], LIVE_SCHEMA)
    assert {tuple(r) for r in live_digests(live_documents(first).union(gone)).collect()} == {(a, 5, 1), (b, 4, 1)}


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(marks, distance):
    """Smallest id reachable over links, by comparing every pair."""
    lowest = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i, x in marks.items():
            for j, y in marks.items():
                if lowest[j] < lowest[i] and (x ^ y).bit_count() <= distance:
                    lowest[i], changed = lowest[j], True
    return lowest


@pytest.mark.parametrize("which", ["odd", "corpus"])
def test_near_copies_match_comparison_of_all_pairs(spark, odd_docs, corpus_dir, which):
    docs = odd_docs if which == "odd" else read_corpus(spark, corpus_dir)
    marks = {r.doc_id: _fingerprint(r.text) for r in docs.collect()}
    lowest = _components(marks, 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{m:016x}", lowest[i]) for i, m in marks.items()}
    assert {r.doc_id for r in keep_one_per_group(docs).collect()} == set(lowest.values())


@pytest.mark.parametrize("distance", range(7))
def test_links_connect_dense_groups_like_all_pairs(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(6)]
    marks = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, distance + 1))) for c in centres for _ in range(60)})
    rows = [(m - (1 << 64) if m >> 63 else m,) for m in marks]
    links = close_links(spark.createDataFrame(rows, "fingerprint long"), distance)
    parts = connected_components(links, "a", "b")
    got = {}
    for r in parts.collect():
        got.setdefault(r.component, set()).add(r.node % (1 << 64))
    want = {}
    for m, low in _components(dict(enumerate(marks)), distance).items():
        want.setdefault(low, set()).add(marks[m])
    assert {frozenset(g) for g in got.values()} == {frozenset(g) for g in want.values() if len(g) > 1}


def test_large_groups_are_compared_tile_by_tile(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 10)
    chain = [(1 << i) - 1 for i in range(60)]  # every value is one bit from the next
    links = close_links(spark.createDataFrame([(m,) for m in chain], "fingerprint long"), 1)
    assert {r.component for r in connected_components(links, "a", "b").collect()} == {0}


def test_masks_leave_out_every_pair_of_bits():
    masks = covering_masks(2)
    assert all(any(not m & (1 << a | 1 << b) for m in masks) for a in range(64) for b in range(64))


def test_empty_table(no_docs):
    assert exact_duplicates(no_docs).count() == 0 and near_duplicates(no_docs).count() == 0


def test_null_ids_keep_their_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (None, "e")], "doc_id long, text string")
    assert {tuple(r)[:4] for r in exact_duplicates(docs).collect()} == {
        (None, 7, 2, False), (7, 7, 2, True), (None, None, 1, True)}
    assert near_duplicates(docs).where(F.col("component_id") == 7).count() == 2


@pytest.mark.parametrize("drop", [drop_exact_duplicates, keep_one_per_group])
def test_dropping_keeps_one_row_of_each_text_whatever_the_ids(spark, drop):
    # Made-up rows: missing ids, one id on different texts, and a row that repeats in full.
    a, b, c, d, e = (invented_text(i, 40) for i in range(50, 55))
    rows = [(None, a), (7, a), (None, b), (None, b), (3, c), (3, d), (2, d), (5, e), (5, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, drop(docs).collect()), key=repr) == sorted([(7, a), (None, b), (3, c), (2, d), (5, e)], key=repr)
