"""Repeated passages against passages that the test plants."""

from __future__ import annotations

import random

from oriel.llm.passages import GAP_COST, MAX_GAP, SEED_WORDS, chains, repeated_passages, seeds
from tests.llm.conftest import invented_text


def _planted(rng):
    """Documents of invented words; some hold a shared passage, a few of them with changed words."""
    shared = [invented_text(1000 + i, 70).split() for i in range(3)]
    docs, places = [], {}
    for i in range(60):
        words = invented_text(i, rng.randint(0, 300)).split()
        if i % 2:
            copy = list(shared[i % 3])
            for k in rng.sample(range(5, 65), i % 4):
                copy[k] = rng.choice(["", "changed", copy[k] + " added"])
            at = rng.randint(0, len(words))
            copy = " ".join(copy).split()
            places[i] = (i % 3, at, at + len(copy))
            words[at:at] = copy
        docs.append((i, " ".join(words)))
    return docs, places


def test_planted_passages_are_found_and_nothing_else(spark):
    docs, places = _planted(random.Random(8))
    odd = [(None, docs[1][1]), (900, None), (901, ""), (902, "a " * 400)]
    found = {}
    for r in repeated_passages(spark.createDataFrame(docs + odd, "doc_id long, text string")).collect():
        kind, start, end = places[r.doc_id]
        assert places[r.source_id][0] == kind and r.source_id < r.doc_id and r.identity >= 0.8
        # Changes close to an edge can outweigh the few words beyond them.
        assert start - 2 <= r.start <= start + 16 and end - 16 <= r.end <= end + 2
        found[r.doc_id] = True
    first = {min(i for i, p in places.items() if p[0] == k) for k in range(3)}
    assert set(found) == set(places) - first


def test_whole_copies_are_one_passage(spark):
    text = invented_text(4, 3000)
    docs = spark.createDataFrame([(i, text.upper() if i % 2 else text) for i in range(30)], "doc_id long, text string")
    got = sorted(tuple(r) for r in repeated_passages(docs).collect())
    assert got == [(i, 0, 3000, 0, 0, 3000, 1.0) for i in range(1, 30)]


def test_seeds_cover_every_window_and_move_with_the_text():
    words = invented_text(9, 400).encode().split()
    marks, places = seeds(words)
    assert max(b - a for a, b in zip(places, places[1:])) <= 16 and places[0] < 16
    again, _ = seeds([b"new"] * 5 + words[100:200])
    assert len(set(again.tolist()) & set(marks.tolist())) >= 5


def test_chains_follow_text_order():
    assert chains([0, 10, 20, 30, 500], [100, 110, 5, 130, 600]) == [
        ([0, 10, 30], [100, 110, 130]), ([20], [5]), ([500], [600])]


def test_a_long_passage_does_not_hide_later_ones():
    first, second = list(range(0, 500, 10)), [600, 610, 620, 650, 660, 670]
    assert chains(first + second, first + [x + 40 for x in second]) == [
        (first, first), (second, [x + 40 for x in second])]


def test_chains_weigh_as_much_as_the_best_of_all_pairs():
    rng = random.Random(6)
    for _ in range(60):
        places = sorted(rng.sample(range(400), 40))
        others = [rng.choice([x + 7, rng.randrange(400)]) for x in places]
        score = []
        for i, (x, y) in enumerate(zip(places, others)):
            ways = [score[j] - GAP_COST * (x - places[j] + y - others[j]) for j in range(i)
                    if x - places[j] <= MAX_GAP + SEED_WORDS and 0 < y - others[j] <= MAX_GAP + SEED_WORDS]
            score.append(SEED_WORDS + max([0.0, *ways]))
        xs, ys = chains(places, others)[0]
        weight = SEED_WORDS * len(xs) - GAP_COST * (xs[-1] - xs[0] + ys[-1] - ys[0])
        assert abs(weight - max(score)) < 1e-6


def test_passages_are_followed_to_their_end(spark):
    # Made-up passages: after 60 equal words, every eighth word differs.
    words = invented_text(60, 2000).split()
    copy = [w + "x" if i > 60 and i % 8 == 0 else w for i, w in enumerate(words)]
    docs = [(i, " ".join([invented_text(61 + i, 150), *w, invented_text(71 + i, 150)])) for i, w in enumerate((words, copy))]
    found = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(150 <= r.start <= 151, 2140 <= r.end <= 2150) for r in found} == {(True, True)}


def test_two_passages_between_the_same_documents(spark):
    long, left, right = (invented_text(i, n) for i, n in ((70, 500), (71, 40), (72, 40)))
    docs = [(i, " ".join([long, invented_text(80 + i, 100), left, invented_text(90 + i, 8), right])) for i in range(2)]
    got = sorted((r.start, r.end) for r in repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect())
    assert got == [(0, 500), (600, 688)]


def test_empty_table(no_docs):
    assert repeated_passages(no_docs).count() == 0
