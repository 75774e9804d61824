"""Source mixing, quality models and licence scans."""

from __future__ import annotations

import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from oriel.llm.licenses import evaluate, scan_licenses
from oriel.llm.mixing import apportion, mix_sources, take_mix
from oriel.llm.quality import apply_quality_rules, fit_line_model, held_out, keep_good, score_quality
from oriel.llm.texts import read_corpus
from tests.llm.conftest import invented_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _targets(sizes):
    """Deal the words by weight and deal again what the bound cuts off."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, left, total = {}, set(order), Fraction(3 * sum(sizes.values()), 2)
    while left:
        share = {s: (total - sum(target.values())) * weight[s] / sum(weight[x] for x in left) for s in left}
        over = {s for s in left if share[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in over} if over else share
        left = left - over if over else set()
    return target


@pytest.mark.parametrize("which", ["odd", "corpus"])
def test_mix_meets_its_targets(spark, odd_docs, corpus_dir, which):
    docs = odd_docs if which == "odd" else read_corpus(spark, corpus_dir)
    texts = {r.doc_id: r for r in docs.collect()}
    sizes = {}
    for r in texts.values():
        sizes[r.source] = sizes.get(r.source, 0) + len(WORD.findall(r.text or ""))
    target, taken = _targets(sizes), {}
    rows = mix_sources(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.size == len(WORD.findall(texts[r.doc_id].text or "")) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(float(target[r.source])) and 0 <= r.taken <= 2 * r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    assert all(abs(taken[s] - target[s]) <= 33 for s in sizes)
    assert sorted(rows) == sorted(mix_sources(docs.repartition(3)).collect())


@pytest.mark.parametrize("which", ["odd", "corpus"])
def test_mixed_corpus_holds_the_taken_words(spark, odd_docs, corpus_dir, which):
    docs = odd_docs if which == "odd" else read_corpus(spark, corpus_dir)
    want = {r.doc_id: r.taken for r in mix_sources(docs).where("taken > 0").collect()}
    got = {}
    for r in take_mix(docs).collect():
        got[r.doc_id] = got.get(r.doc_id, 0) + len(WORD.findall(r.text))
    assert got == want and take_mix(docs).columns == docs.columns


def test_mix_takes_every_row_whatever_its_id(spark):
    # Made-up rows: a third without id, others that share one id, some of them in full.
    rows = [(None if i % 3 == 0 else i % 3, invented_text(i // 2 * 2, 50 + i // 2), "s") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for share in (0.5, 1.5, 2.0):
        got = [len(r.text.split()) for r in take_mix(docs, share=share).collect()]
        assert abs(sum(got) - share * sum(len(t.split()) for _, t, _ in rows)) <= 33
        assert len(got) <= 60 * share + 2


def test_mix_writes_the_words_that_the_run_takes(spark):
    words = [str(i) for i in range(10_000)]
    docs = spark.createDataFrame([(1, " ".join(words), "s")], "doc_id long, text string, source string")
    starts = set()
    for seed in range(4):
        parts = [[int(w) for w in r.text.split()] for r in take_mix(docs, share=0.5, seed=seed).collect()]
        parts.sort(key=lambda part: part[0] == 0)
        taken = [w for part in parts for w in part]
        assert abs(len(taken) - 5000) <= 32 and all((b - a) % 10_000 == 1 for a, b in zip(taken, taken[1:]))
        starts.add(taken[0])
    assert len(starts) > 1


def test_seats_go_to_the_highest_quotients(spark):
    votes = {1: 5300, 2: 2400, 3: 2300, 4: 7, 5: 7, 6: 0}
    for seats in (0, 1, 7, 100, 1001):
        got = apportion(spark.createDataFrame([(1, p, v, seats) for p, v in votes.items()], "g int, p int, v int, n int"),
                        ["g"], "p", "v", "n")
        order = sorted((-Fraction(v, 2 * k + 1), p) for p, v in votes.items() if v for k in range(seats))[:seats]
        assert {r.p: r.quota for r in got.collect()} == {p: sum(q == p for _, q in order) for p in votes}


def test_classifier_on_the_held_out_fold(spark, corpus_dir):
    docs, labels = read_corpus(spark, corpus_dir), read_corpus(spark, corpus_dir, "labels")
    scores = score_quality(docs, fit_line_model(docs, labels)).join(labels, "doc_id").where(held_out(F.col("doc_id")))
    rows = [(r.score >= 0.3, r.quality == 1) for r in scores.collect()]
    assert len(rows) > 50 and sum(a == b for a, b in rows) / len(rows) > 0.93


def test_models_on_odd_rows_and_without_labels(spark, odd_docs, no_docs, corpus_dir):
    labels = read_corpus(spark, corpus_dir, "labels")
    untaught = fit_line_model(odd_docs, labels.limit(0))
    model = fit_line_model(read_corpus(spark, corpus_dir), labels)
    assert all(r.score == pytest.approx(0.5) for r in score_quality(odd_docs, untaught).collect())
    assert all(0 <= r.score <= 1 for r in score_quality(odd_docs, model).collect())
    assert score_quality(no_docs, model).count() == apply_quality_rules(no_docs, model).count() == 0
    assert keep_good(odd_docs, untaught).collect() == odd_docs.collect()


def _rule_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


@pytest.mark.parametrize("which", ["odd", "corpus"])
def test_rule_counts_match_direct_counts(spark, odd_docs, corpus_dir, which):
    docs = odd_docs if which == "odd" else read_corpus(spark, corpus_dir)
    model = fit_line_model(read_corpus(spark, corpus_dir), read_corpus(spark, corpus_dir, "labels"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in apply_quality_rules(docs, model).collect():
        want = _rule_counts(texts[r.doc_id])
        assert tuple(r)[1:6] == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0]) and not (r.base_failed and r.kept)


@pytest.mark.parametrize("which", ["odd", "corpus"])
def test_licence_phrases_match_a_word_search(spark, odd_docs, corpus_dir, which):
    docs = odd_docs if which == "odd" else read_corpus(spark, corpus_dir)
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = 0
    for r in scan_licenses(docs).collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id])
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
        hits = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        places, labels = [i for i, _ in hits], {label for _, label in hits}
        found += len(hits)
        assert tuple(r)[1:6] == (len(words), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted(labels)))
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert found


def test_licence_expressions():
    assert evaluate(" mit or gpl-2.0-or-later") == ({"mit", "gpl"}, 1.0)
    assert evaluate("mit and (gpl-3.0 or cc-by-4.0)") == ({"mit", "gpl", "cc-by"}, 0.8)
    assert evaluate("mit or apache-2.0 and gpl-2.0 */ more words") == ({"mit", "apache-2", "gpl"}, 1.0)
    assert evaluate("gpl-2.0 with classpath-exception-2.0") == ({"gpl"}, 0.65)
    assert evaluate("mit or") == ({"mit"}, 1.0)
    assert evaluate("mit or (see the file)") == ({"mit"}, 1.0) == evaluate("mit or (gpl-3.0")
    assert evaluate("mit) and more") == evaluate("(mit)") == ({"mit"}, 1.0)
    assert evaluate("see the file") is evaluate("mitten") is None
    assert evaluate("") is evaluate("(mit") is evaluate("and mit") is None


def test_many_notices_take_linear_time(spark):
    notice = "Released under the MIT License. License-Expression: MIT or see "
    docs = spark.createDataFrame([(1, notice * 40_000)], "doc_id long, text string")
    row = scan_licenses(docs).first()
    assert (row.n_base, row.first_word, row.last_word, row.labels) == (40_000, 1, 10 * 39_999 + 1, "mit")
