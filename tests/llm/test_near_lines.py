"""Repeated lines against comparison of every line with every earlier one."""

from __future__ import annotations

import random

import pytest

from oriel.llm import near_lines
from oriel.llm.near_lines import drop_repeated_lines, repeated_lines
from tests.llm.conftest import invented_text


def _within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def _edited(line, rng):
    i = rng.randrange(len(line))
    return line[:i] + rng.choice(["", "é", line[i] + "x"]) + line[i + 1:]


@pytest.mark.parametrize("min_chars", [0, 20])
def test_lines_match_comparison_of_all_pairs(spark, odd_texts, min_chars):
    rng = random.Random(5)
    bases = [invented_text(i, 6) for i in range(12)] + ["x" * 30, "ab" * 12, "short one", "tiny", "a", "7.", "-"]
    texts = odd_texts + ["\n".join(_edited(line, rng) if rng.random() < 0.6 else line for line in rng.sample(bases, 5))
                         for _ in range(40)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, first int")
    lines = [((i, k), x) for i, t in enumerate(texts) for k, x in enumerate((t or "").split("\n")) if x.strip(" \t\n\v\f\r")]
    want, stay = {}, []
    for at, line in lines:
        for before, other in stay:
            if line == other or (min(len(line), len(other)) >= min_chars and _within_one_edit(line, other)):
                want[at] = before
                break
        else:
            stay.append((at, line))
    assert sum(lines[0] != x for x in want) > 50
    got = {(r.doc_id, r.line_no): (r.keep_doc_id, r.keep_line_no) for r in repeated_lines(docs, min_chars).collect()}
    assert got == want
    cleaned = {r.doc_id: r.text for r in drop_repeated_lines(docs, min_chars).collect()}
    assert cleaned == {i: None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in want)
                       for i, t in enumerate(texts)}


def test_chains_of_edits_keep_every_other_line(spark):
    chain = ["walk on", "walk ox", "walk ax", "walk ay", "talk ay"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(chain)], "doc_id long, text string")
    assert {r.doc_id: r.keep_doc_id for r in repeated_lines(docs).collect()} == {1: 0, 3: 2}


@pytest.mark.parametrize(("sent", "join"), [(500_000, "BroadcastHashJoin"), (0, "SortMergeJoin")])
def test_texts_are_shuffled_only_to_find_many_similar_lines(spark, monkeypatch, capsys, sent, join):
    monkeypatch.setattr(near_lines, "SENT_ROWS", sent, raising=False)
    plans, write = {}, near_lines.materialise

    def noted(rows, name):
        rows.explain()
        plans[name] = capsys.readouterr().out
        return write(rows, name)

    monkeypatch.setattr(near_lines, "materialise", noted)
    texts = ["walk down the long road", "walk down the long rood", "walk down the long way", "alk down the long road"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.keep_doc_id for r in repeated_lines(docs).collect()} == {1: 0, 3: 0}
    assert [kind for kind in ("BroadcastHashJoin", "SortMergeJoin") if kind in plans["likely-lines"]] == [join]


def test_empty_table(no_docs):
    assert repeated_lines(no_docs).count() == 0


def test_no_join_sends_a_table_of_lines_to_every_executor(spark, odd_docs, capsys):
    for rows in (repeated_lines(odd_docs), drop_repeated_lines(odd_docs)):
        rows.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
