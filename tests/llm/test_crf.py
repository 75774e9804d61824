"""The line labeller against trying every sequence of labels."""

from itertools import product

import numpy as np
import pytest

from oriel.llm import crf

GOOD = "The meadow was quiet, and we walked on until the evening came."
BAD = "$$$ CLICK >>> HERE <<< 4815162342 $$$ |||"


def scored(odds, moves):
    """(labels, score) of every sequence for one text."""
    for labels in product((0, 1), repeat=len(odds)):
        yield labels, float(odds @ np.array(labels)) + sum(moves[a, b] for a, b in zip(labels, labels[1:]))


@pytest.mark.parametrize("run", [512, 3, 1])
def test_labels_and_marginals_equal_enumeration(monkeypatch, run):
    monkeypatch.setattr(crf, "RUN_LINES", run)
    monkeypatch.setattr(crf, "BLOCK_LINES", 1)
    rng = np.random.default_rng(4)
    counts = np.array([1, 7, 2, 9, 3, 1])
    odds, moves = rng.normal(0, 2, counts.sum()), rng.normal(0, 1.5, (2, 2))
    model = crf.LineModel(np.zeros(1), moves, np.zeros(1), np.ones(1))
    good, pairs = model.marginals(odds, counts)
    labels = model.best_labels(odds, counts)
    want_pairs, at = np.zeros((2, 2)), 0
    for n in counts:
        ways = list(scored(odds[at:at + n], moves))
        weights = np.exp([s for _, s in ways])
        weights /= weights.sum()
        assert good[at:at + n] == pytest.approx(weights @ np.array([w for w, _ in ways]), abs=1e-5)
        assert tuple(labels[at:at + n]) == max(ways, key=lambda w: w[1])[0]
        for (way, _), weight in zip(ways, weights):
            for pair in zip(way, way[1:]):
                want_pairs[pair] += weight
        at += n
    assert pairs == pytest.approx(want_pairs, abs=1e-5)


def test_blocks_do_not_change_the_odds(monkeypatch):
    rng = np.random.default_rng(1)
    texts = ["\n".join(rng.choice(["a b", "", "C. 7", "!!"], n)).encode() for n in (1, 40, 3, 7, 8, 9, 1)] + [b""]
    size = crf.KINDS**2 + 2
    model = crf.LineModel(rng.normal(size=3 * size + 1), np.zeros((2, 2)), np.zeros(size), np.ones(size))
    whole = model.line_odds(texts)
    for lines in (1, 7, 8):
        monkeypatch.setattr(crf, "BLOCK_LINES", lines)
        assert all(np.allclose(a, b, atol=1e-4) for a, b in zip(whole, model.line_odds(texts)))


def test_labels_change_within_a_text():
    model = crf.fit(["\n".join([GOOD] * 4).encode(), "\n".join([BAD] * 4).encode()] * 10, [1, 0] * 10)
    text = "\n".join([GOOD] * 6 + [BAD] * 5 + [GOOD] * 3).encode()
    odds, _, counts = model.line_odds([text])
    assert model.best_labels(odds, counts).tolist() == [1] * 6 + [0] * 5 + [1] * 3
