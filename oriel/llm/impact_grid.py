"""A K2-treap: a grid of terms and documents as a quadtree that knows the largest value in each cell."""

from __future__ import annotations

import numpy as np

# Every term has cells of its own once a range is down to 2 ** APART documents.
APART = 5
# Ranges that are opened at a time, the most promising first.
OPENED = 128
_COUNT = np.array([i.bit_count() for i in range(16)], np.int64)


def _spaced(values: np.ndarray, bits: int) -> np.ndarray:
    """``values`` with a zero bit before each of their bits."""
    out = np.zeros(len(values), np.int64)
    for i in range(bits):
        out |= (values >> i & 1) << 2 * i
    return out


class ImpactGrid:
    """Positive impacts of terms (rows) in documents (columns).

    Only cells that hold something are stored: the largest impact in the cell, a
    bit for each quarter that is not empty, and the place of the first of these.
    Cell 0 stands for all empty ones, cell 1 for the whole grid.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, shape: tuple[int, int]):
        row_bits = max(shape[0] - 1, 1).bit_length()
        self.levels = max(max(shape[1] - 1, 1).bit_length(), row_bits + APART)
        self._spread = self.levels - row_bits
        places = _spaced(rows.astype(np.int64) << self._spread, self.levels) << 1 | _spaced(columns.astype(np.int64), self.levels)
        order = np.argsort(places, kind="stable")
        places, best = places[order], impacts[order].astype(np.int64)
        layers = [(best, np.zeros(len(best), np.int64), np.zeros(len(best), np.int64))]
        for _ in range(self.levels):
            above = places >> 2
            first = np.flatnonzero(np.append(True, above[1:] != above[:-1])) if len(above) else np.zeros(0, np.int64)
            if len(above):
                quarters = np.bitwise_or.reduceat(1 << (places & 3), first)
                best = np.maximum.reduceat(best, first)
                layers.append((best, quarters, first))
            places = above[first]
        layers.append((np.zeros(1, np.int64),) * 3)
        layers.reverse()
        starts = np.cumsum([0] + [len(layer[0]) for layer in layers])
        self._best = np.concatenate([layer[0] for layer in layers])
        self._quarters = np.concatenate([layer[1] for layer in layers])
        self._first = np.concatenate([layer[2] + below for layer, below in zip(layers, starts[1:])])
        self._empty = not len(impacts)

    def best(self, rows: np.ndarray, weights: np.ndarray, names: np.ndarray, top: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """(scores, names) of the ``top`` columns by weighted sum of the rows' impacts.

        Columns below ``floor`` or without a score are left out; the lower name
        wins between equal scores. The rows' paths go down together, range by
        range: the sum of the cells' largest impacts limits what a range can
        hold, and ranges below the worst of the best are never opened.
        """
        scores, found = np.zeros(0, np.int64), np.zeros(0, names.dtype)
        if self._empty or not len(rows):
            return scores, found
        floor = max(floor, 1)
        turns = (rows.astype(np.int64) << self._spread) >> np.arange(self.levels - 1, -1, -1)[:, None] & 1
        cells = np.ones((1, len(rows)), np.int64)
        depth = start = np.zeros(1, np.int64)
        limit = self._best[cells] @ weights
        while len(limit):
            now = np.argpartition(-limit, OPENED)[:OPENED] if len(limit) > OPENED else np.arange(len(limit))
            later = np.ones(len(limit), bool)
            later[now] = False
            above, lower = cells[now], turns[depth[now]]
            quarters, first = self._quarters[above], self._first[above]
            below = []
            for half in (0, 1):
                bit = 1 << (2 * lower + half)
                below.append(np.where(quarters & bit, first + _COUNT[quarters & (bit - 1)], 0))
            opened = np.concatenate(below)
            opened_limit = self._best[opened] @ weights
            opened_depth = np.tile(depth[now] + 1, 2)
            opened_start = np.concatenate([2 * start[now], 2 * start[now] + 1])
            single = opened_depth == self.levels
            hits = single & (opened_limit >= floor)
            if hits.any():
                scores = np.append(scores, opened_limit[hits])
                found = np.append(found, names[opened_start[hits]])
                order = np.lexsort((found, -scores))[:top]
                scores, found = scores[order], found[order]
                if len(scores) == top:
                    floor = max(floor, int(scores[-1]))
            later &= limit >= floor
            inner = ~single & (opened_limit >= floor)
            cells = np.concatenate([cells[later], opened[inner]])
            depth = np.concatenate([depth[later], opened_depth[inner]])
            start = np.concatenate([start[later], opened_start[inner]])
            limit = np.concatenate([limit[later], opened_limit[inner]])
        return scores, found
