"""Frames, tiling, filtering, percentiles, overlaps, merging and planted-cell recovery."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from oriel.operators.frames import kept_frames, tile_frames
from oriel.operators.regions import (components_to_regions, connected_labels, factorise_blocks, match_cells, merged_regions,
                                     region_overlaps)

FRAME_SCHEMA = "dataset string, t int, height int, width int, pixels array<float>"


def frames_df(spark, movie: np.ndarray, name="m0", ts=None):
    ts = list(range(movie.shape[0])) if ts is None else ts
    rows = [(name, int(t), movie.shape[1], movie.shape[2], [float(v) for v in movie[i].reshape(-1)])
            for i, t in enumerate(ts)]
    return spark.createDataFrame(rows, FRAME_SCHEMA)


def test_tiles_are_clipped_halo_blocks(spark):
    frame = np.arange(64, dtype=float).reshape(1, 8, 8)
    tiles = tile_frames(frames_df(spark, frame), chunk=4, padding=1).collect()
    assert len(tiles) == 4
    for r in tiles:
        assert (r.height, r.width) == (5, 5)
        want = frame[0, r.y0:r.y0 + 5, r.x0:r.x0 + 5].reshape(-1)
        assert np.array_equal(np.array(r.pixels), want)
    assert {(r.block_y, r.block_x, r.y0, r.x0) for r in tiles} == {(0, 0, 0, 0), (0, 1, 0, 3), (1, 0, 3, 0), (1, 1, 3, 3)}


def test_tiles_with_wide_padding_and_uneven_sides(spark):
    frame = np.arange(7 * 10, dtype=float).reshape(1, 7, 10)
    tiles = tile_frames(frames_df(spark, frame), chunk=3, padding=3).collect()
    assert len(tiles) == 3 * 4
    for r in tiles:
        y1, x1 = min(7, (r.block_y + 1) * 3 + 3), min(10, (r.block_x + 1) * 3 + 3)
        assert (r.y0, r.x0) == (max(0, r.block_y * 3 - 3), max(0, r.block_x * 3 - 3))
        assert np.array_equal(np.array(r.pixels), frame[0, r.y0:y1, r.x0:x1].reshape(-1))


def test_a_long_chain_of_regions_is_one_region(spark):
    rows = [("m", f"r{i * 7919 % 300:03}", 0, x) for i in range(300) for x in range(4 * i, 4 * i + 6)]
    rows += [("n", "r001", 0, 1), ("n", "r002", 5, 5)]
    regions = spark.createDataFrame(rows, "dataset string, region_id string, y int, x int")
    got = {tuple(r) for r in merged_regions(regions).groupBy("dataset", "region_id").count().collect()}
    assert got == {("m", "r000", 1202), ("n", "r001", 1), ("n", "r002", 1)}


def test_overlaps_and_transitive_merge(spark):
    spans = {"r1": range(0, 4), "r2": range(3, 7), "r3": range(6, 10), "r4": range(20, 22)}
    rows = [("m", rid, 0, x) for rid, xs in spans.items() for x in xs]
    regions = spark.createDataFrame(rows, "dataset string, region_id string, y int, x int")
    pairs = {(r.region_a, r.region_b): r.overlap for r in region_overlaps(regions).collect()}
    assert pairs == {("r1", "r2"): 0.25, ("r2", "r3"): 0.25}
    merged = merged_regions(regions).groupBy("region_id").count().collect()
    assert sorted(r["count"] for r in merged) == [2, 10]


def test_planted_cells_come_out_one_region_each(spark):
    """Bright 3x3 cells with distinct time courses, one straddling a block border."""
    rng = np.random.default_rng(7)
    t, h, w = 10, 20, 20
    movie = rng.uniform(0, 5, (t, h, w))
    cells = [(2, 2), (9, 13), (14, 4)]  # top-left corners; the second crosses the block border at 10
    for n, (cy, cx) in enumerate(cells):
        course = np.zeros(t)
        course[n * 3:n * 3 + 3] = 1000.0
        movie[:, cy:cy + 3, cx:cx + 3] += course[:, None, None]
    tiles = tile_frames(frames_df(spark, movie), chunk=10, padding=5)
    comps = factorise_blocks(tiles, k=4)
    regions = components_to_regions(comps, percentile=97.0, min_size=4)
    merged = merged_regions(regions).collect()
    groups = {}
    for r in merged:
        groups.setdefault(r.region_id, set()).add((r.y, r.x))
    want = [{(cy + dy, cx + dx) for dy in range(3) for dx in range(3)} for cy, cx in cells]
    assert len(groups) == len(cells)
    for cell in want:
        assert sum(cell <= g for g in groups.values()) == 1
        assert all(not (cell & g) or cell <= g for g in groups.values())


def test_closest_centres_match_first_and_once(spark):
    # r1 is nearest to both cells; r2 then takes the one that is left, r3 is too far from any.
    regions = spark.createDataFrame(
        [("m0", "r1", 10, 10), ("m0", "r1", 10, 10), ("m0", "r2", 10, 15), ("m0", "r3", 30, 30)],
        "dataset string, region_id string, y int, x int")
    cells = spark.createDataFrame([(1, "m0", [[10, 11], [10, 11]]), (2, "m0", [[10, 12]]), (3, "m0", []),
                                   (4, "m1", [[30, 30]])], "cell_id long, dataset string, coordinates array<array<int>>")
    got = {r.dataset: (r.n_found, r.n_marked, r.n_matched) for r in match_cells(regions, cells).collect()}
    assert got == {"m0": (3, 3, 2), "m1": (0, 1, 0)}


def flooded(mask: np.ndarray) -> list[list[tuple[int, int]]]:
    """The 8-connected groups of a mask, by flooding from each cell that no group holds yet."""
    left, groups = set(zip(*(axis.tolist() for axis in np.nonzero(mask)))), []
    for start in sorted(left):
        if start not in left:
            continue
        left.remove(start)
        group, stack = [], [start]
        while stack:
            y, x = stack.pop()
            group.append((y, x))
            near = {(y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)} & left
            left -= near
            stack += near
        groups.append(sorted(group))
    return groups


@pytest.mark.parametrize("share", [0.0, 0.1, 0.35, 0.5, 0.8, 1.0])
def test_connected_cells_equal_a_flood_fill(share):
    rng = np.random.default_rng(5)
    for shape in [(1, 1), (1, 9), (9, 1), (7, 12), (40, 33)]:
        mask = rng.random(shape) < share
        assert [[tuple(c) for c in g.tolist()] for g in connected_labels(mask)] == flooded(mask)
