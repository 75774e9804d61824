"""Region extraction from tiled movies: block NMF, thresholding, overlaps and merging.

Each block's factorisation is independent and bounded by the block size, so
it runs as a grouped Arrow function per block. Regions are long-form pixel
tables; overlap detection is a pixel join and merging follows the links between
regions with joins, so neither step gathers regions in one place.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oriel.functions.convnet import single_threaded_blas
from oriel.operators.components import connected_components
from oriel.session import default_partitions, materialise

NMF_ITERATIONS = 50
PERCENTILE = 99.0
MERGE_OVERLAP = 0.1
# Distance in pixels below which the centres of a region and a marked cell can match.
MATCH_DISTANCE = 5.0

COMPONENT_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("block_y", T.IntegerType()),
    T.StructField("block_x", T.IntegerType()), T.StructField("component", T.IntegerType()),
    T.StructField("y0", T.IntegerType()), T.StructField("x0", T.IntegerType()),
    T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
    T.StructField("temporal", T.ArrayType(T.FloatType())), T.StructField("spatial", T.ArrayType(T.FloatType())),
])
REGION_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("region_id", T.StringType()),
    T.StructField("y", T.IntegerType()), T.StructField("x", T.IntegerType()),
])


def nmf(v: np.ndarray, k: int, iterations: int, seed: int, eps: float = 1e-9):
    """Non-negative factorisation v ~ w @ h by multiplicative updates (Lee and Seung)."""
    rng = np.random.default_rng(seed)
    scale = np.sqrt(max(v.mean(), eps) / k)
    w = rng.uniform(0.0, 1.0, (v.shape[0], k)) * scale + eps
    h = rng.uniform(0.0, 1.0, (k, v.shape[1])) * scale + eps
    for _ in range(iterations):
        h *= (w.T @ v) / (w.T @ w @ h + eps)
        w *= (v @ h.T) / (w @ (h @ h.T) + eps)
    return w, h


def block_seed(dataset: str, block_y: int, block_x: int) -> int:
    return zlib.crc32(f"{dataset}/{block_y}/{block_x}".encode())


def factorise_blocks(tiles: DataFrame, k: int, iterations: int = NMF_ITERATIONS) -> DataFrame:
    """Per block, k temporal (over t) and spatial (over the block's pixels) components.

    Blocks are small but take long, so they are spread by number and not by size.
    """

    def one_block(pdf: pd.DataFrame) -> pd.DataFrame:
        single_threaded_blas()
        pdf = pdf.sort_values("t")
        first = pdf.iloc[0]
        v = np.stack([np.asarray(p, dtype=np.float64) for p in pdf["pixels"]])
        w, h = nmf(np.maximum(v, 0.0), k, iterations,
                   block_seed(first["dataset"], int(first["block_y"]), int(first["block_x"])))
        return pd.DataFrame({
            "dataset": first["dataset"], "block_y": int(first["block_y"]), "block_x": int(first["block_x"]),
            "component": np.arange(k, dtype=np.int32), "y0": int(first["y0"]), "x0": int(first["x0"]),
            "height": int(first["height"]), "width": int(first["width"]),
            "temporal": [w[:, j].astype(np.float32) for j in range(k)],
            "spatial": [h[j].astype(np.float32) for j in range(k)],
        })

    block = ["dataset", "block_y", "block_x"]
    return tiles.repartition(default_partitions(tiles.sparkSession), *block).groupBy(*block).applyInPandas(one_block, COMPONENT_SCHEMA)


def connected_labels(mask: np.ndarray) -> list[np.ndarray]:
    """8-connected groups of True cells, each as an (n, 2) array of (row, col), ordered by first cell.

    Every run of cells in a row is united with the runs that it touches in the next row.
    """
    width = mask.shape[1] + 2  # a gap between rows, so that no run goes on in the next one
    cells = np.flatnonzero(np.pad(mask, ((0, 0), (0, 2))))
    if not len(cells):
        return []
    first = np.flatnonzero(np.diff(cells, prepend=-2) > 1)
    lengths = np.diff(first, append=len(cells))
    starts, ends = cells[first], cells[first] + lengths - 1
    low, high = np.searchsorted(ends, starts + width - 1), np.searchsorted(starts, ends + width + 1, "right")
    parent = list(range(len(starts)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, touched in enumerate(zip(low.tolist(), high.tolist())):
        for j in range(*touched):
            a, b = root(i), root(j)
            parent[max(a, b)] = min(a, b)
    group = np.repeat([root(i) for i in range(len(parent))], lengths)
    order = np.argsort(group, kind="stable")
    places = np.stack(np.divmod(cells[order], width), axis=1).astype(np.int32)
    return np.split(places, np.flatnonzero(np.diff(group[order])) + 1)


def components_to_regions(components: DataFrame, percentile: float = PERCENTILE, min_size: int = 1) -> DataFrame:
    """Threshold each spatial component above its percentile; connected pixels form a region.

    Output is long-form (dataset, region_id, y, x) in frame coordinates.
    """

    def regions(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                spatial = np.asarray(row.spatial, dtype=np.float64).reshape(row.height, row.width)
                cut = np.percentile(spatial, percentile)
                found = {n: cells for n, cells in enumerate(connected_labels(spatial > cut)) if len(cells) >= min_size}
                if not found:
                    continue
                ids = [f"{row.dataset}/{row.block_y:05d}/{row.block_x:05d}/{row.component:03d}/{n:05d}" for n in found]
                cells = np.concatenate(list(found.values()))
                out.append(pd.DataFrame({"dataset": row.dataset,
                                         "region_id": np.repeat(np.array(ids, dtype=object), [len(c) for c in found.values()]),
                                         "y": cells[:, 0] + row.y0, "x": cells[:, 1] + row.x0}))
            yield pd.concat(out) if out else pd.DataFrame({c: [] for c in REGION_SCHEMA.fieldNames()})

    return components.mapInPandas(regions, REGION_SCHEMA).select(
        "dataset", "region_id", F.col("y").cast("int"), F.col("x").cast("int"))


def region_overlaps(regions: DataFrame) -> DataFrame:
    """Pairs of regions sharing pixels: (dataset, region_a, region_b, shared, overlap).

    overlap is shared pixels over the smaller region's size. Pairs come from
    a join on pixel position, so each pixel contributes only the regions that
    cover it (a number bounded by the block halo and the rank).
    """
    pix = regions.select("dataset", "region_id", "y", "x").distinct()
    sizes = pix.groupBy("dataset", "region_id").agg(F.count(F.lit(1)).alias("size"))
    a = pix.select("dataset", "y", "x", F.col("region_id").alias("region_a"))
    b = pix.select("dataset", "y", "x", F.col("region_id").alias("region_b"))
    shared = (a.join(b, ["dataset", "y", "x"]).where(F.col("region_a") < F.col("region_b"))
              .groupBy("dataset", "region_a", "region_b").agg(F.count(F.lit(1)).alias("shared")))
    sa = sizes.select("dataset", F.col("region_id").alias("region_a"), F.col("size").alias("size_a"))
    sb = sizes.select("dataset", F.col("region_id").alias("region_b"), F.col("size").alias("size_b"))
    return (shared.join(sa, ["dataset", "region_a"]).join(sb, ["dataset", "region_b"])
            .select("dataset", "region_a", "region_b", "shared",
                    (F.col("shared") / F.least("size_a", "size_b")).alias("overlap")))


def merge_labels(regions: DataFrame, overlaps: DataFrame, threshold: float = MERGE_OVERLAP) -> DataFrame:
    """(dataset, region_id, merged_id): connected groups of regions linked by overlap > threshold.

    A group takes its lowest region id; long chains of regions need few passes.
    """
    links = overlaps.where(F.col("overlap") > threshold).select(
        F.struct("dataset", F.col("region_a").alias("region_id")).alias("a"),
        F.struct("dataset", F.col("region_b").alias("region_id")).alias("b"))
    groups = connected_components(links, "a", "b").select(
        "node.dataset", "node.region_id", F.col("component.region_id").alias("merged_id"))
    return (regions.select("dataset", "region_id").distinct().join(groups, ["dataset", "region_id"], "left")
            .select("dataset", "region_id", F.coalesce("merged_id", "region_id").alias("merged_id")))


def merged_regions(regions: DataFrame, threshold: float = MERGE_OVERLAP) -> DataFrame:
    """(dataset, region_id, y, x) of merged regions: the union of each group's pixels.

    The regions are written once, so that no later step repeats the factorisation.
    """
    regions = materialise(regions, "regions")
    labels = merge_labels(regions, region_overlaps(regions), threshold)
    return (regions.join(labels, ["dataset", "region_id"])
            .select("dataset", F.col("merged_id").alias("region_id"), "y", "x").distinct())


def match_cells(regions: DataFrame, cells: DataFrame, distance: float = MATCH_DISTANCE) -> DataFrame:
    """Per dataset: n_found regions, n_marked cells and n_matched pairs of both.

    A region and a cell can match when their centres (means of distinct pixels) are less
    than ``distance`` apart. The closest pairs match first, ties by id, each region and cell
    once. Pairs are found by joining on grid squares of that side and matched per square
    neighbourhood: a pair that is the closest of both its ends matches, and the rest
    is decided again without the matched ones until no pair is left.
    """
    marked = cells.select("dataset", F.col("cell_id").cast("string").alias("cell"),
                          F.explode(F.array_distinct("coordinates")).alias("at"))
    cell_at = marked.groupBy("dataset", "cell").agg(
        F.avg(F.get("at", F.lit(0))).alias("cy"), F.avg(F.get("at", F.lit(1))).alias("cx"))
    region_at = regions.distinct().groupBy("dataset", F.col("region_id").alias("region")).agg(
        F.avg("y").alias("y"), F.avg("x").alias("x"))
    region_at = materialise(region_at, "region-centres")

    def square(value, shift=0):
        return F.floor(F.col(value) / distance) + shift

    near = F.array(F.lit(-1), F.lit(0), F.lit(1))
    around = cell_at.withColumn("dy", F.explode(near)).withColumn("dx", F.explode(near)).select(
        "dataset", "cell", "cy", "cx", square("cy", F.col("dy")).alias("sy"), square("cx", F.col("dx")).alias("sx"))
    apart = F.hypot(F.col("y") - F.col("cy"), F.col("x") - F.col("cx"))
    pairs = region_at.withColumn("sy", square("y")).withColumn("sx", square("x")).join(
        around, ["dataset", "sy", "sx"]).where(apart < distance).select(
        "dataset", "region", "cell", F.struct(apart.alias("apart"), "region", "cell").alias("order"))
    pairs = materialise(pairs, "cell-pairs")
    matched = pairs.limit(0)
    while not pairs.isEmpty():
        by_region, by_cell = (Window.partitionBy("dataset", end) for end in ("region", "cell"))
        ranked = pairs.withColumn("r", F.min("order").over(by_region)).withColumn("c", F.min("order").over(by_cell))
        taken = materialise(ranked.where((F.col("order") == F.col("r")) & (F.col("order") == F.col("c"))).select(
            *pairs.columns), "matched-cells")
        matched = matched.unionByName(taken)
        pairs = materialise(pairs.join(taken.select("dataset", "region"), ["dataset", "region"], "left_anti").join(
            taken.select("dataset", "cell"), ["dataset", "cell"], "left_anti").select(*pairs.columns), "cell-pairs")

    counts = region_at.select("dataset", F.lit("n_found").alias("what")).unionByName(
        cells.select("dataset", F.lit("n_marked").alias("what"))).unionByName(
        matched.select("dataset", F.lit("n_matched").alias("what")))
    return counts.groupBy("dataset").agg(
        *[F.count_if(F.col("what") == name).alias(name) for name in ("n_found", "n_marked", "n_matched")])


def regions_document(regions: DataFrame) -> DataFrame:
    """One row per dataset: regions as [{coordinates: [[y, x], ...]}], sorted for stable output."""
    per_region = regions.groupBy("dataset", "region_id").agg(
        F.sort_array(F.collect_list(F.array("y", "x"))).alias("coordinates"))
    return per_region.groupBy("dataset").agg(
        F.sort_array(F.collect_list(F.struct("coordinates"))).alias("regions"))
