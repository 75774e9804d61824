"""Imaging-movie frame operators: delivery checks, kept frames and spatial tiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oriel.functions.common import checked_broadcast

KEEP_FRAMES = 10


def kept_frames(frames: DataFrame, keep: int = KEEP_FRAMES) -> DataFrame:
    """Per dataset, the ``keep`` distinct frames of smallest t, repeated deliveries collapsed.

    Frames are ranked on the narrow (dataset, t) table, so pixel arrays
    never pass through a window; they are only joined and deduplicated.
    """
    ts = frames.select("dataset", "t").distinct()
    ranked = ts.withColumn("_r", F.row_number().over(Window.partitionBy("dataset").orderBy("t")))
    chosen = ranked.where(F.col("_r") <= keep).select("dataset", "t")
    return frames.join(chosen, ["dataset", "t"], "left_semi").dropDuplicates(["dataset", "t"])


def cell_activity(frames: DataFrame, cells: DataFrame) -> DataFrame:
    """(cell_id, dataset, t, n_pixels, activity): mean value of every cell's pixels in each frame of its movie.

    Cells are (cell_id, dataset, coordinates) with [row, column] pairs from 0.
    Pairs that repeat, are incomplete or have no value in the frame do not count.
    """
    at = F.transform("coordinates", lambda p: F.struct(F.get(p, F.lit(0)).alias("y"), F.get(p, F.lit(1)).alias("x")))
    marked = cells.select("cell_id", "dataset", F.array_distinct(at).alias("at"))
    height, width = F.col("height"), F.col("width")
    inside = F.filter("at", lambda p: p["y"].between(0, height - 1) & p["x"].between(0, width - 1))
    values = F.filter(F.transform(inside, lambda p: F.get("pixels", p["y"] * width + p["x"])), lambda v: v.isNotNull())
    total = F.aggregate("values", F.lit(0.0), lambda done, v: done + v.cast("double"))
    # The frames stay whole: every cell reads its own positions of the pixel array.
    traces = frames.dropDuplicates(["dataset", "t"]).join(checked_broadcast(marked), "dataset").select(
        "cell_id", "dataset", "t", values.alias("values"))
    return traces.select("cell_id", "dataset", "t", F.coalesce(F.size("values"), F.lit(0)).cast("long").alias("n_pixels"),
                         F.try_divide(total, F.size("values")).alias("activity"))


def frame_delivery(frames: DataFrame) -> DataFrame:
    """Per dataset: rows, distinct frames, repeats, t range, gaps and whether every frame has one shape."""
    stats = frames.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("t").alias("n_frames"),
        F.min("t").alias("min_t"), F.max("t").alias("max_t"),
        F.count_distinct("height", "width").alias("_shapes"),
        F.bool_and(F.size("pixels") == F.col("height") * F.col("width")).alias("_sizes_ok"))
    return stats.select(
        "dataset", "n_rows", "n_frames", (F.col("n_rows") - F.col("n_frames")).alias("n_repeated"),
        "min_t", "max_t", (F.col("max_t") - F.col("min_t") + 1 - F.col("n_frames")).cast("long").alias("gaps"),
        ((F.col("_shapes") == 1) & F.col("_sizes_ok")).alias("same_shape"))


def tile_frames(frames: DataFrame, chunk: int, padding: int) -> DataFrame:
    """Square blocks of side ``chunk`` with a ``padding`` halo, clipped at the frame edge.

    One row per frame and block: (dataset, block_y, block_x, t, y0, x0,
    height, width, pixels), the covered values row-major. Blocks are cut with
    array slicing in the JVM; each output row is bounded by the block size.
    """
    if not 0 <= padding <= chunk:
        raise ValueError("padding must lie between 0 and chunk")
    nby = F.ceil(F.col("height") / chunk).cast("int")
    nbx = F.ceil(F.col("width") / chunk).cast("int")
    blocks = frames.select("dataset", "t", F.col("height").alias("H"), F.col("width").alias("W"), "pixels",
                           F.explode(F.sequence(F.lit(0), nby * nbx - 1)).alias("_b"), nbx.alias("_nbx"))
    by = (F.col("_b") / F.col("_nbx")).cast("int")
    bx = (F.col("_b") % F.col("_nbx")).cast("int")
    located = blocks.select(
        "dataset", "t", "H", "W", "pixels", by.alias("block_y"), bx.alias("block_x"),
        F.greatest(F.lit(0), by * chunk - padding).alias("y0"),
        F.least(F.col("H"), (by + 1) * chunk + padding).alias("y1"),
        F.greatest(F.lit(0), bx * chunk - padding).alias("x0"),
        F.least(F.col("W"), (bx + 1) * chunk + padding).alias("x1"))
    rows = F.transform(F.sequence(F.col("y0"), F.col("y1") - 1),
                       lambda y: F.slice("pixels", y * F.col("W") + F.col("x0") + 1, F.col("x1") - F.col("x0")))
    return located.select(
        "dataset", "block_y", "block_x", "t", "y0", "x0",
        (F.col("y1") - F.col("y0")).alias("height"), (F.col("x1") - F.col("x0")).alias("width"),
        F.flatten(rows).alias("pixels"))
