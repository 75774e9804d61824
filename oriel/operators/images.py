"""Photo table operators: validation, tensors, mean images, splits, batches and manifest order."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oriel.functions.common import unit_hash
from oriel.functions.images import PLANE, SIDE, TENSOR_SIZE, photo_gray, photo_tensor

# Hash-prefix buckets used to number rows in a seeded order without a global window.
ORDER_BUCKETS = 4096


def is_valid(df: DataFrame) -> Column:
    """A photo is valid when its byte count equals height x width x channels."""
    return F.octet_length("pixels") == F.col("height") * F.col("width") * F.col("channels")


def invalid_photos(photos: DataFrame) -> DataFrame:
    """Photos whose byte count does not match their shape, for quarantine."""
    return photos.where(~is_valid(photos)).select("image_id", "split", "height", "width", "channels",
                                                  F.octet_length("pixels").alias("n_bytes"))


def tensors(photos: DataFrame) -> DataFrame:
    """Valid photos with ``pixels`` replaced by their 3x32x32 BGR float tensor."""
    valid = photos.where(is_valid(photos))
    return valid.withColumn("pixels", photo_tensor("pixels", "height", "width", "channels"))


def grayscale(photos: DataFrame) -> DataFrame:
    """Valid photos as row-major grayscale floats at their own size."""
    valid = photos.where(is_valid(photos))
    return valid.select("image_id", "height", "width",
                        photo_gray("pixels", "height", "width", "channels").alias("pixels"))


def mean_image(tensor_rows: DataFrame) -> DataFrame:
    """(channel, y, x, mean) over all tensors, summed as whole vectors; no rows without a tensor."""
    summed = tensor_rows.select(F.lit(0).alias("all"), array_to_vector("pixels").alias("v")).groupBy("all").agg(
        Summarizer.mean(F.col("v")).alias("v"))
    means = summed.select(F.posexplode(vector_to_array("v")).alias("pos", "mean"))
    return means.select((F.col("pos") / PLANE).cast("int").alias("channel"),
                        ((F.col("pos") % PLANE) / SIDE).cast("int").alias("y"),
                        (F.col("pos") % SIDE).cast("int").alias("x"), "mean")


def channel_means(mean: DataFrame) -> DataFrame:
    """The mean image reduced to one mean per channel."""
    return mean.groupBy("channel").agg(F.avg("mean").alias("mean"))


def subtract_channel_means(tensor_rows: DataFrame, means: DataFrame) -> DataFrame:
    """Each tensor value minus the mean of its channel.

    The three means enter the plan as one scalar subquery, evaluated once.
    """
    m = means.select(F.sort_array(F.collect_list(F.struct("channel", "mean")))["mean"]).scalar()
    with_means = tensor_rows.withColumn("_means", m)
    return with_means.withColumn(
        "pixels", F.transform("pixels", lambda v, i: (v - F.col("_means")[(i / PLANE).cast("int")]).cast("float"))
    ).drop("_means")


def subtract_mean_image(tensor_rows: DataFrame, mean: DataFrame) -> DataFrame:
    """Each tensor minus the mean image, position by position.

    The 3,072-value mean image is gathered into one array by a scalar subquery.
    """
    arr = mean.select(F.sort_array(F.collect_list(F.struct(
        (F.col("channel") * PLANE + F.col("y") * SIDE + F.col("x")).alias("pos"), "mean"))).alias("m")).scalar()
    with_mean = tensor_rows.withColumn("_mean", arr)
    values = F.transform("_mean", lambda s: s["mean"])
    return with_mean.withColumn("pixels", F.zip_with("pixels", values, lambda a, b: (a - b).cast("float"))).drop("_mean")


def seeded_positions(df: DataFrame, key: str, seed: int, buckets: int = ORDER_BUCKETS) -> DataFrame:
    """Adds ``position``: 0-based rank of each row in the order of a seeded hash of ``key``.

    Rows fall into hash-prefix buckets; bucket sizes are prefix-summed (one
    small window over the buckets) and rows are numbered within their
    bucket, so no task ever orders the whole table.
    """
    h = unit_hash(F.col(key), seed)
    tagged = df.withColumn("_h", h).withColumn("_b", F.floor(h * buckets).cast("int"))
    sizes = tagged.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_off"))
    within = Window.partitionBy("_b").orderBy("_h", key)
    numbered = tagged.join(F.broadcast(offsets), "_b")  # at most ``buckets`` rows
    return numbered.withColumn("position", F.col("_off") + F.row_number().over(within) - 1).drop("_h", "_b", "_off")


def align_to_manifest(manifest: DataFrame, candidates: DataFrame, prefix: int = 5) -> DataFrame:
    """Per manifest line, the first candidate image (ascending id) sharing its first ``prefix`` characters.

    Trailing spaces of a line are ignored; lines without a match are dropped.
    """
    firsts = candidates.groupBy(F.substring("image_id", 1, prefix).alias("_k")).agg(F.min("image_id").alias("image_id"))
    keyed = manifest.withColumn("_k", F.substring(F.rtrim("line"), 1, prefix))
    return keyed.join(firsts, "_k").select("line_no", "line", "image_id")
