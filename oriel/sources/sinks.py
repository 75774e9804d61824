"""Writers for job outputs: prediction lines, LibSVM text, CSV, JSON and tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oriel.operators.listings import libsvm_line


def write_prediction_lines(df: DataFrame, order: Sequence[str], values: Sequence[str], path: str,
                           single_file: bool = False) -> None:
    """Text lines of space-joined ``values`` in ``order``.

    The global sort range-partitions the rows, so part files are written in
    order and concatenate to the ordered result; ``single_file`` merges them
    into one file in the final stage only.
    """
    lines = df.orderBy(*order).select(F.concat_ws(" ", *[F.col(c).cast("string") for c in values]).alias("value"))
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("overwrite").text(path)


def write_libsvm(df: DataFrame, path: str, label: str = "label", features: str = "features") -> None:
    """``label idx:n ...`` lines with one-based indexes from a sorted (idx, n) list column."""
    df.select(libsvm_line(F.col(label), F.col(features)).alias("value")).write.mode("overwrite").text(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """CSV with a header line and no index column.

    Every part file has its own header; ``single_file`` writes one part, for
    narrow results that a reader outside Spark takes as a whole.
    """
    if single_file:
        df = df.repartition(1)
    df.write.mode("overwrite").options(header=True, escape='"').csv(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Parquet table, optionally partitioned."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row."""
    df.write.mode("overwrite").json(path)
