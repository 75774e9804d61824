"""General expressions and small-table helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Largest estimated size of a table that jobs broadcast.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes and column widths); no job is run."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def checked_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when its estimated size is below ``max_bytes``.

    The estimate is the statistic Spark's own broadcast threshold uses; a
    larger input is returned unchanged, so the planner falls back to a
    shuffled join instead of shipping an unbounded table to every executor.
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df


def unit_hash(key: Column, seed: int) -> Column:
    """A value in [0, 1) that depends only on ``seed`` and ``key``.

    Used for splits and shuffles that must not change with partitioning.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 40))
    return bucket.cast("double") / float(1 << 40)


def fail_unless(ok: Column, message: str, value: Column) -> Column:
    """``value`` where ``ok`` holds; otherwise the query fails with ``message``."""
    return F.when(ok, value).otherwise(F.raise_error(F.lit(message)))


def pair_one_to_one(left: DataFrame, right: DataFrame, key: str, what: str) -> DataFrame:
    """Full outer join on ``key`` that fails when either side lacks a row.

    The check is a filter, so any use of the pairing evaluates it, counts
    included.
    """
    lhs = left.withColumn("_left_present", F.lit(True))
    rhs = right.withColumn("_right_present", F.lit(True))
    joined = lhs.join(rhs, key, "full_outer")
    ok = F.col("_left_present").isNotNull() & F.col("_right_present").isNotNull()
    message = f"{what}: inputs do not pair one to one on {key}"
    cols = [c for c in joined.columns if c not in ("_left_present", "_right_present")]
    return joined.where(fail_unless(ok, message, F.lit(True))).select(*cols)


def neg_inf() -> Column:
    """A minus-infinity double literal."""
    return F.lit(float("-inf"))


def log10_or_neg_inf(x: Column) -> Column:
    """log10 that yields minus infinity for zero (Spark's log10(0) is null)."""
    return F.when(x > 0, F.log10(x)).otherwise(neg_inf())
