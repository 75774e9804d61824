"""Reading the corpus and walking its texts in bounded slices inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oriel.session import materialise
from oriel.sources.tables import table_path

# Python's bytes.split() and bytes.lower() treat exactly the ASCII white space
# (space, \t, \n, \v, \f, \r) and the letters A-Z, which is what the word rules
# of this package ask for.
SPACES = "[\\x20\\x09-\\x0D]+"
WORD = "[^\\x20\\x09-\\x0D]+"

SLICE_BYTES = 4_000_000


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(table_path(data_dir, name))


def numbered(docs: DataFrame) -> DataFrame:
    """(row, mark, doc) of every row: a unique number, a hash of its content and its columns.

    Ids can be missing or repeat, so rows are told apart by number. They are
    written once, as numbers given while reading can differ between two reads.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return materialise(docs.select(
        F.monotonically_increasing_id().alias("row"), F.xxhash64(*[c.cast("string") for c in columns]).alias("mark"),
        F.struct(*columns).alias("doc")), "numbered-rows")


def first_of_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents of ``numbered`` rows that come first in their group, given as (row, group).

    The smallest doc_id comes first and rows without one last; the content
    decides between equal ids.
    """
    doc_id = F.col("doc.doc_id").cast("long")
    places = rows.select("row", F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "mark", "row").alias("place"))
    first = places.join(groups, "row").groupBy("group").agg(F.min("place").alias("place")).select("place.row")
    return rows.join(first, "row", "left_semi").select("doc.*")


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches so that one slice holds about ``SLICE_BYTES`` of text.

    Yields each slice with its texts as UTF-8; null texts become empty. A text
    larger than the bound makes a slice of its own and is never cut.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        texts = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
        start = held = 0
        for i, t in enumerate(texts):
            if held and held + len(t) > SLICE_BYTES:
                yield batch.slice(start, i - start), texts[start:i]
                start, held = i, 0
            held += len(t)
        if start < len(texts):
            yield batch.slice(start), texts[start:]


def window_hashes(marks: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for every run of ``width`` word hashes; none when there are fewer."""
    count = max(0, len(marks) - width + 1)
    out = np.zeros(count, np.uint64)
    for i in range(width):
        out = (out ^ marks[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def meetings(filed: DataFrame, key: str, name: str, tile: int) -> DataFrame:
    """Rows of ``filed``, dealt so that every two of one key meet in a group (key, low, high).

    Rows that are alone under their key are left out. A key of over ``tile``
    rows is cut into tiles by the hash of ``name`` (column ``tile``), and every
    two tiles make a group, so that no task holds all rows of a common key.
    """
    held = filed.groupBy(key).agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    tiled = filed.join(held, key).withColumn("tiles", F.ceil(F.col("held") / tile).cast("int")).withColumn(
        "tile", F.pmod(F.hash(name), F.col("tiles")))
    return tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        *filed.columns, "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
