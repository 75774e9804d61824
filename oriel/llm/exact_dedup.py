"""Exact copies of documents, found through cuckoo-filter indexes of live digests."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oriel.llm.cuckoo import CuckooIndex
from oriel.llm.texts import SPACES, first_of_groups, numbered
from oriel.session import materialise

# A digest with many copies reaches its index as at most this many rows.
LANES = 16

LIVE_SCHEMA = "digest binary, keep_id long, copies long"


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of the text with every run of ASCII white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), SPACES, " "), 256)


def _index(batches):
    """One partition's index: insert or count every digest, then delete those without live copies."""
    index, keep, copies = CuckooIndex(), [], []
    for batch in batches:
        for digest, doc_id, n in zip(*(c.to_pylist() for c in batch.columns)):
            entry = index.insert(digest)
            if entry == len(keep):
                keep.append(doc_id)
                copies.append(n)
            else:
                copies[entry] += n
                if doc_id is not None and (keep[entry] is None or doc_id < keep[entry]):
                    keep[entry] = doc_id
    for entry, key in enumerate(list(index.keys)):
        if copies[entry] <= 0:
            index.delete(key)
    live = [i for i, key in enumerate(index.keys) if key is not None]
    for at in range(0, len(live), 50_000):
        part = live[at:at + 50_000]
        yield pa.RecordBatch.from_arrays([
            pa.array([index.keys[i] for i in part], pa.binary()),
            pa.array([keep[i] for i in part], pa.int64()),
            pa.array([copies[i] for i in part], pa.int64())], ["digest", "keep_id", "copies"])


def live_documents(changes: DataFrame) -> DataFrame:
    """The documents that are left after ``changes``, as rows of the same columns.

    Keep them and pass them with later changes, so that an index can name
    another document when the one that it names is deleted.
    """
    return changes.groupBy("digest", "keep_id").agg(F.sum("copies").alias("copies"))


def live_digests(changes: DataFrame) -> DataFrame:
    """Live digests after ``changes``: (digest, keep_id, copies).

    ``changes`` has the same columns, with the id of a document; a row with
    positive ``copies`` inserts it, one with negative ``copies`` deletes it.
    ``keep_id`` is the smallest id that is still live.
    """
    return _indexed(live_documents(changes))


def _indexed(documents: DataFrame) -> DataFrame:
    """Digests with live documents, through the indexes.

    Rows of one digest are summed in ``LANES`` groups first, so a text that makes
    up much of the corpus never lands in one task.
    """
    summed = documents.groupBy("digest", F.pmod(F.hash("keep_id"), F.lit(LANES)).alias("lane")).agg(
        F.min(F.when(F.col("copies") > 0, F.col("keep_id"))).alias("keep_id"), F.sum("copies").alias("copies"))
    return summed.select("digest", "keep_id", "copies").repartition("digest").mapInArrow(_index, LIVE_SCHEMA)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every document.

    Of equal texts the smallest doc_id is kept. Rows that repeat a document id
    and its text are one document and share its verdict; a row without id is
    kept only when its whole group has none.
    """
    marked = materialise(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.unhex(text_digest(F.col(text_col))).alias("digest")), "digests")
    groups = _indexed(marked.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("copies")))
    return marked.join(groups, "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, its columns unchanged.

    The smallest doc_id stays; a row without id only when its whole group has none.
    """
    rows = numbered(docs)
    copies = exact_duplicates(rows, "row", "doc.text")
    return first_of_groups(rows, copies.select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group")))
