"""Near-duplicate documents by SimHash fingerprints and covering hash tables."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oriel.llm.texts import first_of_groups, meetings, numbered, slices
from oriel.operators.components import connected_components
from oriel.session import materialise

BITS = 64
HASH_SEED = 42
# Fingerprints of one key that are compared in one task; those of small keys are compared together.
TILE = 1024
PACKED = 512


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority vote of the shingles' XXH64 bits, as an unsigned 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if count > 1 else [b" ".join(words)]
    votes = np.zeros(BITS, np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    for part in np.array_split(hashes, -(-count // 65536)):
        votes += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint as signed long) of every document; a null text counts as empty."""

    def run(batches):
        for rows, texts in slices(batches):
            marks = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(marks)], ["doc_id", "fingerprint"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(run, "doc_id long, fingerprint long")


def covering_masks(distance: int) -> list[int]:
    """Bit masks such that any ``distance`` bit positions are all outside at least one of them.

    Every bit position gets a non-zero vector of ``distance + 1`` bits, and
    every non-zero vector v one mask: the positions whose vector has an odd
    overlap with v. Any ``distance`` positions leave a v that is orthogonal to
    all of them, so two fingerprints that differ only there agree on v's mask.
    """
    size = 1 << (distance + 1)
    vectors = [1 + i % (size - 1) for i in range(BITS)]
    return [sum(1 << i for i, u in enumerate(vectors) if (u & v).bit_count() % 2) for v in range(1, size)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _linked(values: np.ndarray, group: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that connect the values of each group that are connected by steps of up to ``distance`` bits."""
    near = (np.bitwise_count(values[:, None] ^ values) <= distance) & (group[:, None] == group)
    lowest = np.arange(len(values))
    while True:
        found = np.where(near, lowest, len(values)).min(axis=1)
        if (found == lowest).all():
            moved = lowest != np.arange(len(values))
            return values[moved], values[lowest[moved]]
        lowest = found


def close_links(marks: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``distance`` bits.

    Two such values share a key in at least one covering table, so all values
    under one key are compared. A dense group comes back as links to its lowest
    member instead of all its pairs.
    """
    tables = F.array(*[
        F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bits"))
        for i, m in enumerate(covering_masks(distance))])
    met = meetings(marks.select("fingerprint", F.explode(tables).alias("key")), "key", "fingerprint", TILE)
    group = ["table", "bits", "low", "high"]

    def run(batches):
        def links():
            a, b = _linked(np.concatenate(values), np.concatenate(groups), distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        values, groups, held, last, number = [], [], 0, None, 0
        for batch in batches:
            keys = np.column_stack([c.to_numpy() for c in batch.columns[1:]])
            starts = np.flatnonzero(np.append(last is None or (keys[0] != last).any(), (keys[1:] != keys[:-1]).any(axis=1)))
            numbers = number + np.searchsorted(starts, np.arange(len(keys)), side="right")
            marks = batch.column(0).to_numpy().view(np.uint64)
            # Groups stay whole: a block ends where one begins.
            done = 0
            for start in starts.tolist():
                if held + start - done >= PACKED:
                    values.append(marks[done:start])
                    groups.append(numbers[done:start])
                    yield links()
                    values, groups, held, done = [], [], 0, start
            values.append(marks[done:])
            groups.append(numbers[done:])
            held += len(marks) - done
            last, number = keys[-1], int(numbers[-1])
        if held:
            yield links()

    rows = met.select("fingerprint", "key.table", "key.bits", "low", "high")
    return rows.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest doc_id reachable over links. Texts
    without words share fingerprint zero and are linked like any other. Rows
    that repeat a document each come back; a null doc_id keeps its row and
    never names a component unless all members lack an id.
    """
    marks = materialise(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    # Equal fingerprints collapse before any linking, so copies cost nothing more.
    values = materialise(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-values")
    parts = connected_components(close_links(values, distance), "a", "b")
    members = values.join(parts, F.col("fingerprint") == F.col("node")).select("fingerprint", "component", "first_id")
    lowest = members.groupBy("component").agg(F.min("first_id").alias("lowest_id"))
    moved = members.join(lowest, "component").select(F.col("fingerprint"), "lowest_id")
    # Written once, so that the join can split a fingerprint that very many documents share.
    names = materialise(values.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("lowest_id", "first_id").alias("component_id")), "fingerprint-groups")
    return marks.join(names, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row of each linked group: the smallest doc_id, rows without one last."""
    rows = numbered(docs)
    groups = near_duplicates(rows, shingle_words, distance, "row", "doc.text")
    return first_of_groups(rows, groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")))
