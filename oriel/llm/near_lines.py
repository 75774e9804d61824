"""Lines that repeat an earlier line with at most one character changed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oriel.session import materialise

BASE = np.uint64(0x9E3779B97F4A7C15)
# What a variant stands for: the line with one character left open, the line
# with one character deleted, or the line itself.
OPEN, SHORTENED, WHOLE = 0, 1, 2
VARIANT_ROWS = 200_000
# Rows of a few numbers each that may be sent to every executor.
SENT_ROWS = 500_000


def _mix(values: np.ndarray, salt: int) -> np.ndarray:
    values = (values ^ np.uint64(salt)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return (values ^ (values >> np.uint64(29))).view(np.int64)


def line_variants(line: str) -> tuple[np.ndarray, np.ndarray]:
    """(keys, kinds) of a line's deletion neighbourhood, 2n + 1 for n characters.

    Two lines are one substitution apart when they share an OPEN key, and one
    insertion apart when a SHORTENED key of one is the WHOLE key of the other.
    """
    codes = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    n = len(codes)
    powers = np.cumprod(np.append(np.uint64(1), np.full(n, BASE)))
    # Sum of code times power from the left; what follows a deleted character moves one power down.
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    ends = np.append(np.uint64(0), np.cumsum(codes * powers[:n]))
    without = ends[:n] + (ends[n] - ends[1:]) * inverse
    places = np.arange(1, n + 1, dtype=np.uint64)
    keys = np.concatenate([_mix(without + places * np.uint64(0xD6E8FEB86659FD93), 1), _mix(without, 2), _mix(ends[n:], 2)])
    return keys, np.repeat(np.array([OPEN, SHORTENED, WHOLE], np.int8), [n, n, 1])


def _halves(line: Column) -> Column:
    """Keys of which any two lines within one edit share at least one.

    An edit leaves one half of the shorter line as it is, at the start or at the
    end; a line files its halves for its own length and for one less.
    """
    n = F.char_length(line)
    keys = []
    for size in (n, n - 1):
        head = F.floor(size / 2).cast("int")
        keys.append(F.xxhash64(F.lit(0), size, F.substring(line, F.lit(1), head)))
        keys.append(F.xxhash64(F.lit(1), size, F.substring(line, n - (size - head) + 1, size - head)))
    return F.array(*keys)


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: (doc_id, line_no from 0, line, and its 128-bit name h1, h2)."""
    split = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return split.where(F.col("line").rlike("[^\\x20\\x09-\\x0D]")).withColumns(
        {"h1": F.xxhash64("line"), "h2": F.xxhash64(F.lit(7), "line")})


def _large(rows: DataFrame) -> DataFrame:
    """The right side of a join, never sent whole to every executor.

    Tables of keys and places take many times the room of their files in
    memory, so their size on disk makes them look small enough for that.
    """
    return rows.hint("merge")


def _among(rows: DataFrame, chosen: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with a written table of numbers, which spares ``rows`` a shuffle if it is small by its count."""
    return rows.join(F.broadcast(chosen) if chosen.count() <= SENT_ROWS else _large(chosen), keys)


def _partner(edited: Column, whole: Column) -> Column:
    """What a variant meets under its key: others that left the same character open, or a whole line and its variants."""
    return F.when(F.col("kind") == SHORTENED, whole).otherwise(edited)


def _lowest(rows: Column, kind: Column) -> Column:
    return F.min(F.when(rows & kind, F.col("first")))


def _settle(variants: DataFrame) -> DataFrame:
    """(first, partner): the lines to drop, each with the earliest line within one edit that stays.

    In order, a line stays unless an earlier one that stays is within one edit.
    Each pass settles all lines whose earlier neighbours are settled.
    """
    edited, whole = F.col("kind") != WHOLE, F.col("kind") == WHOLE
    stays, is_open = F.col("stays"), F.col("stays").isNull()

    def earliest(name: str) -> Column:
        found = _partner(F.col(f"{name}_edited"), F.col(f"{name}_whole"))
        return F.min(F.when(found < F.col("first"), found)).alias(name)

    lines = materialise(variants.select("first", F.lit(None).cast("boolean").alias("stays")).distinct(), "line-states")
    while lines.where(is_open).limit(1).count():
        marked = variants.join(_large(lines.where("stays IS NULL OR stays")), "first")
        met = marked.groupBy("key").agg(
            _lowest(stays, edited).alias("kept_edited"), _lowest(stays, whole).alias("kept_whole"),
            _lowest(is_open, edited).alias("open_edited"), _lowest(is_open, whole).alias("open_whole"))
        seen = marked.where(is_open).join(_large(met), "key").groupBy("first").agg(earliest("kept"), earliest("open"))
        verdict = F.when(F.col("kept").isNotNull(), False).when(F.col("open").isNull(), True)
        settled = seen.select("first", verdict.alias("now"))
        lines = materialise(lines.join(_large(settled), "first", "left").select("first", F.coalesce("stays", "now").alias("stays")), "line-states")
    kept = variants.join(_large(lines.where("stays")), "first").groupBy("key").agg(
        _lowest(F.lit(True), edited).alias("kept_edited"), _lowest(F.lit(True), whole).alias("kept_whole"))
    return variants.join(_large(lines.where("NOT stays")), "first").join(_large(kept), "key").groupBy("first").agg(
        earliest("kept")).select("first", F.col("kept").alias("partner"))


def repeated_lines(docs: DataFrame, min_chars: int = 0) -> DataFrame:
    """Lines to drop: (doc_id, line_no, keep_doc_id, keep_line_no, edits).

    In order of doc_id and line number, a line goes when an earlier line that
    stays is equal or at edit distance one; the earliest such line is named.
    Lines under ``min_chars`` characters must be equal, if one character can be
    all that tells them apart. Blank lines and null texts have no part in this;
    rows without doc_id come first, and a repeated (doc_id, line) pair counts as
    one line.
    """
    lines = _lines(docs)
    at = F.struct("doc_id", "line_no")
    halves = F.when(F.char_length("line") >= min_chars, _halves(F.col("line")))
    known = materialise(
        lines.select("h1", "h2", at.alias("at"), halves.alias("halves")).groupBy("h1", "h2").agg(
            F.min("at").alias("first"), F.count(F.lit(1)).alias("copies"), F.min("halves").alias("halves")), "lines")

    # Only lines that share a half with another one can have a neighbour.
    filed = known.select("h1", "h2", "first", F.explode("halves").alias("half"))
    shared = materialise(filed.groupBy("half").agg(F.count(F.lit(1)).alias("held")).where("held > 1").select("half"), "shared-halves")
    likely = materialise(_among(filed, shared, ["half"]).select("h1", "h2", "first").distinct(), "likely-places")
    texts = materialise(
        _among(lines, likely, ["h1", "h2"]).where(at == F.col("first")).select("first", "line").dropDuplicates(["first"]),
        "likely-lines")

    def run(batches):
        for rows in batches:
            for i, line in enumerate(rows.column(1).to_pylist()):
                keys, kinds = line_variants(line)
                for k in range(0, len(keys), VARIANT_ROWS):
                    part = keys[k:k + VARIANT_ROWS]
                    owner = rows.column(0).take(pa.array(np.full(len(part), i)))
                    yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(kinds[k:k + VARIANT_ROWS]), owner], ["key", "kind", "first"])

    place = "struct<doc_id: long, line_no: int>"
    variants = texts.select("first", "line").mapInArrow(_merged(run), f"key long, kind byte, first {place}")
    # Written once: only variants of two lines or more are looked at again.
    meetings = variants.groupBy("key").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low < high").select("key")
    nearest = _settle(materialise(variants.join(_large(meetings), "key"), "near-variants"))
    checked = nearest.join(_large(texts), "first").join(
        _large(texts.select(F.col("first").alias("partner"), F.col("line").alias("other"))), "partner").where(
        F.levenshtein("line", "other", 1) == 1).select("first", "partner")

    verdicts = known.join(_large(checked), "first", "left").where("copies > 1 OR partner IS NOT NULL").select(
        "h1", "h2", F.coalesce("partner", "first").alias("keep"), F.when(F.col("partner").isNull(), 0).otherwise(1).alias("edits"))
    return lines.select("doc_id", "line_no", "h1", "h2").join(_large(verdicts), ["h1", "h2"]).where(at != F.col("keep")).select(
        "doc_id", "line_no", F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.line_no").alias("keep_line_no"), "edits")


def _merged(run):
    """Join the small batches that ``run`` yields into larger ones."""

    def merged(batches):
        held, size = [], 0
        for batch in run(batches):
            held.append(batch)
            size += batch.num_rows
            if size >= VARIANT_ROWS:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, size = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return merged


def drop_repeated_lines(docs: DataFrame, min_chars: int = 0) -> DataFrame:
    """``docs`` with those lines taken out of their texts; all rows and columns stay."""
    gone = repeated_lines(docs, min_chars).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))
    joined = docs.join(_large(gone), docs["doc_id"].eqNullSafe(gone["doc_id"]), "left")
    kept = F.filter(F.split(docs["text"], "\n"), lambda line, i: ~F.array_contains(gone["gone"], i))
    text = F.when(gone["gone"].isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else docs[f"`{c}`"] for c in docs.columns])
