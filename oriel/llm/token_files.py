"""Token ids as Parquet list columns, laid out for selective reads."""

from __future__ import annotations

import os
import re
import struct
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oriel.llm.texts import slices

CACHED_WORDS = 500_000
# Words of these letters are one piece as they are; only merging is left to do.
LETTERS = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
TOKEN_SCHEMA = "doc_id long, n_tokens int, part int, part_offset long, tokens array<int>"

# Ids repeat from a vocabulary, so the lists use a dictionary; the sorted
# document columns use delta encoding instead. Small pages with a page index let
# a reader fetch the tokens of a few documents, or the document columns alone.
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(64 * 1024 * 1024),
    "parquet.page.size": str(256 * 1024),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
    "parquet.dictionary.page.size": str(1024 * 1024),
}


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if visible, else one from 256 on."""
    hidden = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
    return {b: chr(256 + hidden.index(b) if b in hidden else b) for b in range(256)}


class WordEncoder:
    """Encodes whole texts by their words, each of which the tokenizer sees once.

    Holds for tokenizers that lower all letters, split at white space and between
    letters or digits and the marks after them before they merge bytes, and keep
    nothing of white space, so that a text's ids are those of its words in turn.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._merge, self._bytes = self._tokenizer.model.tokenize, _byte_letters()
        self._end = np.array([end_id], "<u4").tobytes()
        self._ids: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of every text with the end id, without other special tokens."""
        # The tokenizer lowers letters itself; special tokens are the one thing it matches as written.
        words = [(t if b"<|" in t else t.lower()).split() for t in texts]
        wanted = set().union(*words)
        if len(self._ids) > CACHED_WORDS:  # common words are among those that these texts hold
            self._ids = {word: self._ids[word] for word in wanted.intersection(self._ids)}
        self._learn(wanted.difference(self._ids))
        return [np.frombuffer(b"".join(map(self._ids.__getitem__, w)) + self._end, "<u4") for w in words]

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words; those that differ only in the marks at their end share the rest."""
        marked = {}
        for word in words:
            core = word.rstrip(MARKS)
            if len(core) < len(word) and core[-1:].isalnum() and b"<|" not in word:
                marked[word] = core, word[len(core):]
        new = []
        for word in (words - marked.keys()).union(*marked.values()).difference(self._ids):
            plain = word.decode("utf-8", "replace").lower()
            if LETTERS.fullmatch(plain):
                ids = [token.id for token in self._merge(plain.encode().decode("latin-1").translate(self._bytes))]
                self._ids[word] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                new.append(word)
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            coded = self._tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in part], add_special_tokens=False)
            self._ids.update((w, np.array(c.ids, "<u4").tobytes()) for w, c in zip(part, coded))
        self._ids.update((word, self._ids[core] + self._ids[end]) for word, (core, end) in marked.items())


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, end_id: int) -> WordEncoder:
    """The worker's encoder, whose known words serve all tasks that the worker runs."""
    return WordEncoder(tokenizer_file, end_id)


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Encode every document and write the ids under ``path`` in ascending doc_id order.

    File k holds the k-th range of ids; ``part`` and ``part_offset`` (ids before
    the document in its part) place a document in the whole sequence. A null
    text counts as empty and holds only the end id; a null doc_id sorts first;
    repeated rows are written as often as they occur.
    """

    def run(batches):
        encoder, part, offset = _encoder(tokenizer_file, end_id), TaskContext.get().partitionId(), 0
        for rows, texts in slices(batches):
            ids = encoder.encode(texts)
            sizes = np.array([len(i) for i in ids], np.int64)
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays([
                rows.column(0), pa.array(sizes, pa.int32()), pa.array(np.full(len(ids), part, np.int32)),
                pa.array(offset + ends - sizes),
                pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(np.concatenate(ids).view(np.int32))),
            ], ["doc_id", "n_tokens", "part", "part_offset", "tokens"])
            offset += int(ends[-1])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = chosen.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, TOKEN_SCHEMA).write.options(**LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents; select or filter columns to read only their pages."""
    return spark.read.schema(TOKEN_SCHEMA).parquet(path)


def token_positions(written: DataFrame) -> DataFrame:
    """(part, part_start): ids in all parts before each part. Reads no tokens."""
    parts = written.groupBy("part").agg(F.sum(F.col("n_tokens").cast("long")).alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_start"))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every written document, from the files alone."""

    def run(batches):
        for rows in batches:
            lists = rows.column(3)
            ids = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4")
            cuts = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:3], pa.array(np.diff(cuts), pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "part", "part_offset", "n_tokens", "ids_crc32"])

    written = read_tokens(spark, path)
    summed = written.select("doc_id", "part", "part_offset", "tokens").mapInArrow(
        run, "doc_id long, part int, part_offset long, n_tokens long, ids_crc32 long")
    return summed.join(token_positions(written), "part").select(
        "doc_id", (F.col("part_start") + F.col("part_offset")).alias("start"), "n_tokens", "ids_crc32")
