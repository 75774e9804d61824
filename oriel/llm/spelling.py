"""Groups the spelling variants of a corpus: words one edit apart, each under its common form."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oriel.llm.texts import meetings, slices
from oriel.session import materialise

MIN_CHARS = 6
MIN_COUNT = 5
# A word is a variant of a near word that occurs this many times as often.
TIMES = 5
# One occurrence in this many loses a letter, as typing would lose it.
TYPO_EVERY = 199

# Lower-case ASCII letters and the letters from À to ÿ.
FIRST_ASCII, FIRST_OTHER = 0x61, 0xC0
LETTERS = 26 + 64
COUNTED_WORDS = 300_000
# Words of one key that are compared in one task; larger keys are cut into tiles.
TILE = 1024
# Words of small keys are compared together up to this many.
PACKED = 512


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of all words of ``MIN_CHARS`` letters or more that occur ``MIN_COUNT`` times.

    Some occurrences lose a letter: which ones and which letter follow from a
    checksum of the document's id and the word, so that reruns agree.
    """
    runs = re.compile(f"[a-z\\u00c0-\\u00ff]{{{MIN_CHARS},}}")

    def run(batches):
        counts: Counter[str] = Counter()

        def flush():
            batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for rows, texts in slices(batches):
            for doc_id, text in zip(rows.column(0).to_pylist(), texts):
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                # Bytes lower A-Z alone.
                for word, n in Counter(runs.findall(text.lower().decode("utf-8", "replace"))).items():
                    mark = zlib.crc32(word.encode(), start)
                    if mark % TYPO_EVERY == 0:
                        at = mark % len(word)
                        word = word[:at] + word[at + 1:]
                    counts[word] += n
            if len(counts) > COUNTED_WORDS:
                yield flush()
        yield flush()

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(
        (F.char_length("word") >= MIN_CHARS) & (F.col("n") >= MIN_COUNT))


def _halves(word: Column) -> Column:
    """(size, side, half) keys, of which two words one edit apart share one at the length of the shorter.

    An edit leaves a half of the shorter word as it is, at the start or at the
    end; a word also files under one letter less, where it can be the longer one.
    """
    n = F.char_length(word)
    keys = []
    for size in (n, n - 1):
        half = F.floor(size / 2).cast("int")
        for side, part in ((0, F.substring(word, F.lit(1), half)), (1, F.substring(word, n - half + 1, half))):
            keys.append(F.struct(size.alias("size"), F.lit(side).alias("side"), part.alias("half")))
    return F.array(*keys)


def _letter_counts(words: list[str]) -> np.ndarray:
    """How often every letter occurs in each word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    letters = np.where(codes < FIRST_OTHER, codes - FIRST_ASCII, codes - FIRST_OTHER + 26)
    home = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(home * LETTERS + letters, minlength=len(words) * LETTERS).reshape(-1, LETTERS).astype(np.float32)


def one_edit(short: str, long: str) -> bool:
    """Whether two different words differ by one letter added, left out or replaced; ``short`` is not the longer."""
    at = next((i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    return short[at + (len(short) == len(long)):] == long[at + 1:]


def near_words(words: list[str], group: np.ndarray, size: np.ndarray, side: np.ndarray, tile: np.ndarray, across: np.ndarray) -> list[tuple[int, int]]:
    """Places of the words one edit apart among words filed under keys.

    The squared distance of two words' letter counts comes from the products of
    the counts. It is 1 for a letter more and 2 for a letter replaced, so only
    pairs up to that are compared letter by letter. ``across`` marks groups that
    hold two tiles, whose words are compared with the other tile's only.
    """
    counts = _letter_counts(words)
    own = (counts * counts).sum(axis=1)
    length = np.array([len(w) for w in words])
    apart = own[:, None] + own - 2 * (counts @ counts.T)
    first, second = np.nonzero(np.triu(apart <= 2, 1))
    longer = length[first] + length[second] - 2 * size[first]  # 0 or 1 where the shorter has the key's size
    fine = (group[first] == group[second]) & (longer <= 1) & (apart[first, second] == 2 - longer) & (
        ~across[first] | (tile[first] != tile[second]))
    pairs = []
    for i, j in zip(first[fine].tolist(), second[fine].tolist()):
        a, b = sorted((words[i], words[j]), key=len)
        half = int(size[i]) // 2
        # Words that also share their first half meet there.
        if one_edit(a, b) and not (side[i] and a[:half] == b[:half]):
            pairs.append((i, j))
    return pairs


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n), both ways round, of all words one edit apart among (word, n)."""
    filed = words.select("word", "n", F.explode(_halves(F.col("word"))).alias("key"))
    met = meetings(filed, "key", "word", TILE).select("word", "n", "key.size", "key.side", "key.half", "tile", "low", "high")
    group = ["size", "side", "half", "low", "high"]

    def compare(rows: list[tuple], groups: list[int]):
        words, n, size, side, _, tile, low, high = zip(*rows)
        size, side, tile = np.array(size), np.array(side), np.array(tile)
        pairs = near_words(words, np.array(groups), size, side, tile, np.array(low) != np.array(high))
        both = pairs + [(j, i) for i, j in pairs]
        return pa.RecordBatch.from_arrays([
            pa.array([words[i] for i, _ in both], pa.string()), pa.array([n[i] for i, _ in both], pa.int64()),
            pa.array([words[j] for _, j in both], pa.string()), pa.array([n[j] for _, j in both], pa.int64())],
            ["word", "n", "near", "near_n"])

    def run(batches):
        rows, groups, last, number = [], [], None, 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                key = row[2:5] + row[6:]
                if key != last:
                    if len(rows) >= PACKED:
                        yield compare(rows, groups)
                        rows, groups = [], []
                    last, number = key, number + 1
                rows.append(row)
                groups.append(number)
        if rows:
            yield compare(rows, groups)

    return met.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "word string, n long, near string, near_n long")


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """(word, root): where following (word, form) leads; every pass doubles the way covered."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialise(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of all words of ``word_counts``.

    Near words differ by one letter. ``form`` is the near word that occurs most,
    of equal ones the first in code-point order, if it occurs ``TIMES`` times as
    often as the word; ``root`` is where the forms lead. Null texts have no
    words; repeated rows count again.
    """
    words = materialise(word_counts(docs), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    found = near_pairs(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = -F.col("best.rank") >= TIMES * F.col("n")
    near = materialise(found.select(
        "word", "n_near", F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.rank")).alias("form_n")), "near-words")
    most = words.agg(F.max("n")).first()[0] or 1
    # Every form occurs ``TIMES`` times as often as the one before it.
    steps = int(math.log(most, TIMES)) + 1
    roots = _roots(near.where("form IS NOT NULL"), steps)
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
