"""Document quality from line labels: a fitted classifier and a set of retention rules."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oriel.llm import crf
from oriel.llm.texts import slices, window_hashes

FOLDS = 5
# The model is fitted on at most this many labelled documents of at most this many bytes,
# and on no more lines than this.
SAMPLE_DOCS = 3000
SAMPLE_BYTES = 100_000
SAMPLE_LINES = 100_000
GOOD_SCORE = 0.3
CONTENT_SHARE = 0.3

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8


def held_out(doc_id):
    """Whether a document belongs to the fold that models are tested on, never fitted on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def fit_line_model(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> crf.LineModel:
    """Fit the line labeller on at most ``sample_docs`` labelled documents outside the held-out fold.

    The sample is the same for the same table; documents over ``SAMPLE_BYTES``
    are passed over, and those after ``SAMPLE_LINES`` lines. Labels other than 0 and 1 are
    ignored; without documents of both labels the model gives even odds.
    """
    usable = labels.select(F.col("doc_id").alias("_id"), F.col("quality").alias("_label")).where(
        F.col("_label").isin(0, 1) & ~held_out(F.col("_id")))
    chosen = usable.orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample_docs)
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= SAMPLE_BYTES).select("doc_id", text.alias("text")).join(
        F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "_label")
    sample = sorted((zlib.crc32(b"%d" % i), i, bytes(t), y) for i, t, y in rows.toLocalIterator())
    lines = np.cumsum([t.count(b"\n") + 1 for _, _, t, _ in sample])
    sample = sample[:max(1, int(np.searchsorted(lines, SAMPLE_LINES, side="right")))]
    return crf.fit([t for _, _, t, _ in sample], [y for _, _, _, y in sample])


def _per_text(values: np.ndarray, length: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean of line values, weighted by line length; empty lines count as one byte."""
    first = np.cumsum(counts) - counts
    return np.add.reduceat(values * (length + 1.0), first) / np.add.reduceat(length + 1.0, first)


def score_quality(docs: DataFrame, model: crf.LineModel) -> DataFrame:
    """(doc_id, score) of every document: the length-weighted probability that its lines are good.

    Only the text counts. A null text is scored as an empty one, and repeated
    rows each get their score.
    """

    def run(batches):
        for rows, texts in slices(batches):
            odds, length, counts = model.line_odds(texts)
            good, _ = model.marginals(odds, counts)
            scores = np.clip(_per_text(good, length, counts), 0.0, 1.0)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(scores)], ["doc_id", "score"])

    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return chosen.mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: crf.LineModel) -> DataFrame:
    """``docs`` without those scored below ``GOOD_SCORE``, its columns unchanged."""
    names = docs.columns
    at = names.index("text")

    def run(batches):
        for rows, texts in slices(batches, names[at]):
            odds, length, counts = model.line_odds(texts)
            good, _ = model.marginals(odds, counts)
            yield rows.filter(pa.array(_per_text(good, length, counts) >= GOOD_SCORE))

    return docs.mapInArrow(run, docs.schema)


def _repeated_window_words(words: list[bytes]) -> int:
    """Words covered by windows of ``WINDOW_WORDS`` words that occur twice or more."""
    windows = window_hashes(np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64), WINDOW_WORDS)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(len(words) + 1, np.int64)
    hits = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    starts[hits] += 1
    starts[hits + WINDOW_WORDS] -= 1
    return int((np.cumsum(starts[:-1]) > 0).sum())


def _text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    joined = b"".join(words)
    data = np.frombuffer(joined, np.uint8)
    chars = int(((data & 0xC0) != 0x80).sum())
    symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(words), chars, symbols, len(lines) - len(set(lines)), _repeated_window_words(words)


def apply_quality_rules(docs: DataFrame, model: crf.LineModel) -> DataFrame:
    """Counts and verdict of every document.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, content_share, kept. A document fails the base
    rules with fewer than 20 words or when over 30% of its words lie in repeated
    8-word windows. Otherwise the likeliest sequence of content and boilerplate
    lines decides: it stays when content makes up ``CONTENT_SHARE`` of its
    length. A null text has no words; repeated rows each get a verdict.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches):
        for rows, texts in slices(batches):
            odds, length, counts = model.line_odds(texts)
            content = _per_text(model.best_labels(odds, counts), length, counts)
            table = np.array([_text_counts(t) for t in texts], np.int64)
            failed = (table[:, 0] < 20) | (100 * table[:, 4] > 30 * table[:, 0])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *map(pa.array, table.T.copy()), pa.array(failed), pa.array(content),
                 pa.array(~failed & (content >= CONTENT_SHARE))],
                ["doc_id", *names, "base_failed", "content_share", "kept"])

    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return chosen.mapInArrow(run, "doc_id long, " + ", ".join(f"{n} long" for n in names)
                             + ", base_failed boolean, content_share double, kept boolean")
