"""The documents that fit given items best, ranked by the weight of the words they share."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oriel.llm.impact_grid import ImpactGrid
from oriel.llm.texts import slices
from oriel.session import materialise

# Items that are looked for at a time; their words are sent to every task.
ITEMS = 1000
ITEM_BYTES = 8_000_000
# A grid holds at most this many documents and, but for its last document, places of words.
GRID_DOCS = 16_384
GRID_PLACES = 1_000_000

# A-Z to lower case; every ASCII character but letters and digits separates terms.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """All terms of a UTF-8 text in order."""
    return text.translate(_TERMS).split()


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """(item_id, distinct terms) of all items, in blocks of bounded size."""
    block, held = [], 0
    for row in items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        found = sorted(set(terms((row.text or "").encode())))
        held += sum(map(len, found))
        block.append((row.item_id, found))
        if len(block) == ITEMS or held > ITEM_BYTES:
            yield block
            block, held = [], 0
    if block:
        yield block


def _places(docs: DataFrame, rows: dict[bytes, int]) -> DataFrame:
    """(doc_id, length, terms, counts): which of the wanted terms every document with a term holds."""

    def run(batches):
        for batch, texts in slices(batches):
            ids, lengths, held, counts = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), texts):
                words = terms(text)
                if words:
                    found = Counter(map(rows.get, words))
                    found.pop(None, None)
                    ids.append(doc_id)
                    lengths.append(len(words))
                    held.append(list(found))
                    counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "length", "terms", "counts"])

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return materialise(chosen.mapInArrow(run, "doc_id long, length long, terms array<int>, counts array<int>"), "term-places")


def _grids(batches, row: np.ndarray, docs_total: int, terms_total: int) -> Iterator[tuple[ImpactGrid, np.ndarray]]:
    """Grids over successive documents, and the doc_id of every column; a missing id sorts last.

    ``row`` gives the grid's row of every term.
    """

    def grid(parts):
        ids, lengths, sizes, held, counts = (np.concatenate(c) for c in zip(*parts))
        order = np.argsort(lengths, kind="stable")  # documents of like length have like impacts
        column = np.empty(len(order), np.int64)
        column[order] = np.arange(len(order))
        norm = np.repeat(50 + 50 * lengths * docs_total // terms_total, sizes)
        impacts = 1_000_000_000 * counts // (1000 * counts + 20 * norm)
        return ImpactGrid(held, np.repeat(column, sizes), impacts, (len(row), len(ids))), ids[order]

    parts, docs, places = [], 0, 0
    for batch in batches:
        at = 0
        lists = batch.column(2)
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            n = int(np.searchsorted(ends, before + GRID_PLACES - places)) + 1 - at
            part = batch.slice(at, max(1, min(n, GRID_DOCS - docs)))
            ids = part.column(0).fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
            parts.append((ids, part.column(1).to_numpy(), part.column(2).value_lengths().to_numpy(zero_copy_only=False),
                          row[part.column(2).flatten().to_numpy()], part.column(3).flatten().to_numpy().astype(np.int64)))
            at += part.num_rows
            docs += part.num_rows
            places += len(parts[-1][3])
            if docs >= GRID_DOCS or places >= GRID_PLACES:
                yield grid(parts)
                parts, docs, places = [], 0, 0
    if parts:
        yield grid(parts)


def _search(docs: DataFrame, block: list[tuple[int | None, list[bytes]]], top: int) -> DataFrame:
    """The ranking of all documents for each item of a block."""
    words = sorted(set().union(*(found for _, found in block)))
    places = _places(docs, {word: i for i, word in enumerate(words)})
    docs_total, terms_total = places.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = dict(places.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    # Common terms stand together, and so do rare ones: a cell over several terms is then a closer limit.
    ranked = sorted(range(len(words)), key=lambda i: (-holding.get(i, 0), i))
    row = np.empty(len(words), np.int32)
    row[ranked] = np.arange(len(words))
    weight = {w: math.floor(1000 * math.log((2 * docs_total + 2) / (2 * holding.get(i, 0) + 1))) for i, w in enumerate(words)}
    number = {w: row[i] for i, w in enumerate(words)}
    wanted = [(item_id, np.array([number[w] for w in found], np.int64), np.array([weight[w] for w in found], np.int64))
              for item_id, found in block]

    def run(batches):
        none = np.zeros(0, np.int64)
        best = [(none, none) for _ in wanted]
        for grid, names in _grids(batches, row, docs_total, terms_total):
            for i, (_, rows, weights) in enumerate(wanted):
                scores, ids = best[i]
                floor = int(scores[-1]) if len(scores) == top else 1
                more, more_ids = grid.best(rows, weights, names, top, floor)
                scores, ids = np.append(scores, more), np.append(ids, more_ids)
                order = np.lexsort((ids, -scores))[:top]
                best[i] = scores[order], ids[order]
        sizes = [len(s) for s, _ in best]
        ids = np.concatenate([i for _, i in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), sizes), pa.int32()),
             pa.array([item_id for (item_id, _, _), n in zip(wanted, sizes) for _ in range(n)], pa.int64()),
             pa.array(ids, mask=ids == np.iinfo(np.int64).max), pa.array(np.concatenate([s for s, _ in best]))],
            ["item", "item_id", "doc_id", "score"])

    found = places.mapInArrow(run, "item int, item_id long, doc_id long, score long")
    place = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top).select(
        "item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents for the text of each item.

    A document scores for every distinct term that it shares with the item: more
    for rare terms, for terms that it repeats, and for being short. Documents
    without a shared term are not ranked; of equal scores the lowest doc_id comes
    first and a missing one last. Null texts have no terms. Repeated documents
    and repeated items are ranked separately.
    """
    found = [materialise(_search(docs, block, top), "ranking") for block in _item_blocks(items)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, found)
