"""Passages that repeat an earlier document, exactly or with small changes.

Documents that share a sampled k-mer of words are tied to the earliest place of
that k-mer. The ties between two documents are chained in text order with gap
costs, and the words under each chain are aligned.
"""

from __future__ import annotations

from collections import deque
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oriel.llm.texts import slices, window_hashes
from oriel.session import materialise

SEED_WORDS = 8
# Every run of this many k-mers gives at least one seed, the same one wherever it stands.
SEED_WINDOW = 16
MIN_WORDS = 50
MIN_IDENTITY = 0.8
GAP_COST = 0.1
MAX_GAP = 64
# Words are fetched in whole blocks, so that many copies of a passage ask for the same ones.
# An alignment that reaches the end of its words is done again with larger blocks.
BLOCK = 64
GROWTH = 4
END_DROP = 6
# Words that are compared at once where two texts agree.
STRIDE = 16

PLACE = "struct<doc_id: long, pos: int>"
CHAIN = "doc_id long, source_id long, places array<int>, source_places array<int>"


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def seeds(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, positions) of the k-mers that are smallest in some run of ``SEED_WINDOW`` k-mers."""
    marks = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    grams = window_hashes(marks, SEED_WORDS)
    if not len(grams):
        return grams.view(np.int64), np.zeros(0, np.int32)
    width = min(SEED_WINDOW, len(grams))
    lowest = _slide(grams, width, np.minimum)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
    chosen = np.flatnonzero(_slide(padded, width, np.maximum) == grams)
    return grams[chosen].view(np.int64), chosen.astype(np.int32)


class _Recent:
    """The best of the matches so far that stand before a place in the source.

    A Fenwick tree over the places in the source. Each node keeps its matches in
    text order, without those that a later one outweighs, so that matches too far
    back are dropped from its front.
    """

    def __init__(self, others: list[int]):
        self._rank = {y: i for i, y in enumerate(sorted(set(others)), 1)}
        self._nodes: list[deque] = [deque() for _ in range(len(self._rank) + 1)]

    def best(self, y: int, oldest: int) -> tuple[float, int, int] | None:
        """(weight, place, number) of the heaviest match before ``y`` that is not before ``oldest`` in the text."""
        at, found = self._rank[y] - 1, None
        while at:
            node = self._nodes[at]
            while node and node[0][1] < oldest:
                node.popleft()
            if node and (found is None or node[0][0] > found[0]):
                found = node[0]
            at &= at - 1
        return found

    def add(self, y: int, match: tuple[float, int, int]) -> None:
        at = self._rank[y]
        while at < len(self._nodes):
            node = self._nodes[at]
            while node and node[-1][0] <= match[0]:
                node.pop()
            node.append(match)
            at += at & -at


def chains(places: list[int], others: list[int]) -> list[tuple[list[int], list[int]]]:
    """Collinear chains of matches, the heaviest first; each match is in one chain at most.

    ``places`` ascend strictly. A chain gains ``SEED_WORDS`` for a match and
    loses ``GAP_COST`` for every word between two; gaps over ``MAX_GAP`` words
    end it.
    """
    if len(places) == 1:
        return [(places, others)]
    reach, score, before, recent = MAX_GAP + SEED_WORDS, [], [], _Recent(others)
    for i, (x, y) in enumerate(zip(places, others)):
        found, gain, joined = recent.best(y, x - reach), 0.0, -1
        if found and others[found[2]] < y - reach:
            # The heaviest one is too far back in the source; look at the few others that are not.
            near = [j for j in range(max(0, i - reach), i) if x - places[j] <= reach and 0 < y - others[j] <= reach]
            found = max(((score[j] + GAP_COST * (places[j] + others[j]), places[j], j) for j in near), default=None)
        if found and (value := found[0] - GAP_COST * (x + y)) > 0:
            gain, joined = value, found[2]
        score.append(SEED_WORDS + gain)
        before.append(joined)
        recent.add(y, (score[i] + GAP_COST * (x + y), x, i))
    used, found = [False] * len(places), []
    for i in sorted(range(len(places)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            chain.reverse()
            found.append(([places[i] for i in chain], [others[i] for i in chain]))
    return found


def _shared(a: list[str], b: list[str], i: int = 0, j: int = 0) -> int:
    """How many words agree in a row from a[i] and b[j] on."""
    start, end = i, i + min(len(a) - i, len(b) - j)
    while i + STRIDE <= end and a[i:i + STRIDE] == b[j:j + STRIDE]:
        i, j = i + STRIDE, j + STRIDE
    while i < end and a[i] == b[j]:
        i, j = i + 1, j + 1
    return i - start


def _edits(a: list[str], b: list[str]) -> int:
    """Edit distance between two short runs of words; what they share at either end costs nothing."""
    head = _shared(a, b)
    a, b = a[head:], b[head:]
    tail = _shared(a[::-1], b[::-1])
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    if not a or not b:
        return len(a) + len(b)
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _extend(a: list[str], b: list[str]) -> tuple[int, int, int]:
    """(words of a, words of b, edits) by which an alignment grows from the start of both.

    It ends where edits outweigh the words that agree. A word that only one side
    has is skipped when the two words after it agree again.
    """
    i, j, score, edits, best = 0, 0, 0, 0, (0, 0, 0, 0)
    while i < len(a) and j < len(b) and score > best[0] - END_DROP:
        if same := _shared(a, b, i, j):
            i, j, score = i + same, j + same, score + same
        else:
            score, edits = score - 2, edits + 1
            if j + 1 < len(b) and a[i + 1:i + 3] == b[j:j + 2]:
                i += 1
            elif i + 1 < len(a) and a[i:i + 2] == b[j + 1:j + 3]:
                j += 1
            else:
                i, j = i + 1, j + 1
        if score > best[0]:
            best = (score, i, j, edits)
    return best[1:]


def align(a: list[str], b: list[str], places: list[int], others: list[int]) -> tuple[int, int, int, int, float]:
    """(start, end, other start, other end, identity) of the passage around a chain of matches."""
    edits = 0
    for x, y, next_x, next_y in zip(places, others, places[1:], others[1:]):
        left, right = a[x + SEED_WORDS:next_x], b[y + SEED_WORDS:next_y]
        overlap = max(0, x + SEED_WORDS - next_x, y + SEED_WORDS - next_y)
        edits += abs((next_x - x) - (next_y - y)) if overlap else 0 if left == right else _edits(left, right)
    head, other_head, wrong = _extend(a[:places[0]][::-1], b[:others[0]][::-1])
    tail, other_tail, more = _extend(a[places[-1] + SEED_WORDS:], b[others[-1] + SEED_WORDS:])
    start, end = places[0] - head, places[-1] + SEED_WORDS + tail
    other_start, other_end = others[0] - other_head, others[-1] + SEED_WORDS + other_tail
    length = max(end - start, other_end - other_start)
    return start, end, other_start, other_end, max(0.0, 1 - (edits + wrong + more) / length)


def _chain_rows(batches):
    """Chains of every (document, source) pair; rows arrive sorted by document, source and position."""

    def ready(key, places, others):
        return [(*key, xs, ys) for xs, ys in chains(places, others)]

    schema = pa.schema([("doc_id", pa.int64()), ("source_id", pa.int64()),
                        ("places", pa.list_(pa.int32())), ("source_places", pa.list_(pa.int32()))])
    key, places, others, out = None, [], [], []
    for batch in batches:
        for doc, source, x, y in zip(*(c.to_pylist() for c in batch.columns)):
            if (doc, source) != key:
                out += ready(key, places, others) if places else []
                key, places, others = (doc, source), [], []
            if not places or places[-1] != x:
                places.append(x)
                others.append(y)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)
            out = []
    out = ready(key, places, others) if places else []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)


def _cut_rows(batches):
    """The asked-for runs of words of every document: input doc_id, text, asked list of (low, high)."""
    for rows, texts in slices(batches):
        out = []
        for doc, text, asked in zip(rows.column(0).to_pylist(), texts, rows.column(2).to_pylist()):
            words = text.lower().split()
            out += [(doc, s["low"], s["high"], b" ".join(words[s["low"]:s["high"]]).decode()) for s in asked]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int32(), pa.string()))],
            ["doc_id", "low", "high", "words"])


def _span(places: str, block: int):
    """The blocks of words that are fetched to align a chain."""
    first, last = F.element_at(places, 1), F.element_at(places, -1)
    low = F.floor(F.greatest(F.lit(0), first - block) / block) * block
    high = (F.floor((last + SEED_WORDS + block) / block) + 1) * block
    return F.struct(low.cast("int").alias("low"), high.cast("int").alias("high"))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, min_identity: float = MIN_IDENTITY) -> DataFrame:
    """(doc_id, start, end, source_id, source_start, source_end, identity) of repeated passages.

    Positions count words from 0, ends excluded; letters A-Z compare without
    case. A passage has ``min_words`` words or more, of which ``min_identity``
    agree with the source, which has the smaller doc_id. A passage in many
    documents is tied to the earliest ones rather than to all others, so the
    result grows with the corpus only. Null texts and rows without doc_id have
    no passages; rows that repeat a doc_id count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where(
        "doc_id IS NOT NULL AND text IS NOT NULL")

    def seed_rows(batches):
        for rows, bodies in slices(batches):
            found = [seeds(t.lower().split()) for t in bodies]
            counts = [len(p) for _, p in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([h for h, _ in found])), pa.array(np.repeat(rows.column(0).to_numpy(), counts)),
                 pa.array(np.concatenate([p for _, p in found]))], ["seed", "doc_id", "pos"])

    planted = materialise(texts.mapInArrow(seed_rows, "seed long, doc_id long, pos int"), "seeds")
    # Written once, so that the join can split the seeds of a passage that very many documents hold.
    firsts = materialise(planted.groupBy("seed").agg(
        F.min(F.struct("doc_id", "pos")).alias("first"), F.max("doc_id").alias("last")).where(
        "first.doc_id < last").select("seed", "first"), "first-seeds")
    ties = planted.join(firsts, "seed").where("doc_id > first.doc_id").select(
        "doc_id", F.col("first.doc_id").alias("source_id"), "pos", F.col("first.pos").alias("source_pos"))
    chained = materialise(ties.repartition("doc_id").sortWithinPartitions(
        "doc_id", "source_id", "pos", "source_pos").mapInArrow(_chain_rows, CHAIN), "chains")

    # Two chains of one passage lead to the same rows.
    found, block = [], BLOCK
    while True:
        done = materialise(_aligned(texts, chained, block, min_words, min_identity), "aligned-passages")
        found.append(done.where("places IS NULL").drop("places", "source_places"))
        chained = done.where("places IS NOT NULL").select("doc_id", "source_id", "places", "source_places")
        if not chained.limit(1).count():
            return reduce(DataFrame.unionAll, found).distinct()
        block *= GROWTH


def _aligned(texts: DataFrame, chained: DataFrame, block: int, min_words: int, min_identity: float) -> DataFrame:
    """Passages around chains, by the words of their blocks; ``places`` are set where more words are needed."""
    chained = chained.withColumns({"span": _span("places", block), "source_span": _span("source_places", block)})
    asked = chained.select("doc_id", "span").union(chained.select("source_id", "source_span")).distinct()
    cut = materialise(
        texts.dropDuplicates(["doc_id"]).join(asked.groupBy("doc_id").agg(F.collect_list("span").alias("asked")), "doc_id")
        .select("doc_id", "text", "asked").mapInArrow(_cut_rows, "doc_id long, low int, high int, words string"), "passages")

    own = cut.select("doc_id", F.struct("low", "high").alias("span"), "words")
    other = cut.select(F.col("doc_id").alias("source_id"), F.struct("low", "high").alias("source_span"), F.col("words").alias("source_words"))

    def align_rows(batches):
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("source_id", pa.int64()),
                            ("source_start", pa.int32()), ("source_end", pa.int32()), ("identity", pa.float64()),
                            ("places", pa.list_(pa.int32())), ("source_places", pa.list_(pa.int32()))])
        for batch in batches:
            out = []
            for at in range(batch.num_rows):
                doc, source, xs, ys, span, source_span, words, source_words = (c[at].as_py() for c in batch.columns)
                low, s_low, a, b = span["low"], source_span["low"], words.split(" "), source_words.split(" ")
                start, end, s_start, s_end, same = align(a, b, [x - low for x in xs], [y - s_low for y in ys])
                # A passage may go on where it comes close to the end of either side's words.
                cut = (low and start < END_DROP or s_low and s_start < END_DROP
                       or end > span["high"] - low - END_DROP or s_end > source_span["high"] - s_low - END_DROP)
                if cut:
                    out.append((doc, None, None, source, None, None, None, xs, ys))
                elif end - start >= min_words and same >= min_identity:
                    out.append((doc, start + low, end + low, source, s_start + s_low, s_end + s_low, same, None, None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 9, schema.types)], schema=schema)

    return chained.join(own, ["doc_id", "span"]).join(other, ["source_id", "source_span"]).select(
        "doc_id", "source_id", "places", "source_places", "span", "source_span", "words", "source_words").mapInArrow(
        align_rows, "doc_id long, start int, end int, source_id long, source_start int, source_end int, identity double, "
                    "places array<int>, source_places array<int>")
