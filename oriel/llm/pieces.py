"""SentencePiece BPE encoding and decoding with a batched Viterbi search in NumPy.

Byte-pair merging leaves one segmentation of a word: the only one in which no
two neighbouring pieces would have merged across their border. The search
therefore walks the characters of many words at once and keeps, for every
prefix, the best last piece among those that fit the piece before them.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oriel.llm.texts import slices

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.int64(1 << 60)
PROBE_BITS = 22
CACHED_WORDS = 800_000


def _probe(keys: np.ndarray) -> np.ndarray:
    """Cell of each key in a table of 2^PROBE_BITS flags, which spares most searches."""
    return (keys.astype(np.uint64) * BASE) >> np.uint64(64 - PROBE_BITS)


def _hash(text: str) -> np.uint64:
    value = np.uint64(0)
    with np.errstate(over="ignore"):
        for ch in text:
            value = value * BASE + np.uint64(ord(ch) + 1)
    return value


class PieceTable:
    """The pieces of one model as sorted arrays; made once and shipped to the tasks."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.first_byte = next(i for i in range(size) if model.is_byte(i))
        self.unknown = size  # stands for a character without a piece until it is written as bytes
        self.surface = [b""] * size
        for i in plain:
            self.surface[i] = names[i].replace(SPACE, " ").encode()
        for b in range(256):
            self.surface[self.first_byte + b] = bytes([b])
        self.runs = {len(names[i]): i for i in plain if set(names[i]) == {SPACE}}
        ids = {names[i]: i for i in plain if len(names[i]) == 1 or set(names[i]) != {SPACE}}
        self.longest = max(map(len, ids))

        # No merge crosses into a word's leading spaces, nor from a letter or digit to a
        # mark that no piece has in that place; texts are cut there, so that words recur.
        joined = {b for n in ids for a, b in zip(n, n[1:]) if a.isalnum()}
        marks = re.escape("".join(c for c in map(chr, range(128)) if not c.isalnum() and c not in joined))
        self.chunk = re.compile(
            f"{SPACE}*[^{SPACE}][^{SPACE}{marks}]*(?:(?<![^\\W_])[{marks}][^{SPACE}{marks}]*)*|{SPACE}+")

        # When a piece forms: better scores merge first, characters are there from the start.
        self.rank = np.full(size + 1, -1, np.int64)
        order = sorted((i for n, i in ids.items() if len(n) > 1), key=lambda i: -model.get_score(i))
        self.rank[order] = np.arange(len(order))
        pairs = [(ids[n[:k]] * (size + 1) + ids[n[k:]], self.rank[i], ids[n[:k]], ids[n[k:]], i)
                 for n, i in ids.items() for k in range(1, len(n)) if n[:k] in ids and n[k:] in ids]
        pairs.sort()
        self.pair_keys = np.array([p[0] for p in pairs], np.int64)
        self.pair_ranks = np.array([p[1] for p in pairs], np.int64)

        self.pair_probe = np.zeros(1 << PROBE_BITS, bool)
        self.pair_probe[_probe(self.pair_keys)] = True

        keys = np.array([_hash(n) for n in ids], np.uint64)
        at = np.argsort(keys)
        self.piece_keys, self.piece_ids = keys[at], np.fromiter(ids.values(), np.int64)[at]
        self.probe = np.zeros(1 << PROBE_BITS, bool)
        self.probe[_probe(keys)] = True

        # The two parts each piece is merged from, found by encoding shorter pieces first.
        self.left, self.right = np.full(size + 1, -1, np.int64), np.full(size + 1, -1, np.int64)
        reachable = np.ones(size + 1, bool)
        lengths = np.array([len(n) for n in names])
        _, _, a, b, whole = np.array(pairs, np.int64).T
        for length in range(2, self.longest + 1):
            these = np.flatnonzero(lengths[whole] == length)
            ok = reachable[a[these]] & reachable[b[these]] & (
                np.maximum(self.rank[a[these]], self.rank[b[these]]) < self.rank[whole[these]])
            these = these[ok]
            these = these[self.compatible(a[these], b[these], self.rank[whole[these]])]
            self.left[whole[these]], self.right[whole[these]] = a[these], b[these]
            made = [i for i in ids.values() if lengths[i] == length]
            reachable[made] = self.left[made] >= 0
        kept = reachable[self.piece_ids]
        self.piece_keys, self.piece_ids = self.piece_keys[kept], self.piece_ids[kept]

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        wanted = a * len(self.rank) + b
        ranks = np.full(len(a), NEVER)
        maybe = np.flatnonzero(self.pair_probe[_probe(wanted)])
        at = np.minimum(np.searchsorted(self.pair_keys, wanted[maybe]), len(self.pair_keys) - 1)
        hit = self.pair_keys[at] == wanted[maybe]
        ranks[maybe[hit]] = self.pair_ranks[at[hit]]
        return ranks

    def compatible(self, a: np.ndarray, b: np.ndarray, below: np.ndarray | None = None) -> np.ndarray:
        """Whether pieces a and b stay apart when merged side by side (by merges before rank ``below``).

        Undoes the latest merge at the border again and again; at each stage
        the two pieces that met there must not merge before the next stage.
        """
        fits = np.ones(len(a), bool)
        rows = np.arange(len(a))
        end_a = np.full(len(a), NEVER) if below is None else below
        end_b = end_a - 1
        a, b = a.copy(), b.copy()
        while len(rows):
            met = self._merge_rank(a, b)
            # On equal ranks the leftmost pair merges first.
            bad = (met < end_a) & (met <= end_b)
            fits[rows[bad]] = False
            undo_a = self.rank[a] > self.rank[b]
            go = ~bad & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            end_a = np.where(undo_a, self.rank[a], end_a)[go]
            end_b = np.where(undo_a, end_b, self.rank[b])[go]
            a, b = np.where(undo_a, self.right[a], a)[go], np.where(undo_a, b, self.left[b])[go]
            rows = rows[go]
        return fits

    def _encode_equal(self, words: list[str], length: int) -> list[bytes]:
        """Pieces of words that all have ``length`` characters, as packed 32-bit ids."""
        n = len(words)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(n, length).astype(np.uint64) + np.uint64(1)
        prefix = np.zeros((length + 1, n), np.uint64)
        last = np.full((length + 1, n), -1, np.int64)  # last piece of each prefix
        back = np.zeros((length + 1, n), np.int64)  # and its length
        powers = [np.uint64(1)]
        with np.errstate(over="ignore"):
            for _ in range(self.longest):
                powers.append(powers[-1] * BASE)
            for i in range(1, length + 1):
                prefix[i] = prefix[i - 1] * BASE + codes[:, i - 1]
                spans = np.arange(1, min(i, self.longest) + 1)
                keys = prefix[i] - prefix[i - spans] * np.array(powers)[spans][:, None]
                span, word = np.nonzero(self.probe[_probe(keys)])
                found = keys[span, word]
                at = np.minimum(np.searchsorted(self.piece_keys, found), len(self.piece_keys) - 1)
                hit = self.piece_keys[at] == found
                span, word, piece = span[hit] + 1, word[hit], self.piece_ids[at[hit]]
                before = last[i - span, word]
                inner = before >= 0
                fits = np.ones(len(piece), bool)
                fits[inner] = self.compatible(before[inner], piece[inner])
                # One fitting piece ends here; a character without a piece stands alone.
                score = np.zeros((len(spans) + 1, n), np.int64)
                score[span[fits], word[fits]] = 1
                back[i] = np.maximum(score.argmax(axis=0), 1)
                last[i] = self.unknown
                last[i, word[fits]] = piece[fits]
        ends = np.full(n, length)
        out = np.full((n, length), -1, np.int32)
        rows = np.arange(n)
        for step in range(length - 1, -1, -1):
            live = ends > 0
            if not live.any():
                break
            out[live, step] = last[ends[live], rows[live]]
            ends[live] -= back[ends[live], rows[live]]
        packed = out[out >= 0].tobytes()
        cuts = [0, *np.cumsum((out >= 0).sum(axis=1) * 4).tolist()]
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of each chunk: any leading spaces and a word, or spaces alone."""
        cores = [w if not w.startswith(SPACE * 2) else SPACE + w.lstrip(SPACE) for w in words]
        by_length: dict[int, list[int]] = {}
        for i, c in enumerate(cores):
            by_length.setdefault(len(c), []).append(i)
        out = [b""] * len(words)
        for length, group in by_length.items():
            step = max(1, 1_000_000 // length)
            for at in range(0, len(group), step):
                part = group[at:at + step]
                for i, ids in zip(part, self._encode_equal([cores[i] for i in part], length)):
                    out[i] = ids
        mark = np.int32(self.unknown).tobytes()
        for i, (word, core) in enumerate(zip(words, cores)):
            if mark in out[i] or len(word) > len(core):
                out[i] = self._finish(core, np.frombuffer(out[i], np.int32).tolist(), 1 + len(word) - len(core))
        return out

    def _finish(self, core: str, ids: list[int], spaces: int) -> bytes:
        """Write characters without a piece as bytes, and put further leading spaces back."""
        at, full = 0, []
        for i in ids:
            if i == self.unknown:
                full.extend(self.first_byte + b for b in core[at].encode())
                at += 1
            else:
                full.append(i)
                at += len(self.surface[i].decode())
        if spaces > 1:
            alone = full[0] == self.runs[1]
            full = self._merge_spaces(spaces - (not alone)) + full[alone:]
        return np.array(full, np.int32).tobytes()

    def _merge_spaces(self, count: int) -> list[int]:
        """Pieces of a run of spaces: they merge after all else, always the leftmost pair that can."""
        done: list[int] = []
        for _ in range(count):
            done.append(1)
            while len(done) > 1 and done[-2] + done[-1] in self.runs:
                done[-2:] = [done[-2] + done[-1]]
        return [self.runs[n] for n in done]

    def encode(self, texts: list[str], cache: dict[str, bytes]) -> list[np.ndarray]:
        """Ids of every text; ``cache`` keeps the words seen so far."""
        chunks = [self.chunk.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(cache) > CACHED_WORDS:
            cache.clear()
        new = list(set().union(*chunks).difference(cache))
        cache.update(zip(new, self.encode_words(new)))
        return [np.frombuffer(b"".join(map(cache.__getitem__, doc)), np.int32) for doc in chunks]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def encode_documents(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(doc_id, n_pieces, piece_ids, round_trip) of every document, as the SentencePiece library encodes it.

    ``round_trip`` tells whether decoding the ids gives the text back. It fails
    only for texts that hold the model's own space mark (U+2581), which decodes
    to a space. A null text counts as empty and has no ids. Rows are encoded one by one, so
    repeated rows and ids come back as they are.
    """
    table = docs.sparkSession.sparkContext.broadcast(PieceTable(model_file))

    def run(batches):
        cache: dict[str, bytes] = {}
        for rows, texts in slices(batches):
            plain = [t.decode("utf-8", "replace") for t in texts]
            ids = table.value.encode(plain, cache)
            same = [table.value.decode(i) == t for i, t in zip(ids, plain)]
            sizes = np.array([len(i) for i in ids], np.int32)
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(sizes), lists, pa.array(same)], ["doc_id", "n_pieces", "piece_ids", "round_trip"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(run, "doc_id long, n_pieces int, piece_ids array<int>, round_trip boolean")
