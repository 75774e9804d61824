"""Byte-level BPE encoding and decoding of whole texts.

A token fits after another one when merging their bytes alone gives just these
two again. A text has exactly one sequence of tokens that all fit their
neighbours, and that is what merging the whole text gives. So the encoder walks
through a text with the longest token at each place, steps back where none fits,
and never merges anything longer than two tokens.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oriel.llm.texts import slices

# How a text is cut into pieces that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Cuts at ASCII white space only. Each cut is also one of the pattern's, unless other white space is about.
_CHUNKS = re.compile(r" ?[^ \t-\r]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+")
_OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

KNOWN_CHUNKS = 500_000
KNOWN_PAIRS = 1_000_000
# Bytes of a piece that are searched for tokens at a time.
WINDOW = 1024


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ids of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Memo(dict):
    """Results of a function of one argument, forgotten all at once when there are too many."""

    def __init__(self, function, size: int):
        super().__init__()
        self._function, self._size = function, size

    def __missing__(self, key):
        value = self._function(key)
        if len(self) >= self._size:
            self.clear()
        self[key] = value
        return value


class BytePairs:
    """Encodes pieces of text, given as one Latin-1 character per byte.

    Ranks must follow the order in which the tokens were learned, so that a token
    ranks after the two that it is merged from.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._codes = {token: rank.to_bytes(4, "little") for token, rank in self._ranks.items()}
        self._tokens = ahocorasick.Automaton()
        for token in self._ranks:
            self._tokens.add_word(token, token)
        self._tokens.make_automaton()
        self._reach = max(map(len, self._ranks))
        self._fits = _Memo(self.fits, KNOWN_PAIRS)
        self._shorter = _Memo(self.shorter, len(self._ranks))
        self._edges = _Memo(self._edge, 2 * len(self._ranks))

    def _edge(self, token_side: tuple[str, int]) -> list[tuple[int, str]]:
        """(end of its time, part) of the parts that stand first (0) or last (-1) while a token is merged."""
        token, side = token_side
        parts, found = list(token), []
        while len(parts) > 1:
            rank, at = min((self._ranks.get(a + b, len(self._ranks)), i) for i, (a, b) in enumerate(pairwise(parts)))
            if at == (0 if side == 0 else len(parts) - 2):
                found.append((rank, parts[side]))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [*found, (len(self._ranks), token)]

    def fits(self, pair: tuple[str, str]) -> bool:
        """Whether merging leaves the border between two tokens alone.

        Follows the two parts at the border: it goes if they can be joined
        before either of them grows.
        """
        left, right, never = self._edges[pair[0], -1], self._edges[pair[1], 0], len(self._ranks)
        i = j = 0
        while True:
            (left_end, a), (right_end, b) = left[i], right[j]
            joined = self._ranks.get(a + b, never)
            if joined < left_end and joined <= right_end and joined < never:  # of equal ranks the leftmost comes first
                return False
            if left_end == right_end == never:
                return True
            if left_end <= right_end:
                i += 1
            else:
                j += 1

    def shorter(self, token: str) -> str | None:
        """The longest other token that ``token`` starts with."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self._ranks), None)

    def encode(self, piece: str) -> bytes:
        """Ids of a piece as little-endian 32-bit numbers, in time linear in its length."""
        if piece in self._codes:
            return self._codes[piece]
        fits, shorter, end = self._fits, self._shorter, len(piece)
        path: list[str] = []
        closed: set[int] = set()  # places from which no token leads on
        last, at, seen = "", 0, -1
        while at < end:
            if at > seen:  # look ahead anew, from here
                ahead = self._tokens.iter_long(piece[at:at + WINDOW])
                seen = end if at + WINDOW >= end else at + WINDOW - self._reach
            longest = token = next(ahead)[1]
            while True:
                while token and (last and not fits[last, token] or at + len(token) in closed):
                    token = shorter[token]
                if token:
                    break
                closed.add(at)
                token, longest = path.pop(), None
                at -= len(token)
                last = path[-1] if path else ""
            path.append(token)
            at += len(token)
            last = token
            if token is not longest:
                seen = -1
        return b"".join(map(self._codes.__getitem__, path))


class TextEncoder:
    """Encodes texts by their chunks, each of which is worked out when first met."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._pairs = BytePairs(ranks)
        self._pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self._ids = _Memo(self._chunk, KNOWN_CHUNKS)

    def _chunk(self, chunk: str) -> bytes:
        # A chunk of letters has one space before them at most, so it is one piece.
        if not chunk.lstrip(" ").isalpha():
            pieces = self._pieces.findall(chunk)
            if len(pieces) > 1:
                return b"".join(map(self._ids.__getitem__, pieces))
        return self._pairs.encode(chunk.encode().decode("latin-1"))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        cut = self._pieces if _OTHER_SPACE.search(text) else _CHUNKS
        return b"".join(map(self._ids.__getitem__, cut.findall(text)))


@lru_cache(maxsize=1)
def _encoder(rank_file: str) -> TextEncoder:
    """The worker's encoder, whose known chunks serve all tasks that the worker runs."""
    return TextEncoder(read_ranks(rank_file))


@lru_cache(maxsize=1)
def _vocabulary(rank_file: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(rank_file).items()}


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) of every document; ids are little-endian unsigned 32-bit numbers, end to end.

    Special tokens are ordinary text. A null text counts as empty and has no
    ids; repeated rows each come back.
    """

    def run(batches):
        encoder = _encoder(rank_file)
        for rows, texts in slices(batches):
            ids = [encoder.encode(t.decode("utf-8", "replace")) for t in texts]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(run, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the bytes that the ids stand for as ``decoded``."""

    def run(batches):
        vocabulary = _vocabulary(rank_file)
        for rows, ids in slices(batches, "ids"):
            found = [b"".join(map(vocabulary.__getitem__, np.frombuffer(i, "<u4").tolist())) for i in ids]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")
