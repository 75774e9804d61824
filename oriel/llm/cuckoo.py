"""A cuckoo filter over live digests that keeps its keys, so it can verify, delete and grow."""

from __future__ import annotations

from array import array

SLOTS = 4
MAX_MOVES = 200


class CuckooIndex:
    """Maps digests (16 bytes or more) to entry numbers.

    Each digest leaves a 16-bit tag in one of two buckets of four slots. A tag
    that matches is only a hint: the full digest stored for that slot decides.
    When a tag finds no place after ``MAX_MOVES`` evictions, the table doubles
    and is filled again from the stored digests.
    """

    def __init__(self, buckets: int = 1024):
        self.keys: list[bytes | None] = []
        self._free: list[int] = []
        self._clear(buckets)

    def __len__(self) -> int:
        return len(self.keys) - len(self._free)

    def _clear(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._tags = array("H", bytes(2 * SLOTS * buckets))
        self._entries = array("q", bytes(8 * SLOTS * buckets))

    def _place(self, key: bytes) -> tuple[int, int]:
        return int.from_bytes(key[:8], "little") & self._mask, int.from_bytes(key[8:10], "little") or 1

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x5BD1E995 & self._mask)

    def _slot(self, key: bytes) -> int | None:
        bucket, tag = self._place(key)
        for home in (bucket, self._other(bucket, tag)):
            for slot in range(home * SLOTS, home * SLOTS + SLOTS):
                if self._tags[slot] == tag and self.keys[self._entries[slot]] == key:
                    return slot
        return None

    def find(self, key: bytes) -> int | None:
        """Entry number of ``key``, or None when it is not live."""
        slot = self._slot(key)
        return None if slot is None else self._entries[slot]

    def insert(self, key: bytes) -> int:
        """Entry number of ``key``, which becomes live if it was not."""
        entry = self.find(key)
        if entry is None:
            entry = self._free.pop() if self._free else len(self.keys)
            if entry == len(self.keys):
                self.keys.append(key)
            else:
                self.keys[entry] = key
            if not self._settle(key, entry):
                self._grow()
        return entry

    def delete(self, key: bytes) -> bool:
        """Remove ``key``; False when it was not live."""
        slot = self._slot(key)
        if slot is None:
            return False
        entry = self._entries[slot]
        self._tags[slot] = 0
        self.keys[entry] = None
        self._free.append(entry)
        return True

    def _settle(self, key: bytes, entry: int) -> bool:
        bucket, tag = self._place(key)
        for home in (bucket, self._other(bucket, tag)):
            for slot in range(home * SLOTS, home * SLOTS + SLOTS):
                if not self._tags[slot]:
                    self._tags[slot], self._entries[slot] = tag, entry
                    return True
        for move in range(MAX_MOVES):
            slot = bucket * SLOTS + (move + tag) % SLOTS
            tag, self._tags[slot] = self._tags[slot], tag
            entry, self._entries[slot] = self._entries[slot], entry
            bucket = self._other(bucket, tag)
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self._tags[slot]:
                    self._tags[slot], self._entries[slot] = tag, entry
                    return True
        return False

    def _grow(self) -> None:
        buckets = self._mask + 1
        settled = False
        while not settled:
            buckets *= 2
            self._clear(buckets)
            settled = all(self._settle(k, i) for i, k in enumerate(self.keys) if k is not None)
