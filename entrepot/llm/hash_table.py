"""An open-addressing hash table backed by two flat arrays, with vectorized linear probing."""

from dataclasses import dataclass

import numpy as np

# Stored keys have this bit set so that 0 can mark an empty slot.
OCCUPIED_BIT = np.uint64(1 << 63)


@dataclass
class HashTable:
    """Maps 64-bit hashes to non-negative integers, with a maximum load factor of 0.5."""

    keys: np.ndarray
    values: np.ndarray
    size: int = 0

    @classmethod
    def empty(cls, capacity: int, dtype: type) -> "HashTable":
        num_slots = 2 << (max(capacity, 1) - 1).bit_length()
        return cls(np.zeros(num_slots, np.uint64), np.zeros(num_slots, dtype))

    def is_full(self) -> bool:
        return 2 * self.size >= len(self.keys)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or -1 if it is missing."""
        result = np.empty(len(hashes), np.int64)
        pending = np.arange(len(hashes))
        keys = hashes | OCCUPIED_BIT
        slots = hashes.view(np.int64)
        while len(pending):
            slots = slots & (len(self.keys) - 1)
            stored_keys = self.keys[slots]
            is_match = stored_keys == keys
            result[pending] = np.where(is_match, self.values[slots], -1)
            collisions = np.flatnonzero(~is_match & (stored_keys != 0))
            pending = pending[collisions]
            keys = keys[collisions]
            slots = slots[collisions] + 1
        return result

    def put(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Insert hashes, which must be distinct and new. Entries beyond capacity are dropped."""
        remaining_capacity = len(self.keys) // 2 - self.size
        keys = hashes[:remaining_capacity] | OCCUPIED_BIT
        values = values[:remaining_capacity]
        slots = hashes[:remaining_capacity].view(np.int64)
        self.size += len(keys)
        while len(keys):
            slots = slots & (len(self.keys) - 1)
            is_empty = self.keys[slots] == 0
            self.keys[slots[is_empty]] = keys[is_empty]
            inserted = self.keys[slots] == keys
            self.values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = slots[~inserted] + 1
