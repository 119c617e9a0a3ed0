"""Looking up vocabulary pieces for whole arrays of letters at once."""

from __future__ import annotations

import numpy as np

#: Binary logarithm of the slots a table starts with.
SLOTS = 18
FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
#: The key of letters a, b, c is (a * STEP + b) * STEP + c.
STEP = np.uint64(0x100000001B3)


class PieceTable:
    """Piece numbers by the hash of their letters, for whole arrays at once."""

    def __init__(self, pieces: list[str]):
        self.size = len(pieces)
        self.longest = max(map(len, pieces), default=1)
        keys = []
        for piece in pieces:
            key = 0
            for letter in piece:
                key = (key * int(STEP) + ord(letter)) % 2**64
            keys.append(key)
        if len(set(keys)) < len(keys):
            raise ValueError("two pieces are equal or have the same hash")
        self.slots = SLOTS
        while not self._fill(keys):
            self.slots += 1

    def _fill(self, keys: list[int]) -> bool:
        """Give every piece one of its two slots; False if one finds none."""
        self.keys = np.zeros(1 << self.slots, np.uint64)
        self.numbers = np.full(1 << self.slots, -1, np.int32)
        for number, key in enumerate(keys):
            for _ in range(500):
                slots = [(key * int(f) % 2**64) >> (64 - self.slots) for f in FACTORS]
                slot = next((s for s in slots if self.numbers[s] < 0), slots[number & 1])
                before = int(self.keys[slot]), int(self.numbers[slot])
                self.keys[slot], self.numbers[slot] = key, number
                key, number = before
                if number < 0:
                    break
            else:
                return False
        return True

    def find(self, keys: np.ndarray, missing: int) -> np.ndarray:
        slots = (keys * FACTORS[0]) >> np.uint64(64 - self.slots)
        out = self.numbers[slots]
        elsewhere = np.nonzero((self.keys[slots] != keys) & (out >= 0))  # a piece may lie at its second slot
        out[out < 0] = missing
        keys = keys[elsewhere]
        slots = (keys * FACTORS[1]) >> np.uint64(64 - self.slots)
        out[elsewhere] = np.where((self.keys[slots] == keys) & (self.numbers[slots] >= 0), self.numbers[slots], missing)
        return out
