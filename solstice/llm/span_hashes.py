"""64-bit fingerprints of any spans of some bytes, from one pass over them.

Each byte stands for a fixed random number.  A span's sum of these numbers times the powers of
a base, taken back to the power 0, depends on the span's bytes alone.  Sums for two bases are
taken modulo a prime, as modulo a power of two regular texts would collide whatever the base.
A last mixing step spreads them over all 64 bits.  Fingerprints are the same in every process.
"""

from __future__ import annotations

import numpy as np

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 1_566_083_941)


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTES = mix(np.arange(1, 257, dtype=np.uint64)) % np.uint64(PRIME)


class Powers:
    """Powers of two bases and of their inverses modulo the prime, as many as were ever asked for."""

    up = down = np.ones((2, 1), np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if cls.up.shape[1] < n:
            cls.up, cls.down = (np.stack([powers(step, max(n, 1 << 16)) for step in steps])
                                for steps in (BASES, [pow(base, -1, PRIME) for base in BASES]))
        return cls.up, cls.down


def remainder(values: np.ndarray) -> np.ndarray:
    """Values below PRIME squared, modulo PRIME."""
    values = (values & np.uint64(PRIME)) + (values >> np.uint64(31))
    return np.minimum(values, values - np.uint64(PRIME))  # below 0 wraps around to a large number


def powers(base: int, n: int) -> np.ndarray:
    found = np.ones(1, np.uint64)
    while len(found) < n:  # twice as many each time
        found = np.concatenate([found, remainder(found * np.uint64(pow(base, len(found), PRIME)))])
    return found[:n]


class SpanHashes:
    def __init__(self, data: bytes):
        self.up, self.down = Powers.upto(len(data) + 1)
        self.sums = np.zeros((2, len(data) + 1), np.uint64)
        letters = BYTES[np.frombuffer(data, np.uint8)]
        for sums, up in zip(self.sums, self.up):
            np.cumsum(remainder(letters * up[:len(data)]), out=sums[1:])

    def joined(self, sums: np.ndarray, down: np.ndarray) -> np.ndarray:
        first, second = (remainder(remainder(part) * back) for part, back in zip(sums, down))
        return mix(first << np.uint64(31) | second)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of the bytes from each start to its end."""
        return self.joined(self.sums[:, ends] - self.sums[:, starts], self.down[:, starts])

    def windows(self, size: int) -> np.ndarray:
        """Fingerprints of all windows of ``size`` bytes, by start."""
        count = max(0, self.sums.shape[1] - size)
        return self.joined(self.sums[:, size:] - self.sums[:, :count], self.down[:, :count])
