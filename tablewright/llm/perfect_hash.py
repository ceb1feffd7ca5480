"""A static count table indexed by a minimal perfect hash function (Limasset, Rizk, Chikhi and Peterlongo 2017).

Keys are 128-bit hashes, given as an array with two 64-bit columns. At each level, the unassigned keys are hashed
into a bit array, and those that do not collide set their bit. A key's slot is the rank of its bit (the number of set
bits before it), so n keys map to slots 0 to n - 1 at about 3.3 bits per key. The keys themselves are not stored.
"""

import numpy as np

SCHEMA = "level_words array<int>, bits binary, fingerprints binary, counts binary"

_BITS_PER_KEY = 2
_FINGERPRINT = np.dtype("<u4")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def build_count_table(keys: np.ndarray, counts: np.ndarray) -> dict:
    """Build the ``SCHEMA`` fields for one or more distinct keys. Counts use the smallest integer type that fits."""
    levels = []
    indices_by_level = []
    pending = np.arange(len(keys))
    while len(pending):
        n_words = -(-_BITS_PER_KEY * len(pending) // 64)
        positions = _bit_positions(keys[pending], len(levels), n_words)
        level_bits = np.bincount(positions, minlength=64 * n_words) == 1
        collision_free = level_bits[positions]
        levels.append(np.packbits(level_bits, bitorder="little"))
        indices_by_level.append(
            pending[collision_free][np.argsort(positions[collision_free])]
        )
        pending = pending[~collision_free]
    order = np.concatenate(indices_by_level)
    return {
        "level_words": [len(level) // 8 for level in levels],
        "bits": np.concatenate(levels).tobytes(),
        "fingerprints": keys[order, 1].astype(_FINGERPRINT).tobytes(),
        "counts": counts[order]
        .astype(np.min_scalar_type(counts.max()).newbyteorder("<"))
        .tobytes(),
    }


class CountTable:
    """A read-only lookup table over the fields returned by ``build_count_table``."""

    def __init__(
        self, level_words: list[int], bits: bytes, fingerprints: bytes, counts: bytes
    ):
        self._level_words = level_words
        self._bits = np.frombuffer(bits, "<u8")
        self._set_before = np.concatenate(
            [[0], np.bitwise_count(self._bits).cumsum(dtype=np.int64)]
        )
        self._fingerprints = np.frombuffer(fingerprints, _FINGERPRINT)
        self._counts = np.frombuffer(
            counts, f"<u{len(counts) // len(self._fingerprints)}"
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each stored key's unique slot. Unknown keys map to an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self._level_words):
            positions = _bit_positions(keys[pending], level, n_words)
            word = word_offset + positions // 64
            bit = np.uint64(1) << (positions % 64).astype(np.uint64)
            found = self._bits[word] & bit > 0
            slots[pending[found]] = (
                self._set_before[word] + np.bitwise_count(self._bits[word] & (bit - 1))
            )[found]
            pending = pending[~found]
            word_offset = word_offset + n_words
        return slots

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return each stored key's exact count. Unknown keys return 0, barring a fingerprint collision (1 in 2^32)."""
        slots = self.slots(keys)
        found = (slots >= 0) & (
            self._fingerprints[slots] == keys[:, 1].astype(_FINGERPRINT)
        )
        return np.where(found, self._counts[slots], 0).astype(np.int64)


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
        % np.uint64(64 * n_words)
    ).astype(np.int64)
