"""Wu-Manber multi-pattern search over sequences of word IDs."""

from __future__ import annotations

import numpy as np

from casemill.llm.batches import concat_ranges, splitmix64

BLOCK_WORDS = 3

_WORDS_PER_CURSOR = 128
_SLOTS_PER_BLOCK = 8


class WuManber:
    """A Wu-Manber matcher for equal-length patterns, given as the rows of a matrix.

    The *shift table* maps the hash of a block of words to how far a window ending in that block
    can advance without missing a match. When the shift is zero, the window is compared with the
    patterns in that block's suffix *bucket* that also share the window's prefix hash.
    """

    def __init__(self, patterns: np.ndarray) -> None:
        num_patterns, self.length = patterns.shape
        self.patterns = patterns
        self._block = min(BLOCK_WORDS, (self.length + 1) // 2)
        self._bits = (num_patterns * _SLOTS_PER_BLOCK).bit_length() + 1

        word_ids = patterns.ravel()
        starts = np.arange(num_patterns) * self.length
        max_offset = self.length - self._block
        self._shifts = np.full(
            1 << self._bits, max_offset + 1, np.min_scalar_type(max_offset + 1)
        )
        for offset in range(max_offset + 1):
            self._shifts[self._hash(word_ids, starts + offset)] = max_offset - offset
        keys = self._bucket_keys(word_ids, starts)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def search(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        starts = self._stops(word_ids)
        keys = self._bucket_keys(word_ids, starts)
        bucket_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, side="right") - bucket_starts
        starts = np.repeat(starts, counts)
        pattern_ids = self._by_bucket[concat_ranges(bucket_starts, counts)]
        for offset in range(self.length):
            is_match = word_ids[starts + offset] == self.patterns[pattern_ids, offset]
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def _stops(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the start offsets of zero-shift windows, using a vectorized multi-cursor scan."""
        num_windows = len(word_ids) - self.length + 1
        cursors = np.arange(0, num_windows, _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._hash(word_ids, cursors + self.length - self._block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _bucket_keys(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix_hashes = self._hash(word_ids, starts + self.length - self._block)
        return suffix_hashes << self._bits | self._hash(word_ids, starts)

    def _hash(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.ones(len(starts), np.uint64)
        for offset in range(self._block):
            hashes = splitmix64(hashes + word_ids[starts + offset].astype(np.uint64))
        return (hashes >> (64 - self._bits)).astype(np.int64)
