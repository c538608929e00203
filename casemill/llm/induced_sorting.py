"""Build suffix and longest common prefix (LCP) arrays by induced sorting in external memory.

A suffix is *S-type* if it sorts before the next one and *L-type* otherwise; an S-type suffix that
follows an L-type one is *leftmost S-type* (LMS). Given the order of the LMS suffixes, an ascending
pass over a priority queue induces the order of all L-type suffixes, and a descending pass induces
the order of the S-type ones. LMS suffixes are sorted by recursing on the ranks of the LMS
substrings between them (Nong, Zhang and Chan, 2009). Queue entries carry LCP values, which are
induced in the same passes (Fischer, 2011; Bingmann, Fischer and Osipov, 2013).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from casemill.llm.external_memory import SuffixQueue, Workspace

MAX_DEPTH = 2**15 - 2

SuffixBatches = Iterable[tuple[np.ndarray, np.ndarray | None]]

_SMALL_BATCH_PAIRS = 192
_MIN_RUN_STEPS, _RUN_STEPS = 2, 128
_EMPTY_CONSUMED_MASK = np.zeros(0, bool)


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, depth: int, space: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, sorted by the first ``depth`` symbols, and its LCP array.

    Symbols must be less than ``alphabet_size``, and the text must end with a unique 0 sentinel.
    """
    level = _RecursionLevel(text, alphabet_size, depth, space)
    if (
        depth == 1
        or len(text) == 1
        or level.counts.max() == 1
        and alphabet_size == len(text)
    ):
        return level.by_first_symbol()
    unsorted_lms = (
        (lms_positions, None) for lms_positions in space.parts(level.valleys)
    )
    reduced_text, num_ranks = level.name_stretches(
        level.induce(unsorted_lms, with_shared=False)[0]
    )
    # Each reduced symbol covers at least two original symbols, so half the depth is enough.
    reduced_order, reduced_lcp = sort_suffixes(
        reduced_text, num_ranks, (depth + 1) // 2, space
    )
    return level.induce(level.lift(reduced_order, reduced_lcp), with_shared=True)


class _RecursionLevel:
    """State for one recursion level. A ``key`` is twice the symbol, plus 1 for an S-type suffix."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, depth: int, space: Workspace
    ) -> None:
        self.length = len(text)
        self.depth = depth
        self.space = space
        self.index = np.int32 if len(text) + depth < 2**31 else np.int64
        self.top = 2 * alphabet_size - 1
        self.keys = space.zeros(len(text) + depth + 1, np.min_scalar_type(self.top))
        self.windows = np.lib.stride_tricks.sliding_window_view(self.keys, depth + 1)
        self.counts = space.zeros(2 * alphabet_size, np.int64)
        self._classify(text)
        self.valleys = self._find_valleys()

    def by_first_symbol(self) -> tuple[np.ndarray, np.ndarray]:
        """Sort suffixes by their first symbol only (the base case of the recursion)."""
        queue = SuffixQueue(self.counts, self.index, self.space)
        for block in self.space.blocks(self.length):
            self._push_unordered(queue, np.arange(block.start, block.stop))
        for block, predecessors, suffixes in self._neighbours(queue.suffixes):
            queue.shared[block] = self.keys[predecessors] ^ self.keys[suffixes] < 2
        return queue.suffixes, queue.shared

    def induce(
        self, lms_batches: SuffixBatches, with_shared: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Induce the suffix array from the LMS order, and the LCP array if ``with_shared``."""
        capacities = self.space.zeros(len(self.counts), np.int64)
        capacities[::2] = self.counts[::2]
        for chunk in self.space.parts(self.valleys):
            np.add.at(capacities, self.keys.take(chunk), 1)
        ascending = SuffixQueue(capacities, self.index, self.space)
        for suffixes, lcp in lms_batches:
            self._push_unordered(ascending, suffixes, lcp)
        self._run_pass(ascending, with_shared, falling=False)

        descending = SuffixQueue(self.counts[::-1], self.index, self.space)
        for block in reversed(self.space.blocks(len(ascending.suffixes))):
            suffixes = ascending.suffixes[block][::-1]
            lcp = ascending.shared[block][::-1]
            keys = self.keys.take(suffixes)
            seed_indices = ((keys & 1 == 0) | (keys == 1)).nonzero()[0]
            lcp = lcp[seed_indices - 1] if with_shared else None
            descending.push(self.top - keys[seed_indices], suffixes[seed_indices], lcp)
        self._run_pass(descending, with_shared, falling=True)

        lcp = self.space.zeros(self.length if with_shared else 1, np.int16)
        lcp[1:] = descending.shared[1 : len(lcp)][::-1]
        return descending.suffixes[::-1], lcp

    def name_stretches(self, order: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the rank of each LMS substring and the number of distinct ranks."""
        # LMS positions are at least two symbols apart, so position // 2 is unique.
        lms_lookup = self.space.zeros(self.length // 2 + 1, self.index)
        for block in self.space.blocks(len(self.valleys)):
            lms_lookup[self.valleys[block] >> 1] = np.arange(block.start, block.stop)
        reduced_text = self.space.zeros(len(self.valleys), self.index)
        num_ranks = 0
        last_suffix = self.length - 1
        last_length = 0
        for suffixes in self.space.parts(order):
            suffixes = suffixes.astype(np.int64)
            suffixes = suffixes.compress(
                self.keys[suffixes] & ~self.keys[suffixes - 1] & 1
            )
            suffixes = suffixes[suffixes > 0]
            if not len(suffixes):
                continue
            lms_indices = lms_lookup[suffixes >> 1]
            lengths = self.valleys.take(lms_indices + 1, mode="clip") - suffixes + 1
            limits = np.where(
                lengths == np.append(last_length, lengths[:-1]), lengths, 0
            )
            predecessors = np.append(last_suffix, suffixes[:-1])
            lcp = self._compare(predecessors, suffixes, np.minimum(limits, self.depth))
            ranks = num_ranks + np.cumsum(lcp < lengths)
            reduced_text[lms_indices] = ranks - 1
            num_ranks = int(ranks[-1])
            last_suffix = suffixes[-1]
            last_length = lengths[-1]
        return reduced_text, num_ranks

    def lift(self, reduced_order: np.ndarray, reduced_lcp: np.ndarray) -> SuffixBatches:
        """Map the reduced text's suffix and LCP arrays to sorted LMS suffixes and their LCPs."""
        yield self.valleys[reduced_order[:1]], np.zeros(1, np.int16)
        for block, prev_indices, lms_indices in self._neighbours(reduced_order):
            suffixes = self.valleys[lms_indices]
            block_lcp = reduced_lcp[block]
            match_ends = self.valleys[lms_indices + block_lcp]
            prev_match_ends = self.valleys[prev_indices + block_lcp]
            base_lcp = np.minimum(match_ends - suffixes, self.depth)
            yield suffixes, base_lcp + self._compare(
                prev_match_ends, match_ends, self.depth - base_lcp
            )

    def _run_pass(self, queue: SuffixQueue, with_shared: bool, falling: bool) -> None:
        """Pop each suffix i and push i - 1 if it is L-type (ascending) or S-type (descending)."""
        last_suffix = self.length
        consumed = _EMPTY_CONSUMED_MASK
        for suffixes, lcp in queue.drain():
            keys = self.keys.take(suffixes - 1)
            can_induce = (keys & 1 == falling) & (suffixes > 0)
            can_induce[: len(consumed)] &= ~consumed
            consumed = self._push_repetitions(queue, suffixes, can_induce, falling)
            source_indices = can_induce.nonzero()[0]
            source_indices = source_indices.take(
                keys.take(source_indices).argsort(kind="stable")
            )
            induced_lcp = None
            if with_shared:
                self._settle_unknown(last_suffix, suffixes, lcp)
                last_suffix = suffixes[-1]
                # The LCP of two suffixes is the minimum LCP of the adjacent pairs between them.
                range_min = np.minimum.reduceat(
                    np.concatenate([lcp[1:], lcp[:1]]), source_indices
                )
                induced_lcp = np.minimum(
                    np.concatenate([range_min[:1], range_min[:-1]]) + 1, self.depth
                )
            keys = keys.take(source_indices)
            queue.push(
                self.top - keys if falling else keys,
                suffixes.take(source_indices) - 1,
                induced_lcp,
            )

    def _push_repetitions(
        self,
        queue: SuffixQueue,
        suffixes: np.ndarray,
        can_induce: np.ndarray,
        falling: bool,
    ) -> np.ndarray:
        """Induce runs of a repeated symbol in bulk to avoid one pop per step.

        This is safe when the popped suffixes were the only ones left at their priority. Clears the
        processed suffixes in ``can_induce`` and returns a mask of the newly pushed suffixes that
        have nothing left to induce.
        """
        key = self.keys[suffixes[0]]
        steps = min(_RUN_STEPS, self.space.block // len(suffixes))
        if steps < _MIN_RUN_STEPS or key != self.keys[suffixes[-1]]:
            return _EMPTY_CONSUMED_MASK
        run_indices = (can_induce & (self.keys.take(suffixes - 1) == key)).nonzero()[0]
        lookahead = suffixes[run_indices] - np.arange(1, steps + 2)[:, None]
        in_run = np.logical_and.accumulate(
            self.keys.take(lookahead, mode="wrap") == key
        )
        in_run[-1] = can_induce[run_indices] = False
        run_suffixes = lookahead[in_run]
        priorities = np.full(len(run_suffixes), self.top - key if falling else key)
        queue.push(
            priorities, run_suffixes, np.full(len(run_suffixes), SuffixQueue.UNKNOWN)
        )
        return in_run[1:][in_run[:-1]]

    def _settle_unknown(
        self, last_suffix: int, suffixes: np.ndarray, lcp: np.ndarray
    ) -> None:
        """Fill unknown LCPs at push boundaries by comparing with the previously popped suffix."""
        boundaries = (lcp == SuffixQueue.UNKNOWN).nonzero()[0]
        predecessors = np.where(boundaries, suffixes[boundaries - 1], last_suffix)
        lcp[boundaries] = self._compare(
            predecessors, suffixes[boundaries], np.full(len(boundaries), self.depth)
        )

    def _compare(self, a: np.ndarray, b: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, capped at ``limits``."""
        lcp, step = np.zeros(len(a), np.int16), 0
        pairs = limits.nonzero()[0]
        while len(pairs) > _SMALL_BATCH_PAIRS:
            keys = self.keys[step:]
            pairs = pairs.compress(keys.take(a[pairs]) ^ keys.take(b[pairs]) < 2)
            lcp[pairs] = step = step + 1
            pairs = pairs.compress(limits[pairs] > step)
        mismatches = self.windows[a[pairs]] ^ self.windows[b[pairs]] > 1
        mismatches[:, -1] = True
        lcp[pairs] = np.minimum(mismatches.argmax(axis=1), limits[pairs])
        return lcp

    def _push_unordered(
        self, queue: SuffixQueue, suffixes: np.ndarray, lcp: np.ndarray | None = None
    ) -> None:
        keys = self.keys.take(suffixes)
        order = keys.argsort(kind="stable")
        queue.push(keys[order], suffixes[order], None if lcp is None else lcp[order])

    def _neighbours(
        self, order: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield ``(slice, predecessors, entries)`` blocks covering all entries after the first."""
        for block in self.space.blocks(len(order) - 1):
            window = order[block.start : block.stop + 1].astype(np.int64)
            yield slice(block.start + 1, block.stop + 1), window[:-1], window[1:]

    def _classify(self, text: np.ndarray) -> None:
        """Classify each suffix: S-type if the next differing symbol is greater, else L-type."""
        self.keys[self.length - 1] = self.counts[1] = 1
        for block in reversed(self.space.blocks(self.length - 1)):
            symbols = text[block]
            next_symbols = text[block.start + 1 : block.stop + 1]
            run_ends = (symbols != next_symbols).nonzero()[0]
            run_is_s_type = np.append(
                (symbols < next_symbols)[run_ends], bool(self.keys[block.stop] & 1)
            )
            is_s_type = run_is_s_type.repeat(
                np.diff(run_ends, prepend=-1, append=len(symbols) - 1)
            )
            self.keys[block] = 2 * symbols.astype(self.keys.dtype) + is_s_type
            np.add.at(self.counts, self.keys[block], 1)

    def _find_valleys(self) -> np.ndarray:
        lms_positions = self.space.zeros(self.length // 2, self.index)
        count = 0
        for block in self.space.blocks(self.length - 1):
            is_s_type = self.keys[block.start : block.stop + 1] & 1
            offsets = (is_s_type[1:] > is_s_type[:-1]).nonzero()[0]
            lms_positions[count : count + len(offsets)] = offsets + block.start + 1
            count += len(offsets)
        return lms_positions[:count]
