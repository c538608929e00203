"""Disk-backed arrays and priority queues for tasks whose data is far larger than memory."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

from casemill.llm.batches import find_run_starts


@dataclass(frozen=True)
class Workspace:
    """Allocates arrays for block-wise processing, memory-mapping those over ``array_bytes``."""

    block: int = 1 << 18
    array_bytes: int = 24 << 20

    def file(self) -> BinaryIO:
        """Open an anonymous temporary file in Spark's spill directory, scoped to the task."""
        spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0]
        return tempfile.TemporaryFile(dir=spill_dir or None)

    def zeros(self, length: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array."""
        if length * np.dtype(dtype).itemsize <= self.array_bytes:
            return np.zeros(length, dtype)
        with self.file() as file:
            return memory_map_array(file, length, dtype)

    def blocks(self, length: int) -> list[slice]:
        """Return consecutive block slices covering an array of the given length."""
        return [
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        ]

    def parts(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Iterate over an array one block at a time."""
        return (values[block] for block in self.blocks(len(values)))


def memory_map_array(file: BinaryIO, length: int, dtype: DTypeLike) -> np.ndarray:
    """Memory-map a file as an array, zero-padded to ``length``. It outlives the file object."""
    file.truncate(length * np.dtype(dtype).itemsize)
    return np.asarray(np.memmap(file, dtype, "r+", shape=length))


class SuffixQueue:
    """A disk-backed priority queue of suffixes and their longest common prefix (LCP) lengths.

    Each LCP is relative to the previous suffix. Entries are popped in ascending priority order,
    FIFO within a priority. Induced sorting knows the number of entries per priority in advance and
    never pushes below the head, so each priority has a contiguous region of the file, which is
    written and read sequentially. Once drained, ``suffixes`` and ``shared`` (the LCP lengths) hold
    all entries in order.
    """

    UNKNOWN = -1

    def __init__(
        self, capacities: np.ndarray, index_dtype: DTypeLike, space: Workspace
    ) -> None:
        self._tails = space.zeros(len(capacities) + 1, np.int64)
        np.cumsum(capacities, out=self._tails[1:])
        total = int(self._tails[-1])
        self.suffixes = space.zeros(total, index_dtype)
        self.shared = space.zeros(total, np.int16)
        self._filled = space.zeros(total + 1, bool)
        self._head, self._block = 0, space.block

    def push(
        self,
        priorities: np.ndarray,
        suffixes: np.ndarray,
        lcp: np.ndarray | None = None,
    ) -> None:
        """Add entries already grouped by priority. Each group's first LCP is set to ``UNKNOWN``."""
        group_starts = find_run_starts(priorities)
        group_priorities = priorities[group_starts]
        group_sizes = (
            np.concatenate([group_starts[1:], [len(priorities)]]) - group_starts
        )
        tails = self._tails[group_priorities]
        self._tails[group_priorities] = tails + group_sizes
        slots = (tails - group_starts).repeat(group_sizes) + np.arange(len(priorities))
        self.suffixes[slots] = suffixes.astype(self.suffixes.dtype)
        self._filled[slots] = True
        if lcp is not None:
            self.shared[slots] = lcp
            self.shared[tails] = self.UNKNOWN

    def drain(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pop entries in priority order, in batches that no later push can precede."""
        while self._filled[self._head]:
            start = self._head
            self._head += (
                int(self._filled[start : start + self._block].argmin()) or self._block
            )
            popped = slice(start, self._head)
            yield self.suffixes[popped].astype(np.int64), self.shared[popped]
