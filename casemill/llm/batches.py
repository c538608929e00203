"""NumPy and Arrow helpers used inside tasks: text slicing, tokenization, runs and ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())

_LOWERCASE_TABLE = bytes(range(256)).lower()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    bounds: np.ndarray


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], schema: str, slice_bytes: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from a function that returns one value for each text in a slice."""

    @F.arrow_udf(schema)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for _, chunk in iter_slices(texts, slice_bytes)]
        )

    return apply_to_slices


def iter_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield row slices of about ``slice_bytes`` with their texts as binary. Nulls become empty.

    Texts are never split, so memory use depends on the slice size or the longest text rather than
    on Spark's batch size.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    split_points = find_run_starts(flatten_bytes(texts)[1][:-1] // slice_bytes)[1:]
    for start, stop in pairwise([0, *split_points.tolist(), len(texts)]):
        yield slice(start, stop), texts[start:stop]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a large binary or large string array."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a large binary array from bytes and offsets. The inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split texts into words on any byte in ``separators``, lowercasing ASCII letters."""
    data, offsets = flatten_bytes(texts)
    raw = data.tobytes()
    is_word_byte = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    words = to_binary_array(
        raw.translate(_LOWERCASE_TABLE, separators), lengths_to_offsets(lengths)
    )
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary or string value, stable across processes."""
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False), categorize=False)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` on large arrays."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
