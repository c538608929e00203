"""Word shingling and MinHash signatures."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

from casemill.llm import batches

TOKENS = 128
TOKEN_TYPE = np.dtype("<u2")
SKETCH_SCHEMA = "n_shingles bigint, digest binary, signature binary"

_SHINGLES_PER_STEP = 1_024


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than
    ``width`` words yields one shingle, and a text with no words yields none.
    """
    vocabulary, word_ids, text_offsets = batches.split_words(texts, batches.WHITE_SPACE)
    word_counts = np.diff(text_offsets)
    starts = text_offsets[:-1] + (width - 1) * np.arange(len(word_counts))
    padded = np.zeros(len(word_ids) + (width - 1) * (len(word_counts) + 1), np.uint64)
    padded[batches.concat_ranges(starts, word_counts)] = batches.hash_values(
        vocabulary
    )[word_ids]
    hashes = padded
    for offset in range(1, width):
        hashes = batches.splitmix64(hashes[:-1]) + padded[offset:]
    stops = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        batches.distinct(hashes[start:stop])
        for start, stop in zip(starts, stops, strict=True)
    ]


def sketches(texts: pa.Array, width: int, seed: int) -> pa.StructArray:
    """Return the size, digest and ``TOKENS``-value MinHash signature of each text's shingle set."""
    hash_seeds = np.arange(1, TOKENS + 1, dtype=np.uint64) + np.uint64(
        seed % 2**32 * TOKENS
    )
    multipliers = batches.splitmix64(hash_seeds).astype(np.uint32)[:, None] | 1
    shingles_per_text = shingle_sets(texts, width)
    min_hashes = np.full((len(shingles_per_text), TOKENS), 2**32 - 1, np.uint32)
    for row, shingles in zip(min_hashes, shingles_per_text, strict=True):
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            permuted = multipliers * shingles[
                start : start + _SHINGLES_PER_STEP
            ].astype(np.uint32)
            np.minimum(row, permuted.min(axis=1), out=row)
    signatures = batches.splitmix64(min_hashes.astype(np.uint64)).astype(TOKEN_TYPE)
    digests = [
        hashlib.blake2b(shingles, digest_size=16).digest()
        for shingles in shingles_per_text
    ]
    columns = {
        "n_shingles": pa.array(map(len, shingles_per_text), pa.int64()),
        "digest": pa.array(digests, pa.binary()),
        "signature": pa.array((row.tobytes() for row in signatures), pa.binary()),
    }
    return pa.record_batch(columns).to_struct_array()
