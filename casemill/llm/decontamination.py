"""Detect benchmark contamination with a Wu-Manber search for all of a benchmark's word n-grams.

The search index is shipped to the executors, so documents are read once and never shuffled. A
benchmark too large for one index is searched in several passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.execution import materialize, materialize_counted
from casemill.llm import batches
from casemill.llm.frames import ROW_COLUMN, pack_rows, text_bytes, unpack_rows
from casemill.llm.wu_manber import WuManber

WINDOW_WORDS = 10
BENCHMARK_BYTES_PER_PASS = 8 << 20

_MATCH_SCHEMA = "n_words bigint, hit_words array<bigint>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Match ``docs`` against a benchmark, adding ``n_words``, ``hit_words`` and ``item_ids``.

    Benchmark items have ``item_id`` and ``text``. Words are runs of digits, letters and non-ASCII
    characters, with ASCII letters lowercased. Every ``window`` consecutive words of an item form a
    search pattern; a shorter item must match in full. ``hit_words`` holds the zero-based positions
    of the matched words. ``item_ids`` holds the distinct ids of matched items, as sorted strings.

    A null or empty document or item text has no words. An item with a null id contributes to
    ``hit_words`` but not to ``item_ids``. Each row's result depends only on its text; an empty
    benchmark matches nothing.
    """
    results = _match_benchmark(docs, benchmark, window, bytes_per_pass)
    sorted_columns = {name: F.sort_array(name) for name in ("hit_words", "item_ids")}
    return unpack_rows(results.withColumns(sorted_columns), "n_words", *sorted_columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, unchanged."""
    results = _match_benchmark(docs, benchmark, window, bytes_per_pass)
    return unpack_rows(results.filter(F.size("hit_words") == 0))


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int, bytes_per_pass: int
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    df = pack_rows(docs)
    for pass_index, items in enumerate(_split_benchmark(benchmark, bytes_per_pass)):
        search_udf = batches.make_text_udf(
            _WindowIndex(items, window).findings, _MATCH_SCHEMA
        )
        matches = search_udf(F.col(ROW_COLUMN)["text"].cast("binary"))
        match_columns = {
            "hit_words": matches["hit_words"],
            "item_ids": F.array_compact(matches["item_ids"]),
        }
        if pass_index:
            df = materialize(df, "searched")
            match_columns = {
                name: F.array_union(name, column)
                for name, column in match_columns.items()
            }
        df = df.withColumns({"n_words": matches["n_words"], **match_columns})
    return df


def _split_benchmark(benchmark: DataFrame, bytes_per_pass: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into one or more tables of about ``bytes_per_pass``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    )
    row_bytes = F.length("text") + F.coalesce(F.length("item_id"), F.lit(1))
    items, total_bytes = materialize_counted(
        items.distinct(), "benchmark", F.sum(row_bytes)
    )
    num_passes = max(1, math.ceil(total_bytes / bytes_per_pass))
    for bucket in range(num_passes):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes)) == bucket
        ).toArrow()


class _WindowIndex:
    """A search index over the word n-grams of benchmark items.

    Each pattern length has its own tables, so short items do not slow the search for longer ones.
    """

    def __init__(self, items: pa.Table, window: int) -> None:
        texts = items["text"].combine_chunks().cast(pa.large_binary())
        self._vocabulary, words, offsets = batches.split_words(
            texts, batches.ASCII_NON_ALPHANUMERIC
        )
        ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        self._ids = ids.dictionary
        self._tables = []
        word_counts = np.diff(offsets)
        lengths = np.minimum(word_counts, window)
        for length in np.unique(lengths[lengths > 0]):
            window_counts = np.where(lengths == length, word_counts - length + 1, 0)
            starts = batches.concat_ranges(offsets[:-1], window_counts)
            windows = np.lib.stride_tricks.sliding_window_view(words, length)[starts]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            item_codes = np.repeat(ids.indices.to_numpy(), window_counts)
            postings = batches.distinct(pattern_ids.ravel() << 32 | item_codes)
            posting_offsets = np.searchsorted(
                postings >> 32, np.arange(len(patterns) + 1)
            )
            self._tables.append(
                (WuManber(patterns), posting_offsets, postings.astype(np.uint32))
            )

    def findings(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, matched word positions and matched item ids for each text."""
        vocabulary, codes, offsets = batches.split_words(
            texts, batches.ASCII_NON_ALPHANUMERIC
        )
        code_mapping = pc.index_in(vocabulary, self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        words = code_mapping.to_numpy()[codes]
        is_hit = np.zeros(len(words), bool)
        doc_item_pairs = [np.zeros(0, np.int64)]
        for matcher, posting_offsets, postings in self._tables:
            starts, pattern_ids = matcher.search(words)
            doc_indices = np.searchsorted(offsets, starts, side="right") - 1
            within_doc = starts + matcher.length <= offsets[doc_indices + 1]
            for i in range(matcher.length):
                is_hit[starts[within_doc] + i] = True
            doc_indices, pattern_ids = np.divmod(
                batches.distinct((doc_indices << 32 | pattern_ids)[within_doc]), 1 << 32
            )
            counts = posting_offsets[pattern_ids + 1] - posting_offsets[pattern_ids]
            item_codes = postings[
                batches.concat_ranges(posting_offsets[pattern_ids], counts)
            ]
            doc_item_pairs.append(np.repeat(doc_indices, counts) << 32 | item_codes)

        doc_indices, item_codes = np.divmod(
            batches.distinct(np.concatenate(doc_item_pairs)), 1 << 32
        )
        item_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
        positions = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(positions, offsets)
        columns = {
            "n_words": np.diff(offsets),
            "hit_words": batches.to_list_array(
                hit_offsets, positions - offsets[batches.parent_indices(hit_offsets)]
            ),
            "item_ids": batches.to_list_array(item_offsets, self._ids.take(item_codes)),
        }
        return pa.record_batch(columns).to_struct_array()
