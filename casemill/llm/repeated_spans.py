"""Deduplicate exact substrings using suffix arrays over shards of the corpus.

A *window* is a substring of the minimum match length. ``anchors`` routes all copies of a window to
the same shard. Each shard is suffix-sorted in external memory, which makes identical windows
adjacent, to find the first occurrence of each. Bytes covered by any other occurrence are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.execution import get_shuffle_partitions
from casemill.llm import batches
from casemill.llm.anchors import (
    MIN_HOT_ANCHOR_COUNT,
    SEGMENT_SCHEMA,
    HotAnchors,
    find_hot_anchors,
    route_hot_segments,
    find_candidate_spans,
)
from casemill.llm.external_memory import Workspace, memory_map_array
from casemill.llm.frames import (
    KEY_COLUMNS,
    select_keyed_texts,
    pack_with_random_keys,
    unpack_rows,
)
from casemill.llm.induced_sorting import MAX_DEPTH, sort_suffixes
from casemill.operators.skew import lookup_join

MIN_BYTES = 100

_WINDOWS_PER_SEGMENT = 2_048
_SEPARATOR, _FIRST_BYTE_SYMBOL = 1, 2
_FIRST_SPAN_SCHEMA = "ordinal bigint, variant bigint, start int, stop int"
_RESULT_SCHEMA = (
    "ordinal bigint, variant bigint, doc_id bigint, n_bytes bigint,"
    " removed array<struct<start: int, stop: int>>, kept binary"
)


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    space: Workspace = Workspace(),
    min_crowd: int = MIN_HOT_ANCHOR_COUNT,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``removed`` byte ranges and ``kept`` bytes for every row.

    A byte of the UTF-8 text is removed if it lies in a substring of length ``min_bytes`` that also
    occurs earlier, in the same document or in one with a smaller id. Matches are evaluated on the
    original input, may overlap and never cross document boundaries. Removal may split a multi-byte
    character; use ``make_valid_utf8`` to repair the output.

    Null texts are treated as empty, and null ids sort last. Duplicate rows count as one document
    and get the same result; different texts with the same id are ordered deterministically. Empty
    input returns an empty result.
    """
    if not 2 <= min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must be between 2 and {MAX_DEPTH}")
    texts = select_keyed_texts(docs)
    deduplicate = partial(
        _deduplicate_spans, min_bytes=min_bytes, space=space, min_crowd=min_crowd
    )
    duplicate_counts = texts.groupBy(*KEY_COLUMNS).count().filter(F.col("count") > 1)
    if duplicate_counts.isEmpty():
        return deduplicate(texts).drop(*KEY_COLUMNS)
    # The join salts rows by content, so each duplicate of a hot row needs its own key.
    rows = unpack_rows(pack_with_random_keys(texts.select(*KEY_COLUMNS), seed=0), "key")
    deduplicated = deduplicate(texts.dropDuplicates(KEY_COLUMNS))
    return lookup_join(rows, deduplicated, KEY_COLUMNS, counts=duplicate_counts).drop(
        *KEY_COLUMNS, "key"
    )


def _deduplicate_spans(
    texts: DataFrame, min_bytes: int, space: Workspace, min_crowd: int
) -> DataFrame:
    """Remove repeated spans. Rows must be unique on ``KEY_COLUMNS`` so spans do not overlap."""
    hot_anchors = find_hot_anchors(texts, min_bytes, min_crowd)
    # All consumers of these rows read the same columns, so Spark shuffles the texts only once.
    spans = find_candidate_spans(texts, min_bytes, crowds=hot_anchors)
    with_candidates = texts.join(
        _collect_spans_by_document(spans, "shared"), KEY_COLUMNS, "left"
    )

    segments = with_candidates.mapInArrow(
        partial(_extract_segments, window=min_bytes), SEGMENT_SCHEMA
    )
    hot_segments = _split_hot_segments(
        segments.filter(F.col("route").isNull()), min_bytes, hot_anchors
    )
    routed = segments.filter(F.col("route").isNotNull()).unionByName(hot_segments)
    routed = routed.repartition(get_shuffle_partitions(texts.sparkSession), "route")
    shards = _deduplicate_segments(routed, "route", "piece").drop("route")
    find_first_spans = partial(_find_first_occurrences, window=min_bytes, space=space)
    first_spans = shards.sortWithinPartitions(*KEY_COLUMNS, "start").mapInArrow(
        find_first_spans, _FIRST_SPAN_SCHEMA
    )

    with_first_spans = with_candidates.join(
        _collect_spans_by_document(first_spans, "firsts"), KEY_COLUMNS, "left"
    )
    return with_first_spans.mapInArrow(
        partial(_remove_repeated_bytes, window=min_bytes), _RESULT_SCHEMA
    )


def _collect_spans_by_document(spans: DataFrame, output_col: str) -> DataFrame:
    span = F.struct(*(column for column in spans.columns if column not in KEY_COLUMNS))
    return (
        spans.repartition(*KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_list(span).alias(output_col))
    )


def _deduplicate_segments(segments: DataFrame, *content_cols: str) -> DataFrame:
    """Keep the earliest copy of each segment, since only it can contain a first occurrence."""
    location = F.struct(
        *(name for name in segments.columns if name not in content_cols)
    )
    return (
        segments.groupBy(*content_cols)
        .agg(F.min(location).alias("place"))
        .select("place.*", *content_cols)
    )


def _split_hot_segments(
    segments: DataFrame, window: int, hot_anchors: HotAnchors
) -> DataFrame:
    """Split hot-anchor segments into distinct subsegments and route them across the shards.

    Identical segments are combined map-side first, so many copies cost about as much as one.
    """
    subsegments = route_hot_segments(
        _deduplicate_segments(segments.drop("route"), "piece"), window, hot_anchors
    )
    return _deduplicate_segments(subsegments, "route", "piece")


def _extract_segments(
    marked: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract candidate span bytes, merging adjacent spans on the same route up to a length cap."""
    for batch in marked:
        for rows, texts in batches.iter_slices(batch["text"]):
            data, offsets = batches.flatten_bytes(texts)
            starts, stops = _flatten_span_offsets(batch["shared"][rows], offsets)
            if not len(starts):
                continue
            order = starts.argsort()
            starts, stops = starts[order], stops[order]
            routes = batch["shared"][rows].flatten().field("route").take(order)
            route_ids = routes.fill_null(0).to_numpy()
            is_boundary = (
                (starts[1:] != stops[:-1])
                | (route_ids[1:] != route_ids[:-1])
                | (route_ids[1:] == 0)
            )
            run_starts = np.flatnonzero(np.append(True, is_boundary))
            starts, stops = starts[run_starts], stops[np.append(is_boundary, True)]

            counts = -((starts - stops) // _WINDOWS_PER_SEGMENT)
            starts = starts.repeat(
                counts
            ) + _WINDOWS_PER_SEGMENT * batches.concat_ranges(0, counts)
            stops = (
                np.minimum(stops.repeat(counts), starts + _WINDOWS_PER_SEGMENT)
                + window
                - 1
            )
            doc_indices = np.searchsorted(offsets, starts, side="right") - 1
            segments = [
                data[start:stop].tobytes()
                for start, stop in zip(starts, stops, strict=True)
            ]
            yield pa.record_batch(
                {
                    **{
                        name: batch[name][rows].take(doc_indices)
                        for name in KEY_COLUMNS
                    },
                    "start": (starts - offsets[doc_indices]).astype(np.int32),
                    "route": routes.take(run_starts.repeat(counts)),
                    "piece": pa.array(segments, pa.binary()),
                }
            )


def _find_first_occurrences(
    shard: Iterator[pa.RecordBatch], window: int, space: Workspace
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of first-occurrence windows in a shard. Segments must be in corpus order."""
    with space.file() as symbols_file, space.file() as mask_file, space.file() as index_file:
        length, index_writer = 0, None
        for batch in shard:
            for rows, segments in batches.iter_slices(batch["piece"]):
                data, offsets = batches.flatten_bytes(segments)
                symbols = data + np.uint16(_FIRST_BYTE_SYMBOL)
                symbols_file.write(np.insert(symbols, offsets[1:], _SEPARATOR))
                offsets = offsets + np.arange(len(offsets))
                mask_file.write(
                    _coverage_mask(offsets[:-1], offsets[1:] - window, offsets[-1])
                )
                index_batch = (
                    batch[rows].drop_columns("piece").append_column("at", offsets[:-1])
                )
                index_writer = index_writer or pa.ipc.new_stream(
                    index_file, index_batch.schema
                )
                index_writer.write_batch(index_batch, {"length": str(offsets[-1])})
                length += int(offsets[-1])
        if not length:
            return
        index_writer.close()
        text, is_first = memory_map_array(
            symbols_file, length + 1, np.uint16
        ), memory_map_array(mask_file, length + 1, bool)
        suffixes, lcp = sort_suffixes(text, 256 + _FIRST_BYTE_SYMBOL, window, space)
        _unmark_duplicate_windows(is_first, suffixes, lcp, window, space)

        index_file.seek(0)
        for index_batch, metadata in pa.ipc.open_stream(
            index_file
        ).iter_batches_with_custom_metadata():
            mask, is_first = np.split(is_first, [int(metadata["length"])])
            starts, stops = _find_runs(mask)
            segment_offsets = index_batch["at"].to_numpy()
            segments = np.searchsorted(segment_offsets, starts, side="right") - 1
            shift = (index_batch["start"].to_numpy() - segment_offsets)[segments]
            endpoints = [
                (endpoint + shift).astype(np.int32) for endpoint in (starts, stops)
            ]
            keys = [index_batch[name].take(segments) for name in KEY_COLUMNS]
            yield pa.record_batch(
                [*keys, *endpoints], names=[*KEY_COLUMNS, "start", "stop"]
            )


def _unmark_duplicate_windows(
    window_mask: np.ndarray,
    suffixes: np.ndarray,
    lcp: np.ndarray,
    window: int,
    space: Workspace,
) -> None:
    """Unmark all but the earliest position in each run of suffixes that share a window."""
    sentinel = len(window_mask) - 1
    carry = sentinel
    for block in space.blocks(len(suffixes)):
        starts = np.append(carry, suffixes[block])
        starts = np.where(window_mask[starts], starts, sentinel)
        first_starts = np.minimum.reduceat(
            starts, np.flatnonzero(np.append(0, lcp[block]) < window)
        )
        window_mask[starts] = False
        window_mask[first_starts] = True
        carry = first_starts[-1]
    window_mask[sentinel] = False


def _remove_repeated_bytes(
    judged: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in judged:
        for rows, texts in batches.iter_slices(batch["text"]):
            data, offsets = batches.flatten_bytes(texts)
            is_candidate, is_first = (
                _coverage_mask(
                    *_flatten_span_offsets(batch[name][rows], offsets), len(data)
                )
                for name in ("shared", "firsts")
            )
            starts, stops = _find_runs(is_candidate & ~is_first)
            stops = stops + window - 1
            doc_indices = np.searchsorted(offsets, starts, side="right") - 1
            is_boundary = np.ones(len(doc_indices) + 1, bool)
            is_boundary[1:-1] = (starts[1:] > stops[:-1]) | (
                doc_indices[1:] != doc_indices[:-1]
            )
            doc_indices, starts, stops = (
                doc_indices[is_boundary[:-1]],
                starts[is_boundary[:-1]],
                stops[is_boundary[1:]],
            )

            span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
            endpoints = [
                (endpoint - offsets[doc_indices]).astype(np.int32)
                for endpoint in (starts, stops)
            ]
            removed = pa.StructArray.from_arrays(endpoints, ["start", "stop"])
            kept_offsets = (
                offsets - batches.lengths_to_offsets(stops - starts)[span_offsets]
            )
            kept_bytes = batches.to_binary_array(
                data[~_coverage_mask(starts, stops, len(data))], kept_offsets
            )
            yield pa.record_batch(
                {
                    **{name: batch[name][rows] for name in (*KEY_COLUMNS, "doc_id")},
                    "n_bytes": np.diff(offsets),
                    "removed": batches.to_list_array(span_offsets, removed),
                    "kept": kept_bytes.cast("binary"),
                }
            )


def _flatten_span_offsets(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text spans to start and stop offsets in the concatenated texts."""
    shift = offsets[:-1].repeat(spans.value_lengths().fill_null(0).to_numpy())
    flat_spans = spans.flatten()
    return (
        flat_spans.field("start").to_numpy() + shift,
        flat_spans.field("stop").to_numpy() + shift,
    )


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by the ranges, which must not overlap."""
    boundaries = np.sort(np.concatenate([starts, stops]))
    return (np.arange(len(boundaries) + 1) % 2 == 1).repeat(
        np.diff(boundaries, prepend=0, append=length)
    )


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
