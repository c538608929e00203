"""Route equal windows of a corpus to the same shard, without shuffling the whole corpus.

The *anchor* of a window is its minimizer: the minimum hash of its byte n-grams. Equal windows have
the same anchor, and adjacent windows usually do too, so a text splits into a few *spans* of windows
with one anchor each. A span whose anchor occurs nowhere else contains no duplicate window. Every
other span gets a *route*, a partition key that depends only on its anchor.

An anchor too frequent for one task is a *hot anchor*. Its windows are re-anchored with longer
n-grams, which cover more of the context around the common passage, until they spread across routes
or are all equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemill.execution import (
    materialize_counted,
    scratch_scope,
    get_shuffle_partitions,
)
from casemill.llm.batches import flatten_bytes, splitmix64, iter_slices
from casemill.llm.frames import KEY_COLUMNS

MIN_HOT_ANCHOR_COUNT = 1_000
SEGMENT_SCHEMA = "ordinal bigint, variant bigint, start int, route bigint, piece binary"

_ECHOING, _CROWDED = 1, 2
_RARE_ANCHOR_THRESHOLD = 64
_SAMPLING_INTERVAL = 64
_HOT_ANCHORS_PER_PARTITION = 16
_OFFSET_BUCKET_BITS = 12
_SLICE_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPAN_SCHEMA = (
    "ordinal bigint, variant bigint, start int, stop int, anchor bigint, echoes boolean"
)


class HotAnchors(NamedTuple):
    """Hot ``anchors``, plus ``varied`` ones (any n-gram length) with too many distinct segments."""

    anchors: list[int]
    varied: list[int]


def find_candidate_spans(
    texts: DataFrame,
    window: int,
    min_crowd: int = MIN_HOT_ANCHOR_COUNT,
    crowds: HotAnchors | None = None,
) -> DataFrame:
    """Return the spans that may contain a duplicate window.

    The result has ``KEY_COLUMNS``, ``start``, ``stop`` and ``route``. A rare anchor is routed by an
    offset bucket of one document that contains it, which co-locates the spans of a duplicated
    passage. A more frequent anchor is its own route, and a hot anchor has a null route. Hot anchors
    are taken from ``crowds`` if given, and otherwise detected using ``min_crowd``.
    """
    crowds = crowds or find_hot_anchors(texts, window, min_crowd)
    is_hot = _is_in("anchor", crowds.anchors)
    anchor = F.col("anchor")
    # This is the largest shuffle, so keep its rows as narrow as possible.
    salted_spans = _extract_spans(texts, window).select(
        F.when(is_hot, F.xxhash64(anchor, *KEY_COLUMNS))
        .otherwise(anchor)
        .alias("anchor"),
        *KEY_COLUMNS,
        "start",
        (F.col("stop") - F.col("start")).alias("windows"),
        F.when(is_hot, _CROWDED)
        .when(F.col("echoes"), _ECHOING)
        .otherwise(0)
        .alias("kind"),
    )
    offset_bucket = F.shiftleft(F.hash(*KEY_COLUMNS).cast("long"), 32) + F.shiftright(
        "start", _OFFSET_BUCKET_BITS
    )
    by_anchor = Window.partitionBy(anchor)
    counted_spans = salted_spans.repartition(anchor).withColumns(
        {
            "copies": F.count("*").over(by_anchor),
            "owner": F.min(offset_bucket).over(by_anchor),
        }
    )
    route = F.when(F.col("copies") <= _RARE_ANCHOR_THRESHOLD, F.col("owner")).otherwise(
        anchor
    )
    return counted_spans.filter((F.col("copies") > 1) | (F.col("kind") > 0)).select(
        *KEY_COLUMNS,
        "start",
        (F.col("start") + F.col("windows")).alias("stop"),
        F.when(F.col("kind") != _CROWDED, route).alias("route"),
    )


def find_hot_anchors(
    texts: DataFrame, window: int, min_crowd: int = MIN_HOT_ANCHOR_COUNT
) -> HotAnchors:
    """Detect hot anchors from a sample. This only affects skew handling, never the result.

    A hot anchor must exceed a fixed fraction of the sampled spans, which bounds their number.
    """
    spark = texts.sparkSession
    sample = texts.filter(
        F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(_SAMPLING_INTERVAL)) == 0
    )
    with scratch_scope(spark):
        counts = _extract_spans(sample, window).groupBy("anchor").count()
        counts, total = materialize_counted(counts, "anchors", F.sum("count"))
        skew_threshold = total / (
            _HOT_ANCHORS_PER_PARTITION * get_shuffle_partitions(spark)
        )
        exceeds_threshold = F.col("count") > max(
            skew_threshold, min_crowd / _SAMPLING_INTERVAL
        )
        anchors = [row.anchor for row in counts.filter(exceeds_threshold).collect()]
    if not anchors:
        return HotAnchors([], [])
    full_texts = sample.select(
        *KEY_COLUMNS, F.lit(0).alias("start"), F.col("text").alias("piece")
    )
    split_fn = partial(_split_segments, window=window, gram=_gram_lengths(window)[0])
    segments = (
        full_texts.mapInArrow(split_fn, SEGMENT_SCHEMA)
        .filter(_is_in("route", anchors))
        .dropDuplicates(["piece"])
    )
    subsegments = segments.mapInArrow(
        partial(_split_at_all_gram_lengths, window=window), SEGMENT_SCHEMA
    )
    distinct_counts = subsegments.groupBy("route").agg(
        F.count_distinct(F.xxhash64("piece")).alias("count")
    )
    return HotAnchors(
        anchors,
        [row.route for row in distinct_counts.filter(exceeds_threshold).collect()],
    )


def route_hot_segments(pieces: DataFrame, window: int, crowds: HotAnchors) -> DataFrame:
    """Split the segments of hot anchors so that no route has too many distinct segments.

    The result follows ``SEGMENT_SCHEMA``. Equal windows get the same route. A segment that
    duplicates an earlier one may be dropped.
    """
    split_fn = partial(
        _split_skewed_segments,
        window=window,
        grams=_gram_lengths(window),
        varied=crowds.varied,
    )
    return pieces.sortWithinPartitions(*KEY_COLUMNS, "start").mapInArrow(
        split_fn, SEGMENT_SCHEMA
    )


def _is_in(column_name: str, anchors: list[int]) -> Column:
    in_list = ", ".join(map(str, anchors))
    return F.expr(f"{column_name} IN ({in_list})") if anchors else F.lit(False)


def _split_skewed_segments(
    pieces: Iterable[pa.RecordBatch], window: int, grams: list[int], varied: list[int]
) -> Iterator[pa.RecordBatch]:
    gram, *longer_grams = grams
    for segments in _split_segments(pieces, window, gram):
        needs_split = np.isin(
            segments["route"].to_numpy(), varied if longer_grams else []
        )
        yield segments.filter(~needs_split)
        if needs_split.any():
            yield from _split_skewed_segments(
                [segments.filter(needs_split)], window, longer_grams, varied
            )


def _split_at_all_gram_lengths(
    pieces: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Re-split all segments at each n-gram length below ``window``, yielding every level."""
    for batch in pieces:
        segment_batches = [batch]
        for gram in _gram_lengths(window)[:-1]:
            segment_batches = list(_split_segments(segment_batches, window, gram))
            yield from segment_batches


def _split_segments(
    batches: Iterable[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield each span's bytes, routed by anchor, keeping only the first occurrence per slice."""
    for batch in batches:
        for rows, segments in iter_slices(batch["piece"]):
            data, offsets = flatten_bytes(segments)
            raw = data.tobytes()
            segment_starts = batch["start"][rows].to_numpy()
            for parents, starts, stops, anchors, _ in _iter_spans_by_slice(
                data, offsets, window, gram
            ):
                byte_starts = offsets[parents] + starts
                byte_stops = offsets[parents] + stops + window - 1
                first_seen = {}
                for i, (byte_start, byte_stop) in enumerate(
                    zip(byte_starts.tolist(), byte_stops.tolist(), strict=True)
                ):
                    first_seen.setdefault(raw[byte_start:byte_stop], i)
                unique_indices = np.fromiter(first_seen.values(), np.int64)
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name][rows].take(parents[unique_indices])
                            for name in KEY_COLUMNS
                        },
                        "start": (segment_starts[parents] + starts)[unique_indices],
                        "route": anchors[unique_indices],
                        "piece": pa.array(list(first_seen), pa.binary()),
                    }
                )


def _extract_spans(texts: DataFrame, window: int) -> DataFrame:
    return texts.mapInArrow(partial(_split_into_spans, window=window), _SPAN_SCHEMA)


def _split_into_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    names = ["start", "stop", "anchor", "echoes"]
    gram = _gram_lengths(window)[0]
    for batch in batches:
        for rows, texts in iter_slices(batch["text"]):
            for doc_indices, *span_columns in _iter_spans_by_slice(
                *flatten_bytes(texts), window, gram
            ):
                keys = [batch[name][rows].take(doc_indices) for name in KEY_COLUMNS]
                yield pa.record_batch(
                    [*keys, *span_columns], names=[*KEY_COLUMNS, *names]
                )


def _gram_lengths(window: int) -> list[int]:
    """Return the n-gram lengths used for anchors. Each halves the remaining gap to ``window``."""
    gap = window - (1 << max(window // 3, 1).bit_length() - 1)
    return [window - (gap >> step) for step in range(gap.bit_length() + 1)]


def _iter_spans_by_slice(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> Iterator[tuple[np.ndarray, ...]]:
    for start in range(0, len(data) - window + 1, _SLICE_BYTES):
        chunk = data[start : start + _SLICE_BYTES + window - 1]
        yield _compute_anchor_spans(chunk, offsets - start, window, gram)


def _compute_anchor_spans(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return each span's text index, start, stop, anchor and whether the anchor repeats in it."""
    hashes = _hash_ngrams(data, gram)
    anchors = _sliding_minimum(hashes, window - gram + 1)
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    doc_boundaries = np.concatenate([offsets, offsets - window + 1])
    is_boundary[doc_boundaries.clip(0, len(anchors))] = True
    boundaries = np.flatnonzero(is_boundary)
    starts, stops = boundaries[:-1], boundaries[1:]

    # If the minimum n-gram slides out of the window but the anchor is unchanged, it occurs twice.
    repeat_positions = np.flatnonzero(
        (hashes[: len(anchors)] == anchors) & ~is_boundary[1:]
    )
    has_repeat = np.diff(np.searchsorted(repeat_positions, boundaries)) > 0
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    within_doc = starts + window <= offsets[doc_indices + 1]
    relative_bounds = [
        (positions - offsets[doc_indices]).astype(np.int32)
        for positions in (starts, stops)
    ]
    return tuple(
        column[within_doc]
        for column in (doc_indices, *relative_bounds, anchors[starts], has_repeat)
    )


def _hash_ngrams(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash every n-gram of ``gram`` bytes by prefix doubling. The last two halves may overlap."""
    width = 1 << min(gram, 8).bit_length() - 1
    words = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1)
    hashes = splitmix64(words.astype(np.uint64))
    while width < gram:
        step = min(width, gram - width)
        hashes = hashes[:-step] * (_HASH_MULTIPLIER + np.uint64(width)) + hashes[step:]
        width += step
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
