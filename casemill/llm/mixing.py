"""Mix sources according to target weights, with exact word counts.

Each source's documents are ordered by a random hash, and that order is repeated every epoch until
the source's word budget is exhausted. Distributed prefix sums give each document's word offset, so
a source never has to be collected into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemill.llm.batches import WHITE_SPACE, flatten_bytes, make_text_udf
from casemill.llm.frames import (
    ROW_COLUMN,
    pack_with_random_keys,
    text_bytes,
    unpack_rows,
)
from casemill.llm.prefix_sums import compute_range_totals, with_prefix_sums

_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` in source order, nulls last."""
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit([float(weight) for weight in cycle]), position % len(cycle))
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` and words ``taken``, and its source's ``source_size`` and ``target``.

    Sizes count words delimited by ASCII whitespace. A budget of ``volume`` times the total word
    count is allocated to sources in proportion to their ``weight`` in ``weights``. Each target is
    capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other
    sources. Each source contributes exactly its target, rounded to a whole word.

    A null source is treated as a regular source. Sources without a positive weight contribute
    nothing, and multiple weights for a source are summed. Null or empty texts have size 0.
    Duplicate rows count as separate documents. The result is deterministic for the same rows and
    seed, and is empty for empty input.
    """
    plan = _build_plan(docs, weights, volume, max_epochs, seed)
    return unpack_rows(plan, "size", "source_size", "target", "taken")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by ``plan_mix``, emitting each full row once per epoch that uses it.

    If a source's budget runs out mid-document, that copy's text is truncated after the last word
    taken. Documents with no words are dropped.
    """
    plan = _build_plan(docs, weights, volume, max_epochs, seed).filter(
        F.col("taken") > 0
    )
    epochs = F.sequence(F.lit(0), F.expr("int((taken - 1) div size)"))
    exploded = plan.withColumn("epoch", F.explode(epochs))
    remaining = F.col("taken") - F.col("epoch") * F.col("size")
    text = F.col(ROW_COLUMN)["text"]
    truncated = F.when(
        remaining < F.col("size"), _truncate_words(text, remaining.cast("int"))
    ).otherwise(text)
    return unpack_rows(
        exploded.withColumn(ROW_COLUMN, F.col(ROW_COLUMN).withField("text", truncated))
    )


def _build_plan(
    docs: DataFrame, weights: DataFrame, volume: float, max_epochs: float, seed: int
) -> DataFrame:
    if volume < 0 or max_epochs < 0:
        raise ValueError("volume and max_epochs must not be negative")
    size = F.col("size")
    word_count = make_text_udf(_count_words, "bigint")(text_bytes()).alias("size")
    keyed = pack_with_random_keys(docs, seed, _source_join_key(), word_count)
    totals = compute_range_totals(keyed, "origin", "key", size)
    sources = totals.groupBy("origin").agg(F.sum("total").alias("source_size"))
    totals = totals.join(_with_targets(sources, weights, volume, max_epochs), "origin")
    with_offsets = with_prefix_sums(keyed, totals, "origin", "key", size)

    budget = F.least(
        F.round("target"), F.floor(F.col("source_size") * max_epochs)
    ).cast("long")
    full_epochs = F.call_function("div", budget, F.col("source_size"))
    remaining = budget % F.col("source_size") - F.col("before")
    taken = full_epochs * size + F.greatest(F.least(remaining, size), F.lit(0))
    return with_offsets.withColumn("taken", F.when(size > 0, taken).otherwise(0))


def _with_targets(
    sources: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight under per-source caps, using closed-form water-filling.

    Sources saturate in order of cap / weight. Assuming the first k are saturated gives a candidate
    number of words per unit of weight for the rest. The largest candidate is the solution.
    """
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    saturation_order = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "origin"
    )
    running_window = saturation_order.rowsBetween(Window.unboundedPreceding, 0)
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    remaining_words = F.sum("source_size").over(full_window) * volume - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    level = F.when(weight > 0, remaining_words / remaining_weight)
    levels = sources.join(source_weights, "origin", "left").withColumn("level", level)
    allocation = F.coalesce(F.max("level").over(full_window), F.lit(0.0)) * weight
    return levels.select(
        "origin", "source_size", F.least(cap, allocation).alias("target")
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _count_words(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    whitespace_table = bytes(code in WHITE_SPACE for code in range(256))
    is_space = np.frombuffer(data.tobytes().translate(whitespace_table), bool)
    after_space = np.append(True, is_space)
    after_space[offsets] = True
    return pa.array(
        np.diff(np.searchsorted(np.flatnonzero(after_space[:-1] & ~is_space), offsets))
    )


def _truncate_words(text: Column, count: Column) -> Column:
    return F.array_join(
        F.slice(F.split(text, F.lit(_WORD_END_PATTERN), count + 1), 1, count), ""
    )
