"""A uniform shuffle into shards of exact sizes, by a hypergeometric communication matrix.

Under a uniform permutation, the numbers of rows that go from each partition to each shard follow a
multivariate hypergeometric law. Drawing those numbers first leaves only local work: permute each
partition, send consecutive runs of it to the shards, and permute what arrives (Gustedt, 2003).
Partitions are defined by a hash of the row, so the result does not depend on the input's layout
and a task that is run again sends the same rows. Rows pass through built-in functions only.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemill.llm.frames import pack_with_random_keys, unpack_rows
from casemill.llm.prefix_sums import compute_range_totals, with_prefix_sums

ROWS_PER_PARTITION = 200_000
MIN_PARTITIONS = 1_024
MAX_MATRIX_CELLS = 1 << 22

_NUMPY_POPULATION_LIMIT = 10**9


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add each row's ``shard``, from 0, and its ``slot`` in that shard, gapless from 0.

    Shard sizes differ by at most one row, the larger ones first. Every row is placed, whatever
    nulls it holds, and repeated rows are placed independently. With fewer rows than shards, or
    none, the last shards stay empty. The result depends on the rows and the seed alone.
    """
    if not 0 < shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"shards must be between 1 and {MAX_MATRIX_CELLS}")
    wanted = max(MIN_PARTITIONS, rows.count() // ROWS_PER_PARTITION)
    partitions = min(wanted, MAX_MATRIX_CELLS // shards)
    hashed = pack_with_random_keys(rows, seed).withColumnRenamed("key", "hash")
    dealt = hashed.withColumn("partition", F.pmod("hash", F.lit(partitions)))

    matrix = F.broadcast(_build_shard_boundaries(dealt, shards, seed))
    sent = _with_shard(
        _permute_within_partitions(dealt).join(matrix, "partition"), shards
    )
    arrived = sent.withColumn("key", F.xxhash64(F.lit(seed), "partition", "rank"))
    totals = compute_range_totals(arrived, "shard", "key", F.lit(1))
    placed = with_prefix_sums(arrived, totals, "shard", "key", F.lit(1))
    return unpack_rows(placed.withColumnRenamed("before", "slot"), "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new folder for each shard, whose files hold the slots in the order of their names."""
    in_order = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(path)


def communication_matrix(sizes: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """How many rows each partition of these sizes sends to each shard."""
    random = np.random.default_rng(seed % 2**64)
    each, extra = divmod(sum(sizes), shards)
    room = [each + (shard < extra) for shard in range(shards)]
    matrix = np.zeros((len(sizes), shards), np.int64)
    for partition, unsent in enumerate(sizes):
        later_room = sum(room)
        for shard in range(shards):
            later_room -= room[shard]
            sent = _sample_hypergeometric(random, room[shard], later_room, unsent)
            matrix[partition, shard] = sent
            room[shard] -= sent
            unsent -= sent
    return matrix


def _sample_hypergeometric(
    random: np.random.Generator, good: int, bad: int, draws: int
) -> int:
    """The good ones among ``draws`` without replacement, from a population of any size."""
    if max(good, bad) < _NUMPY_POPULATION_LIMIT:
        return int(random.hypergeometric(good, bad, draws))
    # By Hoeffding's bound, less than 1e-21 of the probability lies beyond this reach.
    mean = draws * good // (good + bad)
    reach = 5 * math.isqrt(draws) + 6
    counts = np.arange(
        max(0, draws - bad, mean - reach), min(draws, good, mean + reach) + 1
    )
    k = counts[:-1].astype(float)
    ratios = (good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1))
    log_mass = np.append(0.0, np.cumsum(np.log(ratios)))
    mass = np.exp(log_mass - log_mass.max())
    return int(random.choice(counts, p=mass / mass.sum()))


def _build_shard_boundaries(dealt: DataFrame, shards: int, seed: int) -> DataFrame:
    """For each ``partition``, the ranks at which its run for each shard ``ends``."""
    sizes = dict(sorted(dealt.groupBy("partition").count().collect()))
    ends = (
        communication_matrix(list(sizes.values()), shards, seed).cumsum(axis=1).tolist()
    )
    table = [
        {"partition": name, "ends": row} for name, row in zip(sizes, ends, strict=True)
    ]
    schema = "array<struct<partition: bigint, ends: array<bigint>>>"
    literal = F.from_json(F.lit(json.dumps(table)), schema)
    return dealt.sparkSession.range(1, numPartitions=1).select(F.inline(literal))


def _permute_within_partitions(dealt: DataFrame) -> DataFrame:
    """Add a random ``rank`` within the partition. Equal rows are numbered to part them."""
    copy = F.row_number().over(Window.partitionBy("partition", "hash").orderBy("hash"))
    numbered = dealt.repartition("partition").withColumn("copy", copy)
    shuffled = Window.partitionBy("partition").orderBy(F.xxhash64("hash", "copy"))
    return numbered.withColumn("rank", F.row_number().over(shuffled) - 1).drop(
        "hash", "copy"
    )


def _with_shard(ranked: DataFrame, shards: int) -> DataFrame:
    """Find the run that holds the row's rank, by binary search in ``ends``."""
    shard = F.col("shard")
    ranked = ranked.withColumn("shard", F.lit(0))
    for bit in reversed(range((shards - 1).bit_length())):
        passed = F.get("ends", shard + (2**bit - 1)) <= F.col("rank")
        ranked = ranked.withColumn(
            "shard", F.when(passed, shard + 2**bit).otherwise(shard)
        )
    return ranked.drop("ends")
