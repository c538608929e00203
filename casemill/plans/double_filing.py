"""Detect duplicate incidents filed under different report numbers, which an upsert cannot catch.

Two reports match if they have the same victim, date and address (the *scene*, used as the blocking
key), share an offence, and are close in time. A scene can contain any number of reports, so
matches are counted by ranking rather than by pairwise comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.execution import materialize, materialize_counted
from casemill.functions.calendar import is_valid_time, minute_of_day
from casemill.functions.reports import normalized_address
from casemill.operators.sequences import with_predecessor
from casemill.operators.skew import MAX_KEY_ROWS, lookup_join, salted_join

MAX_COMBINED_OFFENCES = 8


def double_filed_reports(
    reports: DataFrame,
    links: DataFrame,
    tolerance_minutes: int = 30,
    max_combined_offences: int = MAX_COMBINED_OFFENCES,
) -> DataFrame:
    """Return reports matching lower-numbered ones, with the match count and ``original_dr_no``."""
    is_oversized = F.size("codes") > max_combined_offences
    candidates, oversized_count = materialize_counted(
        _find_duplicate_candidates(reports, links), "filings", F.count_if(is_oversized)
    )
    matches = _count_matches_by_rank(
        candidates.filter(~is_oversized), tolerance_minutes
    )
    if oversized_count:
        flagged = candidates.withColumn("is_sprawling", is_oversized)
        matches = matches.unionByName(
            _count_matches_pairwise(flagged, tolerance_minutes)
        )
    return matches.groupBy("dr_no").agg(
        F.min("original").alias("original_dr_no"), F.sum("matches").alias("matches")
    )


def _find_duplicate_candidates(reports: DataFrame, links: DataFrame) -> DataFrame:
    """Return the few reports that share a scene, with their minute of day and offence codes."""
    scene_keys = ["victid", "dateocc", "address"]
    time = F.col("timeocc")
    eligible = (
        reports.filter((F.col("victid") != 0) & is_valid_time(time))
        .withColumns({"address": normalized_address(), "minute": minute_of_day(time)})
        .select("dr_no", "minute", *scene_keys)
        .dropna(subset=scene_keys)
    )
    scenes = eligible.groupBy(*scene_keys).agg(
        F.min("dr_no").alias("scene"), F.count("*").alias("count")
    )
    shared_scenes = materialize(scenes.filter(F.col("count") > 1), "scenes")
    return (
        lookup_join(eligible, shared_scenes, scene_keys, counts=shared_scenes)
        .join(links, "dr_no")
        .groupBy("dr_no", "scene", "minute")
        .agg(F.sort_array(F.collect_set("crmcd")).alias("codes"))
    )


def _count_matches_by_rank(candidates: DataFrame, tolerance_minutes: int) -> DataFrame:
    """Return signed inclusion-exclusion terms that sum to each report's match count.

    Within a scene, each offence combination and observed minute (the anchor) defines a group: the
    reports with that combination within ``tolerance_minutes`` of the anchor. A report's rank in a
    group anchored at its own minute gives the number of lower-numbered reports in that group.
    """
    codes = F.col("codes")
    masks = F.sequence(F.lit(1), F.pow(2, F.size(codes)).cast("int") - 1)
    combination = F.filter(codes, lambda _, i: F.getbit("mask", i) == 1)
    combinations = candidates.withColumn("mask", F.explode(masks)).select(
        "dr_no", "scene", "minute", combination.alias("combination")
    )

    # The tolerance window around an anchor spans at most two time buckets of this size.
    bucket_size = max(2 * tolerance_minutes, 1)
    anchor = F.col("anchor")
    buckets = F.sequence(
        *(
            F.floor((anchor + offset) / bucket_size)
            for offset in (-tolerance_minutes, tolerance_minutes)
        )
    )
    groups = combinations.select(
        "scene", "combination", F.col("minute").alias("anchor")
    ).distinct()
    group_members = salted_join(
        groups.withColumn("stretch", F.explode(buckets)),
        combinations.withColumn("stretch", F.floor(F.col("minute") / bucket_size)),
        ["scene", "combination", "stretch"],
        max_rows=MAX_KEY_ROWS,
    ).filter(F.abs(F.col("minute") - anchor) <= tolerance_minutes)

    ranked = with_predecessor(group_members, groups.columns, ["dr_no"])
    sign = F.when(F.size("combination") % 2 == 1, 1).otherwise(-1)
    return ranked.filter((F.col("minute") == anchor) & (F.col("nth") > 1)).select(
        "dr_no",
        F.col("earliest.dr_no").alias("original"),
        (sign * (F.col("nth") - 1)).alias("matches"),
    )


def _count_matches_pairwise(candidates: DataFrame, tolerance_minutes: int) -> DataFrame:
    """Return the matches involving a report with too many offences to enumerate combinations.

    A record has at most four offences, so such a report only results from many corrections. It is
    compared only with reports in the same scene that share an offence and fall in the same or an
    adjacent time bucket.
    """
    bucket = F.floor(F.col("minute") / (tolerance_minutes + 1))
    by_offence = candidates.withColumn("code", F.explode("codes"))
    other = F.struct("*").alias("other")
    other_reports = by_offence.select("scene", "code", bucket.alias("stretch"), other)
    nearby_buckets = F.explode(F.sequence(bucket - 1, bucket + 1))
    oversized = by_offence.filter("is_sprawling").withColumn("stretch", nearby_buckets)
    dr_no_columns = ("dr_no", "other.dr_no")
    return (
        salted_join(oversized, other_reports, ["scene", "code", "stretch"])
        .filter(~F.col("other.is_sprawling") | (F.col("other.dr_no") < F.col("dr_no")))
        .filter(F.abs(F.col("minute") - F.col("other.minute")) <= tolerance_minutes)
        .filter(F.col("code") == F.array_min(F.array_intersect("codes", "other.codes")))
        .select(
            F.greatest(*dr_no_columns).alias("dr_no"),
            F.least(*dr_no_columns).alias("original"),
            F.lit(1).alias("matches"),
        )
    )
