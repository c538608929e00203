"""Audits that detect schema drift and outages across an archived feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemill.functions.calendar import time_bucket, interval_floor_div
from casemill.functions.text import underscored
from casemill.model.records import WIRE_FIELDS, Field, get_field_names

OUTAGE_THRESHOLD = timedelta(hours=3)


def profile_json_keys(
    lines: DataFrame, fields: Sequence[Field] = WIRE_FIELDS
) -> DataFrame:
    """Return the line count and first and last seen times of each top-level JSON key in the feed.

    Parsing silently ignores keys that are not in ``fields``, so an upstream rename causes
    undetected data loss. ``kind`` is ``expected``, ``unexpected``, or ``misspelled`` for a key that
    differs from a field only in case or punctuation.
    """
    key = F.col("json_key")
    expected_keys = get_field_names(fields)
    keys = F.array_distinct(F.json_object_keys("value"))
    kind = (
        F.when(key.isin(expected_keys), "expected")
        .when(underscored(key).isin(expected_keys), "misspelled")
        .otherwise("unexpected")
    )
    return (
        lines.select("received_at", F.explode(keys).alias("json_key"))
        .groupBy(key)
        .agg(
            kind.alias("kind"),
            F.count("*").alias("line_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def find_outages(
    lines: DataFrame, threshold: timedelta = OUTAGE_THRESHOLD
) -> DataFrame:
    """Return the gaps between consecutive lines that exceed ``threshold``.

    Such a gap cannot fit inside a time bucket of that length, so only one row per bucket is
    sorted: a few thousand per year, regardless of the number of lines.
    """
    buckets = lines.groupBy(time_bucket(F.col("received_at"), threshold)).agg(
        F.min("received_at").alias("resumed_at"), F.max("received_at").alias("last_at")
    )
    gap = F.col("resumed_at") - F.col("silent_since")
    gap_minutes = interval_floor_div(gap, timedelta(minutes=1))
    return (
        buckets.withColumn(
            "silent_since", F.lag("last_at").over(Window.orderBy("resumed_at"))
        )
        .filter(gap > F.lit(threshold))
        .select("silent_since", "resumed_at", gap_minutes.alias("minutes"))
    )
