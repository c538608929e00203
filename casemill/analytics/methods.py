"""Modus operandi analysis based on the method codes in reports."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.execution import materialize, materialize_counted
from casemill.functions.reports import method_codes
from casemill.operators.itemsets import frequent_itemsets, find_similar_sets
from casemill.operators.ranking import top_per_group


def profile_offence_methods(
    reports: DataFrame, links: DataFrame, k: int = 5
) -> DataFrame:
    """Return each offence's top ``k`` methods and their share of its reports with method codes."""
    offence_methods = links.join(reports, "dr_no").select(
        "crmcd", F.posexplode(method_codes()).alias("index", "mocode")
    )
    # Each report has exactly one code at index 0, so counting those rows gives the report count.
    counts = offence_methods.groupBy("crmcd", "mocode").agg(
        F.count("*").alias("reports"), F.count_if(F.col("index") == 0).alias("as_first")
    )
    counts = materialize(counts, "method-counts")
    totals = counts.groupBy("crmcd").agg(F.sum("as_first").alias("total"))
    share = (F.col("reports") / F.col("total")).alias("share")
    return (
        top_per_group(counts, ["crmcd"], [F.desc("reports"), "mocode"], k)
        .join(totals, "crmcd")
        .select("crmcd", "mocode", "position", "reports", share)
    )


def find_frequent_method_sets(
    reports: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_reports: int = 5,
    max_size: int = 5,
) -> DataFrame:
    """Find frequent itemsets of two or more method codes among reports with at least one code."""
    code_sets = reports.groupBy(method_codes().alias("items")).agg(
        F.count("*").alias("weight")
    )
    baskets, total = materialize_counted(
        code_sets, "method-sets", F.sum(F.when(F.size("items") > 0, F.col("weight")))
    )
    min_count = max(min_reports, math.ceil(total * min_support))
    itemsets = frequent_itemsets(baskets, min_count, max_size)
    return itemsets.filter(F.col("size") >= 2).select(
        F.col("itemset").alias("mocodes"),
        F.col("size").alias("set_size"),
        F.col("weight").alias("reports"),
        F.try_divide("weight", F.lit(total)).alias("support"),
    )


def similar_method_reports(
    reports: DataFrame,
    days: int = 30,
    min_codes: int = 4,
    threshold: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Find report pairs with similar method codes in the same area and at most ``days`` apart."""
    code_sets = reports.filter(
        F.col("dateocc").isNotNull() & (F.col("areaid") != 0)
    ).select(
        F.col("dr_no").alias("id"),
        "areaid",
        F.unix_date("dateocc").alias("day"),
        method_codes().alias("items"),
    )
    pairs = find_similar_sets(code_sets, ["areaid"], days, min_codes, threshold)
    return pairs.toDF("dr_no_a", "dr_no_b", "similarity")
