"""Models trained on the warehouse snapshot. They log evaluation metrics for the holdout period.

Models are saved to ``model_path``, which must be a new directory, or by default to temporary
scratch space.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casemill.execution import new_scratch_path
from casemill.learning import (
    arrests,
    forecasts,
    nowcasts,
    offence_codes,
    outliers,
    themes,
)
from casemill.queries.data_folder import DataFolder

HELD_OUT_YEAR = date(2023, 1, 1)
HELD_OUT_QUARTER = date(2023, 10, 1)
HELD_OUT_WEEKS = date(2023, 10, 9)


def arrest_likelihood(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HELD_OUT_YEAR,
    model_path: str | None = None,
) -> DataFrame:
    """Return the arrest probability and actual outcome of each report from ``cutoff`` onwards."""
    data = DataFolder(spark, data_dir)
    model_path = model_path or new_scratch_path(spark, "arrest-model")
    return arrests.predict_arrest_probability(
        data.reports, data.links, cutoff, model_path
    ).predictions


def suggest_offence_codes(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HELD_OUT_YEAR,
    model_path: str | None = None,
) -> DataFrame:
    """Suggest an offence for each report that is undated, unlinked or from ``cutoff`` onwards."""
    data = DataFolder(spark, data_dir)
    model_path = model_path or new_scratch_path(spark, "offence-model")
    result = offence_codes.suggest_offence_codes(
        data.reports, data.links, cutoff, model_path
    )
    return result.predictions


def area_weekly_forecast(
    spark: SparkSession, data_dir: str, first_monday: date = HELD_OUT_WEEKS
) -> DataFrame:
    """Return forecast and actual report counts per area for twelve weeks."""
    reports = DataFolder(spark, data_dir).reports
    return forecasts.area_weekly_forecast(reports, first_monday).predictions


def hotspot_forecast(
    spark: SparkSession, data_dir: str, quarter_start: date = HELD_OUT_QUARTER
) -> DataFrame:
    """Return forecast and actual report counts per grid cell for one quarter."""
    reports = DataFolder(spark, data_dir).reports
    return forecasts.hotspot_forecast(reports, quarter_start).predictions


def late_report_nowcast(
    spark: SparkSession, data_dir: str, cutoff: date = HELD_OUT_WEEKS
) -> DataFrame:
    """Estimate the reports not yet filed per area for the twelve weeks before ``cutoff``."""
    return nowcasts.nowcast_late_reports(
        DataFolder(spark, data_dir).reports, cutoff
    ).predictions


def method_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reports into themes by method, premises, weapon and time."""
    return themes.cluster_method_themes(DataFolder(spark, data_dir).reports)


def unusual_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each report is for its offence. High scores may indicate miscoding."""
    data = DataFolder(spark, data_dir)
    return outliers.score_outliers(data.reports, data.links)
