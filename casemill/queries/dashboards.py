"""Dashboard metrics from the warehouse snapshot: volumes, trends, offences, methods and victims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemill.analytics import estimates, methods, offences, overview, trends, victims
from casemill.execution import new_scratch_path
from casemill.model.star import AREAS, CRIMES
from casemill.queries.data_folder import DataFolder
from casemill.sources.parquet_folders import write_table


def report_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalized dashboard table, with one row per report."""
    return overview.report_view(DataFolder(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures in one row."""
    return overview.kpi_summary(DataFolder(spark, data_dir).reports)


def area_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank areas by report count."""
    data = DataFolder(spark, data_dir)
    return overview.area_ranking(data.reports, data.read(AREAS))


def time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of reports by hour of day."""
    return overview.time_of_day_profile(DataFolder(spark, data_dir).reports)


def weekday_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekday-by-hour heat map per area for shift planning."""
    return overview.weekday_hour_grid(DataFolder(spark, data_dir).reports)


def dashboard_slices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a table of counts for every combination of dashboard filters."""
    slices = overview.dashboard_slices(DataFolder(spark, data_dir).reports)
    return write_table(slices, output or new_scratch_path(spark, "dashboard-slices"))


def period_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and weekly counts with the period-over-period change."""
    return trends.period_trend(DataFolder(spark, data_dir).reports)


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend direction and rate of change for each offence."""
    data = DataFolder(spark, data_dir)
    return trends.category_trend(data.reports, data.links, data.read(CRIMES))


def area_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's monthly and year-to-date counts with the previous year."""
    return trends.compute_area_year_over_year(DataFolder(spark, data_dir).reports)


def area_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when an area's count reached three times its trailing four-week mean."""
    return trends.area_daily_spikes(DataFolder(spark, data_dir).reports)


def top_crime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent offences."""
    data = DataFolder(spark, data_dir)
    return offences.top_crime_types(data.links, data.read(CRIMES))


def area_top_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's five most frequent offences, compared with the citywide baseline."""
    data = DataFolder(spark, data_dir)
    return offences.get_top_crimes_by_area(data.reports, data.links, data.read(CRIMES))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize counts and weapon use per offence, with class subtotals and a grand total."""
    data = DataFolder(spark, data_dir)
    return offences.category_summary(data.reports, data.links, data.read(CRIMES))


def status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize case outcomes and the arrest rate per offence and year."""
    data = DataFolder(spark, data_dir)
    return offences.summarize_outcomes(data.reports, data.links)


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the reporting delay in days for each offence."""
    data = DataFolder(spark, data_dir)
    return offences.summarize_reporting_delay(data.reports, data.links)


def offence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring offence pairs and their lift."""
    return offences.find_offence_pairs(DataFolder(spark, data_dir).links)


def offence_method_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common methods for each offence."""
    data = DataFolder(spark, data_dir)
    return methods.profile_offence_methods(data.reports, data.links)


def frequent_method_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to five method codes that co-occur in a report."""
    return methods.find_frequent_method_sets(DataFolder(spark, data_dir).reports)


def similar_method_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potentially related cases: same area, within 30 days, with near-identical methods."""
    return methods.similar_method_reports(DataFolder(spark, data_dir).reports)


def victim_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports by victim age, sex and descent within each offence class."""
    return victims.summarize_victim_demographics(
        DataFolder(spark, data_dir).typed_reports
    )


def repeat_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reports with a repeat victim and give the time since the previous incident."""
    return victims.repeat_victims(DataFolder(spark, data_dir).reports)


def approx_distinct_victims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a sketch per area and month, then estimate distinct victims from the sketches alone."""
    sketches = estimates.build_victim_sketches(DataFolder(spark, data_dir).reports)
    stored_sketches = write_table(
        sketches, output or new_scratch_path(spark, "victim-sketches")
    )
    return estimates.estimate_distinct_victims(stored_sketches)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the reporting delay per area and year."""
    return estimates.estimate_delay_quantiles(DataFolder(spark, data_dir).reports)
