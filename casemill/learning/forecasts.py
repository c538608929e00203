"""Top-down forecasts of report counts.

A single area or grid cell is too sparse to estimate seasonality, so trend and seasonality are
fitted citywide. The city forecast is then allocated by each location's recent share of reports.
Shares are averaged across periods so that a single outlier week cannot dominate.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.analytics.hotspots import count_reports_by_cell
from casemill.execution import materialize
from casemill.functions.calendar import quarter_index, weeks_since
from casemill.functions.geo import CELL_COLUMNS, CELL_DEGREES
from casemill.learning.features import EvaluationResult

log = logging.getLogger(__name__)

WEEKS_PER_YEAR = 365.25 / 7

# Prior standard deviation of the annual trend and each seasonal Fourier term, on the log scale.
PRIOR_STDDEV = 0.1
# Candidate windows for the current level, and the level-shift threshold in standard errors.
LEVEL_WINDOW_WEEKS = (8, 14, 26, 52)
LEVEL_TOLERANCE = 3.5
CELL_HALF_LIFE_QUARTERS = 5

BASELINE_WEEKS = 52
BASELINE_QUARTERS = 15


def area_weekly_forecast(
    reports: DataFrame, first_monday: date, weeks: int = 12
) -> EvaluationResult:
    """Forecast weekly report counts per area from ``first_monday``, using only earlier reports.

    Each row includes the ``actual`` count. The baseline is the area's prior-year weekly mean.
    """
    week, count = F.col("week"), F.col("reports")
    in_range = reports.filter(F.col("dateocc") < first_monday + timedelta(weeks=weeks))
    counts = in_range.groupBy("areaid", _weeks_since(first_monday)).agg(
        F.count("*").alias("reports")
    )
    counts = materialize(counts, "weekly-counts")

    city_totals = F.lit(forecast_city(counts, weeks).tolist())
    baseline = (
        F.sum(F.when(week >= -BASELINE_WEEKS, count).otherwise(0)) / BASELINE_WEEKS
    )
    recency_weight = F.when(
        week >= -BASELINE_WEEKS, 2 + week / BASELINE_WEEKS
    ).otherwise(0)
    forecasts = (
        _compute_recency_weighted_shares(
            counts, ["areaid"], "week", recency_weight, baseline
        )
        .select("*", F.posexplode(city_totals).alias("week", "city"))
        .join(counts, ["areaid", "week"], "left")
        .select(
            "areaid",
            F.date_add(F.lit(first_monday), week * 7).alias("week_start"),
            F.coalesce(count, F.lit(0)).alias("actual"),
            (F.col("share") * F.col("city")).alias("forecast"),
            "baseline",
        )
    )
    return _evaluate_forecasts(forecasts)


def hotspot_forecast(
    reports: DataFrame, quarter_start: date, degrees: float = CELL_DEGREES
) -> EvaluationResult:
    """Forecast report counts per grid cell for the calendar quarter starting on ``quarter_start``.

    Each row includes the ``actual`` count. The baseline is the cell's mean over prior quarters.
    """
    quarter = F.col("quarter")
    count = F.col("reports")
    quarter_offset = quarter_index(F.col("dateocc")) - quarter_index(
        F.lit(quarter_start)
    )
    period_cols = (quarter_offset.alias("quarter"), _weeks_since(quarter_start))
    counts = count_reports_by_cell(
        reports.filter(quarter_offset <= 0), degrees, *period_cols
    )
    counts = materialize(counts, "cell-counts")

    city_total = float(forecast_city(counts, weeks=13).mean() * WEEKS_PER_YEAR / 4)
    baseline = (
        F.sum(F.when(quarter >= -BASELINE_QUARTERS, count).otherwise(0))
        / BASELINE_QUARTERS
    )
    actuals = (
        counts.filter(quarter == 0)
        .groupBy(*CELL_COLUMNS)
        .agg(F.sum(count).alias("actual"))
    )
    recency_weight = F.pow(2.0, quarter / CELL_HALF_LIFE_QUARTERS)
    forecasts = (
        _compute_recency_weighted_shares(
            counts, CELL_COLUMNS, "quarter", recency_weight, baseline
        )
        .join(actuals, list(CELL_COLUMNS), "left")
        .fillna({"actual": 0})
        .select(
            *CELL_COLUMNS,
            "actual",
            (F.col("share") * city_total).alias("forecast"),
            "baseline",
        )
    )
    return _evaluate_forecasts(forecasts)


def forecast_city(counts: DataFrame, weeks: int) -> np.ndarray:
    """Forecast citywide ``reports`` totals from week 0 onward, using rows with negative ``week``.

    Trend and seasonality are fitted on every week since the first report, with missing weeks filled
    with 0. Recent weeks set the level. Only one total per week is collected to the driver.
    """
    totals = (
        counts.filter(F.col("week") < 0).groupBy("week").agg(F.sum("reports")).collect()
    )
    if not totals:
        return np.zeros(weeks)
    observed_weeks, report_counts = np.array(totals).T
    past_weeks = np.arange(observed_weeks.min(), 0)
    observed = np.bincount(
        observed_weeks - past_weeks[0], report_counts, len(past_weeks)
    )

    coefficients = _fit_poisson(_build_design_matrix(past_weeks), observed)
    fitted, forecast = (
        np.exp(_build_design_matrix(w) @ coefficients)
        for w in (past_weeks, np.arange(weeks))
    )
    return forecast * _estimate_current_level(observed / fitted)


def _estimate_current_level(ratios: np.ndarray) -> float:
    """Average over the longest trailing window consistent with all shorter ones (Lepski's rule).

    Noise variance is estimated from first differences, which are robust to a level shift.
    """
    last_year = ratios[-LEVEL_WINDOW_WEEKS[-1] :]
    variance = np.sum(np.diff(last_year) ** 2) / (2 * len(last_year))
    lower, upper, level = -np.inf, np.inf, 0.0
    for weeks in LEVEL_WINDOW_WEEKS:
        if not lower <= last_year[-weeks:].mean() <= upper:
            break
        level = last_year[-weeks:].mean()
        margin = LEVEL_TOLERANCE * np.sqrt(variance / weeks)
        lower = max(lower, level - margin)
        upper = min(upper, level + margin)
    return level


def _build_design_matrix(weeks: np.ndarray) -> np.ndarray:
    """Build a design matrix with intercept, trend and seasonal Fourier terms.

    The trend is damped with arcsinh so that an outlier date in the distant past cannot distort it.
    """
    years = weeks / WEEKS_PER_YEAR
    fourier_terms = [
        fn(2 * np.pi * order * years) for order in (1, 2) for fn in (np.sin, np.cos)
    ]
    return np.column_stack([np.ones_like(years), np.arcsinh(years), *fourier_terms])


def _fit_poisson(
    design: np.ndarray, counts: np.ndarray, iterations: int = 30
) -> np.ndarray:
    """Fit a Poisson regression by Newton's method, with a Gaussian prior on all but the intercept.

    The likelihood is downweighted by the overdispersion of quarterly residuals. A short, incomplete
    or noisy history therefore shrinks trend and seasonality toward zero, with no minimum length.
    """
    prior_precision = np.diag([0, *[PRIOR_STDDEV**-2] * (design.shape[1] - 1)])
    quarter_starts = np.arange(0, len(counts), 13)
    coefficients = np.zeros(design.shape[1])
    coefficients[0] = np.log(counts.mean())
    for _ in range(iterations):
        expected = np.exp(design @ coefficients)
        residuals, fitted = (
            np.add.reduceat(x, quarter_starts) for x in (counts - expected, expected)
        )
        dispersion = max(
            1, np.average(residuals**2 / fitted, weights=2 * fitted + residuals)
        )
        hessian = design.T * expected @ design / dispersion + prior_precision
        gradient = (
            design.T @ (counts - expected) / dispersion - prior_precision @ coefficients
        )
        coefficients += np.linalg.solve(hessian, gradient).clip(-1, 1)
    return coefficients


def _weeks_since(start: date) -> Column:
    return weeks_since(F.col("dateocc"), start).alias("week")


def _compute_recency_weighted_shares(
    counts: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    weight: Column,
    baseline: Column,
) -> DataFrame:
    """Compute each group's weighted mean ``share`` of reports over past (negative) periods."""
    history = counts.filter(F.col(period_col) < 0)
    period_totals = history.groupBy(period_col).agg(F.sum("reports").alias("total"))
    period_totals = period_totals.withColumn("weight", weight)
    weighted_sum = F.sum(F.col("weight") * F.col("reports") / F.col("total"))
    share = F.try_divide("weighted", period_totals.agg(F.sum("weight")).scalar())
    return (
        history.join(period_totals, period_col)
        .groupBy(*group_cols)
        .agg(weighted_sum.alias("weighted"), baseline.alias("baseline"))
        .withColumn("share", F.coalesce(share, F.lit(0.0)))
    )


def _evaluate_forecasts(forecasts: DataFrame) -> EvaluationResult:
    forecasts = materialize(forecasts, "forecasts")
    metrics = forecasts.agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mean_absolute_error"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias(
            "baseline_mean_absolute_error"
        ),
    ).first()
    log.info("mean absolute error: %s for the forecast, %s for the baseline", *metrics)
    return EvaluationResult(forecasts.drop("baseline"), metrics.asDict())
