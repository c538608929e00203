"""Tests that evaluate models against simple baselines on held-out reports and on synthetic patterns."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from casemill.learning.arrests import predict_arrest_probability
from casemill.learning.forecasts import (
    area_weekly_forecast,
    forecast_city,
    hotspot_forecast,
)
from casemill.learning.nowcasts import nowcast_late_reports
from casemill.learning.offence_codes import suggest_offence_codes
from casemill.learning.outliers import score_outliers
from casemill.learning.themes import cluster_method_themes
from casemill.queries.data_folder import DataFolder
from casemill.queries.models import HELD_OUT_QUARTER, HELD_OUT_WEEKS, HELD_OUT_YEAR
from tests.builders import make_df, links, reports
from tests.support import assert_same_rows, connect_duckdb, collect_rows

LATER_DATES = {"dateocc": date(2023, 6, 1), "daterptd": date(2023, 6, 2)}
FORECASTS = [
    (area_weekly_forecast, HELD_OUT_WEEKS),
    (hotspot_forecast, HELD_OUT_QUARTER),
]


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data(request, spark, data_root):
    return DataFolder(spark, str(data_root / request.param))


def exact_roc_auc(scores):
    positive_ranks = scores["probability"].rank()[scores["arrested"]]
    positives = len(positive_ranks)
    negatives = len(scores) - len(positive_ranks)
    return (positive_ranks.sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_arrest_model_auc_matches_or_beats_offence_only_baseline(data, tmp_path):
    baseline = connect_duckdb(data.path).sql(f"""WITH cases AS (
            SELECT dr_no, dateocc < '{HELD_OUT_YEAR}' AS is_past, min(crmcd) AS code,
                statusid IS NOT DISTINCT FROM 'AR' AS arrested
            FROM stored_reports LEFT JOIN stored_report_crimes USING (dr_no) GROUP BY ALL
        ),
        shares AS (SELECT code, avg(arrested::INT) AS share FROM cases WHERE is_past GROUP BY code)
        SELECT arrested,
            coalesce(share, (SELECT avg(arrested::INT) FROM cases WHERE is_past)) AS probability
        FROM cases LEFT JOIN shares USING (code) WHERE NOT is_past""")
    result = predict_arrest_probability(
        data.reports, data.links, HELD_OUT_YEAR, str(tmp_path / "model")
    )
    auc = exact_roc_auc(result.predictions.toPandas())
    assert auc >= exact_roc_auc(baseline.df()) - 0.01
    assert result.metrics["area_under_roc"] == pytest.approx(auc, abs=1e-3)


def test_suggestion_hit_rate_is_at_least_triple_most_frequent_offence_baseline(
    data, tmp_path
):
    [(_, baseline_hits)] = (
        connect_duckdb(data.path)
        .sql(
            f"""SELECT count(*) FILTER (dateocc < '{HELD_OUT_YEAR}') AS seen, count(*) - seen
            FROM stored_reports JOIN stored_report_crimes USING (dr_no)
            GROUP BY crmcd ORDER BY seen DESC, crmcd LIMIT 1"""
        )
        .fetchall()
    )
    model_path = str(tmp_path / "model")
    result = suggest_offence_codes(data.reports, data.links, HELD_OUT_YEAR, model_path)
    assert result.predictions.where("is_hit").count() >= 3 * baseline_hits
    assert PipelineModel.load(model_path).stages


def assert_forecasts_comparable_to_baseline(reports_df):
    history = (
        reports_df.select("dateocc", "areaid", "lat", "lon")
        .dropna(subset="dateocc")
        .toPandas()
    )
    history[["cell_y", "cell_x"]] = (history[["lat", "lon"]] * 1e4).round() // 100
    baselines = [
        (["areaid"], HELD_OUT_WEEKS - timedelta(weeks=52), 52),
        (["cell_y", "cell_x"], date(2020, 1, 1), 15),
    ]
    for (forecast, holdout_start), (group_cols, history_start, periods) in zip(
        FORECASTS, baselines, strict=True
    ):
        train_pdf = history[
            (history.dateocc >= history_start) & (history.dateocc < holdout_start)
        ]
        means = (train_pdf.groupby(group_cols).size() / periods).rename("baseline")
        result = forecast(reports_df, holdout_start)
        eval_pdf = (
            result.predictions.toPandas()
            .join(means, on=group_cols)
            .fillna({"baseline": 0})
        )
        model_mae, baseline_mae = (
            (eval_pdf[c] - eval_pdf.actual).abs().mean()
            for c in ("forecast", "baseline")
        )
        assert model_mae <= 1.1 * baseline_mae
        assert list(result.metrics.values()) == pytest.approx([model_mae, baseline_mae])


def make_weekly_reports(spark, counts):
    """Build reports with the given weekly counts. The last twelve weeks are held out."""
    week_starts = (
        HELD_OUT_WEEKS + timedelta(weeks=n) for n in range(12 - len(counts), 12)
    )
    days = (
        week_start
        for week_start, count in zip(week_starts, counts, strict=True)
        for _ in range(count)
    )
    return reports(spark, *({"dateocc": day} for day in days))


def test_forecasts_match_or_beat_historical_mean_baseline(data):
    assert_forecasts_comparable_to_baseline(data.reports)


@pytest.mark.parametrize(
    "counts",
    [
        [40] * 156 + [0] * 52,
        [40] * 130 + [0] * 78,
        [80, 0] * 104,
        [40] * 100 + [0] * 70 + [40] * 38,
    ],
    ids=["stopped", "stopped long ago", "alternating", "long gap"],
)
def test_empty_weeks_count_as_zero(spark, counts):
    assert_forecasts_comparable_to_baseline(make_weekly_reports(spark, counts))


def test_city_forecast_is_stable_across_history_lengths_and_uses_full_history(spark):
    def forecast_next_week(counts):
        rows = enumerate(counts, -len(counts))
        return forecast_city(make_df(spark, "week int, reports bigint", rows), weeks=1)[
            0
        ]

    rising_counts = [10 + week // 5 for week in range(300)]
    forecast_103w, forecast_104w, forecast_300w = (
        forecast_next_week(rising_counts[-weeks:]) for weeks in (103, 104, 300)
    )
    assert forecast_103w == pytest.approx(forecast_104w, rel=0.01)
    assert (forecast_103w, forecast_300w) == pytest.approx((70, 70), rel=0.25)
    assert forecast_next_week([500, *rising_counts[1:]]) != pytest.approx(forecast_300w)


def test_nowcast_is_comparable_to_scaling_baseline_and_uses_only_filed_reports(data):
    lags = connect_duckdb(data.path).sql(
        f"""SELECT datediff('week', date_trunc('week', dateocc), date_trunc('week', daterptd)) lag
        FROM stored_reports WHERE dateocc <= daterptd AND daterptd < '{HELD_OUT_WEEKS}'"""
    )
    lag_cdf = lags.df().lag.value_counts(normalize=True).sort_index().cumsum()
    result = nowcast_late_reports(data.reports, HELD_OUT_WEEKS)
    eval_pdf = result.predictions.toPandas()
    ages_in_weeks = [
        (HELD_OUT_WEEKS - week_start).days // 7 - 1
        for week_start in eval_pdf.week_start
    ]
    estimates = (eval_pdf.estimate, eval_pdf.known / lag_cdf[ages_in_weeks].to_numpy())
    model_rmse, baseline_rmse = (
        ((estimate - eval_pdf.actual) ** 2).mean() ** 0.5 for estimate in estimates
    )
    assert (eval_pdf.estimate >= eval_pdf.known).all() and len(
        eval_pdf
    ) == 12 * eval_pdf.areaid.nunique()
    assert model_rmse <= 1.1 * baseline_rmse
    assert list(result.metrics.values()) == pytest.approx([model_rmse, baseline_rmse])

    filed_df = data.reports.where(F.col("daterptd") < HELD_OUT_WEEKS)
    filed_only_result = nowcast_late_reports(filed_df, HELD_OUT_WEEKS)
    assert_same_rows(
        *(
            collect_rows(nowcast.predictions.drop("actual"))
            for nowcast in (result, filed_only_result)
        )
    )


def test_rarest_token_in_large_vocabulary_can_determine_suggestion(spark, tmp_path):
    common_token_rows = [
        {"mocodes": " ".join(f"m{n}-{i}" for i in range(700))} for n in range(100)
    ] * 2
    reports_df = reports(
        spark,
        LATER_DATES | {"mocodes": "rare"},
        {"mocodes": "rare"},
        {},
        {},
        *common_token_rows,
    )
    links_df = links(
        spark, (2, 310), (3, 620), (4, 620), *((n, 510) for n in range(5, 205))
    )
    result = suggest_offence_codes(
        reports_df, links_df, HELD_OUT_YEAR, str(tmp_path / "model")
    )
    assert collect_rows(result.predictions, "suggested_crmcd") == [(310,)]


@pytest.mark.parametrize(("forecast", "start"), FORECASTS)
def test_forecast_has_no_future_data_leakage(spark, data_root, forecast, start):
    reports_df = DataFolder(spark, str(data_root / "sf0.01")).reports
    with_future, without_future = (
        collect_rows(forecast(input_df, start).predictions.drop("actual"))
        for input_df in (reports_df, reports_df.where(F.col("dateocc") < start))
    )
    assert_same_rows(with_future, without_future)


def test_arrest_model_has_no_label_leakage_and_handles_unseen_codes(spark, tmp_path):
    train_rows = [{"statusid": "AR", "weaponid": 400}, {}] * 20
    holdout_rows = [
        LATER_DATES | {"statusid": "AR"},
        LATER_DATES,
        LATER_DATES | {"weaponid": 400, "premisid": 999},
    ]
    reports_df = reports(spark, *holdout_rows, *train_rows)
    result = predict_arrest_probability(
        reports_df, links(spark, (3, 1)), HELD_OUT_YEAR, str(tmp_path / "model")
    )
    arrested_score, open_score, armed_score = (
        row[-1] for row in collect_rows(result.predictions)
    )
    assert 0 < arrested_score == open_score < 0.5 < armed_score < 1


def test_offence_suggestions_have_no_label_leakage(spark, tmp_path):
    burglary = {"mocodes": "01 02"}
    theft = {"mocodes": "03"}
    reports_df = reports(
        spark,
        burglary,
        theft,
        LATER_DATES | burglary,
        theft,
        LATER_DATES | {"mocodes": "99"},
    )
    links_df = links(spark, (1, 310), (2, 510), (3, 510), (5, 777))
    result = suggest_offence_codes(
        reports_df, links_df, HELD_OUT_YEAR, str(tmp_path / "model")
    )
    miscoded, unlinked, unseen = collect_rows(result.predictions)
    assert (miscoded, unlinked) == ((3, 310, 1, False), (4, 510, 0, False))
    assert unseen[1] in (310, 510)


def test_clustering_separates_synthetic_themes(spark):
    rng = Random(1)
    synthetic_rows = [
        {"premisid": n % 3, "mocodes": f"a{n % 3} b{n % 3} noise{rng.randrange(4)}"}
        for n in range(1, 121)
    ]
    themes = cluster_method_themes(reports(spark, *synthetic_rows), themes=3).collect()
    assert len({row.theme_id for row in themes}) == 3
    assert all(f"premises={row.dr_no % 3}" in row.theme for row in themes)


def test_miscoded_report_has_highest_outlier_score(spark):
    shootings = [{"weaponid": 400}] * 40
    thefts = [{}] * 40
    links_df = links(
        spark, (1, 510), *((n, 230 if n <= 40 else 510) for n in range(2, 81))
    )
    scores_df = score_outliers(reports(spark, *shootings, *thefts), links_df)
    top, second = scores_df.orderBy(F.desc("score")).take(2)
    assert (top.dr_no, top.unusual_trait, top.unusual_value) == (1, "weapon", "400")
    assert top.score > 2 > 0.5 > second.score
