"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from casemill.queries import dashboards
from tests.support import connect_duckdb


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.1")


def test_approx_distinct_victims_is_within_five_percent(spark, folder):
    exact = connect_duckdb(folder).sql(
        """SELECT coalesce(a, 'all'), coalesce(y, 'all'), count(*), count(DISTINCT victid)
        FROM (SELECT areaid::TEXT AS a, year(dateocc)::TEXT AS y, victid FROM stored_reports)
        WHERE victid <> 0 AND y IS NOT NULL
        GROUP BY CUBE (a, y)"""
    )
    estimates = dashboards.approx_distinct_victims(spark, folder).collect()
    for estimate, exact_row in zip(
        sorted(estimates), sorted(exact.fetchall()), strict=True
    ):
        assert estimate[:3] == exact_row[:3]
        assert estimate.victims == pytest.approx(exact_row[3], rel=0.05, abs=2)


def test_approx_delay_quantiles_are_within_rank_error_bound(spark, folder):
    exact = connect_duckdb(folder).sql(
        """SELECT areaid, year(dateocc), list_sort(list(daterptd - dateocc))
        FROM stored_reports WHERE daterptd >= dateocc GROUP BY ALL"""
    )
    estimates = dashboards.approx_delay_quantiles(spark, folder).collect()
    for estimate, (*group_key, delays) in zip(
        sorted(estimates), sorted(exact.fetchall()), strict=True
    ):
        assert estimate[:3] == (*group_key, len(delays))
        tolerance = 0.002 * len(delays) + 1
        for quantile, days in zip((0.5, 0.9, 0.99), estimate[3:], strict=True):
            min_rank = bisect_left(delays, days) + 1
            max_rank = bisect_right(delays, days)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(delays)
                <= max_rank + tolerance
            )
