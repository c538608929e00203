"""Tests for dashboard and audit queries against hand-computed results on synthetic reports."""

from __future__ import annotations

from datetime import date, datetime
from math import nan, sqrt

import pytest

from casemill.model.star import AREAS, CRIMES, STATUSES, WEAPONS
from casemill.queries.catalog import all_queries
from tests.builders import make_df, links, make_raw_records, reports
from tests.support import assert_same_rows, collect_rows

MONDAY = date(2020, 1, 6)
SATURDAY = date(2020, 2, 8)
AUTUMN = date(2020, 10, 6)
EXPORT_SCHEMA = "dr_no long, area long, date_occ string, location string, status string, time_occ long"

# Query name -> (filter predicate, columns to compare, expected rows).
EXPECTED = {
    "report_view": (
        "dr_no IN (1, 2, 6)",
        "dr_no weekday dayperiod isweekend hasweapon areaname statusdesc weapondesc crmcds",
        [
            (1, "Monday", "night", False, True, "Harbour", "Open", "Knife", "90,510"),
            (2, "Saturday", "morning", True, False, "Hills", "Open", None, "510"),
            (6, None, "night", False, False, None, None, None, ""),
        ],
    ),
    "top_crime_types": (
        "true",
        "crmcd crmcddesc reports position",
        [(90, "FRAUD", 2, 2), (510, "THEFT", 3, 1), (700, None, 2, 3)],
    ),
    "time_of_day_profile": (
        "true",
        "hour dayperiod reports share",
        [
            (0, "night", 1, 1 / 7),
            (5, "night", 1, 1 / 7),
            (6, "morning", 1, 1 / 7),
            (12, "afternoon", 3, 3 / 7),
            (24, "evening", 1, 1 / 7),
        ],
    ),
    "area_ranking": (
        "true",
        "areaid areaname reports area_rank",
        [(1, "Harbour", 3, 1), (2, "Hills", 3, 1), (9, None, 1, 3)],
    ),
    "period_trend": (
        "period_start IN ('2020-01-06', '2020-01-13', '2020-02-03', '2020-02-09', '2020-10-07')",
        "grain period_start reports change",
        [
            ("day", MONDAY, 1, None),
            ("day", date(2020, 1, 13), 0, 0),
            ("day", date(2020, 2, 3), 0, 0),
            ("day", date(2020, 2, 9), 0, -3),
            ("week", MONDAY, 1, None),
            ("week", date(2020, 1, 13), 0, -1),
            ("week", date(2020, 2, 3), 3, 3),
        ],
    ),
    # Month indices 0 to 9 have a mean of 4.5 and a sum of squared deviations of 82.5.
    "category_trend": (
        "true",
        "crmcd reports slope direction",
        [
            (90, 2, 0.0, "flat"),
            (510, 3, (-4.5 - 3.5 - 3.5) / 82.5, "decreasing"),
            (700, 1, 4.5 / 82.5, "increasing"),
        ],
    ),
    "hotspots": (
        "true",
        "cell_y cell_x reports position",
        [(3405, -11825, 3, 1), (3406, -11826, 1, 2), (3500, -11825, 1, 3)],
    ),
    "category_summary": (
        "true",
        "level part1_2 crmcd offences with_weapon",
        [
            (0, "1", 510, 3, 1),
            (0, "unknown", 90, 2, 1),
            (0, "unknown", 700, 1, 0),
            (1, "1", None, 3, 1),
            (1, "unknown", None, 3, 1),
            (2, None, None, 6, 2),
        ],
    ),
    "kpi_summary": (
        "true",
        "reports areas first_date last_date weapon_share weekend_share",
        [(7, 3, MONDAY, AUTUMN, 1 / 7, 3 / 7)],
    ),
    # Report counts per cell are 3, 1 and 1, with mean 5/3 and standard deviation sqrt(8/9).
    "hotspot_scores": (
        "true",
        "cell_y block_cells block_reports score is_hot",
        [
            (3405, 2, 4, (2 / 3) / sqrt(8 / 9), False),
            (3406, 2, 4, (2 / 3) / sqrt(8 / 9), False),
            (3500, 1, 1, (-2 / 3) / sqrt(8 / 9), False),
        ],
    ),
    "hotspot_persistence": (
        "cell_y < 3500",
        "cell_y hot_quarters longest_run first_hot last_hot still_hot",
        [
            (3405, 2, 1, date(2020, 1, 1), date(2020, 10, 1), True),
            (3406, 1, 1, date(2020, 1, 1), date(2020, 1, 1), False),
        ],
    ),
    "area_daily_spikes": (
        "true",
        "areaid dateocc reports baseline ratio",
        [(2, SATURDAY, 3, 0.0, None)],
    ),
    "daily_status_backlog": (
        "true",
        "as_of statusid reports",
        [
            (date(2024, 3, 1), "OP", 1),
            (date(2024, 3, 1), "unknown", 1),
            (date(2024, 3, 2), "OP", 1),
            (date(2024, 3, 2), "unknown", 1),
            (date(2024, 3, 3), "OP", 2),
        ],
    ),
    "export_reconciliation": (
        "dr_no IN (1, 2, 6, 8)",
        "dr_no verdict export_rows differing",
        [
            (1, "differs", 2, "areaid,timeocc"),
            (2, "stored_only", 0, ""),
            (6, "differs", 1, "statusid"),
            (8, "export_only", 1, ""),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    timestamp = "01/06/2020 12:00:00 AM"
    address = " 1  MILL LANE"
    tables = {
        "stored_reports": reports(
            spark,
            {"dateocc": MONDAY, "timeocc": 559, "weaponid": 200},
            {"dateocc": SATURDAY, "timeocc": 600, "areaid": 2},
            {
                "dateocc": SATURDAY,
                "timeocc": 2400,
                "areaid": 2,
                "lat": 34.06,
                "lon": -118.2501,
            },
            {"dateocc": SATURDAY, "areaid": 2, "lat": 35.0},
            {"dateocc": AUTUMN},
            {"dateocc": None, "timeocc": -1, "areaid": 9, "statusid": None, "lat": 0.0},
            {"dateocc": None, "lon": nan},
        ),
        "stored_report_crimes": links(
            spark, (1, 510), (1, 90), (2, 510), (3, 510), (5, 90), (5, 700), (99, 700)
        ),
        "stored_areas": make_df(
            spark, AREAS.schema, [(1, "Harbour"), (2, "Hills"), (3, "Unused")]
        ),
        "stored_statuses": make_df(spark, STATUSES.schema, [("OP", "Open")]),
        "stored_weapons": make_df(spark, WEAPONS.schema, [(200, "Knife")]),
        "stored_crimes": make_df(
            spark, CRIMES.schema, [(510, "THEFT", "1"), (90, "FRAUD", None)]
        ),
        "raw_reports": make_raw_records(
            spark,
            {"status": "AR"},
            {"status": "OP"},
            {"dr_no": "2", "status": None},
            {"dr_no": "junk"},
            {"dr_no": "2", "received_at": datetime(2024, 3, 3)},
        ),
        "typed_reports": make_df(
            spark,
            EXPORT_SCHEMA,
            [
                (1, 1, timestamp, address, "OP", 559),
                (1, None, timestamp, address, "OP", 600),
                (6, 9, "junk", address, None, -1),
                (8, 1, timestamp, address, "OP", 559),
                (None, 1, timestamp, address, "OP", 559),
            ],
        ),
    }
    data_dir = tmp_path_factory.mktemp("by-hand")
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(spark, folder, name):
    predicate, columns, expected = EXPECTED[name]
    result_df = all_queries()[name](spark, folder).filter(predicate)
    assert_same_rows(collect_rows(result_df, *columns.split()), expected)
