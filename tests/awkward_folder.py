"""Generate a synthetic dataset in which most rows are deliberately malformed or edge cases.

Values are sampled from short lists, so ties, duplicates and skewed keys are common.
"""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterator
from datetime import date, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from casemill.model.records import (
    EXPORT_FIELDS,
    EXPORT_HEADER,
    OFFENCE_SLOTS,
    WIRE_FIELDS,
    get_field_names,
)
from casemill.model.star import AREAS, BASE_REPORTS, CRIMES, LINKS, STATUSES, WEAPONS
from casemill.sources.line_stream import LINE_SCHEMA
from tests.builders import EXPORT_LINE_SCHEMA, FEED_START, RAW_SCHEMA, make_arrow_table

_ROWS = 600

_EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "1e3",
    ".5",
    "NaN",
    "0",
    "9223372036854775808",
    "١٢",
]
_BAD_DATES = [None, "", "02/30/2024 12:00:00 AM", "3/1/2024 12:00:00 AM", "2024-03-01"]
_LABELS = [
    None,
    "",
    "Plain",
    "plain",
    " A\xa0  B ",
    "\tA",
    'say "hi", twice',
    "a\\b",
    "é ",
]
_ADDRESSES = ["1 MILL LANE"] * 6 + [
    " 1 mill lane",
    "2  QUAY",
    "Straße",
    "",
    "unknown",
    None,
]
_STATUSES = ["OP"] * 3 + [
    "AR",
    "CT",
    "YR",
    "WD",
    "NF",
    "op",
    "O'H",
    "unknown",
    "",
    None,
]
_TIMES = [
    0,
    -1,
    -250,
    559,
    600,
    1150,
    1159,
    1200,
    1220,
    1221,
    1275,
    1800,
    2359,
    2400,
    9999,
]
_METHODS = [
    "01 02 03 04",
    "04 03 02 01 01",
    " 01 02 03 04 05",
    "01 02 03 05 06",
    "1",
    "none",
    "",
]
_MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"dr_no": 1}]',
    '{"dr_no": "1", ',
    "{}",
]

_RAW_VALUES_BY_FIELD = {
    "time_occ": [*map(str, _TIMES), "0600", None],
    "area": ["1", "1", "01", "2.0", " 3 ", "+77", None],
    "status": [*_STATUSES, " OP "],
    "location": _ADDRESSES,
    "mocodes": [*_METHODS, None],
    "victid": ["70", "70", "71", "9007199254740993.0", None],
    "lat": [
        "34.05",
        "34.0599",
        "3.406e1",
        " 34.07 ",
        "-0.0",
        "NaN",
        "Infinity",
        "91",
        "x",
        None,
    ],
    "lon": ["-118.25", "-118.2501", "-118.24", "180", "0", None],
    **dict.fromkeys(
        ("crm_cd", "crm_cd_1"), ["510", "510.9", "620", "-1.9", "998", "0", None]
    ),
    **dict.fromkeys(OFFENCE_SLOTS[1:], [None] * 6 + ["510", "999", "x"]),
    **dict.fromkeys(("vict_sex", "vict_descent"), ["F", "f", " M", "", None]),
}
_NUMBER_FIELDS = ("rpt_dist_no", "part_1_2", "premis_cd", "weapon_used_cd", "vict_age")


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> None:
    """Write every dataset table as Parquet. The rows are deterministic for a given seed."""
    for name, (schema, rows) in _tables(Random(seed)).items():
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")


def write_empty_dataset(output_dir: Path) -> None:
    """Write every dataset table as Parquet, with its schema but no rows."""
    for name, (schema, _) in _tables(Random()).items():
        pq.write_table(make_arrow_table(schema, []), output_dir / f"{name}.parquet")


def _tables(rng: Random) -> dict[str, tuple[str, Iterator | list]]:
    wire_fields = get_field_names(WIRE_FIELDS)
    export_fields = get_field_names(EXPORT_FIELDS)
    raw_records = (
        {
            "record_id": position,
            "received_at": timestamp,
            **_generate_raw_record(rng, wire_fields),
        }
        for position, timestamp in _generate_arrivals(rng)
    )
    return {
        "raw_reports": (RAW_SCHEMA, raw_records),
        "report_lines": (LINE_SCHEMA, _feed(rng, wire_fields)),
        "victim_lines": (LINE_SCHEMA, _feed(rng, export_fields)),
        "export_lines": (EXPORT_LINE_SCHEMA, _generate_export_lines(rng)),
        "typed_reports": (
            _build_typed_schema(),
            (_generate_typed_record(rng) for _ in range(_ROWS)),
        ),
        "stored_reports": (
            BASE_REPORTS.schema,
            (_generate_report(rng, n) for n in range(-5, _ROWS)),
        ),
        "stored_report_crimes": (LINKS.schema, _links(rng)),
        "stored_areas": (AREAS.schema, [(1, "Harbour"), (2, None), (50, "Unused")]),
        "stored_statuses": (
            STATUSES.schema,
            [("OP", "Open"), ("AR", "Arrest"), ("O'H", None)],
        ),
        "stored_weapons": (WEAPONS.schema, [(0, "none"), (1, "unknown")]),
        "stored_crimes": (
            CRIMES.schema,
            [(510, "THEFT", "1"), (620, "THEFT", None), (0, "", "2")],
        ),
    }


def _generate_arrivals(rng: Random) -> Iterator[tuple]:
    """Yield non-contiguous positions with arrival timestamps.

    The timestamps include ties, out-of-order values and long gaps, and span a DST transition.
    """
    timestamp = FEED_START
    for position in range(-3, 3 * _ROWS, 3):
        timestamp += timedelta(hours=rng.choice([0, 0, 0.5, 1, 1, 3, -5, 72, 72.01]))
        yield position, timestamp


def _generate_raw_record(rng: Random, fields: list[str]) -> dict[str, str | None]:
    def sample_value(name: str) -> str | None:
        if name == "dr_no":
            report_id = str(rng.randrange(_ROWS - 100, _ROWS + 200))
            return rng.choice(
                ["7", " 7.0", *[report_id] * 4, rng.choice(_EDGE_CASE_NUMBERS)]
            )
        if name.startswith("date_"):
            valid_date = f"0{rng.randint(2, 3)}/{rng.randint(26, 29)}/2024 01:02:03 pm"
            return rng.choice(
                [valid_date, valid_date, valid_date, rng.choice(_BAD_DATES)]
            )
        if name in _NUMBER_FIELDS:
            return rng.choice(["1", "2", "400.0", rng.choice(_EDGE_CASE_NUMBERS)])
        return rng.choice(_RAW_VALUES_BY_FIELD.get(name, _LABELS))

    return {name: sample_value(name) for name in fields}


def _feed(rng: Random, fields: list[str]) -> Iterator[tuple]:
    schema_drift = [
        {},
        {},
        {"area": 5, "status": True},
        {"DR_NO": "9"},
        {"extra": {"dr_no": [1.5]}},
    ]
    line = "{}"
    for arrival in _generate_arrivals(rng):
        new_line = json.dumps(
            _generate_raw_record(rng, fields) | rng.choice(schema_drift)
        )
        line = rng.choice([*[new_line] * 6, line, rng.choice(_MALFORMED_LINES)])
        yield *arrival, line


def _generate_export_lines(rng: Random) -> Iterator[tuple]:
    def generate_csv_line() -> str:
        fields = [
            *_generate_raw_record(rng, get_field_names(EXPORT_FIELDS)).values(),
            "surplus",
            "",
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            fields[: rng.choice([28] * 8 + [0, 9, 30])]
        )
        return buffer.getvalue()

    standard_header = ",".join(EXPORT_HEADER)
    padded_header = standard_header.replace(",", " , ")
    headers = {
        "a.csv": standard_header,
        "b c=%.csv": standard_header.upper(),
        "d.csv": padded_header,
    }
    for file_index, (file_name, header) in enumerate(headers.items()):
        for line_no, text in enumerate(
            [header, *(generate_csv_line() for _ in range(_ROWS // 3))], 1
        ):
            yield file_index * _ROWS + line_no, file_name, line_no, text
    yield -1, "header only.csv", 1, standard_header


def _build_typed_schema() -> str:
    bigint_cols = (
        "dr_no",
        "time_occ",
        "area",
        "rpt_dist_no",
        "part_1_2",
        "crm_cd",
        "vict_age",
    )
    double_cols = ("premis_cd", "weapon_used_cd", *OFFENCE_SLOTS, "lat", "lon")
    types = dict.fromkeys(bigint_cols, "bigint") | dict.fromkeys(double_cols, "double")
    return ", ".join(
        f"{name} {types.get(name, 'string')}" for name in get_field_names(EXPORT_FIELDS)
    )


def _generate_typed_record(rng: Random) -> dict[str, object]:
    values_by_type = {
        "bigint": [None, -1, 0, 1, 17, 18, 110, 120, 1200],
        "double": [None, nan, inf, 1e19, -1.9, 510.9, 34.05],
    }
    record = _generate_raw_record(rng, get_field_names(EXPORT_FIELDS))
    for name, sql_type in map(str.split, _build_typed_schema().split(",")):
        record[name] = rng.choice(values_by_type.get(sql_type, [record[name]]))
    return record | {"dr_no": rng.choice([None, 7, *[rng.randrange(2 * _ROWS)] * 4])}


def _generate_report(rng: Random, report_id: int) -> dict[str, object]:
    event_date = date(2022, 12, 25) + timedelta(
        rng.choice([0, 0, 7, 14, 365, rng.randrange(500)])
    )
    lat, lon = _position(rng)
    long_mocodes = " ".join(f"{code:02}" for code in rng.sample(range(1, 25), 22))
    return {
        "dr_no": report_id,
        "victid": rng.choice([0, 70, 70, 71, 2**53 + 1, report_id]),
        "daterptd": rng.choice(
            [None, *(event_date + timedelta(days=n) for n in (-1, 0, 0, 1, 900))]
        ),
        "dateocc": rng.choice([None, *[event_date] * 12]),
        "timeocc": rng.choice(_TIMES),
        "areaid": rng.choice([0, 1, 1, 1, 2, 77]),
        "rptdistno": rng.choice([0, 105, 205, -3]),
        "premisid": rng.choice([0, 101, 102]),
        "premisdesc": rng.choice(_LABELS),
        "location": rng.choice(_ADDRESSES),
        "crossstreet": rng.choice(["none", "", "x" * 5000]),
        "lat": lat,
        "lon": lon,
        "statusid": rng.choice(_STATUSES),
        "mocodes": long_mocodes if report_id in (1, 2, 3) else rng.choice(_METHODS),
        "weaponid": rng.choice([0, 0, 1, 400]),
    }


def _position(rng: Random) -> tuple[float, float]:
    """Sample a (lat, lon) pair.

    Covers a dense cluster, a repeated point, both sides of the antimeridian, the North Pole,
    distant outliers, and missing or invalid coordinates.
    """

    def jitter(degrees: float, max_steps: int) -> float:
        return round(degrees + rng.randint(-max_steps, max_steps) / 1e4, 4)

    return rng.choice(
        [
            *[(jitter(34.05, 90), jitter(-118.25, 90))] * 4,
            (34.05, -118.25),
            (jitter(-16.5, 10), rng.choice([-1, 1]) * jitter(179.999, 10)),
            (jitter(89.999, 10), jitter(1, 1_700_000)),
            (jitter(10, 20_000), jitter(10, 20_000)),
            rng.choice([(0.0, 0.0), (34.05, 0.0), (nan, -118.25), (-118.25, 34.05)]),
        ]
    )


def _links(rng: Random) -> Iterator[tuple[int, int]]:
    for report_id in range(-5, _ROWS + 20):
        for code in rng.sample([510, 620, 998, -1], rng.choice([0, 1, 1, 1, 2, 4])):
            yield report_id, code
    yield from (
        (report_id, code) for report_id in range(10, 60) for code in range(100, 110)
    )
