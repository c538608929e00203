"""Tests for field parsing, null filling and normalization. The corrupt values are synthetic."""

from __future__ import annotations

import re
from datetime import date
from itertools import product
from math import inf, nan

import pytest

from casemill.model.records import Field, FieldType
from casemill.operators import cleaning
from casemill.plans.features import add_features
from tests.builders import make_df, make_raw_records, reports
from tests.support import assert_same_rows, collect_rows

PARSING_CASES = {
    FieldType.INTEGER: {
        "510.0": 510,
        "-1.9": -1,
        "5.": 5,
        "+7": 7,
        "\t12 \n": 12,
        "0600": 600,
        "9007199254740993.0": 9007199254740993,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            [None, "", "abc", "1e3", ".5", "1.2.3", "1 2", "\x0112", "١٢", "NaN"]
        ),
        "9223372036854775808": None,
    },
    FieldType.DOUBLE: {
        " 1.9 ": 1.9,
        "1e3": 1000.0,
        ".5": 0.5,
        "NaN": nan,
        "-Infinity": -inf,
        **dict.fromkeys([None, "", "abc", "1,5", "0x10", "1e"]),
    },
    FieldType.DATE: {
        "03/01/2020 12:00:00 AM": date(2020, 3, 1),
        "02/29/2020 11:59:59 pm": date(2020, 2, 29),
        "03/10/2024 02:30:00 AM": date(2024, 3, 10),
        "02/29/2021 12:00:00 AM": None,
        "3/1/2020 12:00:00 AM": None,
        "03/01/2020 13:00:00 PM": None,
        " 03/01/2020 12:00:00 AM": None,
        "03/01/2020 12:00:00 AM\n": None,
        "03/01/2020": None,
    },
    FieldType.TEXT: {
        " A\xa0  B ": "A B",
        "\tA": " A",
        "a b": "a b",
        "": "",
        None: None,
    },
}


def clean_field_values(spark, field, raw_values):
    raw_df = make_df(
        spark,
        f"text string, {field.name} string",
        ((text, text) for text in raw_values),
    )
    return collect_rows(cleaning.clean_records(raw_df.repartition(1), [field]))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", FieldType)
def test_parsing_is_independent_of_ansi_mode(spark, kind, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert_same_rows(
        clean_field_values(session, Field("value", kind), PARSING_CASES[kind]),
        PARSING_CASES[kind].items(),
    )


def test_whitespace_normalization_applies_rules_in_order(spark):
    raw_values = ["".join(chars) for chars in product("a \t\x0b\xa0 ", repeat=4)]
    normalized = (
        re.sub(r"[ \t-\r]+", " ", text.replace("\xa0", " ").strip(" "))
        for text in raw_values
    )
    expected = zip(raw_values, normalized, strict=True)
    assert_same_rows(
        clean_field_values(spark, Field("value", FieldType.TEXT), raw_values), expected
    )


def test_integer_parsing_matches_reference_regex(spark):
    raw_values = ["".join(chars) for chars in product("07.- e", repeat=4)]
    matches = (re.fullmatch(r" *(-?\d+)(\.\d*)? *", text) for text in raw_values)
    expected = zip(
        raw_values, (int(match[1]) if match else 0 for match in matches), strict=True
    )
    assert_same_rows(
        clean_field_values(spark, Field("value", FieldType.INTEGER, 0), raw_values),
        expected,
    )


def test_defaults_replace_nulls_but_not_empty_strings(spark):
    raw_df = make_raw_records(
        spark, {"mocodes": None, "status": None}, {"mocodes": "", "status": ""}
    )
    assert collect_rows(cleaning.clean_records(raw_df), "mocodes", "status") == [
        ("", ""),
        ("none", None),
    ]


def test_parse_dates_accepts_custom_format(spark):
    raw_df = make_df(spark, "day string", [("2020-03-01",), ("soon",)])
    parsed_df = cleaning.parse_dates(raw_df, ["day"], "yyyy-MM-dd")
    assert collect_rows(parsed_df) == [(None,), (date(2020, 3, 1),)]


def test_fill_by_type_fills_numeric_columns_with_arbitrary_names(spark):
    schema = "`a.b` int, x float, lat double, note string"
    df = make_df(spark, schema, [(None, nan, None, None), (-1, 1.5, 2.5, "")])
    assert collect_rows(cleaning.fill_by_type(df)) == [
        (-1, 1.5, 2.5, ""),
        (0, 0.0, None, None),
    ]
    assert collect_rows(cleaning.fill_by_type(df, exclude=["x"]), "lat") == [
        (0.0,),
        (2.5,),
    ]


def test_floats_to_longs_truncates_or_defaults_to_zero(spark):
    values = [510.9, -1.9, None, nan, inf, 2.0**63]
    df = make_df(spark, "code double, lat double", ((value, 1.5) for value in values))
    assert collect_rows(cleaning.floats_to_longs(df)) == [
        (-1, 1.5),
        *[(0, 1.5)] * 4,
        (510, 1.5),
    ]


def test_columns_are_renamed_with_underscores_or_hyphens(spark):
    df = make_df(spark, "`Part 1-2` int, ` DATE OCC ` int", [])
    assert cleaning.underscore_columns(df).columns == ["part_1_2", "date_occ"]
    assert cleaning.hyphenate_columns(df).columns == ["Part-1-2", "-DATE-OCC-"]


def test_add_features_handles_valid_and_null_dates(spark):
    reports_df = reports(
        spark, {"timeocc": 599, "weaponid": 400}, {"dateocc": None, "timeocc": 2400}
    )
    assert [row[-6:] for row in collect_rows(add_features(reports_df))] == [
        (2020, 3, "Sunday", "night", True, True),
        (None, None, None, "evening", False, False),
    ]
