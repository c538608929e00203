"""Tests for parsing and validating feed lines. The malformed lines are synthetic."""

from __future__ import annotations

from datetime import timedelta

from casemill.model.records import WIRE_FIELDS, get_field_names
from casemill.plans.feed_audits import profile_json_keys, find_outages
from casemill.plans.screening import validate_lines
from casemill.sources.json_lines import drop_corrupt_records, parse_json_records
from casemill.sources.line_stream import LINE_COLUMNS, ORIGIN_TYPE, read_line_stream
from tests.builders import make_feed_lines
from tests.support import collect_rows

REJECT_REASONS = {
    '{"dr_no": "7"}': None,
    '{"dr_no": -7.9, "area": "junk"}': None,
    "": "blank",
    " \t": "blank",
    '{"dr_no": "7", "area": ': "corrupt",
    '[{"dr_no": "7"}]': "corrupt",
    "null": "corrupt",
    "7": "corrupt",
    "{}": "missing_dr_no",
    '{"DR_NO": "7"}': "missing_dr_no",
    '{"other": {"dr_no": "7"}}': "missing_dr_no",
    '{"dr_no": " "}': "missing_dr_no",
    '{"dr_no": "0.9"}': "bad_dr_no",
    '{"dr_no": 1e3}': "bad_dr_no",
}


def test_each_line_gets_first_matching_reject_reason(spark):
    validated_rows = (
        validate_lines(make_feed_lines(spark, *REJECT_REASONS))
        .orderBy("line_id")
        .collect()
    )
    assert [row.reason for row in validated_rows] == list(REJECT_REASONS.values())
    assert [row.value for row in validated_rows if row.reason] == [
        line for line in REJECT_REASONS if REJECT_REASONS[line]
    ]


def test_unquoted_values_preserve_exact_text(spark):
    line = '{"dr_no": 5005000002.0, "location": "at: 1.50", "lat": 34.0500, "status": true}'
    parsed_df = parse_json_records(make_feed_lines(spark, line))
    assert collect_rows(parsed_df, "dr_no", "location", "lat", "status") == [
        ("5005000002.0", "at: 1.50", "34.0500", "true")
    ]


def test_unquoted_negative_zero_preserves_sign(spark):
    assert collect_rows(
        parse_json_records(make_feed_lines(spark, '{"area": -0}')), "area"
    ) == [("-0",)]


def test_long_line_is_parsed_without_truncation(spark):
    padding = ", ".join(f'"extra{i}": "\\"{i}"' for i in range(20_000))
    parsed_df = parse_json_records(
        make_feed_lines(spark, f'{{{padding}, "lat": 1.50}}')
    )
    assert collect_rows(parsed_df, "lat") == [("1.50",)]


def test_truncated_line_parses_to_all_nulls(spark):
    parsed_df = parse_json_records(
        make_feed_lines(spark, '{"dr_no": "7", "area": "1", "lat')
    )
    assert collect_rows(parsed_df, *get_field_names(WIRE_FIELDS)) == [
        (None,) * len(WIRE_FIELDS)
    ]


def test_accepted_and_rejected_lines_reconcile_with_input(spark):
    lines_df = make_feed_lines(spark, *REJECT_REASONS)
    accepted_df, rejected_df = drop_corrupt_records(lines_df)
    output_line_ids = collect_rows(accepted_df, "line_id") + collect_rows(
        rejected_df, "line_id"
    )
    assert sorted(output_line_ids) == collect_rows(lines_df, "line_id")
    assert set(collect_rows(rejected_df, "reason")) == {("blank",), ("corrupt",)}


def test_all_stream_sources_have_same_schema(spark, tmp_path):
    streams = [
        read_line_stream(spark, "text", path=str(tmp_path)),
        read_line_stream(spark, "parquet", path=str(tmp_path)),
        read_line_stream(spark, "socket", host="localhost", port="9"),
    ]
    expected_dtypes = LINE_COLUMNS | {"origin": ORIGIN_TYPE.replace(" ", "")}
    assert all(
        stream.isStreaming and dict(stream.dtypes) == expected_dtypes
        for stream in streams
    )


def test_profile_json_keys_flags_misspelled_and_unexpected_keys(spark):
    lines_df = make_feed_lines(
        spark, '{"dr_no": 1, "Part 1-2": 2}', '{"dr_no": 2, "note": {"x": 1}}', "{"
    )
    assert collect_rows(
        profile_json_keys(lines_df), "json_key", "kind", "line_count"
    ) == [
        ("Part 1-2", "misspelled", 1),
        ("dr_no", "expected", 2),
        ("note", "unexpected", 1),
    ]


def test_find_outages_reports_only_gaps_above_threshold(spark):
    lines_df = make_feed_lines(spark, *[""] * 30).filter("line_id IN (1, 11, 22, 23)")
    assert collect_rows(find_outages(lines_df, timedelta(minutes=10)), "minutes") == [
        (11,)
    ]
