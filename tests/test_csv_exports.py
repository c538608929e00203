"""Tests for reading and converting CSV exports. The files and their defects are synthetic."""

from __future__ import annotations

import csv
import io
import json
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from casemill.functions.text import split_csv_line
from casemill.model.records import EXPORT_HEADER
from tests.builders import export_lines, make_df

HEADER = ",".join(EXPORT_HEADER)


def write_files(output_dir, **files):
    output_dir.mkdir()
    for name, lines in files.items():
        (output_dir / f"{name}.csv").write_text("\n".join(lines), encoding="utf-8")
    return str(output_dir)


@pytest.mark.parametrize("separator", [",", "|", "\t", "^"])
def test_split_csv_line_round_trips_fields(spark, separator):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=separator, lineterminator="").writerow(fields)
        return buffer.getvalue()

    records = list(
        product(["", " a\\", f"b{separator}", '"', f'"{separator}"'], repeat=3)
    )
    lines_df = make_df(
        spark, "line string", ((to_csv_line(fields),) for fields in records)
    )
    parsed_rows = lines_df.select(split_csv_line(F.col("line"), separator)).collect()
    assert [tuple(fields) for (fields,) in parsed_rows] == records
