"""Builders for small test tables. All reports, names and places are fictional."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from casemill.model.records import WIRE_FIELDS, get_field_names
from casemill.model.star import BASE_REPORTS, LINKS
from casemill.sources.line_stream import LINE_SCHEMA
from casemill.streaming.replay import StreamingJob
from casemill.streaming.runner import AVAILABLE_NOW

RAW_SCHEMA = ", ".join(
    [
        "record_id bigint, received_at timestamp_ntz",
        *(f"{n} string" for n in get_field_names(WIRE_FIELDS)),
    ]
)
EXPORT_LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, value string"

FEED_START = datetime(2024, 3, 1)

WIRE_RECORD = {
    "dr_no": "1",
    "date_rptd": "03/02/2020 12:00:00 AM",
    "date_occ": "03/01/2020 12:00:00 AM",
    "time_occ": "1230",
    "area": "1",
    "area_name": "Harbour",
    "rpt_dist_no": "105",
    "part_1_2": "1",
    "crm_cd": "510",
    "crm_cd_desc": "THEFT",
    "victid": "70",
    "premis_cd": "101",
    "premis_desc": "STREET",
    "status": "OP",
    "status_desc": "Open",
    "crm_cd_1": "510",
    "location": "1 MILL LANE",
    "lat": "34.05",
    "lon": "-118.25",
}

_DEFAULT_REPORT = {
    "victid": 70,
    "daterptd": date(2020, 3, 2),
    "dateocc": date(2020, 3, 1),
    "timeocc": 1230,
    "areaid": 1,
    "rptdistno": 105,
    "premisid": 101,
    "premisdesc": "STREET",
    "location": "1 MILL LANE",
    "crossstreet": "none",
    "lat": 34.05,
    "lon": -118.25,
    "statusid": "OP",
    "mocodes": "none",
    "weaponid": 0,
}


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from a DDL schema and tuples or mappings. Missing keys become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a DataFrame through Arrow, so reading it does not require a Python worker."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_raw_records(
    spark: SparkSession, *overrides: Mapping, first_id: int = 1
) -> DataFrame:
    """Build parsed records one minute apart, applying each override to ``WIRE_RECORD``."""
    rows = (
        {
            "record_id": i,
            "received_at": FEED_START + timedelta(minutes=i),
            **WIRE_RECORD,
            **override,
        }
        for i, override in enumerate(overrides, first_id)
    )
    return make_df(spark, RAW_SCHEMA, rows)


def make_json_line(**overrides: object) -> str:
    """Serialize ``WIRE_RECORD`` with the given overrides as a JSON feed line."""
    return json.dumps(WIRE_RECORD | overrides)


def make_feed_lines(spark: SparkSession, *texts: str, first_id: int = 1) -> DataFrame:
    """Build a feed DataFrame from ``texts``, with arrival times one minute apart."""
    rows = (
        (i, FEED_START + timedelta(minutes=i), text)
        for i, text in enumerate(texts, first_id)
    )
    return make_df(spark, LINE_SCHEMA, rows)


def export_lines(spark: SparkSession, **files: Sequence[str]) -> DataFrame:
    """Build a DataFrame with one row per line of the given CSV files."""
    lines = (
        (name, *line) for name, texts in files.items() for line in enumerate(texts, 1)
    )
    return make_df(
        spark, EXPORT_LINE_SCHEMA, ((i, *line) for i, line in enumerate(lines, 1))
    )


def reports(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build stored reports numbered from 1, applying each override to the default report."""
    rows = (
        {"dr_no": i, **_DEFAULT_REPORT, **override}
        for i, override in enumerate(overrides, 1)
    )
    return make_df(spark, BASE_REPORTS.schema, rows)


def links(spark: SparkSession, *pairs: tuple[int, int]) -> DataFrame:
    """Build bridge table rows from (report number, offence code) pairs."""
    return make_df(spark, LINKS.schema, pairs)


class StreamHarness:
    """Feeds a streaming job one batch at a time, restarting it from its checkpoint for each."""

    def __init__(self, base_dir: Path, job: StreamingJob) -> None:
        self._checkpoint = base_dir / "progress"
        self._files = str(base_dir / "inbox")
        self._job = job

    def deliver(self, batch_df: DataFrame) -> StreamingQuery:
        """Append a batch to the input directory and run the job on it."""
        batch_df.write.parquet(self._files, "append")
        return self._run(batch_df)

    def deliver_twice(self, batch_df: DataFrame) -> None:
        """Process and replay a batch, simulating a crash between output and checkpoint commit."""
        self.deliver(batch_df)
        commits_dir = self._checkpoint / "commits"
        last_id = max(
            int(commit.name)
            for commit in commits_dir.iterdir()
            if commit.name.isdigit()
        )
        for commit_file in [
            commits_dir / str(last_id),
            *commits_dir.glob(f"*{last_id}.crc*"),
        ]:
            commit_file.unlink()
        self._run(batch_df)
        assert (commits_dir / str(last_id)).exists()

    def _run(self, template_df: DataFrame) -> StreamingQuery:
        stream = template_df.sparkSession.readStream.schema(template_df.schema).parquet(
            self._files
        )
        query = self._job(
            stream, checkpoint=str(self._checkpoint), trigger=AVAILABLE_NOW
        )
        query.awaitTermination()
        return query
