"""End-to-end tests that chain CLI commands as an operator would run them."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel

from casemill.cli import main
from casemill.model.star import REPORTS
from casemill.sources.table_store import TableStore
from casemill.streaming.dashboard import SUMMARY
from casemill.streaming.feed_health import FEED_HEALTH
from tests.builders import make_json_line, make_raw_records
from tests.support import collect_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        "DR_NO;AREA;AREA NAME\n1;3;Hills\n2;3;Hills\n"
    )
    return "@csv --separator ;"


def build_feed_args(checkpoint):
    return f"--option path=@feed --checkpoint @{checkpoint} --trigger available-now"


def test_csv_exports_to_area_ranking_via_stream_load(spark, run, exports, tmp_path):
    run(f"csv-to-json {exports} @feed")
    run(f"stream-load @warehouse {build_feed_args('progress')}")
    (tmp_path / "feed" / "more.txt").write_text(make_json_line(dr_no="3"))
    run(f"stream-load @warehouse {build_feed_args('progress')}")
    run("compact @warehouse")
    run("snapshot @warehouse @data")
    run("query area_ranking @data --output @ranking")
    ranking_df = spark.read.parquet(str(tmp_path / "ranking"))
    assert collect_rows(ranking_df) == [(1, "Harbour", 1, 2), (3, "Hills", 2, 1)]


def test_auxiliary_streams_run_after_backfill(spark, run, exports, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "first.txt").write_text(make_json_line(dr_no="2"))
    run(f"backfill {exports} @warehouse")
    run(f"stream-dashboard @warehouse @dashboard {build_feed_args('a')}")
    run(f"stream-health @health {build_feed_args('b')}")
    run(f"stream-archive @archive {build_feed_args('c')}")
    run(f"stream-victims @victims {build_feed_args('d')}")

    def read_table(store_dir, table):
        return TableStore(spark, str(tmp_path / store_dir)).read(table)

    areas_df = read_table("dashboard", SUMMARY).filter("panel = 'area'")
    assert read_table("warehouse", REPORTS).count() == 2
    assert collect_rows(areas_df, "item", "reports") == [("1", 1), ("3", 1)]
    assert collect_rows(read_table("health", FEED_HEALTH), "accepted") == [(1,)]
    assert spark.read.parquet(str(tmp_path / "archive")).count() == 1
    assert collect_rows(spark.read.parquet(str(tmp_path / "victims")), "dr_no") == [
        (2,)
    ]


def test_batch_loads_over_jdbc_and_publishes_partitioned_output(spark, run, tmp_path):
    make_raw_records(spark, {}).write.parquet(str(tmp_path / "batch"))
    (tmp_path / "settings").write_text("# Derby makes the database.\ncreate=true\n")
    run(
        "load @batch jdbc:derby:@database --jdbc-properties @settings --quarantine @rejects"
    )
    run("publish jdbc:derby:@database @published")
    assert (tmp_path / "published" / "year=2020" / "month=3").is_dir()


def test_jdbc_load_requires_quarantine_directory(run):
    with pytest.raises(SystemExit, match="--quarantine"):
        run("load @batch jdbc:derby:@database")


def test_publish_fails_without_writing_when_warehouse_is_missing(run, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        run("publish @mistyped @published")
    assert not any(tmp_path.iterdir())


def test_csv_to_parquet_prints_output_path(run, exports, tmp_path, capsys):
    run(f"csv-to-parquet {exports} @out")
    assert capsys.readouterr().out.strip() == str(tmp_path / "out")


def test_list_queries_prints_descriptions(run, capsys):
    run("list-queries")
    assert "The headline figures in one row." in capsys.readouterr().out


def test_live_warehouse_can_be_queried_without_snapshot(spark, run, tmp_path):
    batch_df = make_raw_records(spark, {}, {"dr_no": "2", "status": "AR"})
    batch_df.write.parquet(str(tmp_path / "batch"))
    run("load @batch @warehouse")
    run("query area_ranking @warehouse --output @ranking")
    run("panels @warehouse --output @panels")
    run("query arrest_likelihood @warehouse --model-path @model")
    assert collect_rows(spark.read.parquet(str(tmp_path / "ranking"))) == [
        (1, "Harbour", 2, 1)
    ]
    assert ("hotspots", "3405:-11825", "1", 2) in collect_rows(
        spark.read.parquet(f"{tmp_path}/panels")
    )
    assert PipelineModel.load(str(tmp_path / "model")).stages
    with pytest.raises(SystemExit, match="saves no model"):
        run("query area_ranking @warehouse --model-path @model")


def test_archived_text_feed_supports_replay_recovery_and_rollback(
    spark, run, tmp_path, capsys
):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "lines").write_text(
        f'{make_json_line()}\n{{"DR NO": 1, "Status": "AR"}}'
    )
    warehouse = TableStore(spark, str(tmp_path / "warehouse"))
    run(f"stream-archive @archive {build_feed_args('progress')}")
    run("replay-archive @archive @warehouse")
    run("recover @warehouse @archive")
    assert collect_rows(warehouse.read(REPORTS), "statusid") == [("AR",)]
    run("withdraw @warehouse @archive 2000-01-01 3000-01-01 --before-feed 0")
    assert warehouse.read(REPORTS).isEmpty()
    run("list-unused @warehouse")
    assert f"{warehouse.root}/crimereports/" in capsys.readouterr().out
