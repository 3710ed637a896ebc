"""Test the CLI end to end, from warehouse snapshot to saved report."""

import shutil

from tests.support import collect_rows
from trendlift import plans
from trendlift.cli import main
from trendlift.sources import schemas
from trendlift.sources.tables import read_table
from trendlift.sources.warehouse import URL_ENV_VAR
from trendlift.streaming.engagement import engagement_table


def test_pipeline_stages_run_end_to_end(spark, golden_dir, tmp_path, monkeypatch):
    monkeypatch.setenv(URL_ENV_VAR, golden_dir)
    raw_dir, prepared_dir, store_dir, reports_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    for command in (
        ["snapshot", raw_dir],
        ["prepare", raw_dir, f"{golden_dir}/label_taxonomy.parquet", prepared_dir],
        ["detect-seasonal", prepared_dir, store_dir, "--threshold", "0.7"],
        ["evaluate", f"{store_dir}/pattern", "--save", reports_dir],
    ):
        assert main(command, spark) == 0
    report_df = read_table(spark, reports_dir, "evaluate")
    assert collect_rows(report_df, "trend_name", "max_lift") == [("23S_linen", 1.25)]


def test_stream_processes_available_files_and_stops(spark, golden_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    target_dir = str(tmp_path / "target")
    (landing_dir / schemas.POSTS).mkdir(parents=True)
    shutil.copy(f"{golden_dir}/{schemas.POSTS}.parquet", landing_dir / schemas.POSTS)
    assert (
        main(["stream", "engagement", str(landing_dir), golden_dir, target_dir], spark)
        == 0
    )
    assert engagement_table(spark, target_dir).read().count() == 5


def test_query_accepts_parameters(spark, golden_dir, tmp_path):
    command = ["query", "lift_single_trend", golden_dir, "--set", "brand=velo"]
    assert main([*command, "--save", str(tmp_path)], spark) == 0
    saved_df = read_table(spark, str(tmp_path), "lift_single_trend")
    assert collect_rows(saved_df, "trend_name", "lift") == [("velo", 0.0)] * 3


def test_missing_input_reports_error_without_traceback(spark, tmp_path, capsys):
    assert main(["query", "luxury_panel", str(tmp_path)], spark) == 1
    assert "mart_images_of_posts not found" in capsys.readouterr().err


def test_list_prints_one_line_per_query(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(plans.get_query_catalog())
