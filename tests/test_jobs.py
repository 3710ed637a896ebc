"""Job idempotency, out-of-order batches, and recovery from failures."""

import logging

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_rows
from trendlift.jobs import trends, upserts
from trendlift.jobs.refresh import IncrementalFacts
from trendlift.jobs.study import StageInputError, Study
from trendlift.plans import (
    evaluation_sql,
    maintenance_sql,
    preparation,
    preparation_sql,
)
from trendlift.plans.panel import Panel
from trendlift.sources import schemas
from trendlift.sources.warehouse import FolderWarehouse


class SimulatedFailure(Exception):
    pass


def stop(*_):
    raise SimulatedFailure


def test_study_resumes_and_reruns_stale_stages(
    spark, golden_dir, tmp_path, monkeypatch
):
    taxonomy = Panel(spark, golden_dir).taxonomy
    study = Study(spark, str(tmp_path), taxonomy, FolderWarehouse(golden_dir))
    with pytest.raises(StageInputError, match="download is missing"):
        study.run_stage("prepare")

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(trends, "detect_cohorts", stop)
        study.run()
    with pytest.raises(StageInputError, match="detect is missing or unfinished"):
        study.run_stage("evaluate")

    resumed = Study(spark, str(tmp_path), taxonomy, FolderWarehouse("unreachable"))
    assert resumed.run() == ["detect", "evaluate"]
    assert resumed.run() == []
    assert_matches_sql(resumed.inventory(), golden_dir, evaluation_sql.STUDY_INVENTORY)
    report = spark.read.parquet(resumed.outputs("evaluate")["lift_comparison"])
    assert_matches_sql(report, golden_dir, evaluation_sql.SEGMENTATION_COMPARISON)

    resumed.run_stage("detect")
    assert resumed.run() == ["evaluate"]


def test_warns_on_unparseable_follower_counts(spark, awkward_dir, caplog):
    with caplog.at_level(logging.WARNING):
        preparation.merge_author_sources(spark, awkward_dir)
    assert "unreadable follower counts" in caplog.text


def make_out_of_order_batches(updates):
    """Split updates into three ID ranges and return them as newest, oldest, middle, oldest."""
    id_range_size = updates.agg(F.max("update_id")).first()[0] // 3 + 1
    return [
        updates.filter(F.floor(F.col("update_id") / id_range_size) == i)
        for i in (2, 0, 1, 0)
    ]


def test_post_upserts_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    panel = Panel(spark, awkward_dir)
    output_dir = str(tmp_path)
    updates = panel.table(schemas.POST_UPDATES)
    upserts.seed_posts(panel.posts, output_dir)
    for batch in make_out_of_order_batches(updates):
        merged = upserts.upsert_post_updates(batch, output_dir)
    assert_matches_sql(merged, awkward_dir, maintenance_sql.MERGED_POSTS)

    invalid_dates = upserts.validate_update_dates(updates, output_dir).filter(
        "date_status = 'bad'"
    )
    null_keys = updates.filter("post_id IS NULL OR image_id IS NULL")
    rejected = (
        updates.join(invalid_dates, "update_id", "left_semi")
        .union(null_keys)
        .distinct()
    )
    assert_same_rows(
        upserts.quarantine_table(spark, output_dir).read().drop("reason"), rejected
    )


def test_late_follower_updates_do_not_overwrite_newer_records(
    spark, awkward_dir, tmp_path
):
    panel = Panel(spark, awkward_dir)
    upserts.seed_followers(panel.authors, str(tmp_path))
    for batch in make_out_of_order_batches(panel.table(schemas.FOLLOWER_UPDATES)):
        merged = upserts.upsert_follower_readings(batch, str(tmp_path))
    assert_matches_sql(
        merged.drop("update_id"), awkward_dir, maintenance_sql.MERGED_FOLLOWERS
    )


def test_incremental_load_recovers_from_failure_between_table_writes(
    spark, awkward_dir, tmp_path
):
    panel = Panel(spark, awkward_dir)
    cutoffs = ["2024-02-01"]
    in_initial_load = F.coalesce(F.col("loaded_at") < cutoffs[0], F.lit(True))
    store = IncrementalFacts(spark, str(tmp_path), panel.taxonomy)
    with pytest.raises(ValueError, match="load 0 must be applied"):
        store.apply(1, panel.posts, panel.labels)
    store.apply(
        0, panel.posts.filter(in_initial_load), panel.labels.filter(in_initial_load)
    )
    store.shares.merge = stop
    with pytest.raises(SimulatedFailure):
        store.catch_up(panel.posts, panel.labels, cutoffs)

    resumed = IncrementalFacts(spark, str(tmp_path), panel.taxonomy)
    assert resumed.next_load() == 1
    resumed.catch_up(panel.posts, panel.labels, cutoffs)
    assert not resumed.apply(1, panel.posts, panel.labels)
    assert_matches_sql(
        resumed.shares.read(), awkward_dir, preparation_sql.AUTHOR_CONTENT
    )
    facts = preparation.build_post_label_facts(spark, awkward_dir)
    assert_same_rows(resumed.read_facts().select(facts.columns), facts)
