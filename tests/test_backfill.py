"""Test that a longer backfill adds batches without increasing state size or state partition count."""

from unittest.mock import Mock

from tests.support import assert_matches_sql
from trendlift.plans import live, live_sql
from trendlift.plans.panel import Panel
from trendlift.sources import schemas
from trendlift.streaming import backfill

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_state_partition_count_is_bounded_by_cores(
    spark, configure, tmp_path, monkeypatch
):
    monkeypatch.setattr(backfill, "_ROWS_PER_PARTITION", 1)
    configure(SHUFFLE_PARTITIONS_KEY, 5_000)
    partition_counts = []

    def start_query():
        partition_counts.append(int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
        return Mock()

    backfill.backfill(
        {str(tmp_path / "landing"): spark.range(4_000)}, "id", start_query
    )
    assert set(partition_counts) == {4 * spark.sparkContext.defaultParallelism}
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "5000"


def test_facts_are_backfilled_in_bounded_batches(
    spark, configure, awkward_dir, tmp_path, monkeypatch
):
    configure(SHUFFLE_PARTITIONS_KEY, 2)
    panel = Panel(spark, awkward_dir)
    num_cores = spark.sparkContext.defaultParallelism
    num_rows = panel.posts.count() + panel.labels.count()
    monkeypatch.setattr(backfill, "_HELD_ROWS_PER_CORE", num_rows / num_cores / 4)
    monkeypatch.setattr(backfill, "_MAX_SCANS", 2)
    for _ in range(2):
        facts_df = live.stream_post_label_facts(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(facts_df, awkward_dir, live_sql.FACTS_WITHIN_A_WEEK)
    assert len(list((tmp_path / "landing" / schemas.LABELS).glob("backfill-*"))) == 4
