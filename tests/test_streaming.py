"""Tests that streaming output is unaffected by micro-batch boundaries and batch replays."""

from functools import partial
from pathlib import Path
from unittest.mock import Mock
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
)
from trendlift.plans import live, live_sql
from trendlift.plans.panel import Panel
from trendlift.sources import schemas
from trendlift.streaming import cohorts, engagement, facts, history, seasonal


def write_landing_file(landing_dir: Path, table) -> None:
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(table, landing_dir / f"{uuid4()}.parquet")


def delete_last_commit(target: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = target / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


JOBS = {
    "seasonal": (
        schemas.LABELS,
        lambda p, landing, target: seasonal.start_seasonal_stream(
            p.spark, landing, p.posts, target
        ),
        seasonal.trend_table,
        live_sql.SEASONAL_LABELS,
    ),
    "cohorts": (
        schemas.POSTS,
        lambda p, landing, target: cohorts.start_cohort_stream(
            p.spark, landing, p.labels, p.taxonomy, target
        ),
        cohorts.member_table,
        live_sql.COHORT_MEMBERS,
    ),
    "engagement": (
        schemas.POSTS,
        lambda p, landing, target: engagement.start_engagement_stream(
            p.spark, landing, target
        ),
        engagement.engagement_table,
        live_sql.RUNNING_ENGAGEMENT,
    ),
    "lift": (
        schemas.LABELS,
        lambda p, landing, target: cohorts.start_lift_stream(
            p.spark, landing, p.posts, p.authors, target
        ),
        cohorts.lift_table,
        live_sql.BRAND_LIFT,
    ),
    "history": (
        schemas.FOLLOWER_UPDATES,
        lambda p, landing, target: history.start_history_stream(
            p.spark, landing, target
        ),
        history.history_table,
        live_sql.SEGMENT_HISTORY,
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_batch_replay_is_idempotent(spark, awkward_dir, tmp_path, job):
    source, start_stream, open_table, sql = JOBS[job]
    panel = Panel(spark, awkward_dir)
    landing = tmp_path / "landing"
    target = tmp_path / "target"
    rows = pq.read_table(f"{awkward_dir}/{source}.parquet")
    for batch_id, batch in enumerate((rows[300:], rows[:120], rows[120:300])):
        write_landing_file(landing, batch)
        start_stream(panel, str(landing), str(target)).awaitTermination()
        if batch_id == 1:
            delete_last_commit(target)
    assert open_table(spark, str(target)).next_version() == 3
    assert_matches_sql(open_table(spark, str(target)).read(), awkward_dir, sql)


def test_stream_join_matches_across_batches_within_one_week_inclusive(spark, tmp_path):
    posts = tmp_path / "posts"
    labels = tmp_path / "labels"
    target = tmp_path / "target"
    start_stream = partial(
        facts.start_fact_stream, spark, str(posts), str(labels), str(target)
    )

    def make_post(image_id, loaded_at):
        return (1, 1, image_id, "", 0, 0, "1999-01-01", loaded_at)

    write_landing_file(
        posts,
        create_arrow_table(
            schemas.POSTS, [make_post(1, "2023-11-01"), make_post(1, None)]
        ),
    )
    write_landing_file(
        labels, create_arrow_table(schemas.LABELS, [(2, "shoe", "first", "2023-11-01")])
    )
    start_stream(hot_images=({1: 4}, {})).awaitTermination()

    label_rows = [
        (1, "shoe", "on time", "2023-11-08"),
        (1, "shoe", "late", "2023-11-08 00:00:00.000001"),
    ]
    write_landing_file(
        posts, create_arrow_table(schemas.POSTS, [make_post(2, "2023-11-08")] * 2)
    )
    write_landing_file(labels, create_arrow_table(schemas.LABELS, label_rows))
    delete_last_commit(target)
    start_stream(hot_images=({2: 3}, {})).awaitTermination()

    joined = facts.read_streamed_facts(spark, str(target)).select(
        "image_id", "label_name"
    )
    assert_same_rows(joined, [(1, "on time"), (2, "first"), (2, "first")])


def test_rows_behind_watermark_are_stored_and_late_facts_recovered(spark, tmp_path):
    posts = tmp_path / "posts"
    labels = tmp_path / "labels"
    target = tmp_path / "target"
    paths = [str(path) for path in (posts, labels, target)]

    def process_batch(post_times, label_times):
        post_rows = [
            (1, 1, image_id, "", 0, 0, None, ts) for image_id, ts in post_times.items()
        ]
        write_landing_file(posts, create_arrow_table(schemas.POSTS, post_rows))
        label_rows = [
            (image_id, "shoe", "clog", ts) for image_id, ts in label_times.items()
        ]
        write_landing_file(labels, create_arrow_table(schemas.LABELS, label_rows))
        facts.start_fact_stream(spark, *paths, lateness="12 hours").awaitTermination()

    process_batch(
        {1: "2023-11-09", 2: "2023-11-09"}, {1: "2023-11-09", 3: "2023-11-09"}
    )
    process_batch({4: "2023-11-09"}, {4: "2023-11-09"})
    at_watermark = "2023-11-08 12:00:00"
    after_watermark = "2023-11-08 12:00:00.001"
    process_batch(
        {3: at_watermark, 4: after_watermark, 5: "2023-11-07", 1: "2023-10-01"},
        {2: "2023-11-07", 5: "2023-11-07"},
    )
    late_posts, late_labels = facts.read_late_rows(spark, str(target))
    assert_same_rows(late_posts.select("image_id"), [(1,), (3,), (5,)])
    assert_same_rows(late_labels.select("image_id"), [(2,), (5,)])
    streamed = facts.read_streamed_facts(spark, str(target))
    assert_same_rows(streamed.select("image_id"), [(1,), (4,), (4,)])
    assert_same_rows(
        facts.compute_late_facts(spark, *paths).select("image_id"), [(2,), (3,), (5,)]
    )


def test_late_reading_splits_validity_interval_and_correction_merges_it(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    target = str(tmp_path / "target")

    def apply_readings(*readings):
        write_landing_file(
            landing, create_arrow_table(schemas.FOLLOWER_UPDATES, readings)
        )
        history.start_history_stream(spark, str(landing), target).awaitTermination()
        history_df = history.history_table(spark, target).read()
        return collect_rows(history_df.orderBy("valid_from"), "segment", "readings")

    assert apply_readings((1, 7, 10, "2023-01-01"), (2, 7, 20, "2023-03-01")) == [
        ("MAINSTREAM", 2)
    ]
    assert apply_readings((3, 7, 50_000, "2023-02-01")) == [
        ("MAINSTREAM", 1),
        ("EDGY", 1),
        ("MAINSTREAM", 1),
    ]
    assert apply_readings((4, 7, 15, "2023-02-01")) == [("MAINSTREAM", 3)]


def test_interrupted_backfill_resumes_without_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(engagement, "start", Mock(side_effect=InterruptedError))
        live.stream_author_engagement(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        resumed = live.stream_author_engagement(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(resumed, awkward_dir, live_sql.RUNNING_ENGAGEMENT)
