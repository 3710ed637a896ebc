"""Incrementally load new posts and labels into the fact and author content share tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.operators.authors import aggregate_author_content, compute_content_shares
from trendlift.operators.facts import (
    flag_collabs,
    compute_image_flags,
    post_label_facts,
)
from trendlift.session import run_concurrently
from trendlift.skew import hot_keys, salted_join
from trendlift.sources import files
from trendlift.sources.schemas import require_columns
from trendlift.sources.scratch import materialize
from trendlift.sources.taxonomy import Taxonomy
from trendlift.sources.versioned import VersionedTable

_COUNT_COLUMNS = ("images", "collab_images", "sport_images")


class IncrementalFacts:
    """Maintain facts and author shares in a directory through numbered incremental loads.

    A load affects only the images it references. It appends the facts derived from its rows, and
    adjusts each author's counts by the difference between those images' current and previous
    contributions. Facts are append-only, since a popular image has too many to rewrite. When an
    image gains its sport flag late, the change is recorded separately and applied by `read_facts`.

    Every table uses the load number as its version, which makes loads idempotent: retrying
    completes a partial load and skips a completed one.
    """

    def __init__(self, spark: SparkSession, base_dir: str, taxonomy: Taxonomy):
        self.spark = spark
        self.taxonomy = taxonomy

        def open_table(name: str, **options) -> VersionedTable:
            return VersionedTable(spark, files.join_path(base_dir, name), **options)

        self.posts = open_table("posts", bucket_by="image_id")
        self.labels = open_table("labels", bucket_by="image_id")
        self.facts = open_table("facts", max_changes=None)
        self.late_sport = open_table("late_sport_images")
        self.shares = open_table(
            "author_shares", keys=["authorid"], bucket_by="authorid"
        )

    def next_load(self) -> int:
        """Return the zero-based number of the first incomplete load."""
        return min(
            table.next_version() for table in (self.facts, self.late_sport, self.shares)
        )

    def read_facts(self) -> DataFrame:
        """Read the facts from all completed loads, with late-arriving sport flags applied."""
        last_load = self.next_load() - 1
        facts = self.facts.read(last_load)
        late_flags = self.late_sport.read(last_load).withColumn("turned_on", F.lit(1))
        return (
            salted_join(
                facts,
                late_flags,
                "image_id",
                "left",
                hot_left=hot_keys(facts, "image_id"),
            )
            .withColumn("has_sport_item", F.greatest("has_sport_item", "turned_on"))
            .drop("turned_on")
        )

    def apply(self, load: int, posts: DataFrame, labels: DataFrame) -> bool:
        """Merge one load into the stored tables. Returns False if it was already applied."""
        expected = self.next_load()
        if load < expected:
            return False
        if load > expected:
            raise ValueError(f"load {expected} must be applied before load {load}")
        image_ids = (
            posts.select("image_id")
            .union(labels.select("image_id"))
            .dropna()
            .distinct()
        )
        append = partial(
            self._log, load=load, images=materialize(image_ids) if load else None
        )
        flagged_posts = flag_collabs(posts).drop("post_caption")
        affected_dfs = run_concurrently(
            self.spark,
            [
                partial(append, self.posts, flagged_posts),
                partial(append, self.labels, labels),
            ],
        )
        steps = (self._add_facts, self._note_late_sport, self._update_shares)
        run_concurrently(
            self.spark, [partial(step, load, *affected_dfs) for step in steps]
        )
        return True

    def catch_up(
        self, posts: DataFrame, labels: DataFrame, cutoffs: Sequence[str]
    ) -> None:
        """Split the full post and label tables by ``loaded_at`` and apply the pending loads.

        Load 0 contains the rows before the first cutoff or with a null timestamp. Each cutoff
        starts a new load.
        """
        for df in (posts, labels):
            require_columns(df, ["loaded_at"], "a table that is loaded in parts")
        for load in range(self.next_load(), len(cutoffs) + 1):
            load_filter = _in_load(load, cutoffs)
            self.apply(load, posts.filter(load_filter), labels.filter(load_filter))

    @staticmethod
    def _log(
        table: VersionedTable, df: DataFrame, load: int, images: DataFrame | None
    ) -> DataFrame:
        """Append a load's rows, and return all rows loaded so far for the affected images."""
        table.merge(df.withColumn("load", F.lit(load)), load)
        stored = table.read(load, near=images)
        if images is None:
            return stored
        hot_ids = hot_keys(stored, "image_id")
        return materialize(
            salted_join(stored, images, "image_id", "left_semi", hot_left=hot_ids)
        )

    def _add_facts(self, load: int, posts: DataFrame, labels: DataFrame) -> None:
        facts = post_label_facts(posts, labels, self.taxonomy)
        # Use separate filters so that each predicate can be pushed down to one side of the join.
        new_facts = facts.filter(F.col("post_load") == load)
        if load:
            new_facts = new_facts.union(
                facts.filter(f"post_load < {load} AND label_load = {load}")
            )
        self.facts.merge(new_facts, load)

    def _note_late_sport(self, load: int, _posts: DataFrame, labels: DataFrame) -> None:
        is_sport = self.taxonomy.suggests_sport()
        is_prior = F.col("load") < load
        flags = compute_image_flags(
            labels, known=is_prior, before=is_sport & is_prior, now=is_sport
        )
        newly_flagged = flags.filter("known = 1 AND before = 0 AND now = 1").select(
            "image_id"
        )
        self.late_sport.merge(newly_flagged.filter(F.lit(load > 0)), load)

    def _update_shares(self, load: int, posts: DataFrame, labels: DataFrame) -> None:
        counts = aggregate_author_content(posts, labels, self.taxonomy)
        if load:
            is_prior = F.col("load") < load
            prior_counts = aggregate_author_content(
                posts.filter(is_prior), labels.filter(is_prior), self.taxonomy
            )
            retractions = prior_counts.select(
                "authorid", *((-F.col(name)).alias(name) for name in _COUNT_COLUMNS)
            )
            stored_counts = self.shares.read(load - 1, near=posts).select(
                counts.columns
            )
            counts = (
                stored_counts.join(
                    posts.select("authorid").distinct(), "authorid", "left_semi"
                )
                .union(counts)
                .union(retractions)
                .groupBy("authorid")
                .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
            )
        self.shares.merge(compute_content_shares(counts), load)


def _in_load(load: int, cutoffs: Sequence[str]) -> Column:
    loaded_at = F.col("loaded_at")
    cutoff_times = [F.lit(cutoff).cast("timestamp_ntz") for cutoff in cutoffs]
    before_next_cutoff = (
        loaded_at < cutoff_times[load] if load < len(cutoff_times) else F.lit(True)
    )
    if load == 0:
        return loaded_at.isNull() | before_next_cutoff
    return (loaded_at >= cutoff_times[load - 1]) & before_next_cutoff
