"""Predict which labels an author will adopt next."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlift.functions.labels import label_key
from trendlift.models.clustering import assign_clusters, build_style_features
from trendlift.operators.cohorts import build_label_cohorts
from trendlift.operators.facts import published_at
from trendlift.settings import LABEL
from trendlift.sources.scratch import lookup_join, materialize

# Pseudo-counts that shrink small clusters towards the panel and rare labels towards no seasonality.
_STYLE_PRIOR = 100.0
_SEASON_PRIOR = 5.0


def predict_next_labels(
    posts: DataFrame,
    labels: DataFrame,
    cutoff: date,
    k: int = 5,
    horizon_months: int = 4,
    num_styles: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Predict the top ``k`` labels for each author, excluding those they have already posted.

    Only posts before ``cutoff`` are used. Authors are clustered by style. A label's score is its
    share within the author's cluster, multiplied by a seasonality factor computed from the
    forecast months one year earlier.
    """
    post_date = published_at(posts).cast("date")
    cutoff_date = F.lit(str(cutoff)).cast("date")
    in_prior_season = (post_date >= F.add_months(cutoff_date, -12)) & (
        post_date < F.add_months(cutoff_date, horizon_months - 12)
    )
    history = materialize(
        build_label_cohorts(
            posts.filter(post_date < cutoff_date), labels, a_year_ago=in_prior_season
        )
    )
    clusters = assign_clusters(
        build_style_features(history), "authorid", num_styles, seed
    ).drop("entries")
    clustered_history = history.join(clusters, "authorid")
    label_rankings = materialize(_rank_labels(clustered_history, num_styles))

    # For an author with n posted labels, the cluster's top n + k are enough to find k new ones.
    candidates = (
        clustered_history.groupBy("authorid", "cluster_id")
        .agg(F.collect_list(label_key()).alias("known"))
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.size("known") + k)))
        .transform(lookup_join, label_rankings, ["cluster_id", "place"])
        .filter(~F.array_contains("known", label_key()))
    )
    rank = F.row_number().over(Window.partitionBy("authorid").orderBy("place"))
    ranked = candidates.select(
        "authorid", rank.alias("prediction_rank"), *LABEL, "score"
    )
    return ranked.filter(F.col("prediction_rank") <= k)


def _rank_labels(clustered_history: DataFrame, num_styles: int) -> DataFrame:
    """Compute the ``score`` and rank (``place``) of every label in every style cluster."""
    usage = materialize(
        clustered_history.groupBy("cluster_id", *LABEL).agg(
            F.count("*").alias("in_style"), F.count_if("a_year_ago").alias("timely")
        )
    )
    total_count, seasonal_count = usage.agg(F.sum("in_style"), F.sum("timely")).first()
    panel_share = F.col("authors") / F.lit(total_count)
    style_window = Window.partitionBy("cluster_id")
    style_share = (F.col("in_style") + _STYLE_PRIOR * panel_share) / (
        F.sum("in_style").over(style_window) + _STYLE_PRIOR
    )
    seasonality = (F.col("timely") + _SEASON_PRIOR) / (
        panel_share * F.lit(seasonal_count) + _SEASON_PRIOR
    )
    return (
        usage.groupBy(*LABEL)
        .agg(F.sum("in_style").alias("authors"), F.sum("timely").alias("timely"))
        .withColumn(
            "cluster_id", F.explode(F.sequence(F.lit(0), F.lit(num_styles - 1)))
        )
        .join(usage.drop("timely"), ["cluster_id", *LABEL], "left")
        .fillna({"in_style": 0})
        .select("cluster_id", *LABEL, (style_share * seasonality).alias("score"))
        .withColumn(
            "place", F.row_number().over(style_window.orderBy(F.desc("score"), *LABEL))
        )
    )
