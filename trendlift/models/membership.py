"""Model trend membership from all segmentations jointly.

Authors with the same segments have identical feature vectors, so Spark aggregates the panel to one
row per trend and segment combination. Each trend's model is fitted on those few weighted rows,
which is equivalent to fitting on author-level data. All trends are fitted in parallel.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlift.operators.lift import compute_segment_lift
from trendlift.settings import BASELINE, SEGMENTATIONS
from trendlift.skew import get_shuffle_partitions

# Each feature is an indicator for one (column, value) pair. Omitted values are the reference level.
LOGIT_FEATURES = {
    "TRENDY": (BASELINE, "TRENDY"),
    "EDGY": (BASELINE, "EDGY"),
    "COLLAB": ("is_collab", 1),
    "SPORT_LOW": ("is_sport", "LOW"),
    "SPORT_MEDIUM": ("is_sport", "MEDIUM"),
    "SPORT_HIGH": ("is_sport", "HIGH"),
}

_MAX_NEWTON_STEPS = 200


def fit_membership_logit(
    members: DataFrame,
    authors: DataFrame,
    features: Mapping[str, tuple[str, object]] = LOGIT_FEATURES,
    penalty: float = 0.005,
) -> DataFrame:
    """Fit a logistic regression of membership for each trend, including an ``INTERCEPT``.

    Minimises the mean log loss plus ``penalty`` times the sum of squared feature coefficients.
    Trends that contain all authors or none are skipped.
    """
    feature_columns = list(dict.fromkeys(column for column, _ in features.values()))
    examples = authors.dropna(subset=["authorid", *feature_columns])
    indicators = [
        (F.col(column) == value).cast("int") for column, value in features.values()
    ]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        design = np.column_stack(
            [np.ones(len(pdf)), np.stack(pdf["values"]).astype(float)]
        )
        counts = pdf["examples"].to_numpy()
        positives = pdf["positives"].to_numpy()
        return pd.DataFrame(
            {
                "trend_name": pdf["trend_name"].iloc[0],
                "feature": ["INTERCEPT", *features],
                "coefficient": _fit_ridge_logit(design, counts, positives, penalty),
                "examples": counts.sum(),
                "positives": positives.sum(),
            }
        )

    return (
        _aggregate_training_data(members, examples, indicators)
        .groupBy("trend_name")
        .applyInPandas(
            fit,
            "trend_name string, feature string, coefficient double, examples long, positives long",
        )
    )


def compute_segmentation_importance(
    members: DataFrame,
    authors: DataFrame,
    segmentations: Sequence[str] = SEGMENTATIONS,
    trees: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Rank the segmentations for each trend by random forest feature importance.

    ``importance`` is a segmentation's share of the forest's total decrease in Gini impurity.
    ``explained`` is the fraction of the initial impurity it removes, which distinguishes a strong
    predictor from the best of a weak set. A null segment is treated as its own category.
    """

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        trend_name = pdf["trend_name"].iloc[0]
        pdf = pdf.sort_values("cell")
        codes = np.column_stack(
            [pd.factorize(column)[0] for column in np.stack(pdf["values"]).T]
        )
        class_counts = np.column_stack(
            [pdf["positives"], pdf["examples"] - pdf["positives"]]
        )
        rng = np.random.default_rng([seed, zlib.crc32(trend_name.encode())])
        gains = sum(
            _grow_tree(codes, _bootstrap_counts(class_counts, rng), rng)
            for _ in range(trees)
        )
        return pd.DataFrame(
            {
                "trend_name": trend_name,
                "segmentation": list(segmentations),
                "importance": gains / (gains.sum() or 1),
                "explained": gains / trees / _weighted_gini(class_counts.sum(axis=0)),
                "examples": class_counts.sum(),
                "positives": class_counts[:, 0].sum(),
            }
        )

    rank_window = Window.partitionBy("trend_name").orderBy(
        F.desc("importance"), "segmentation"
    )
    valid_authors = authors.where(F.col("authorid").isNotNull())
    return (
        _aggregate_training_data(
            members, valid_authors, [F.col(name) for name in segmentations]
        )
        .groupBy("trend_name")
        .applyInPandas(
            fit,
            "trend_name string, segmentation string, importance double, explained double, "
            "examples long, positives long",
        )
        .withColumn("importance_rank", F.row_number().over(rank_window))
    )


def _aggregate_training_data(
    members: DataFrame, authors: DataFrame, features: Sequence[Column]
) -> DataFrame:
    """Count ``examples`` and ``positives`` per trend and combination of feature values."""
    feature_key = F.to_json(F.array(*(feature.cast("string") for feature in features)))
    counts = compute_segment_lift(
        members, authors.withColumn("cell", feature_key), ["cell"]
    )
    trainable = counts.where("cohort_size > 0 AND cohort_size < population_size")
    # The data is small but fitting is expensive, so stop Spark from coalescing it into one task.
    return trainable.repartition(get_shuffle_partitions(members), "trend_name").select(
        "trend_name",
        F.col("segment").alias("cell"),
        F.from_json("segment", "array<string>").alias("values"),
        F.col("segment_size").alias("examples"),
        F.col("members").alias("positives"),
    )


def _fit_ridge_logit(
    design: np.ndarray, counts: np.ndarray, positives: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a ridge logit by damped Newton's method. Each step changes the log odds by at most 1."""
    ridge = 2 * penalty * counts.sum() * np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (counts * probability - positives) + ridge @ coefficients
        hessian = (
            design.T * (counts * probability * (1 - probability))
        ) @ design + ridge
        step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        coefficients -= step / max(1.0, np.abs(design @ step).max())
        if np.abs(step).max() < 1e-10:
            break
    return coefficients


def _bootstrap_counts(class_counts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return the class counts for a bootstrap sample of the authors."""
    total = class_counts.sum()
    return rng.multinomial(total, class_counts.ravel() / total).reshape(
        class_counts.shape
    )


def _weighted_gini(counts: np.ndarray) -> np.ndarray:
    """Return Gini impurity times the number of examples, given (member, non-member) counts."""
    return 2.0 * counts[..., 0] * counts[..., 1] / np.maximum(counts.sum(axis=-1), 1)


def _grow_tree(
    codes: np.ndarray, class_counts: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Grow one tree to full depth and return the impurity decrease per feature."""
    gains = np.zeros(codes.shape[1])
    varying_features = np.flatnonzero((codes != codes[0]).any(axis=0))
    impurity = _weighted_gini(class_counts.sum(axis=0))
    if not len(varying_features) or not impurity:
        return gains
    candidates = rng.permutation(varying_features)[: math.ceil(math.sqrt(len(gains)))]
    split_impurity, left, feature = min(
        (
            (*_find_best_split(codes[:, feature], class_counts), feature)
            for feature in candidates
        ),
        key=lambda split: split[0],
    )
    gains[feature] = max(impurity - split_impurity, 0.0)
    return gains + sum(
        _grow_tree(codes[mask], class_counts[mask], rng) for mask in (left, ~left)
    )


def _find_best_split(
    column: np.ndarray, class_counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the impurity and left-child mask of the best split on a categorical feature.

    The optimal split is a threshold on the categories sorted by membership rate.
    """
    category_masks = column == np.unique(column)[:, None]
    category_counts = category_masks @ class_counts
    order = np.argsort(
        category_counts[:, 0] / np.maximum(category_counts.sum(axis=1), 1)
    )
    cumulative = category_counts[order].cumsum(axis=0)
    impurities = _weighted_gini(cumulative[:-1]) + _weighted_gini(
        cumulative[-1] - cumulative[:-1]
    )
    best_split = impurities.argmin()
    return impurities[best_split], category_masks[order[: best_split + 1]].any(axis=0)
