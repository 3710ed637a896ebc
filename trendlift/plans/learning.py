"""ML queries for clustering, classification, forecasting and embeddings on the panel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.functions.labels import is_named_label
from trendlift.models import (
    caption_model,
    categories,
    clustering,
    graph_embedding,
    membership,
)
from trendlift.models.adoption_forecast import forecast_adoption
from trendlift.models.next_labels import predict_next_labels
from trendlift.operators.authors import get_max_followers
from trendlift.operators.cohorts import build_label_cohorts
from trendlift.operators.lift import get_segment_members
from trendlift.plans.panel import Panel
from trendlift.settings import LABEL, SEGMENTATIONS, STUDY_SEASONS
from trendlift.sources import schemas
from trendlift.sources.scratch import new_scratch_path
from trendlift.sources.tables import write_table


def cluster_image_looks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster images into looks based on their labels."""
    return clustering.cluster_images(Panel(spark, data_dir).labels)


def cluster_author_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors into styles based on the mix of fashion labels they post."""
    return clustering.cluster_authors(Panel(spark, data_dir).cohorts())


def trend_membership_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's effect on pattern trend membership, controlling for the others."""
    panel = Panel(spark, data_dir)
    return membership.fit_membership_logit(*panel.with_segments(panel.pattern_members))


def segment_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the segmentations by random forest feature importance for each shoe brand."""
    panel = Panel(spark, data_dir)
    return membership.compute_segmentation_importance(
        *panel.with_segments(panel.brand_members)
    )


def classify_author_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on expert tags and predict each author's category from their labels."""
    panel = Panel(spark, data_dir)
    return categories.classify_authors(
        build_label_cohorts(panel.posts, panel.labels), _load_author_tags(panel)
    )


def hybrid_author_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise each author by expert tag, falling back to rules and then to a classifier."""
    panel = Panel(spark, data_dir)
    return categories.assign_hybrid_categories(
        panel.posts, panel.labels, panel.taxonomy, _load_author_tags(panel)
    )


def propagate_expert_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate expert categories to untagged authors through shared labels."""
    panel = Panel(spark, data_dir)
    return categories.propagate_categories(panel.cohorts(), _load_author_tags(panel))


def predict_label_adoption(
    spark: SparkSession,
    data_dir: str,
    cutoff: date | str = STUDY_SEASONS.winter.months[0],
) -> DataFrame:
    """Predict five fashion labels that each author will adopt on or after ``cutoff``."""
    panel = Panel(spark, data_dir)
    return predict_next_labels(panel.posts, panel.fashion_labels(), cutoff)


def forecast_segment_adoption(
    spark: SparkSession,
    data_dir: str,
    cutoff: date | str = STUDY_SEASONS.winter.months[0],
) -> DataFrame:
    """Forecast each follower segment's adoption of each fashion label for four months."""
    panel = Panel(spark, data_dir)
    return forecast_adoption(panel.cohorts(), panel.authors, cutoff)


def learn_caption_vectors(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train word vectors on the captions and write them along with one embedding per post."""
    target = target or new_scratch_path(spark, "caption-model")
    tokens = caption_model.tokenize_texts(
        Panel(spark, data_dir).posts, "post_id", "post_caption"
    )
    word_vectors = write_table(
        caption_model.train_word_vectors(tokens, "post_id"), target, "word_vectors"
    )
    caption_vectors = caption_model.embed_words(tokens, "post_id", word_vectors)
    return write_table(caption_vectors, target, "caption_vectors")


def graph_author_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute author and label embeddings from the graph of authors, posts, images and labels."""
    panel = Panel(spark, data_dir)
    author_embeddings, label_embeddings = _build_graph_embeddings(panel)
    panel_authors = get_max_followers(panel.table(schemas.AUTHORS)).select(
        "authorid", "nb_followers", F.lit(True).alias("in_panel")
    )
    author_nodes = author_embeddings.join(panel_authors, "authorid", "left").fillna(
        {"in_panel": False}
    )
    nodes = author_nodes.withColumn("node_type", F.lit("author")).unionByName(
        label_embeddings.withColumn("node_type", F.lit("label")),
        allowMissingColumns=True,
    )
    return nodes.select(
        "node_type", "authorid", *LABEL, "in_panel", "nb_followers", "embedding"
    )


def segment_signature_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten labels nearest to each standard segment's authors in graph embedding space."""
    panel = Panel(spark, data_dir)
    embeddings, authors = panel.with_segments(lambda: _build_graph_embeddings(panel))
    return graph_embedding.find_signature_labels(
        *embeddings, get_segment_members(authors, SEGMENTATIONS)
    )


def _load_author_tags(panel: Panel) -> DataFrame:
    return categories.get_majority_tags(panel.table(schemas.EXPERT_TAGS))


def _build_graph_embeddings(panel: Panel) -> tuple[DataFrame, DataFrame]:
    return graph_embedding.embed_graph(
        build_label_cohorts(panel.posts, panel.labels.filter(is_named_label()))
    )
