"""Infer categories for untagged authors from expert tags."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlift.functions.labels import label_key
from trendlift.functions.numbers import Ratio
from trendlift.operators.authors import count_author_images
from trendlift.operators.cohorts import build_label_cohorts
from trendlift.skew import get_shuffle_partitions, cross_join_options
from trendlift.sources.scratch import lookup_join, materialize
from trendlift.sources.taxonomy import Taxonomy

# Minimum share of an author's images at which a rule overrides the model's category.
LUXURY_SHARE_THRESHOLD = Fraction(1, 3)
SPORT_SHARE_THRESHOLD = Fraction(2, 3)


def get_majority_tags(expert_tags: DataFrame) -> DataFrame:
    """Return each tagged author's most frequent category as ``tag``, breaking ties by name."""
    return (
        expert_tags.dropna(subset=["authorid", "category"])
        .groupBy("authorid", "category")
        .count()
        .groupBy("authorid")
        .agg(F.min_by("category", F.struct(-F.col("count"), "category")).alias("tag"))
    )


def classify_authors(cohorts: DataFrame, tags: DataFrame) -> DataFrame:
    """Predict every author's category from their labels with multinomial naive Bayes.

    The model is a table of sums, so subtracting a tagged author's own contribution gives exact
    leave-one-out predictions from a single training pass. Labels are weighted by log image count,
    since each additional image of the same label is less informative.
    """
    weight = F.log1p("images")
    features = materialize(
        cohorts.select(
            "authorid", label_key().alias("label"), weight.alias("weight")
        ).join(tags, "authorid", "left")
    )
    score_gap = F.max("score").over(Window.partitionBy("authorid")) - F.col("score")
    best_category = F.min_by("category", F.struct(F.round("gap", 9), "category"))
    predictions = (
        _score_leave_one_out(features, _train_naive_bayes(features))
        .withColumn("gap", score_gap)
        .groupBy("authorid")
        .agg(
            best_category.alias("predicted_category"),
            F.expr("1 / sum(exp(-gap)) AS confidence"),
        )
    )
    authors = features.select(
        "authorid", F.col("tag").alias("expert_category")
    ).distinct()
    return authors.join(predictions, "authorid", "left")


def assign_hybrid_categories(
    posts: DataFrame, labels: DataFrame, taxonomy: Taxonomy, tags: DataFrame
) -> DataFrame:
    """Categorise each author with a fact row, using expert tags, then rules, then the model."""
    counts = count_author_images(
        posts,
        labels,
        luxury=taxonomy.is_luxury(),
        sport=taxonomy.suggests_sport(strict=True),
    )
    images = F.col("images")
    cases = [
        (F.col("expert_category").isNotNull(), "expert", F.col("expert_category")),
        (
            ~Ratio(F.col("luxury"), images).below(LUXURY_SHARE_THRESHOLD),
            "luxury_rule",
            F.lit("luxury"),
        ),
        (
            ~Ratio(F.col("sport"), images).below(SPORT_SHARE_THRESHOLD),
            "sport_rule",
            F.lit("sportswear"),
        ),
        (F.lit(True), "model", F.col("predicted_category")),
    ]
    decision = F.coalesce(
        *(
            F.when(
                condition,
                F.struct(F.lit(source).alias("decided_by"), category.alias("category")),
            )
            for condition, source, category in cases
        )
    )
    classified = classify_authors(build_label_cohorts(posts, labels), tags).join(
        counts, "authorid"
    )
    return classified.select("authorid", decision.alias("decision")).select(
        "authorid", "decision.*"
    )


def propagate_categories(
    cohorts: DataFrame, tags: DataFrame, iterations: int = 10
) -> DataFrame:
    """Propagate tags over the bipartite author-label graph by iterative averaging.

    Each iteration sets a label's scores to the mean over its authors, then an untagged author's
    scores to the mean over their labels. Only label scores are materialized between iterations.
    Edges stay partitioned by author, so an iteration shuffles only the per-label sums.
    """
    edges = materialize(
        cohorts.select("authorid", label_key().alias("label")).join(
            tags, "authorid", "left"
        )
    )
    tagged = edges.filter(F.col("tag").isNotNull())
    categories = materialize(tagged.select(F.col("tag").alias("category")).distinct())
    degrees = edges.groupBy("label").agg(
        F.count("*").alias("degree"),
        F.count_if(F.col("tag").isNull()).alias("untagged"),
    )
    votes = tagged.groupBy("label", F.col("tag").alias("category")).agg(
        F.count("*").alias("votes")
    )
    label_stats = materialize(
        cross_join_options(degrees, categories, "label").join(
            votes, ["label", "category"], "left"
        )
    )

    def score_labels(df: DataFrame, untagged_sum: Column | str) -> DataFrame:
        score = (F.zeroifnull("votes") + F.zeroifnull(untagged_sum)) / F.col("degree")
        return df.select("label", "category", score.alias("score"))

    untagged = edges.filter(F.col("tag").isNull()).drop("tag")
    untagged = untagged.repartition(get_shuffle_partitions(edges), "authorid").persist()
    try:
        label_scores = score_labels(
            label_stats, F.col("untagged") / max(categories.count(), 1)
        )
        author_mean = F.avg("score").over(Window.partitionBy("authorid", "category"))
        for _ in range(iterations - 1):
            score_sums = (
                lookup_join(untagged, label_scores, "label")
                .withColumn("score", author_mean)
                .groupBy("label", "category")
                .agg(F.sum("score").alias("returned"))
            )
            label_scores = materialize(
                score_labels(
                    label_stats.join(score_sums, ["label", "category"], "left"),
                    "returned",
                )
            )
        author_scores = materialize(
            lookup_join(untagged, label_scores, "label")
            .groupBy("authorid", "category")
            .agg(F.avg("score").alias("score"))
        )
    finally:
        untagged.unpersist()

    avg_scores = materialize(
        author_scores.groupBy("category").agg(F.avg("score").alias("typical"))
    )
    untagged_rows = lookup_join(author_scores, avg_scores, "category").select(
        "authorid",
        "category",
        "score",
        F.try_divide("score", "typical").alias("relative_score"),
        F.lit(False).alias("tagged"),
    )
    expert_tags = tagged.select("authorid", "tag").distinct()
    tagged_rows = cross_join_options(expert_tags, categories, "authorid").select(
        "authorid",
        "category",
        (F.col("tag") == F.col("category")).cast("double").alias("score"),
        F.lit(True).alias("tagged"),
    )
    return untagged_rows.unionByName(tagged_rows, allowMissingColumns=True)


def _train_naive_bayes(features: DataFrame) -> DataFrame:
    """Sum tagged authors' feature weights per label and category, with Laplace smoothing."""
    tagged = features.filter(F.col("tag").isNotNull()).withColumnRenamed(
        "tag", "category"
    )
    categories = materialize(
        tagged.groupBy("category").agg(
            F.count_distinct("authorid").alias("category_authors")
        )
    )
    observed_weights = tagged.groupBy("label", "category").agg(
        F.sum("weight").alias("seen")
    )
    return materialize(
        cross_join_options(features.select("label").distinct(), categories, "label")
        .join(observed_weights, ["label", "category"], "left")
        .withColumn("label_weight", F.zeroifnull("seen") + 1)
        .withColumn(
            "category_weight",
            F.sum("label_weight").over(Window.partitionBy("category")),
        )
        .drop("seen")
    )


def _score_leave_one_out(features: DataFrame, model: DataFrame) -> DataFrame:
    """Compute each author's log ``score`` for every category that has another tagged author."""
    prior = "log(category_authors - own)"
    likelihood = "sum(weight * log(label_weight - own * weight))"
    normalisation = "sum(weight) * log(category_weight - own * sum(weight))"
    return (
        lookup_join(features, model, "label")
        .withColumn("own", F.col("tag").eqNullSafe(F.col("category")).cast("int"))
        .filter("category_authors > own")
        .groupBy("authorid", "category", "own", "category_authors", "category_weight")
        .agg(F.expr(f"{prior} + {likelihood} - {normalisation} AS score"))
    )
