"""Model validation against defining equations, held-out labels, and synthetic patterns."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    write_input_tables,
)
from trendlift.models import (
    caption_model,
    categories,
    clustering,
    graph_embedding,
    membership,
)
from trendlift.models.adoption_forecast import forecast_adoption
from trendlift.models.factorization import compute_column_factors
from trendlift.models.next_labels import predict_next_labels
from trendlift.operators.themes import find_closest_posts
from trendlift.plans import learning
from trendlift.plans.detection_sql import LABEL_COHORTS, PATTERN_MEMBERS
from trendlift.plans.learning_sql import AUTHOR_TAGS
from trendlift.plans.panel import Panel
from trendlift.plans.preparation_sql import (
    AUTHOR_CONTENT,
    AUTHOR_SEGMENTS,
    FACTS,
    MERGED_AUTHORS,
    SPORT_FLAGS,
)
from trendlift.plans.segmentation_sql import LUXURY_AUTHORS, THEME_SIMILARITIES
from trendlift.sources import schemas

IMAGE_VECTORS = """SELECT DISTINCT image_id AS id, label_type, label_name, 1 AS value
    FROM mart_images_labels WHERE id IS NOT NULL AND label_type IS NOT NULL AND label_name <> ''"""
AUTHOR_VECTORS = f"""SELECT authorid AS id, label_type, label_name,
    images / sqrt(sum(images * images) OVER (PARTITION BY authorid)) AS value
    FROM ({LABEL_COHORTS})"""


def run_reference_sql(input_dir, sql):
    return connect_duckdb(input_dir).execute(sql).fetchall()


def create_cohort_df(spark, labels_by_author):
    rows = [
        ("shoe", name, author, 1)
        for author, names in labels_by_author.items()
        for name in names
    ]
    return spark.createDataFrame(
        rows, "label_type string, label_name string, authorid long, images long"
    )


def nearest_neighbor_accuracy(vectors, groups):
    """Return the fraction of vectors whose nearest neighbour (excluding self) is in their group."""
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -np.inf)
    return (groups[similarities.argmax(axis=1)] == groups).mean()


@pytest.mark.parametrize(
    ("query", "sql", "ceiling"),
    [
        pytest.param(learning.cluster_image_looks, IMAGE_VECTORS, 0.85, id="looks"),
        pytest.param(learning.cluster_author_styles, AUTHOR_VECTORS, 0.78, id="styles"),
    ],
)
def test_clusters_match_nearest_centroids_and_reduce_variance(
    spark, data_dir, query, sql, ceiling
):
    entries = connect_duckdb(data_dir).execute(sql).df()
    features = entries.pivot(
        index="id", columns=["label_type", "label_name"], values="value"
    ).fillna(0)
    ids, label_count, cluster, distance = map(
        np.array, zip(*sorted(collect_rows(query(spark, data_dir))))
    )
    vectors = features.to_numpy()
    assert list(ids) == list(features.index) and list(label_count) == list(
        (vectors > 0).sum(axis=1)
    )
    centroids = {c: vectors[cluster == c].mean(axis=0) for c in set(cluster)}
    distances = pd.DataFrame(
        {
            c: ((vectors - centroid) ** 2).sum(axis=1)
            for c, centroid in centroids.items()
        }
    )
    assert np.allclose(
        distance, [distances.at[row, c] for row, c in enumerate(cluster)]
    )
    assert (distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert distance.sum() <= ceiling * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    assert len(np.unique(np.column_stack([vectors, cluster]), axis=0)) == len(
        np.unique(vectors, axis=0)
    )


def test_clustering_uses_exact_vectors_for_large_vocabulary(spark):
    # Two styles with 35,000 labels each, plus one unique label per author.
    cohorts = spark.range(6 * 35_001).selectExpr(
        "'shoe' AS label_type",
        "if(id < 6, concat('own', id), concat(id % 2, '-', id DIV 6)) AS label_name",
        "id % 6 AS authorid",
        "1 AS images",
    )
    result = collect_rows(clustering.cluster_authors(cohorts, clusters=2))
    assert len({(author % 2, cluster) for author, _, cluster, _ in result}) == 2
    assert {cluster for _, _, cluster, _ in result} == {0, 1}
    assert [row[1::2] for row in result] == [
        (35_001, pytest.approx(2 / 3 / 35_001, rel=1e-4))
    ] * 6


def test_logit_gradient_is_zero_at_fitted_coefficients(spark, data_dir):
    sql = f"""FROM ({AUTHOR_SEGMENTS})
              WHERE authorid IS NOT NULL AND baseline_segmentation IS NOT NULL"""
    authors = connect_duckdb(data_dir).execute(sql).df()
    design = (
        pd.DataFrame(
            {
                name: authors[column] == value
                for name, (column, value) in membership.LOGIT_FEATURES.items()
            }
        )
        .assign(INTERCEPT=True)
        .astype(float)
    )
    members = defaultdict(set)
    for trend, author in run_reference_sql(
        data_dir, f"SELECT trend_name, authorid FROM ({PATTERN_MEMBERS})"
    ):
        members[trend].add(author)
    targets = {trend: authors.authorid.isin(ids) for trend, ids in members.items()}
    fitted = learning.trend_membership_logit(spark, data_dir).toPandas()
    assert set(fitted.trend_name) == {
        trend for trend, y in targets.items() if y.nunique() == 2
    }
    for trend, rows in fitted.groupby("trend_name"):
        weights = rows.set_index("feature").coefficient
        errors = 1 / (1 + np.exp(-design @ weights)) - targets[trend]
        gradient = design.T @ errors / len(design) + 0.01 * weights * (
            weights.index != "INTERCEPT"
        )
        assert gradient.abs().max() < 1e-8
        assert set(zip(rows.examples, rows.positives)) == {
            (len(design), targets[trend].sum())
        }


def test_random_forest_ranks_predictive_segmentation_first(spark):
    authors = spark.range(600).selectExpr(
        "id AS authorid", "id % 2 AS a", "nullif(id % 3, 0) AS b", "string(id % 5) AS c"
    )
    rules = {"by b": "b IS NULL", "by c": "c IN ('1', '3')", "everyone": "true"}
    trend = F.array(*(F.when(F.expr(rule), name) for name, rule in rules.items()))
    members = authors.select(F.explode(trend).alias("trend_name"), "authorid").dropna()
    ranking = membership.compute_segmentation_importance(
        members, authors, ["a", "b", "c"], trees=20
    )
    top_features = ranking.where(
        "importance_rank = 1 AND importance > 0.9 AND explained > 0.9"
    )
    assert_same_rows(
        top_features.select("trend_name", "segmentation"),
        [("by b", "b"), ("by c", "c")],
    )


def test_feature_importances_sum_to_one_per_brand(spark, awkward_dir):
    ranking = learning.segment_feature_importance(spark, awkward_dir).toPandas()
    assert len(ranking) and np.allclose(
        ranking.groupby("trend_name").importance.sum(), 1
    )


def test_classifier_outperforms_majority_class_baseline(spark, sample_dir):
    predictions = learning.classify_author_categories(spark, sample_dir)
    expected = f"""SELECT authorid, tag
                   FROM ({AUTHOR_CONTENT}) LEFT JOIN ({AUTHOR_TAGS}) USING (authorid)"""
    assert_same_rows(
        predictions.select("authorid", "expert_category"),
        run_reference_sql(sample_dir, expected),
    )
    predictions = predictions.toPandas()
    assert predictions.confidence.between(0, 1).all()
    tagged = predictions.dropna()
    accuracy = (tagged.expert_category == tagged.predicted_category).mean()
    assert accuracy >= tagged.expert_category.value_counts(normalize=True).max() + 0.25


def test_author_tag_does_not_leak_into_own_prediction(spark):
    cohorts = create_cohort_df(spark, {1: "ab", 2: "ab", 3: "xy", 4: "xz", 5: "abq"})

    def predict(tags):
        tags_df = spark.createDataFrame(list(tags.items()), "authorid long, tag string")
        return {
            row[0]: row[2:]
            for row in collect_rows(categories.classify_authors(cohorts, tags_df))
        }

    other_tags = {1: "left", 2: "left", 3: "right", 4: "right"}
    category, confidence = predict(other_tags)[5]
    assert category == "left"
    for own_tag in ("right", "unique"):
        assert predict(other_tags | {5: own_tag})[5] == (
            category,
            pytest.approx(confidence),
        )
    single_tag_predictions = predict({5: "only"})
    assert single_tag_predictions[5] == (None, None) and single_tag_predictions[1] == (
        "only",
        1.0,
    )


def test_hybrid_rules_apply_in_priority_order(spark, data_dir):
    sql = f"""
    SELECT authorid, CASE WHEN tag IS NOT NULL THEN 'expert'
                          WHEN luxury_share >= 1 / 3 THEN 'luxury_rule'
                          WHEN sport_share >= 2 / 3 THEN 'sport_rule' ELSE 'model' END AS source,
           coalesce(tag, MAP {{'luxury_rule': 'luxury', 'sport_rule': 'sportswear'}}[source])
    FROM (SELECT authorid, avg(has_sport_equipment) AS sport_share
          FROM (SELECT DISTINCT authorid, image_id FROM ({FACTS}))
          JOIN ({SPORT_FLAGS}) USING (image_id)
          WHERE authorid IS NOT NULL GROUP BY authorid)
    LEFT JOIN ({AUTHOR_TAGS}) USING (authorid) LEFT JOIN ({LUXURY_AUTHORS}) USING (authorid)"""
    result = collect_rows(learning.hybrid_author_segments(spark, data_dir))
    masked_rows = [
        (author, source, None if source == "model" else category)
        for author, source, category in result
    ]
    assert_same_rows(masked_rows, run_reference_sql(data_dir, sql))
    assert {c for _, source, c in result if source == "model"} <= {
        c for _, source, c in result if source == "expert"
    }


def test_hybrid_model_predicts_held_out_tags(spark, sample_dir):
    tags = sorted(run_reference_sql(sample_dir, AUTHOR_TAGS))
    holdout = dict(random.Random(0).sample(tags, len(tags) // 5))
    train_df = spark.createDataFrame(
        [row for row in tags if row[0] not in holdout], ["authorid", "tag"]
    )
    panel = Panel(spark, sample_dir)
    result = collect_rows(
        categories.assign_hybrid_categories(
            panel.posts, panel.labels, panel.taxonomy, train_df
        )
    )
    is_correct = [
        holdout[a] == category
        for a, source, category in result
        if source == "model" and a in holdout
    ]
    assert np.mean(is_correct) >= 0.65


def load_label_history(input_dir):
    past_labels = defaultdict(set)
    future_adoptions = set()
    for *label, author, _, first_posted in run_reference_sql(input_dir, LABEL_COHORTS):
        if first_posted and first_posted < datetime(2023, 11, 1):
            past_labels[author].add(tuple(label))
        elif first_posted:
            future_adoptions.add((author, tuple(label)))
    return past_labels, future_adoptions


def test_label_predictions_outperform_popularity_baseline(spark, sample_dir):
    past_labels, future_adoptions = load_label_history(sample_dir)
    popularity = Counter(label for labels in past_labels.values() for label in labels)
    ranked_labels = sorted(popularity, key=lambda label: (-popularity[label], label))
    baseline = {
        (author, label)
        for author, seen_labels in past_labels.items()
        for label in [label for label in ranked_labels if label not in seen_labels][:5]
    }
    predictions = {
        (row[0], row[2:4])
        for row in collect_rows(learning.predict_label_adoption(spark, sample_dir))
    }
    assert len(predictions & future_adoptions) >= 1.05 * len(
        baseline & future_adoptions
    )


def test_predictions_rank_unseen_labels_without_temporal_leakage(spark, awkward_dir):
    past_labels, _ = load_label_history(awkward_dir)
    vocabulary = set.union(*past_labels.values())
    predictions = sorted(
        collect_rows(learning.predict_label_adoption(spark, awkward_dir))
    )
    for author, seen_labels in past_labels.items():
        rows = [row for row in predictions if row[0] == author]
        assert [row[1] for row in rows] == list(
            range(1, min(5, len(vocabulary - seen_labels)) + 1)
        )
        assert len({row[2:4] for row in rows} & vocabulary - seen_labels) == len(rows)
        assert [row[4] for row in rows] == sorted(
            (row[4] for row in rows), reverse=True
        )
    panel = Panel(spark, awkward_dir)
    past_posts = panel.posts.where("post_publication_date < '2023-11-01'").repartition(
        3
    )
    assert_same_rows(
        predict_next_labels(past_posts, panel.fashion_labels(), date(2023, 11, 1)),
        predictions,
    )


def test_adoption_forecast_outperforms_linear_extrapolation(spark, sample_dir):
    input_dir = str(Path(sample_dir).with_name("sf0.1"))
    sql = f"""SELECT label_type, label_name, baseline_segmentation,
                     list(datediff('month', DATE '2023-11-01', first_posted))
              FROM ({LABEL_COHORTS})
              JOIN (SELECT DISTINCT authorid, baseline_segmentation FROM ({MERGED_AUTHORS}))
              USING (authorid) WHERE first_posted IS NOT NULL GROUP BY ALL"""
    month_offsets = {
        row[:3]: np.array(row[3]) for row in run_reference_sql(input_dir, sql)
    }
    model_error = baseline_error = 0
    for *key, month, size, past_count, forecast, rate in collect_rows(
        learning.forecast_segment_adoption(spark, input_dir)
    ):
        offsets = month_offsets.get(tuple(key), np.array([]))
        horizon = (month.month + 1) % 12
        assert (
            offsets < 0
        ).sum() == past_count <= forecast <= size and rate == forecast / size
        baseline = min(
            past_count + (horizon + 1) * (past_count - (offsets < -4).sum()) / 4, size
        )
        model_error += abs(forecast - (offsets <= horizon).sum())
        baseline_error += abs(baseline - (offsets <= horizon).sum())
    assert 0 < model_error <= 0.65 * baseline_error


def test_forecast_uses_prior_year_seasonality_without_temporal_leakage(spark):
    days = {
        "old": ["2022-06-01", "2022-12-01", "2022-12-31", "2023-06-01", "2023-11-01"],
        "new": ["2023-10-01"] * 4,
        "future": ["2023-11-01", None],
    }
    rows = [
        ("t", name, author, day)
        for name in days
        for author, day in enumerate(days[name])
    ]
    cohorts = spark.createDataFrame(
        rows, ["label_type", "label_name", "authorid", "day"]
    )
    authors = spark.range(11).selectExpr(
        "id AS authorid", "if(id < 10, 'A', 'B') AS tier"
    )
    adoptions = cohorts.withColumn("first_posted", F.col("day").cast("timestamp_ntz"))
    forecasts = forecast_adoption(adoptions, authors, "2023-11-01", 2, "tier")
    assert [row[6] for row in sorted(collect_rows(forecasts))] == [
        8,
        10,
        0,
        0,
        4,
        6,
        0,
        0,
    ]


def test_column_factors_match_singular_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 3)) * [9, 3, 1] @ rng.normal(size=(3, 12))
    rows = [(r, c, float(value)) for (r, c), value in np.ndenumerate(matrix)]
    factors = compute_column_factors(
        spark.createDataFrame(rows, ["r", "c", "weight"]), "r", "c", 5
    )
    factor_matrix = np.array([vector for _, vector in sorted(collect_rows(factors))])
    assert np.allclose(
        np.abs(np.linalg.svd(matrix)[2][:3] @ factor_matrix), np.eye(3, 5), atol=1e-6
    )


def test_caption_embeddings_retrieve_posts_by_topic(spark):
    # Synthetic captions for two topics that share only stop words.
    rng = random.Random(0)
    topics = [
        ["ski", "snow", "slope", "lift", "cold"],
        ["surf", "wave", "sand", "sun", "salt"],
    ]
    rows = [
        (post, "the my " + " ".join(rng.sample(topics[post % 2], 3)))
        for post in range(80)
    ]
    rows += [
        (0, rows[0][1]),
        (100, None),
        (101, " ! "),
        (102, "unheard"),
        (None, "ski"),
    ]
    tokens = caption_model.tokenize_texts(
        spark.createDataFrame(rows, ["post_id", "text"]), "post_id", "text"
    )
    model = caption_model.train_word_vectors(tokens, "post_id", size=2)
    vectors = caption_model.embed_words(tokens, "post_id", model, size=2)
    assert sorted(collect_rows(vectors.where("embedding IS NULL"), "post_id")) == [
        (100,),
        (101,),
        (102,),
    ]

    queries = spark.createDataFrame([("0", "SNOW"), ("1", "#wave")], ["theme", "text"])
    query_tokens = caption_model.tokenize_texts(queries, "theme", "text")
    query_vectors = caption_model.embed_words(query_tokens, "theme", model, size=2)
    hits = find_closest_posts(vectors, query_vectors, k=40, size=2).select(
        "theme", "post_id"
    )
    assert_same_rows(hits, [(str(post % 2), post) for post in range(80)])


def test_learned_caption_embeddings_agree_with_external_model(spark, sample_dir):
    embeddings = dict(collect_rows(learning.learn_caption_vectors(spark, sample_dir)))
    posts_sql = (
        "SELECT DISTINCT post_id FROM mart_images_of_posts WHERE post_id IS NOT NULL"
    )
    assert set(embeddings) == {
        post for (post,) in run_reference_sql(sample_dir, posts_sql)
    }
    themes_sql = f"SELECT post_id, arg_max(theme, similarity) FROM ({THEME_SIMILARITIES}) GROUP BY 1"
    vectors, groups = zip(
        *(
            (embeddings[p], theme)
            for p, theme in run_reference_sql(sample_dir, themes_sql)
            if embeddings.get(p)
        )
    )
    assert nearest_neighbor_accuracy(np.array(vectors), np.array(groups)) >= 0.7


def test_graph_embeddings_group_authors_by_tag(spark, sample_dir):
    nodes = learning.graph_author_embeddings(spark, sample_dir)
    embeddings = dict(
        collect_rows(nodes.where("node_type = 'author'"), "authorid", "embedding")
    )
    vectors, tags = zip(
        *(
            (embeddings[a], tag)
            for a, tag in run_reference_sql(sample_dir, AUTHOR_TAGS)
            if a in embeddings
        )
    )
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-5)
    assert nearest_neighbor_accuracy(np.array(vectors), np.array(tags)) >= 0.55


def test_signature_labels_are_segment_specific(spark):
    cohorts = create_cohort_df(
        spark, {a: ["common", *("abc" if a % 2 else "xyz")] for a in range(20)}
    )
    rows = [(author, "side", "odd" if author % 2 else "even") for author in range(20)]
    segments = spark.createDataFrame(rows, ["authorid", "segmentation", "segment"])
    vectors = graph_embedding.embed_graph(cohorts, size=4, iterations=2)
    result = graph_embedding.find_signature_labels(*vectors, segments, k=3, size=4)
    expected = [("odd", name) for name in "abc"] + [("even", name) for name in "xyz"]
    assert_same_rows(result.select("segment", "label_name"), expected)


def test_single_author_label_does_not_outrank_segment_wide_labels(spark, tmp_path):
    labels = {
        author: ["common", *("abc" if author % 2 else "xyz")] for author in range(40)
    }
    labels[1].append("a ")
    tables = {
        schemas.AUTHORS: [(author, 50_000 if author % 2 else 100) for author in labels],
        schemas.POSTS: [(author, author, author) for author in labels],
        schemas.LABELS: [
            (author, "shoe", name) for author in labels for name in labels[author]
        ],
    }
    result = learning.segment_signature_labels(
        spark, write_input_tables(tmp_path, tables)
    )
    edgy_labels = collect_rows(
        result.where("segment = 'EDGY'").orderBy("label_rank"), "label_name", "authors"
    )
    assert (
        sorted(edgy_labels[:3]) == [("a", 20), ("b", 20), ("c", 20)]
        and ("a ", 1) in edgy_labels
    )


def test_classifier_matches_leave_one_out_retraining(spark, awkward_dir):
    sql = f"""SELECT authorid,
                     list_filter([label_type, label_name], lambda x: x NOTNULL)::TEXT AS l,
                     count(DISTINCT (image_id, label_type, label_name)) AS images
              FROM ({FACTS}) WHERE authorid IS NOT NULL GROUP BY ALL"""
    counts = (
        connect_duckdb(awkward_dir)
        .execute(sql)
        .df()
        .pivot(index="authorid", columns="l")
        .fillna(0)
    )
    weights = np.log1p(counts)
    tags = pd.Series(dict(run_reference_sql(awkward_dir, AUTHOR_TAGS)))
    predictions = collect_rows(learning.classify_author_categories(spark, awkward_dir))
    assert sorted(row[0] for row in predictions) == list(weights.index)
    for author, _, category, confidence in predictions:
        train_by_tag = weights.drop(index=author).groupby(tags)
        smoothed = train_by_tag.sum() + 1
        log_likelihood = np.log(smoothed.div(smoothed.sum(axis=1), axis=0))
        scores = np.log(train_by_tag.size()) + log_likelihood @ weights.loc[author]
        assert category == scores.idxmax()
        assert confidence == pytest.approx(1 / np.exp(scores - scores.max()).sum())


@pytest.mark.usefixtures("as_if_large")
def test_one_embedding_per_post_and_node_on_edge_case_data(spark, awkward_dir):
    captions = collect_rows(learning.learn_caption_vectors(spark, awkward_dir))
    posts_sql = (
        "SELECT DISTINCT post_id FROM mart_images_of_posts WHERE post_id IS NOT NULL"
    )
    assert_same_rows(
        [row[:1] for row in captions], run_reference_sql(awkward_dir, posts_sql)
    )

    nodes = collect_rows(learning.graph_author_embeddings(spark, awkward_dir))
    sql = f"""SELECT authorid, label_type, label_name FROM ({FACTS})
              WHERE authorid IS NOT NULL AND label_type IS NOT NULL AND label_name <> ''
              GROUP BY GROUPING SETS (authorid, (label_type, label_name))"""
    assert_same_rows([row[1:4] for row in nodes], run_reference_sql(awkward_dir, sql))
    vectors = [row[-1] for row in nodes] + [vector for _, vector in captions if vector]
    assert np.allclose([np.linalg.norm(vector) for vector in vectors], 1, atol=1e-5)
