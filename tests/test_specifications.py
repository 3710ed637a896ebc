"""Tests that every query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.support import assert_matches_sql, large_data_paths
from trendlift.plans import (
    detection,
    detection_sql,
    estimation,
    estimation_sql,
    evaluation,
    evaluation_sql,
    ingestion,
    ingestion_sql,
    learning,
    learning_sql,
    live,
    live_sql,
    maintenance,
    maintenance_sql,
    mining,
    mining_sql,
    preparation,
    preparation_sql,
    segmentation,
    segmentation_sql,
)

SPECIFICATIONS = {
    ingestion.snapshot_warehouse_tables: ingestion_sql.COLUMN_PROFILES,
    ingestion.warehouse_sql_extract: ingestion.KEY_COVERAGE,
    ingestion.load_label_taxonomy: ingestion_sql.TAXONOMY_ENTRIES,
    ingestion.build_label_catalog: ingestion_sql.LABEL_CATALOG,
    ingestion.validate_raw_tables: ingestion_sql.RAW_TABLE_CHECKS,
    ingestion.parse_publication_dates: ingestion_sql.PUBLICATION_DATES,
    preparation.prepare_panel: preparation_sql.PREPARED_AUTHORS,
    preparation.merge_author_sources: preparation_sql.MERGED_AUTHORS,
    preparation.segment_authors: preparation_sql.AUTHOR_SEGMENTS,
    preparation.agg_author_engagement: preparation_sql.AUTHOR_ENGAGEMENT,
    preparation.agg_author_distinct_images: preparation_sql.AUTHOR_CONTENT,
    preparation.flag_collab_captions: preparation_sql.COLLAB_FLAGS,
    preparation.flag_sport_images: preparation_sql.SPORT_FLAGS,
    preparation.build_post_label_facts: preparation_sql.FACTS,
    preparation.filter_clothing_facts: preparation_sql.CLOTHING_FACTS,
    preparation.filter_sport_facts: preparation_sql.SPORT_FACTS,
    detection.detect_seasonal_patterns: detection_sql.PATTERN_MEMBERS,
    detection.detect_seasonal_shoes: detection_sql.SHOE_MEMBERS,
    detection.detect_shoe_brand_cohorts: detection_sql.BRAND_MEMBERS,
    detection.detect_label_cohorts: detection_sql.LABEL_COHORTS,
    detection.replace_trend_sets: detection_sql.TREND_SIZES_AFTER_REPLACEMENT,
    detection.monthly_label_series: detection_sql.MONTHLY_SERIES,
    detection.rank_seasonal_labels: detection_sql.SEASONAL_RANKING,
    detection.recurring_seasonal_labels: detection_sql.YEARLY_SEASONS,
    detection.seasonal_author_shares: detection_sql.AUTHOR_SHARE_SEASONS,
    evaluation.evaluate_pattern_trends: evaluation_sql.PATTERNS_BY_FOLLOWERS,
    evaluation.evaluate_custom_segmentation: evaluation_sql.BRANDS_BY_SPORT,
    evaluation.evaluate_brand_trends: evaluation_sql.BRANDS_BY_FOLLOWERS,
    evaluation.lift_single_trend: evaluation_sql.LARGEST_BRAND_LIFT,
    evaluation.join_trend_segments: evaluation_sql.PATTERN_MEMBER_SEGMENTS,
    evaluation.agg_segment_distribution: evaluation_sql.SEGMENT_DISTRIBUTION,
    evaluation.compare_segmentations: evaluation_sql.SEGMENTATION_COMPARISON,
    evaluation.run_trend_study: evaluation_sql.STUDY_INVENTORY,
    evaluation.segmentation_scorecard: evaluation_sql.SCORECARD,
    evaluation.trend_chi_squared: evaluation_sql.CHI_SQUARED,
    evaluation.trend_segment_jaccard: evaluation_sql.TREND_SEGMENT_OVERLAP,
    evaluation.cohort_segment_lift: evaluation_sql.COHORT_LIFT_INTERVALS,
    evaluation.monthly_segment_lift: evaluation_sql.MONTHLY_LIFT,
    evaluation.in_season_lift: evaluation_sql.IN_SEASON_LIFT,
    evaluation.combined_segment_lift: evaluation_sql.COMBINED_LIFT,
    evaluation.country_adjusted_lift: evaluation_sql.COUNTRY_ADJUSTED_LIFT,
    evaluation.lift_at_posting_time: evaluation_sql.POSTING_TIME_LIFT,
    evaluation.follower_bounds_sweep: evaluation_sql.BOUNDS_SWEEP,
    evaluation.segment_adoption_curves: evaluation_sql.ADOPTION_CURVES,
    evaluation.segment_adoption_timing: evaluation_sql.ADOPTION_TIMING,
    segmentation.panel_composition: segmentation_sql.PANEL_COMPOSITION,
    segmentation.strict_sport_segments: segmentation_sql.SPORT_PROFILES,
    segmentation.engagement_rate_segments: segmentation_sql.ENGAGEMENT_SEGMENTS,
    segmentation.luxury_panel: segmentation_sql.LUXURY_AUTHORS,
    segmentation.caption_theme_segments: segmentation_sql.AUTHOR_THEMES,
    segmentation.evaluate_new_segmentations: segmentation_sql.NEW_SEGMENTATION_LIFT,
    mining.frequent_label_sets: mining_sql.FREQUENT_ITEMSETS,
    mining.label_association_rules: mining_sql.ASSOCIATION_RULES,
    mining.seasonal_label_pairs: mining_sql.SEASONAL_PAIRS,
    mining.label_set_lift: mining_sql.LABEL_SET_LIFT,
    mining.closed_macro_trends: mining_sql.CLOSED_TREND_SETS,
    mining.macro_trend_groups: mining_sql.LABEL_STYLES,
    mining.mirror_account_groups: mining_sql.MIRROR_GROUPS,
    maintenance.upsert_post_images: maintenance_sql.MERGED_POSTS,
    maintenance.upsert_author_followers: maintenance_sql.MERGED_FOLLOWERS,
    maintenance.refresh_author_shares: maintenance_sql.FIRST_AND_FINAL_SHARES,
    live.stream_post_label_facts: live_sql.FACTS_WITHIN_A_WEEK,
    live.stream_seasonal_trends: live_sql.SEASONAL_LABELS,
    live.stream_cohort_members: live_sql.COHORT_MEMBERS,
    live.stream_author_engagement: live_sql.RUNNING_ENGAGEMENT,
    live.stream_brand_lift: live_sql.BRAND_LIFT,
    live.stream_segment_history: live_sql.SEGMENT_HISTORY,
    estimation.caption_similarity_search: estimation_sql.CLOSEST_CAPTIONS,
    learning.propagate_expert_categories: learning_sql.PROPAGATED_SCORES,
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]

    def compare(query):
        assert_matches_sql(query(spark, data_dir), data_dir, SPECIFICATIONS[query])

    with large_data_paths(spark) if request.param == "awkward" else nullcontext():
        pool = ThreadPoolExecutor(4)
        queries = dict.fromkeys(
            item.callspec.params["query"] for item in selected_tests
        )
        yield {query: pool.submit(compare, query) for query in queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SPECIFICATIONS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
