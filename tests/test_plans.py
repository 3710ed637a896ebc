"""Physical plan checks for core queries: predicate pushdown, pruning, and JVM-only execution."""

import re

import pytest

from tests.support import get_executed_plan
from trendlift.jobs import prepare
from trendlift.plans import detection, evaluation, preparation
from trendlift.plans.panel import Panel


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure("spark.sql.maxMetadataStringLength", 2000)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        preparation.segment_authors,
        preparation.filter_clothing_facts,
        detection.rank_seasonal_labels,
        evaluation.evaluate_brand_trends,
        evaluation.segment_adoption_curves,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udf_cross_join_broadcast_or_single_partition(
    spark, awkward_dir, query
):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert not re.findall("Python|Cartesian|NestedLoop|Broadcast|SinglePartition", plan)


def test_brand_lift_pushes_down_label_type_and_prunes_caption_column(spark, sample_dir):
    plan = get_executed_plan(evaluation.evaluate_brand_trends(spark, sample_dir))
    assert "EqualTo(label_type,shoe_brand)" in plan
    assert "post_caption" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_clothing_filter_is_pushed_down_through_salted_join(spark, awkward_dir):
    plan = get_executed_plan(Panel(spark, awkward_dir).cohorts())
    assert "_left_salt" in plan
    assert re.search(r"PushedFilters: [^\n]*In\(label_name", plan)


def test_reading_prepared_facts_prunes_partitions_by_type(spark, golden_dir, tmp_path):
    prepare.write_facts(
        preparation.build_post_label_facts(spark, golden_dir), str(tmp_path), "facts"
    )
    plan = get_executed_plan(
        prepare.read_prepared(spark, str(tmp_path), "facts", "pattern")
    )
    assert re.search(r"PartitionFilters: [^\]]*= pattern_", plan)
