"""Queries that ingest, profile and validate source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.jobs import ingest, upserts
from trendlift.operators.quality import label_catalog, check_raw_tables
from trendlift.plans.panel import Panel
from trendlift.settings import LABEL
from trendlift.sources import files, schemas
from trendlift.sources.scratch import materialize, new_scratch_path
from trendlift.sources.taxonomy import Taxonomy, write_taxonomy_json
from trendlift.sources.warehouse import open_warehouse

# Default extract: row counts per table for each author and image ID. It uses a single aggregation
# with no join, so a skewed key such as a placeholder image is pre-aggregated in each partition.
KEY_COVERAGE = """
SELECT subject, id,
       COUNT(CASE WHEN origin = 'authors' THEN 1 END) AS author_rows,
       COUNT(CASE WHEN origin = 'segmentations' THEN 1 END) AS follower_texts,
       COUNT(CASE WHEN origin = 'posts' THEN 1 END) AS post_rows,
       COUNT(CASE WHEN origin = 'labels' THEN 1 END) AS detections
FROM (
    SELECT 'author' AS subject, authorid AS id, 'authors' AS origin FROM mart_authors
    UNION ALL SELECT 'author', authorid, 'segmentations' FROM mart_authors_segmentations
    UNION ALL SELECT 'author', authorid, 'posts' FROM mart_images_of_posts
    UNION ALL SELECT 'image', image_id, 'posts' FROM mart_images_of_posts
    UNION ALL SELECT 'image', image_id, 'labels' FROM mart_images_labels
) mentions
WHERE id IS NOT NULL
GROUP BY subject, id
"""


def snapshot_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the four warehouse tables to Parquet and return the snapshots' row and null counts."""
    return ingest.snapshot_tables(
        spark, open_warehouse(str(data_dir)), new_scratch_path(spark, "raw")
    )


def warehouse_sql_extract(
    spark: SparkSession, data_dir: str, statement: str = KEY_COVERAGE
) -> DataFrame:
    """Run a SQL statement on the warehouse and store its result as Parquet."""
    target = new_scratch_path(spark, "extract")
    return ingest.extract_query(
        spark, open_warehouse(str(data_dir)), statement, target, "extract"
    )


def load_label_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the taxonomy to JSON, read it back, and return its groups and labels."""
    json_path = files.join_path(new_scratch_path(spark, "taxonomy"), "labels.json")
    write_taxonomy_json(Panel(spark, data_dir).taxonomy.listings(), json_path)
    return Taxonomy.read(spark, json_path).entries()


def build_label_catalog(
    spark: SparkSession, data_dir: str, document: str | None = None
) -> DataFrame:
    """Compare the detected labels with the taxonomy and write them as JSON to ``document``."""
    panel = Panel(spark, data_dir)
    catalog_df = materialize(label_catalog(panel.labels, panel.taxonomy))
    document = document or files.join_path(
        new_scratch_path(spark, "catalog"), "labels.json"
    )
    write_taxonomy_json(
        catalog_df.filter(F.col("detections") > 0).select(*LABEL), document
    )
    return catalog_df


def validate_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that preparation would drop, duplicate or leave without a segment."""
    panel = Panel(spark, data_dir)
    return check_raw_tables(
        {name: panel.table(name) for name in schemas.WAREHOUSE_TABLES}
    )


def parse_publication_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the publication dates of post updates and quarantine rows that fail to parse."""
    updates_df = Panel(spark, data_dir).table(schemas.POST_UPDATES)
    return upserts.validate_update_dates(updates_df, new_scratch_path(spark, "dates"))
