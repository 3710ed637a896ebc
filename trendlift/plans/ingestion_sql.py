"""DuckDB reference SQL for the expected results of the ingestion queries."""

from trendlift.plans.preparation_sql import PARSED_FOLLOWER_COUNTS
from trendlift.sources.schemas import (
    AUTHOR_SEGMENTATIONS,
    AUTHORS,
    TABLE_SCHEMAS,
    LABELS,
    POSTS,
    WAREHOUSE_TABLES,
)

COLUMN_PROFILES = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count FROM {table}"""
    for table in WAREHOUSE_TABLES
    for column in TABLE_SCHEMAS[table]
)

TAXONOMY_ENTRIES = """
SELECT label_group, label_name, count(*)::INTEGER AS times_listed
FROM (SELECT label_group, unnest(label_names) AS label_name FROM label_taxonomy)
WHERE label_name IS NOT NULL GROUP BY ALL
"""

LABEL_CATALOG = f"""
WITH detected AS (
    SELECT label_type, label_name, count(*) AS found, count(DISTINCT image_id) AS found_on
    FROM mart_images_labels WHERE label_type IS NOT NULL AND label_name <> '' GROUP BY ALL
), listed AS (
    SELECT label_group AS label_type, label_name, times_listed FROM ({TAXONOMY_ENTRIES})
    WHERE label_name <> '' AND label_group IN (SELECT label_type FROM detected)
)
SELECT label_type, label_name, coalesce(found, 0) AS detections, coalesce(found_on, 0) AS images,
       CASE WHEN found IS NULL THEN 'unused' WHEN times_listed IS NULL THEN 'new'
            ELSE 'known' END AS label_status
FROM detected FULL JOIN listed USING (label_type, label_name)
"""

PUBLICATION_DATES = r"""
WITH texts AS (
    SELECT DISTINCT update_id, trim(post_publication_date, ' ') AS given FROM post_image_updates
), parsed AS (
    SELECT *, CASE WHEN given NOT LIKE '0000%' AND regexp_full_match(
        given, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'
    ) THEN TRY_CAST(given AS TIMESTAMP) END AS published_at
    FROM texts
)
SELECT update_id,
       CASE WHEN coalesce(given, '') = '' THEN 'missing' WHEN published_at IS NULL THEN 'bad'
            ELSE 'ok' END AS date_status,
       published_at, date_trunc('month', published_at)::DATE AS month_start
FROM parsed
"""

_KEYS = {
    AUTHORS: ["authorid"],
    AUTHOR_SEGMENTATIONS: ["authorid"],
    POSTS: ["post_id", "image_id"],
    LABELS: ["image_id", "label_type", "label_name"],
}


def _orphan_rows_sql(table: str, join_key: str, parent_table: str) -> str:
    return f"(SELECT * FROM {table} WHERE {join_key} IS NOT NULL) ANTI JOIN {parent_table} USING ({join_key})"


def _build_key_checks(table: str, key_columns: list[str]) -> list[tuple[str, str, str]]:
    has_null_key = " OR ".join(f"{column} IS NULL" for column in key_columns)
    duplicates = f"""(SELECT * FROM {table} WHERE NOT ({has_null_key})
                   QUALIFY row_number() OVER (PARTITION BY {", ".join(key_columns)}) > 1)"""
    return [
        (table, "null_key", f"{table} WHERE {has_null_key}"),
        (table, "repeated_key", duplicates),
    ]


_QUALITY_CHECKS = [
    *(
        check
        for table, key_columns in _KEYS.items()
        for check in _build_key_checks(table, key_columns)
    ),
    (
        AUTHORS,
        "missing_followers",
        f"{AUTHORS} WHERE nb_followers IS NULL OR isnan(nb_followers)",
    ),
    (
        AUTHOR_SEGMENTATIONS,
        "unreadable_followers",
        f"({PARSED_FOLLOWER_COUNTS}) WHERE given IS NOT NULL AND number IS NULL",
    ),
    (
        AUTHOR_SEGMENTATIONS,
        "unknown_author",
        _orphan_rows_sql(AUTHOR_SEGMENTATIONS, "authorid", AUTHORS),
    ),
    (POSTS, "unknown_author", _orphan_rows_sql(POSTS, "authorid", AUTHORS)),
    (POSTS, "null_author", f"{POSTS} WHERE authorid IS NULL"),
    (POSTS, "missing_date", f"{POSTS} WHERE post_publication_date IS NULL"),
    (POSTS, "unlabelled_image", _orphan_rows_sql(POSTS, "image_id", LABELS)),
    (LABELS, "orphan_image", _orphan_rows_sql(LABELS, "image_id", POSTS)),
    (LABELS, "empty_label", f"{LABELS} WHERE label_name = ''"),
]

RAW_TABLE_CHECKS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS bad_rows,
               (SELECT count(*) FROM {table}) AS total_rows FROM {invalid_rows}"""
    for table, check, invalid_rows in _QUALITY_CHECKS
)
