"""DuckDB reference SQL for the ML queries whose results can be computed exactly."""

from trendlift.plans.detection_sql import LABEL_COHORTS

AUTHOR_TAGS = """
SELECT authorid, category AS tag FROM expert_author_tags
WHERE authorid IS NOT NULL AND category IS NOT NULL GROUP BY authorid, category
QUALIFY row_number() OVER (PARTITION BY authorid ORDER BY count(*) DESC, category) = 1
"""

PROPAGATED_SCORES = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT label_type, label_name, authorid, tag
    FROM ({LABEL_COHORTS}) LEFT JOIN ({AUTHOR_TAGS}) USING (authorid)
), scores AS (
    SELECT 0 AS step, authorid, tag, category,
           coalesce((tag = category)::DOUBLE, 1 / count(*) OVER (PARTITION BY authorid)) AS score
    FROM (
        SELECT *, unnest((SELECT list_distinct(list(tag)) FROM links)) AS category
        FROM (SELECT DISTINCT authorid, tag FROM links)
    )
    UNION ALL
    SELECT step + 1, authorid, tag, category, coalesce((tag = category)::DOUBLE, avg(label_score))
    FROM (
        SELECT scores.*,
               avg(score) OVER (PARTITION BY label_type, label_name, category) AS label_score
        FROM scores JOIN links USING (authorid) WHERE step < 10
    )
    GROUP BY step, authorid, tag, category
)
SELECT authorid, category, score,
       CASE WHEN tag IS NULL
            THEN score / nullif(avg(score) FILTER (tag IS NULL) OVER (PARTITION BY category), 0)
       END AS relative_score,
       tag IS NOT NULL AS tagged
FROM scores WHERE step = 10
"""
