"""DuckDB reference SQL that computes the streaming jobs' final output tables in batch."""

from trendlift.plans.detection_sql import (
    BRAND_MEMBERS,
    LABEL_COHORTS,
    seasonal_diff_sql,
    season_sql,
)
from trendlift.plans.evaluation_sql import (
    FOLLOWER_POPULATION,
    FOLLOWER_READINGS,
    lift_sql,
)
from trendlift.plans.preparation_sql import AUTHOR_ENGAGEMENT, FACTS, IS_COLLAB

FACTS_WITHIN_A_WEEK = f"""
SELECT authorid, post_id, image_id, post_publication_date, label_type, label_name,
       {IS_COLLAB} AS is_collab, p.loaded_at AS post_loaded_at, l.loaded_at AS label_loaded_at
FROM mart_images_of_posts p JOIN mart_images_labels l USING (image_id)
WHERE l.loaded_at BETWEEN p.loaded_at - INTERVAL 168 HOUR AND p.loaded_at + INTERVAL 168 HOUR
"""

SEASONAL_LABELS = f"""
SELECT label_type, label_name, {season_sql()} AS season, diff, total AS fact_count
FROM ({seasonal_diff_sql(FACTS)}) WHERE season IS NOT NULL
"""

COHORT_MEMBERS = f"SELECT label_type, label_name, authorid FROM ({LABEL_COHORTS})"

RUNNING_ENGAGEMENT = f"""
SELECT * EXCLUDE (median_likes, median_comments) FROM ({AUTHOR_ENGAGEMENT}) JOIN (
    SELECT authorid, max(post_publication_date) AS last_posted
    FROM mart_images_of_posts GROUP BY ALL
) USING (authorid)
"""

BRAND_LIFT = f"""
SELECT trend_name, segment, members, lift FROM ({lift_sql(BRAND_MEMBERS, FOLLOWER_POPULATION)})
WHERE members > 0
"""

SEGMENT_HISTORY = f"""
SELECT authorid, min(observed_at) AS valid_from,
       lead(min(observed_at)) OVER (PARTITION BY authorid ORDER BY min(observed_at)) AS valid_to,
       segment, count(*) AS readings
FROM (
    SELECT *, row_number() OVER (PARTITION BY authorid ORDER BY observed_at)
            - row_number() OVER (PARTITION BY authorid, segment ORDER BY observed_at) AS stretch
    FROM ({FOLLOWER_READINGS})
)
GROUP BY authorid, segment, stretch
"""
