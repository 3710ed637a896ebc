"""Row-level DuckDB reference SQL for the additional segmentations."""

from trendlift.plans.detection_sql import PATTERN_MEMBERS
from trendlift.plans.evaluation_sql import ALL_SEGMENTATIONS_POPULATION, lift_sql
from trendlift.plans.preparation_sql import (
    FACTS,
    IS_OBJECT,
    MERGED_AUTHORS,
    in_taxonomy_group_sql,
    sport_segment_sql,
)

PANEL_COMPOSITION = f"""
SELECT *, author_rows / sum(author_rows) OVER in_country AS share_in_country,
       sum(author_rows) OVER in_segment / sum(author_rows) OVER overall AS overall_share,
       sum(author_rows) OVER in_country / sum(author_rows) OVER overall AS country_share
FROM (
    SELECT segmentation, segment, country, count(*) AS author_rows
    FROM ({ALL_SEGMENTATIONS_POPULATION}) WHERE segment IS NOT NULL GROUP BY ALL
)
WINDOW overall AS (PARTITION BY segmentation), in_country AS (PARTITION BY segmentation, country),
       in_segment AS (PARTITION BY segmentation, segment)
"""

_DISTINCT_AUTHOR_IDS = (
    "SELECT DISTINCT authorid FROM mart_authors WHERE authorid IS NOT NULL"
)

SPORT_PROFILES = f"""
SELECT *, {sport_segment_sql("broad_images / greatest(images, 1)")} AS broad_segment,
          {sport_segment_sql("strict_images / greatest(images, 1)")} AS strict_segment
FROM (
    SELECT authorid, count(DISTINCT image_id) AS images,
           count(DISTINCT image_id) FILTER (has_sport_item = 1) AS broad_images,
           count(DISTINCT image_id) FILTER (equipment) AS strict_images
    FROM ({_DISTINCT_AUTHOR_IDS}) LEFT JOIN (
        SELECT *, {IS_OBJECT} AND {in_taxonomy_group_sql("object_detection_sport")} AS equipment FROM ({FACTS})
    ) USING (authorid)
    GROUP BY authorid
)
"""

ENGAGEMENT_SEGMENTS = f"""
WITH single_posts AS (
    SELECT authorid, max(nb_likes) + coalesce(max(comment_count), 0) AS reactions
    FROM mart_images_of_posts WHERE post_id IS NOT NULL
    GROUP BY authorid, post_id HAVING max(nb_likes) IS NOT NULL
), rates AS (
    SELECT authorid, followers, count(*) AS posts, sum(reactions)::BIGINT AS interactions,
           interactions / (posts * followers) AS engagement_rate
    FROM (SELECT authorid, max(nb_followers) AS followers FROM ({MERGED_AUTHORS}) GROUP BY authorid)
    JOIN single_posts USING (authorid)
    WHERE followers > 0 AND isfinite(followers) GROUP BY authorid, followers
)
SELECT *, ['LOW', 'MEDIUM', 'HIGH'][
    3 * (rank() OVER (ORDER BY engagement_rate) - 1) // count(*) OVER () + 1
] AS engagement_segment
FROM rates
"""

LUXURY_AUTHORS = f"""
WITH seen AS MATERIALIZED (
    SELECT authorid, image_id,
           CASE WHEN label_type IN ('shoe_brand', 'bag_brand') AND {in_taxonomy_group_sql("luxury_brand")}
                THEN label_name END AS brand
    FROM ({FACTS})
), favourites AS (
    SELECT authorid, brand AS main_brand FROM seen WHERE brand IS NOT NULL GROUP BY authorid, brand
    QUALIFY row_number() OVER (
        PARTITION BY authorid ORDER BY count(DISTINCT image_id) DESC, brand) = 1
)
SELECT authorid, count(DISTINCT image_id) FILTER (brand IS NOT NULL) AS luxury_images,
       luxury_images / count(DISTINCT image_id) AS luxury_share,
       count(DISTINCT brand) AS brands, main_brand
FROM seen JOIN favourites USING (authorid) GROUP BY authorid, main_brand
"""


def select_valid_embeddings(table: str) -> str:
    return f"""
    SELECT * EXCLUDE (embedding), embedding::DOUBLE[] AS vector FROM {table}
    WHERE len(embedding) = 32 AND len(list_filter(embedding, lambda x: isfinite(x))) = 32
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
    """


THEME_SIMILARITIES = f"""
SELECT anchor.theme, post_id,
       list_dot_product(vector, anchor.vector) / sqrt(list_dot_product(vector, vector))
           / sqrt(list_dot_product(anchor.vector, anchor.vector)) AS similarity
FROM (
    SELECT *, unnest((SELECT list(a) FROM ({select_valid_embeddings("theme_anchors")}) a)) AS anchor
    FROM ({select_valid_embeddings("caption_embeddings")})
)
"""

AUTHOR_THEMES = f"""
SELECT authorid, theme, count(*) AS theme_posts,
       (sum(count(*)) OVER (PARTITION BY authorid))::BIGINT AS themed_posts
FROM (SELECT DISTINCT authorid, post_id FROM mart_images_of_posts WHERE authorid IS NOT NULL)
JOIN (
    SELECT post_id, theme FROM ({THEME_SIMILARITIES})
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY similarity DESC, theme) = 1
) USING (post_id)
GROUP BY authorid, theme
QUALIFY row_number() OVER (PARTITION BY authorid ORDER BY count(*) DESC, theme) = 1
"""

_NEW_SEGMENT_ASSIGNMENTS = f"""
SELECT authorid, unnest(['engagement', 'theme', 'strict_sport', 'luxury']) AS segmentation,
       unnest([engagement_segment, theme, strict_segment, if(brands > 0, '1', '0')]) AS segment
FROM ({SPORT_PROFILES})
LEFT JOIN ({ENGAGEMENT_SEGMENTS}) USING (authorid)
LEFT JOIN ({AUTHOR_THEMES}) USING (authorid)
LEFT JOIN ({LUXURY_AUTHORS}) USING (authorid)
"""

NEW_SEGMENTATION_LIFT = f"""
SELECT segmentation, trend_name, segment, segment_size, members, lift
FROM ({lift_sql(PATTERN_MEMBERS, _NEW_SEGMENT_ASSIGNMENTS)})
"""
