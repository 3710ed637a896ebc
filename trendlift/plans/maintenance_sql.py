"""DuckDB reference SQL that fully recomputes the results of the maintenance queries."""

from trendlift.plans.evaluation_sql import FOLLOWER_READINGS
from trendlift.plans.ingestion_sql import PUBLICATION_DATES
from trendlift.plans.preparation_sql import (
    AUTHOR_CONTENT,
    MERGED_AUTHORS,
    follower_segment_sql,
)

MERGED_POSTS = f"""
WITH winners AS (
    SELECT authorid, post_id, image_id, post_caption, nb_likes, comment_count,
           published_at AS post_publication_date, update_id
    FROM post_image_updates JOIN ({PUBLICATION_DATES}) USING (update_id)
    WHERE post_id IS NOT NULL AND image_id IS NOT NULL AND date_status <> 'bad'
    QUALIFY row_number() OVER (PARTITION BY post_id, image_id ORDER BY update_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT authorid, post_id, image_id, post_caption, nb_likes, comment_count,
       post_publication_date, NULL
FROM mart_images_of_posts ANTI JOIN winners USING (post_id, image_id)
"""

MERGED_FOLLOWERS = f"""
SELECT authorid, coalesce(latest, known) AS nb_followers,
       {follower_segment_sql("coalesce(latest, known)")} AS baseline_segmentation, observed_at
FROM (
    SELECT authorid, max(nb_followers) AS known FROM ({MERGED_AUTHORS})
    WHERE authorid IS NOT NULL GROUP BY authorid
) FULL JOIN (
    SELECT authorid, arg_max(nb_followers, observed_at) AS latest, max(observed_at) AS observed_at
    FROM ({FOLLOWER_READINGS}) GROUP BY authorid
) USING (authorid)
"""

_FIRST_LOAD_CONTENT = AUTHOR_CONTENT.replace(
    "mart_images_of_posts", "first_posts"
).replace("mart_images_labels", "first_labels")

FIRST_AND_FINAL_SHARES = f"""
WITH first_posts AS (FROM mart_images_of_posts WHERE loaded_at IS NULL OR year(loaded_at) < 2024),
     first_labels AS (FROM mart_images_labels WHERE loaded_at IS NULL OR year(loaded_at) < 2024)
SELECT authorid, late.images, late.prop_collab_posts, late.prop_sport_posts,
       coalesce(early.images, 0) AS first_images,
       coalesce(early.prop_sport_posts, 0) AS first_prop_sport_posts
FROM ({AUTHOR_CONTENT}) late LEFT JOIN ({_FIRST_LOAD_CONTENT}) early USING (authorid)
"""
