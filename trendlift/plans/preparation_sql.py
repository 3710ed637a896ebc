"""Row-level DuckDB reference SQL for the preparation queries."""


def in_taxonomy_group_sql(group: str) -> str:
    """Build a SQL predicate for whether ``label_name`` is in a taxonomy group; never null."""
    return f"""coalesce(label_name IN (
        SELECT unnest(label_names) FROM label_taxonomy WHERE label_group = '{group}'), false)"""


def follower_segment_sql(count: str, lower: str = "12000", upper: str = "40000") -> str:
    return f"""CASE WHEN {count} <= {lower} THEN 'MAINSTREAM' WHEN {count} <= {upper} THEN 'TRENDY'
                    WHEN {count} > {upper} THEN 'EDGY' END"""


def sport_segment_sql(share: str) -> str:
    return f"""CASE WHEN {share} = 0 THEN 'NONE' WHEN {share} <= 1 / 3 THEN 'LOW'
                    WHEN {share} >= 2 / 3 THEN 'HIGH' ELSE 'MEDIUM' END"""


IS_COLLAB = """coalesce(regexp_matches(
    post_caption, '(?i)sponsor|commerc[iİı]al partner'), false)::INTEGER"""

IS_OBJECT = "(label_type IS NOT DISTINCT FROM 'object_detection')"
IS_WEARABLE = (
    f"(NOT {IS_OBJECT} OR {in_taxonomy_group_sql('object_detection_clothing')})"
)
IS_FASHION = f"(label_type IS NOT NULL AND label_name <> '' AND {IS_WEARABLE})"

PARSED_FOLLOWER_COUNTS = r"""
SELECT authorid, nb_followers AS given,
       CASE WHEN regexp_full_match(nb_followers, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(nb_followers AS DOUBLE))
            THEN TRY_CAST(nb_followers AS DOUBLE) END AS number
FROM mart_authors_segmentations
"""

MERGED_AUTHORS = f"""
SELECT *, {follower_segment_sql("nb_followers")} AS baseline_segmentation
FROM (
    SELECT a.authorid, a.country,
           CASE WHEN NOT isnan(a.nb_followers) THEN a.nb_followers ELSE number END AS nb_followers
    FROM mart_authors a LEFT JOIN ({PARSED_FOLLOWER_COUNTS}) s ON a.authorid = s.authorid
)
"""

COLLAB_FLAGS = f"""
SELECT authorid, post_id, image_id, {IS_COLLAB} AS is_collab FROM mart_images_of_posts
"""

SPORT_FLAGS = f"""
SELECT image_id,
       max((NOT {IS_OBJECT} OR in_sport_group)::INTEGER) AS has_sport_item,
       max(({IS_OBJECT} AND in_sport_group)::INTEGER) AS has_sport_equipment
FROM (SELECT *, {in_taxonomy_group_sql("object_detection_sport")} AS in_sport_group FROM mart_images_labels)
WHERE image_id IS NOT NULL
GROUP BY image_id
"""

FACTS = f"""
SELECT authorid, post_id, image_id, nb_likes, comment_count, post_publication_date,
       label_type, label_name, {IS_COLLAB} AS is_collab, has_sport_item
FROM mart_images_of_posts
JOIN mart_images_labels USING (image_id)
JOIN ({SPORT_FLAGS}) USING (image_id)
"""

CLOTHING_FACTS = f"SELECT * FROM ({FACTS}) WHERE {IS_WEARABLE}"
FASHION_FACTS = f"SELECT * FROM ({FACTS}) WHERE {IS_FASHION}"
SPORT_FACTS = f"SELECT * FROM ({FACTS}) WHERE has_sport_item = 1"

AUTHOR_ENGAGEMENT = f"""
SELECT authorid, count(post_id) AS total_posts,
       avg(nb_likes) AS mean_likes, median(nb_likes::DOUBLE) AS median_likes,
       max(nb_likes) AS max_likes,
       avg(comment_count) AS mean_comments, median(comment_count::DOUBLE) AS median_comments,
       max(comment_count) AS max_comments,
       sum({IS_COLLAB})::BIGINT AS total_collabs
FROM mart_images_of_posts WHERE authorid IS NOT NULL GROUP BY authorid
"""

AUTHOR_CONTENT = f"""
SELECT authorid, count(DISTINCT image_id) AS images,
       count(DISTINCT image_id) FILTER (is_collab = 1) AS collab_images,
       count(DISTINCT image_id) FILTER (has_sport_item = 1) AS sport_images,
       collab_images / images AS prop_collab_posts, sport_images / images AS prop_sport_posts
FROM ({FACTS}) WHERE authorid IS NOT NULL GROUP BY authorid
"""

PREPARED_AUTHORS = f"""
SELECT a.*, e.* EXCLUDE (authorid),
       coalesce(prop_collab_posts, 0) AS prop_collab_posts,
       coalesce(prop_sport_posts, 0) AS prop_sport_posts
FROM ({MERGED_AUTHORS}) a
LEFT JOIN ({AUTHOR_ENGAGEMENT}) e ON a.authorid = e.authorid
LEFT JOIN ({AUTHOR_CONTENT}) c ON a.authorid = c.authorid
"""

SEGMENTS_WITH_COUNTRY = f"""
SELECT authorid, country, baseline_segmentation,
       (prop_collab_posts >= 0.95::DOUBLE)::INTEGER AS is_collab,
       {sport_segment_sql("prop_sport_posts")} AS is_sport
FROM ({PREPARED_AUTHORS})
"""

AUTHOR_SEGMENTS = f"SELECT * EXCLUDE (country) FROM ({SEGMENTS_WITH_COUNTRY})"
