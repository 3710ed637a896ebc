"""DuckDB reference SQL for the exact results used to validate estimates and similarity searches."""

from trendlift.plans.detection_sql import LABEL_COHORTS
from trendlift.plans.preparation_sql import FASHION_FACTS
from trendlift.plans.segmentation_sql import THEME_SIMILARITIES

CLOSEST_CAPTIONS = f"""
SELECT theme,
       row_number() OVER (PARTITION BY theme ORDER BY similarity DESC, post_id)::INTEGER
           AS match_rank,
       post_id, similarity
FROM ({THEME_SIMILARITIES}) QUALIFY match_rank <= 100
"""

EXACT_REACH = f"""
SELECT label_type, label_name, time_span, count(*) AS fact_count,
       count(DISTINCT authorid) AS authors
FROM (
    SELECT *, unnest([strftime(post_publication_date, '%Y-%m'),
                      strftime(post_publication_date, '%Y'), 'all']) AS time_span
    FROM ({FASHION_FACTS}) WHERE authorid IS NOT NULL AND post_publication_date IS NOT NULL
)
GROUP BY ALL
"""

EXACT_PAIR_COUNTS = """
WITH items AS MATERIALIZED (
    SELECT DISTINCT image_id, label_type || ':' || label_name AS item FROM mart_images_labels
    WHERE image_id IS NOT NULL AND label_type IS NOT NULL AND label_name <> ''
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS images,
       (SELECT count(DISTINCT image_id) FROM items) AS total_images
FROM items a JOIN items b USING (image_id) WHERE a.item < b.item GROUP BY item_a, item_b
"""

EXACT_SHARED_AUDIENCES = f"""
WITH cohorts AS MATERIALIZED ({LABEL_COHORTS})
SELECT a.label_type AS type_a, a.label_name AS name_a, b.label_type AS type_b,
       b.label_name AS name_b, count(*) AS shared
FROM cohorts a JOIN cohorts b USING (authorid) GROUP BY ALL
"""

EXACT_LOOKALIKES = f"""
WITH sets AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY authorid) AS labels FROM ({LABEL_COHORTS})
    QUALIFY labels >= 10
)
SELECT a.authorid AS author_a, b.authorid AS author_b, count(*)::INTEGER AS shared_labels,
       count(*) / (a.labels + b.labels - count(*)) AS jaccard
FROM sets a JOIN sets b USING (label_type, label_name) WHERE a.authorid < b.authorid
GROUP BY author_a, author_b, a.labels, b.labels
HAVING 5 * count(*) >= 4 * (a.labels + b.labels - count(*))
"""
