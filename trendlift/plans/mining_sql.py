"""DuckDB reference SQL for the mining queries, using exhaustive search."""

from trendlift.plans.detection_sql import (
    PATTERN_MEMBERS,
    SHOE_MEMBERS,
    seasonal_diff_sql,
    season_sql,
)
from trendlift.plans.evaluation_sql import FOLLOWER_POPULATION, lift_sql
from trendlift.plans.preparation_sql import IS_FASHION


def _itemset_occurrences_sql(basket_items_sql: str, inverse_min_support: int) -> str:
    """Build recursive SQL listing each frequent itemset (``items``) per ``basket`` containing it."""
    return f"""
    WITH RECURSIVE contents AS MATERIALIZED (
        SELECT *, count(DISTINCT basket) OVER () AS baskets FROM ({basket_items_sql})
    ), grown AS (
        SELECT DISTINCT basket, baskets, []::VARCHAR[] AS items FROM contents
        UNION ALL
        SELECT basket, grown.baskets, list_append(items, item)
        FROM grown JOIN contents USING (basket)
        WHERE len(items) = 0 OR item > items[-1]
        QUALIFY count(*) OVER (PARTITION BY items, item) * {inverse_min_support}
                >= greatest(grown.baskets, 5 * {inverse_min_support})
    )
    SELECT * FROM grown WHERE len(items) > 0
    """


def _connected_components_sql(edges_sql: str) -> str:
    """Build SQL mapping each ``node`` to ``root``, the smallest node in its connected component.

    ``edges_sql`` must return each edge (a, b) in both directions.
    """
    return f"""
    WITH RECURSIVE edges AS MATERIALIZED ({edges_sql}), reach AS (
        SELECT a AS node, a AS reached FROM edges
        UNION SELECT node, b FROM reach JOIN edges ON a = reached
    )
    SELECT node, min(reached) AS root FROM reach GROUP BY node
    """


_IMAGE_ITEMS = f"""
SELECT DISTINCT image_id AS basket, label_type || ':' || label_name AS item
FROM mart_images_labels WHERE image_id IS NOT NULL AND {IS_FASHION}
"""

_POSTED_ITEMSETS = f"""
SELECT items, authorid, post_publication_date
FROM ({_itemset_occurrences_sql(_IMAGE_ITEMS, 500)}) JOIN mart_images_of_posts ON image_id = basket
"""

FREQUENT_ITEMSETS = f"""
SELECT items AS label_set, len(items)::INTEGER AS set_size, count(*) AS images,
       count(*) / baskets AS support
FROM ({_itemset_occurrences_sql(_IMAGE_ITEMS, 500)}) GROUP BY items, baskets
"""

ASSOCIATION_RULES = f"""
WITH frequent AS MATERIALIZED ({FREQUENT_ITEMSETS})
SELECT rest.label_set AS antecedent, consequent, whole.images, whole.support,
       whole.images / rest.images AS confidence, confidence / single.support AS lift
FROM (SELECT *, unnest(label_set) AS consequent FROM frequent) whole
JOIN frequent rest ON rest.label_set = list_filter(whole.label_set, lambda x: x <> consequent)
JOIN frequent single ON single.label_set = [consequent]
WHERE 2 * whole.images >= rest.images
"""

_PAIR_FACTS = "SELECT 'pair' AS label_type, items AS label_name, * FROM posted_pairs"

SEASONAL_PAIRS = f"""
WITH posted_pairs AS MATERIALIZED (SELECT * FROM ({_POSTED_ITEMSETS}) WHERE len(items) = 2)
SELECT items[1] AS item_a, items[2] AS item_b, {season_sql()} AS season, diff,
       count(DISTINCT authorid) AS authors
FROM posted_pairs JOIN ({seasonal_diff_sql(_PAIR_FACTS)}) ON label_name = items
WHERE season IS NOT NULL GROUP BY items, diff
"""

_ITEMSET_MEMBERS = f"""
SELECT DISTINCT items AS label_set, authorid FROM ({_POSTED_ITEMSETS}) WHERE len(items) > 1
"""

LABEL_SET_LIFT = f"""
SELECT label_set, segment, members, cohort_size, lift
FROM ({lift_sql(_ITEMSET_MEMBERS, FOLLOWER_POPULATION, "label_set")}) WHERE cohort_size > 0
"""

_AUTHOR_TRENDS = f"""
SELECT authorid AS basket, 'pattern:' || trend_name AS item FROM ({PATTERN_MEMBERS})
WHERE authorid IS NOT NULL
UNION ALL
SELECT authorid, 'shoe:' || trend_name FROM ({SHOE_MEMBERS}) WHERE authorid IS NOT NULL
"""

CLOSED_TREND_SETS = f"""
SELECT items AS trend_names, len(items)::INTEGER AS set_size, len(followers) AS authors,
       len(followers) / baskets AS support
FROM (
    SELECT items, baskets, list(basket ORDER BY basket) AS followers
    FROM ({_itemset_occurrences_sql(_AUTHOR_TRENDS, 20)}) GROUP BY items, baskets
)
WHERE len(items) > 1
QUALIFY len(items) = max(len(items)) OVER (PARTITION BY followers)
"""

_ITEM_EDGES = """
SELECT x.item AS a, y.item AS b FROM counted x JOIN counted y USING (basket, baskets)
WHERE x.item <> y.item GROUP BY a, b, baskets, x.images, y.images
HAVING count(*) >= 5 AND count(*) * 2000 >= baskets
   AND count(*) * baskets >= 5 * x.images * y.images
"""

LABEL_STYLES = f"""
WITH counted AS MATERIALIZED (
    SELECT *, count(DISTINCT basket) OVER () AS baskets, count(*) OVER (PARTITION BY item) AS images
    FROM ({_IMAGE_ITEMS})
)
SELECT item, images, coalesce(root, item) AS group_name,
       (count(*) OVER (PARTITION BY coalesce(root, item)))::INTEGER AS group_size
FROM (SELECT DISTINCT item, images FROM counted)
LEFT JOIN ({_connected_components_sql(_ITEM_EDGES)}) ON node = item
"""

MIRROR_GROUPS = f"""
WITH evidence AS (
    SELECT image_id, authorid FROM mart_images_of_posts
    WHERE image_id IS NOT NULL AND authorid IS NOT NULL
    GROUP BY image_id, authorid QUALIFY count(*) OVER (PARTITION BY image_id) <= 20
), mirrors AS MATERIALIZED (
    SELECT x.authorid AS a, y.authorid AS b FROM evidence x JOIN evidence y USING (image_id)
    WHERE a <> b GROUP BY a, b HAVING count(*) >= 3
)
SELECT node AS authorid, root AS group_id, count(*) OVER (PARTITION BY root) AS group_size,
       (SELECT count(*) FROM mirrors WHERE a = node) AS links
FROM ({_connected_components_sql("FROM mirrors")})
"""
