"""DuckDB reference SQL for the expected results of the detection queries."""

from trendlift.plans.preparation_sql import CLOTHING_FACTS, FACTS, FASHION_FACTS

MONTH = "date_trunc('month', post_publication_date)::DATE"
IN_SUMMER = f"{MONTH} BETWEEN '2023-06-01' AND '2023-08-01'"
IN_WINTER = f"{MONTH} BETWEEN '2023-11-01' AND '2024-01-01'"


def monthly_series_sql(facts: str) -> str:
    """Build SQL for zero-filled monthly fact counts, with each label's minimum and range."""
    return f"""
    WITH counted AS MATERIALIZED (
        SELECT label_type, label_name, {MONTH} AS month_start, count(*) AS n FROM ({facts})
        WHERE label_type IS NOT NULL AND label_name IS NOT NULL AND month_start IS NOT NULL
        GROUP BY ALL
    )
    SELECT label_type, label_name, month_start, coalesce(n, 0) AS fact_count,
           min(coalesce(n, 0)) OVER same_label AS low,
           greatest(max(n) OVER same_label - low, 1) AS spread
    FROM (SELECT DISTINCT label_type, label_name FROM counted)
    JOIN (SELECT DISTINCT label_type, month_start FROM counted) USING (label_type)
    LEFT JOIN counted USING (label_type, label_name, month_start)
    WINDOW same_label AS (PARTITION BY label_type, label_name)
    """


def seasonal_diff_sql(facts: str, years: str = "SELECT 2023 AS y") -> str:
    """Build SQL for seasonal means per label and year ``y``; ``diff`` uses a single division."""
    return f"""
    SELECT label_type, label_name, y, total, s / (s_months * spread) AS summer_mean,
           w / (w_months * spread) AS winter_mean,
           (w * s_months - s * w_months) / (s_months * w_months * spread) AS diff
    FROM (
        SELECT label_type, label_name, y, spread, sum(fact_count)::BIGINT AS total,
               sum(fact_count - low) FILTER (summer) AS s, count(*) FILTER (summer) AS s_months,
               sum(fact_count - low) FILTER (winter) AS w, count(*) FILTER (winter) AS w_months
        FROM (
            SELECT *, month_start BETWEEN make_date(y, 6, 1) AND make_date(y, 8, 1) AS summer,
                      month_start BETWEEN make_date(y, 11, 1) AND make_date(y + 1, 1, 1) AS winter
            FROM (SELECT *, unnest((SELECT list(y) FROM ({years}))) AS y FROM ({monthly_series_sql(facts)}))
        )
        GROUP BY ALL
    )
    """


def season_sql(threshold: float = 0.3) -> str:
    return f"""CASE WHEN diff > {threshold}::DOUBLE THEN '23W'
                    WHEN diff < -{threshold}::DOUBLE THEN '23S' END"""


def _seasonal_members_sql(label_type: str, threshold: float = 0.3) -> str:
    facts = f"SELECT * FROM ({FACTS}) WHERE label_type = '{label_type}'"
    return f"""
    SELECT DISTINCT season || '_' || label_name AS trend_name, season, label_name, authorid
    FROM ({facts})
    JOIN (SELECT label_name, {season_sql(threshold)} AS season FROM ({seasonal_diff_sql(facts)}))
        USING (label_name)
    WHERE season IS NOT NULL
    """


PATTERN_MEMBERS = _seasonal_members_sql("pattern")
SHOE_MEMBERS = _seasonal_members_sql("shoe")

BRAND_MEMBERS = f"""
SELECT DISTINCT label_name AS trend_name, authorid FROM ({CLOTHING_FACTS})
WHERE label_type = 'shoe_brand' AND label_name <> ''
"""

LABEL_COHORTS = f"""
SELECT label_type, label_name, authorid, count(DISTINCT image_id) AS images,
       min(post_publication_date) AS first_posted
FROM ({FASHION_FACTS}) WHERE authorid IS NOT NULL GROUP BY ALL
"""

TREND_SIZES_AFTER_REPLACEMENT = f"""
SELECT 'pattern' AS label_type, trend_name, count(*) AS members
FROM ({_seasonal_members_sql("pattern", 0.5)}) GROUP BY trend_name
UNION ALL
SELECT 'shoe', trend_name, count(*) FROM ({SHOE_MEMBERS}) GROUP BY trend_name
"""

MONTHLY_SERIES = f"""
SELECT label_type, label_name, month_start, fact_count, (fact_count - low) / spread AS scaled_count
FROM ({monthly_series_sql(FACTS)})
"""

SEASONAL_RANKING = f"""
SELECT label_type, label_name, summer_mean, winter_mean, diff, {season_sql()} AS season,
       row_number() OVER (PARTITION BY label_type ORDER BY diff NULLS LAST, label_name)::INTEGER
           AS label_rank
FROM ({seasonal_diff_sql(FACTS)})
"""

_YEARS = """SELECT DISTINCT year(post_publication_date) AS y FROM mart_images_of_posts
            WHERE post_publication_date IS NOT NULL"""

YEARLY_SEASONS = f"""
WITH passed AS MATERIALIZED (
    SELECT label_type, label_name, y::INTEGER AS season_year, if(diff > 0, 'W', 'S') AS season, diff
    FROM ({seasonal_diff_sql(FACTS, _YEARS)}) WHERE abs(diff) > 0.3::DOUBLE
)
SELECT *, EXISTS (
    SELECT 1 FROM passed p WHERE (p.label_type, p.label_name, p.season, p.season_year + 1)
                               = (t.label_type, t.label_name, t.season, t.season_year)
) AS recurring
FROM passed t
"""

AUTHOR_SHARE_SEASONS = f"""
WITH dated AS MATERIALIZED (
    SELECT label_type, label_name, authorid, {IN_SUMMER} AS summer, {IN_WINTER} AS winter
    FROM ({FASHION_FACTS}) WHERE authorid IS NOT NULL AND (summer OR winter)
), active AS (
    SELECT label_type, greatest(count(DISTINCT authorid) FILTER (summer), 1) AS s,
           greatest(count(DISTINCT authorid) FILTER (winter), 1) AS w
    FROM dated GROUP BY ALL
), posters AS (
    SELECT label_type, label_name, count(DISTINCT authorid) FILTER (summer) AS summer_authors,
           count(DISTINCT authorid) FILTER (winter) AS winter_authors
    FROM dated GROUP BY ALL
)
SELECT posters.*, summer_authors / s AS summer_share, winter_authors / w AS winter_share,
       CASE WHEN 10 * winter_authors * s >= 13 * summer_authors * w THEN '23W'
            WHEN 10 * summer_authors * w >= 13 * winter_authors * s THEN '23S' END AS season
FROM posters JOIN active USING (label_type)
"""
