"""DuckDB reference SQL for the expected results of the evaluation queries."""

from trendlift.plans.detection_sql import (
    BRAND_MEMBERS,
    IN_SUMMER,
    IN_WINTER,
    LABEL_COHORTS,
    MONTH,
    PATTERN_MEMBERS,
)
from trendlift.plans.preparation_sql import (
    AUTHOR_SEGMENTS,
    CLOTHING_FACTS,
    FACTS,
    FASHION_FACTS,
    IS_FASHION,
    MERGED_AUTHORS,
    PREPARED_AUTHORS,
    SEGMENTS_WITH_COUNTRY,
    SPORT_FACTS,
    follower_segment_sql,
)
from trendlift.sources.schemas import WAREHOUSE_TABLES


def lift_sql(members: str, population: str, trend_keys: str = "trend_name") -> str:
    """Build SQL for member counts and lift per trend and segment.

    ``population`` must return ``authorid``, ``segmentation`` and ``segment`` for each author row.
    """
    return f"""
    WITH population AS MATERIALIZED ({population}), sizes AS (
        SELECT segmentation, segment, count(*) AS segment_size,
               (sum(count(*)) OVER (PARTITION BY segmentation))::BIGINT AS population_size
        FROM population WHERE segment IS NOT NULL GROUP BY segmentation, segment
    ), placed AS (
        SELECT {trend_keys}, segmentation, segment AS own_segment
        FROM (
            SELECT *, unnest((SELECT list(DISTINCT segmentation) FROM sizes)) AS segmentation
            FROM ({members})
        ) LEFT JOIN population USING (authorid, segmentation)
    )
    SELECT {trend_keys}, segmentation, segment, segment_size, population_size,
           count(*) FILTER (own_segment = segment) AS members,
           count(own_segment) AS cohort_size, count(*) AS total,
           segment_size / population_size AS overall_share,
           if(members = 0, 0, members / cohort_size) AS trend_share,
           if(members = 0, 0, (members * population_size) / (cohort_size * segment_size)) AS lift
    FROM placed JOIN sizes USING (segmentation)
    GROUP BY {trend_keys}, segmentation, segment, segment_size, population_size
    """


def _lift_report_sql(members: str, population: str, segments: list[str]) -> str:
    pivot_columns = ", ".join(
        f"coalesce(max({metric}) FILTER (segment = '{segment}'), 0) AS {segment.lower()}_{suffix}"
        for segment in segments
        for suffix, metric in (("share", "trend_share"), ("lift", "lift"))
    )
    return f"""
    SELECT *, row_number() OVER (ORDER BY max_lift DESC NULLS LAST, trend_name)::INTEGER
                  AS trend_rank
    FROM (
        SELECT trend_name, {pivot_columns}, every.total, max(lift) FILTER (members > 0) AS max_lift
        FROM (
            SELECT trend_name, count(*) AS total
            FROM ({members}) LEFT JOIN ({population}) USING (authorid) GROUP BY trend_name
        ) AS every LEFT JOIN ({lift_sql(members, population)}) USING (trend_name)
        GROUP BY trend_name, every.total
    )
    """


COUNTRY = """coalesce(nullif(translate(trim(country, ' '),
    'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ''), 'UNKNOWN')"""

FOLLOWER_POPULATION = f"""
SELECT authorid, 'followers' AS segmentation, baseline_segmentation AS segment
FROM ({MERGED_AUTHORS})
"""

ALL_SEGMENTATIONS_POPULATION = f"""
SELECT authorid, {COUNTRY} AS country,
       unnest(['baseline_segmentation', 'is_collab', 'is_sport']) AS segmentation,
       unnest([baseline_segmentation, is_collab::VARCHAR, is_sport]) AS segment
FROM ({SEGMENTS_WITH_COUNTRY})
"""

_STUDY_MEMBERS = f"""
SELECT 'pattern' AS trend_set, trend_name, authorid FROM ({PATTERN_MEMBERS})
UNION ALL SELECT 'shoe_brand', trend_name, authorid FROM ({BRAND_MEMBERS})
"""
_STUDY_LIFTS = lift_sql(
    _STUDY_MEMBERS, ALL_SEGMENTATIONS_POPULATION, "trend_set, trend_name"
)
_LABEL_LIFTS = lift_sql(LABEL_COHORTS, FOLLOWER_POPULATION, "label_type, label_name")

PATTERNS_BY_FOLLOWERS = _lift_report_sql(
    PATTERN_MEMBERS, FOLLOWER_POPULATION, ["MAINSTREAM", "TRENDY", "EDGY"]
)
BRANDS_BY_FOLLOWERS = _lift_report_sql(
    BRAND_MEMBERS, FOLLOWER_POPULATION, ["MAINSTREAM", "TRENDY", "EDGY"]
)
BRANDS_BY_SPORT = _lift_report_sql(
    BRAND_MEMBERS,
    f"SELECT * FROM ({ALL_SEGMENTATIONS_POPULATION}) WHERE segmentation = 'is_sport'",
    ["NONE", "LOW", "MEDIUM", "HIGH"],
)

LARGEST_BRAND_LIFT = f"""
SELECT trend_name, segment, 100 * trend_share AS trend_pct, 100 * overall_share AS overall_pct,
       lift, row_number() OVER (ORDER BY lift DESC, segment)::INTEGER AS segment_rank
FROM ({lift_sql(BRAND_MEMBERS, FOLLOWER_POPULATION)})
WHERE trend_name = (
    SELECT trend_name FROM ({BRAND_MEMBERS})
    GROUP BY trend_name ORDER BY count(authorid) DESC, trend_name LIMIT 1
)
"""

PATTERN_MEMBER_SEGMENTS = f"""
SELECT trend_name, authorid, baseline_segmentation, count(*) AS author_rows
FROM ({PATTERN_MEMBERS}) LEFT JOIN ({MERGED_AUTHORS}) USING (authorid) GROUP BY ALL
"""

SEGMENT_DISTRIBUTION = f"""
SELECT segmentation, segment, count(*) AS segment_size,
       (sum(count(*)) OVER (PARTITION BY segmentation))::BIGINT AS population_size,
       segment_size / population_size AS overall_share
FROM ({ALL_SEGMENTATIONS_POPULATION}) WHERE segment IS NOT NULL GROUP BY segmentation, segment
"""

SEGMENTATION_COMPARISON = f"""
SELECT trend_set, segmentation, trend_name, segment, members, total, trend_share, lift,
       max(lift) FILTER (members > 0) OVER (PARTITION BY trend_set, segmentation, trend_name)
           AS max_lift
FROM ({_STUDY_LIFTS})
"""

_STUDY_OUTPUTS = [
    *(("download", table, f"FROM {table}") for table in WAREHOUSE_TABLES),
    ("prepare", "merged_authors_extended", PREPARED_AUTHORS),
    ("prepare", "images_labels_extended", "FROM mart_images_labels"),
    ("prepare", "images_of_posts_extended", "FROM mart_images_of_posts"),
    ("prepare", "merged_posts_extended", FACTS),
    ("prepare", "merged_posts_extended_only_clothing", CLOTHING_FACTS),
    ("prepare", "merged_posts_extended_only_clothing_and_sport", SPORT_FACTS),
    ("detect", "pattern", PATTERN_MEMBERS),
    ("detect", "shoe_brand", BRAND_MEMBERS),
    ("evaluate", "lift_comparison", SEGMENTATION_COMPARISON),
]

STUDY_INVENTORY = "\nUNION ALL\n".join(
    f"SELECT '{stage}' AS stage, '{name}' AS output_name, count(*) AS row_count FROM ({query})"
    for stage, name, query in _STUDY_OUTPUTS
)

SCORECARD = f"""
SELECT trend_set, segmentation, count(*) AS trends,
       count(*) FILTER (max_lift > 2) AS trends_above_2,
       count(*) FILTER (max_lift > 3) AS trends_above_3, avg(max_lift) AS mean_max_lift,
       first(trend_name ORDER BY max_lift DESC, trend_name) FILTER (max_lift IS NOT NULL)
           AS best_trend
FROM (
    SELECT DISTINCT trend_set, segmentation, trend_name, max_lift FROM ({SEGMENTATION_COMPARISON})
)
GROUP BY ALL
"""

CHI_SQUARED = f"""
SELECT trend_set, segmentation, trend_name, sum(members)::BIGINT AS observed,
       sum((members - expected) ** 2 / expected) AS chi_squared,
       (count(*) - 1)::INTEGER AS degrees_of_freedom, min(expected) AS min_expected,
       coalesce(chi_squared > [3.841, 5.991, 7.815][degrees_of_freedom], false) AS significant
FROM (SELECT *, (cohort_size * segment_size) / population_size AS expected FROM ({_STUDY_LIFTS}))
WHERE cohort_size > 0 GROUP BY trend_set, segmentation, trend_name
"""

TREND_SEGMENT_OVERLAP = f"""
WITH trends AS (
    SELECT trend_set, trend_name, list_distinct(list(authorid)) AS t,
           unnest(['baseline_segmentation', 'is_collab', 'is_sport']) AS segmentation
    FROM ({_STUDY_MEMBERS}) GROUP BY trend_set, trend_name
), segments AS (
    SELECT segmentation, segment, list_distinct(list(authorid)) AS s
    FROM ({ALL_SEGMENTATIONS_POPULATION}) WHERE segment IS NOT NULL GROUP BY ALL
)
SELECT trend_set, segmentation, trend_name, segment, len(t) AS trend_authors,
       len(s) AS segment_authors, len(list_intersect(t, s)) AS shared_authors,
       if(shared_authors = 0, 0, shared_authors / len(list_distinct(t || s))) AS jaccard,
       if(shared_authors = 0, 0, shared_authors / segment_authors) AS adoption_rate
FROM trends JOIN segments USING (segmentation)
"""

COHORT_LIFT_INTERVALS = f"""
SELECT label_type, label_name, segment, members, cohort_size, overall_share, lift,
       if(members = 0, 0, (centre - margin) / overall_share) AS lift_low,
       (centre + margin) / overall_share AS lift_high
FROM (
    SELECT *, 1.96::DOUBLE AS z, cohort_size AS n, trend_share AS p,
           (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
    FROM ({_LABEL_LIFTS}) WHERE cohort_size > 0
)
"""

MONTHLY_LIFT = f"""
WITH posted AS MATERIALIZED (
    SELECT DISTINCT label_type, label_name, {MONTH} AS month_start, authorid
    FROM ({FASHION_FACTS}) WHERE post_publication_date IS NOT NULL
), population AS (
    SELECT * FROM ({FOLLOWER_POPULATION}) WHERE segment IS NOT NULL
), active AS (
    SELECT month_start, segment, count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share
    FROM (SELECT DISTINCT month_start, authorid FROM posted) JOIN population USING (authorid)
    GROUP BY month_start, segment
), cohorts AS (
    SELECT label_type, label_name, month_start, segment, count(*) AS members,
           (sum(count(*)) OVER (PARTITION BY label_type, label_name, month_start))::BIGINT
               AS cohort_size
    FROM posted JOIN population USING (authorid)
    GROUP BY label_type, label_name, month_start, segment
)
SELECT cohorts.*, members / cohort_size / share AS lift
FROM cohorts JOIN active USING (month_start, segment)
"""

_IN_SEASON_MEMBERS = f"""
SELECT DISTINCT trend_name, authorid
FROM ({PATTERN_MEMBERS}) JOIN ({FACTS}) USING (label_name, authorid)
WHERE label_type = 'pattern' AND if(season = '23S', {IN_SUMMER}, {IN_WINTER})
"""

IN_SEASON_LIFT = f"""
SELECT trend_name, segment, ever.members, coalesce(timely.members, 0) AS season_members,
       ever.lift, coalesce(timely.lift, 0) AS season_lift
FROM ({lift_sql(PATTERN_MEMBERS, FOLLOWER_POPULATION)}) ever
LEFT JOIN ({lift_sql(_IN_SEASON_MEMBERS, FOLLOWER_POPULATION)}) timely USING (trend_name, segment)
"""

COMBINED_LIFT = f"""
WITH population AS (
    SELECT *, count(*) OVER () AS population_size,
           count(*) OVER (PARTITION BY baseline_segmentation, is_collab, is_sport) AS cell_size
    FROM ({AUTHOR_SEGMENTS}) WHERE baseline_segmentation IS NOT NULL
), cells AS (
    SELECT trend_name, baseline_segmentation, is_collab, is_sport, count(*) AS members, cell_size,
           (count(*) * population_size) / (sum(count(*)) OVER (PARTITION BY trend_name) * cell_size)
               AS lift
    FROM ({BRAND_MEMBERS}) JOIN population USING (authorid)
    GROUP BY trend_name, baseline_segmentation, is_collab, is_sport, cell_size, population_size
)
SELECT *, rank() OVER (PARTITION BY trend_name ORDER BY lift DESC)::INTEGER AS cell_rank FROM cells
"""

COUNTRY_ADJUSTED_LIFT = f"""
WITH people AS MATERIALIZED (
    SELECT authorid, {COUNTRY} AS home, baseline_segmentation AS segment
    FROM ({MERGED_AUTHORS}) WHERE baseline_segmentation IS NOT NULL
), mix AS (
    SELECT home, segment, count(*) / sum(count(*)) OVER (PARTITION BY home) AS share
    FROM people GROUP BY home, segment
), expectations AS (
    SELECT label_type, label_name, mix.segment, sum(share) AS expected
    FROM ({LABEL_COHORTS}) JOIN people USING (authorid) JOIN mix USING (home) GROUP BY ALL
)
SELECT label_type, label_name, segment, members, coalesce(expected, 0) AS expected_members,
       members / expected AS adjusted_lift
FROM ({_LABEL_LIFTS}) LEFT JOIN expectations USING (label_type, label_name, segment)
WHERE cohort_size > 0
"""

FOLLOWER_READINGS = f"""
SELECT authorid, observed_at, nb_followers, {follower_segment_sql("nb_followers")} AS segment
FROM follower_updates
WHERE authorid IS NOT NULL AND observed_at IS NOT NULL AND NOT isnan(nb_followers)
QUALIFY row_number() OVER (PARTITION BY authorid, observed_at ORDER BY update_id DESC) = 1
"""

POSTING_TIME_LIFT = f"""
WITH shown AS MATERIALIZED (
    SELECT image_id, segment, count(*) OVER (PARTITION BY segment) / count(*) OVER () AS share
    FROM (
        SELECT DISTINCT authorid, image_id, post_publication_date FROM mart_images_of_posts
        WHERE image_id IS NOT NULL
    ) p
    ASOF JOIN ({FOLLOWER_READINGS}) r ON p.authorid = r.authorid AND post_publication_date >= observed_at
)
SELECT label_type, label_name, segment, count(*) AS showings,
       count(*) / sum(count(*)) OVER (PARTITION BY label_type, label_name) / share AS lift
FROM shown JOIN (
    SELECT DISTINCT image_id, label_type, label_name FROM mart_images_labels WHERE {IS_FASHION}
) USING (image_id)
GROUP BY label_type, label_name, segment, share
"""

_BOUNDS = """
SELECT [lower_bound, upper_bound] AS segmentation FROM (
    SELECT lower_bound, unnest([20000, 40000, 80000, 160000]) AS upper_bound
    FROM (SELECT unnest([3000, 6000, 12000, 24000]) AS lower_bound)
) WHERE lower_bound < upper_bound
"""

_BOUNDS_POPULATION = f"""
SELECT authorid, segmentation,
       {follower_segment_sql("nb_followers", "segmentation[1]", "segmentation[2]")} AS segment
FROM (
    SELECT *, unnest((SELECT list(segmentation) FROM ({_BOUNDS}))) AS segmentation
    FROM ({MERGED_AUTHORS})
)
"""

BOUNDS_SWEEP = f"""
WITH best AS (
    SELECT segmentation, trend_name, max(lift) FILTER (members > 0) AS max_lift
    FROM ({lift_sql(PATTERN_MEMBERS, _BOUNDS_POPULATION)}) GROUP BY ALL
), smallest AS (
    SELECT segmentation, if(count(*) = 3, min(n), 0) AS size FROM (
        SELECT segmentation, segment, count(*) AS n FROM ({_BOUNDS_POPULATION})
        WHERE segment IS NOT NULL GROUP BY ALL
    ) GROUP BY ALL
)
SELECT segmentation[1] AS lower_bound, segmentation[2] AS upper_bound,
       count(*) FILTER (max_lift > 2) AS trends_above_2,
       count(*) FILTER (max_lift > 3) AS trends_above_3,
       avg(max_lift) AS mean_max_lift, coalesce(min(size), 0) AS smallest_segment
FROM ({_BOUNDS}) LEFT JOIN best USING (segmentation) LEFT JOIN smallest USING (segmentation)
GROUP BY segmentation
"""

_SEGMENT_MEMBERS = f"""
SELECT DISTINCT authorid, segment FROM ({FOLLOWER_POPULATION})
WHERE authorid IS NOT NULL AND segment IS NOT NULL
"""

_ADOPTIONS = f"""
SELECT label_type, label_name, segment, first_posted::DATE AS adopted_on
FROM ({LABEL_COHORTS}) JOIN ({_SEGMENT_MEMBERS}) USING (authorid) WHERE first_posted IS NOT NULL
"""

ADOPTION_CURVES = f"""
WITH adopted AS MATERIALIZED (
    SELECT label_type, label_name, segment, date_trunc('month', adopted_on)::DATE AS month_start,
           count(*) AS n
    FROM ({_ADOPTIONS}) GROUP BY ALL
), sizes AS (
    SELECT segment, count(*) AS size FROM ({_SEGMENT_MEMBERS}) GROUP BY ALL
), months AS (
    SELECT label_type, label_name,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM adopted GROUP BY label_type, label_name
)
SELECT label_type, label_name, segment, month_start, coalesce(n, 0) AS new_adopters,
       (sum(coalesce(n, 0)) OVER (PARTITION BY label_type, label_name, segment
                                  ORDER BY month_start))::BIGINT AS adopters,
       adopters / size AS adoption_rate
FROM (SELECT *, unnest((SELECT list(segment) FROM sizes)) AS segment FROM months)
JOIN sizes USING (segment)
LEFT JOIN adopted USING (label_type, label_name, segment, month_start)
"""

ADOPTION_TIMING = f"""
SELECT *, (median_day - min(median_day) OVER (PARTITION BY label_type, label_name))::INTEGER
              AS lag_days
FROM (
    SELECT label_type, label_name, segment, count(*) AS adopters, min(adopted_on) AS first_day,
           list(adopted_on ORDER BY adopted_on)[(count(*) + 1) // 2] AS median_day
    FROM ({_ADOPTIONS}) GROUP BY label_type, label_name, segment
)
"""
