"""DuckDB reference SQL for the register queries."""

from skyledger.functions.sql import canonicalize_name, trim_whitespace, to_utc

DATED = f"""
dated AS (
    SELECT DISTINCT attack_id, attack_type, {to_utc("started_at")} AS started_at,
           {to_utc("attacks.started_at")}::DATE AS day
    FROM attacks WHERE started_at IS NOT NULL
)"""

LINKS = f"""{DATED},
links AS (
    SELECT DISTINCT * FROM attack_regions JOIN dated USING (attack_id) WHERE oblast IS NOT NULL
)"""

_COUNTS_BY_TYPE = """
    count(*) FILTER (attack_type = 'uav') AS uav_events,
    count(*) FILTER (attack_type = 'missile') AS missile_events,
    count(*) FILTER (attack_type = 'guided_bomb') AS guided_bomb_events"""

ATTACK_DAYS = f"""{LINKS},
attack_days AS (
    SELECT day, oblast, count(*) AS attack_events, {_COUNTS_BY_TYPE} FROM links GROUP BY ALL
)"""

COMPARABLE = f"""{DATED},
comparable AS (
    SELECT day, coalesce(category, attack_type) AS category, quantity, intercepted_quantity
    FROM weapons JOIN dated USING (attack_id)
    WHERE intercepted_quantity BETWEEN 0 AND quantity
      AND coalesce(category, attack_type) IS NOT NULL
)"""

INTERCEPTION_SUMS = """
    coalesce(sum(quantity), 0)::BIGINT AS launched,
    coalesce(sum(intercepted_quantity), 0)::BIGINT AS intercepted,
    coalesce(sum(quantity - intercepted_quantity), 0)::BIGINT AS not_confirmed_intercepted"""

KEY_PARTS = f"""
key_parts AS (
    SELECT attack_id, date_trunc('hour', {to_utc("started_at")}) AS hour_start,
           {canonicalize_name("attacks.oblast")} AS oblast, lower(attack_type) AS attack_type
    FROM attacks
)"""

# Connected components. Requires a `members (item, link)` CTE; items sharing a link are adjacent.
CLUSTERS = """
ties AS (SELECT item AS a, min(item) OVER (PARTITION BY link) AS b FROM members),
edges AS (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
reached (item, origin) AS (
    SELECT DISTINCT item, item FROM members
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = item WHERE origin < b
),
clusters AS (
    SELECT item, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
    FROM reached GROUP BY item
)"""

NORMALIZE_ATTACK_REGISTER_SQL = f"""
SELECT attack_id, {to_utc("started_at")} AS started_at, {to_utc("ended_at")} AS ended_at,
       {trim_whitespace("oblast")} AS oblast, {canonicalize_name("attacks.oblast")} AS oblast_normalized,
       lower({trim_whitespace("attack_type")}) AS attack_type, lower({trim_whitespace("confidence")}) AS confidence
FROM attacks
"""

POSSIBLE_DUPLICATE_ATTACKS_SQL = f"""
WITH {KEY_PARTS}
SELECT attack_id,
       strftime(hour_start, '%Y-%m-%d %H:00:00+00:00|') || oblast || '|' || attack_type
           AS event_key,
       count(*) OVER (PARTITION BY event_key) AS group_size
FROM key_parts
QUALIFY group_size > 1
"""

ATTACK_DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE {LINKS},
members AS (
    SELECT attack_id AS item, (date_trunc('hour', started_at), lower(attack_type), oblast) AS link
    FROM links WHERE attack_type IS NOT NULL
), {CLUSTERS}
SELECT item AS attack_id, cluster_id, cluster_size FROM clusters WHERE cluster_size > 1
"""

NATIONAL_DAILY_SQL = f"""
WITH {DATED},
reported AS (
    SELECT day, sum(quantity) AS launched, sum(intercepted_quantity) AS intercepted
    FROM weapons JOIN dated USING (attack_id) GROUP BY day
)
SELECT day, count(*) AS attack_records, coalesce(max(launched), 0)::BIGINT AS launched_reported,
       coalesce(max(intercepted), 0)::BIGINT AS intercepted_reported, {_COUNTS_BY_TYPE}
FROM dated LEFT JOIN reported USING (day)
GROUP BY day
"""

OBLAST_DAILY_SQL = f"WITH {ATTACK_DAYS} SELECT * FROM attack_days"

OBLAST_SUMMARY_SQL = f"""
WITH {LINKS}
SELECT oblast, count(*) AS attack_events, count(DISTINCT day) AS active_days,
       min(day) AS first_seen, max(day) AS last_seen, {_COUNTS_BY_TYPE},
       row_number() OVER (ORDER BY count(*) DESC, oblast)::INT AS position
FROM links GROUP BY oblast
"""

ATTACK_TYPE_SUMMARY_SQL = f"""
WITH {DATED}
SELECT attack_type,
       CASE attack_type WHEN 'uav' THEN 'Drones' WHEN 'missile' THEN 'Missiles'
            WHEN 'guided_bomb' THEN 'Guided bombs' WHEN 'combined' THEN 'Combined attacks'
            WHEN 'unknown' THEN 'Unknown type' ELSE attack_type END AS label,
       count(*) AS attack_records
FROM dated WHERE attack_type IS NOT NULL GROUP BY attack_type
"""

INTERCEPTION_BY_TYPE_DAILY_SQL = f"""
WITH {COMPARABLE}
SELECT day, category, {INTERCEPTION_SUMS}, count(*) AS source_records FROM comparable GROUP BY ALL
"""

INTERCEPTION_COVERAGE_SQL = f"""
WITH {DATED}
SELECT count(*) AS total_records,
       count(*) FILTER (intercepted_quantity BETWEEN 0 AND quantity) AS comparable_records,
       total_records - comparable_records AS excluded_records
FROM weapons JOIN dated USING (attack_id)
"""

CASUALTY_MONTHLY_SQL = f"""
WITH {DATED},
tolls AS (
    SELECT attack_id,
           min(killed) FILTER (killed >= 0) AS killed_low,
           max(killed) FILTER (killed >= 0) AS killed_high,
           min(injured) FILTER (injured >= 0) AS injured_low,
           max(injured) FILTER (injured >= 0) AS injured_high,
           max(children_killed) FILTER (children_killed >= 0) AS children_killed_high,
           max(children_injured) FILTER (children_injured >= 0) AS children_injured_high
    FROM casualties GROUP BY attack_id
),
single AS (
    SELECT attack_id, min(oblast) AS oblast FROM attack_regions
    GROUP BY attack_id HAVING count(DISTINCT oblast) = 1
)
SELECT date_trunc('month', day)::DATE AS month, oblast, count(*) AS attacks,
       sum(COLUMNS('_low$|_high$'))::BIGINT
FROM dated JOIN tolls USING (attack_id) LEFT JOIN single USING (attack_id)
GROUP BY 1, 2
"""

# The exact counts that `distinct_attack_estimates` approximates.
EXACT_DISTINCT_ATTACKS_SQL = f"""
WITH {LINKS}
SELECT oblast, month, count(*) AS links, count(DISTINCT attack_id) AS distinct_attacks
FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM links)
GROUP BY CUBE (oblast, month) HAVING count(*) > 0
"""
