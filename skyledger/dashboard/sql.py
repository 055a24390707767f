"""DuckDB reference SQL for the dashboard queries."""

from skyledger.context.sql import ALERT_DAYS, INCIDENT_DAYS
from skyledger.functions.sql import (
    is_blank,
    generate_date_range,
    split_pipe_delimited,
    parse_timestamp,
)
from skyledger.register.sql import ATTACK_DAYS, COMPARABLE, DATED, INTERCEPTION_SUMS

_OPEN_PERIODS = """
periods AS (
    SELECT *, coalesce(last_day - length + 1, DATE '0001-01-01') AS first_day
    FROM (SELECT unnest(['all', 'last_90', 'last_30']) AS period, unnest([NULL, 90, 30]) AS length,
                 max(day) AS last_day
          FROM dated)
    WHERE last_day IS NOT NULL
)"""

_KNOWN_OBLASTS = f"""{ATTACK_DAYS}, {INCIDENT_DAYS}, {ALERT_DAYS}, {_OPEN_PERIODS},
mapped AS (SELECT name AS oblast FROM boundaries WHERE admin_level = '4' AND name <> ''),
known AS (
    SELECT oblast FROM mapped
    UNION SELECT oblast FROM attack_days
    UNION SELECT oblast FROM incident_days
    UNION SELECT oblast FROM alert_days
    UNION SELECT oblast FROM oblast_aliases WHERE NOT EXISTS (SELECT * FROM mapped)
)"""

_EFFECTIVE_START_DAY = "greatest(first_day, (SELECT min(day) FROM figures))"
_CALENDAR = (
    f"""SELECT {generate_date_range("max(day) - 89", "max(day)")} AS cell FROM dated"""
)
_CHARTED = "charted AS (SELECT * FROM comparable)"
_FEED_DATE_RANGE = "DATE '2025-12-02' AND DATE '2025-12-31'"

# Daily metrics in long format, at both oblast and national level.
_DAILY_METRICS = f"""{_KNOWN_OBLASTS},
context (day, oblast, measure, value) AS (
    SELECT day, oblast, 'incidents', incidents::DOUBLE FROM incident_days
    UNION ALL SELECT day, oblast, 'alerts', alert_count FROM alert_days
    UNION ALL SELECT day, oblast, 'minutes', alert_minutes FROM alert_days
),
figures AS (
    SELECT * FROM context
    UNION ALL SELECT day, NULL, measure, value FROM context
    UNION ALL SELECT day, oblast, 'attacks', attack_events FROM attack_days
    UNION ALL SELECT day, NULL, 'attacks', 1 FROM dated
),
scopes AS (
    SELECT *, {_EFFECTIVE_START_DAY} AS start,
           unnest((SELECT list_append(list(oblast), NULL) FROM known)) AS territory
    FROM periods
)"""


def _total(measure: str, condition: str = "true") -> str:
    return f"coalesce(fsum(value) FILTER (measure = '{measure}' AND {condition}), 0)"


def _share(measure: str) -> str:
    return f"coalesce(100 * {measure} / nullif(sum({measure}) OVER (PARTITION BY period), 0), 0)"


def _bucket(day: str) -> str:
    return f"""CASE grain WHEN 'day' THEN {day} WHEN 'month' THEN date_trunc('month', {day})::DATE
               ELSE date_trunc('week', {day} + 6)::DATE END"""


_OBLAST_RANKINGS = f"""{_DAILY_METRICS},
totals AS (
    SELECT period, territory AS oblast, {_total("attacks")}::BIGINT AS attack_events,
           {_total("incidents")}::BIGINT AS incidents, {_total("alerts")}::BIGINT AS alert_count,
           {_total("minutes")} AS alert_minutes
    FROM scopes LEFT JOIN figures ON oblast = territory AND day BETWEEN first_day AND last_day
    WHERE territory IS NOT NULL GROUP BY period, territory
),
shares AS (
    SELECT *, {_share("attack_events")} AS attack_share_pct,
           {_share("incidents")} AS incident_share_pct, {_share("alert_count")} AS alert_share_pct,
           (sign(attack_events) + sign(incidents))::INT AS evidence_sources,
           (sign(max(attack_events) OVER (PARTITION BY period))
               + sign(max(incidents) OVER (PARTITION BY period)))::INT AS active_sources
    FROM totals
),
standings AS (
    SELECT *, (attack_share_pct + incident_share_pct) / greatest(active_sources, 1)
               AS consensus_share_pct,
           row_number() OVER (PARTITION BY period
               ORDER BY round(consensus_share_pct, 9) DESC, oblast)::INT AS position
    FROM shares
)"""

_CATEGORY_TOTALS = f"""{COMPARABLE}, {_OPEN_PERIODS},
totals AS (
    SELECT period, category, {INTERCEPTION_SUMS}, count(*) AS source_records
    FROM periods JOIN comparable ON day BETWEEN first_day AND last_day
    GROUP BY ALL HAVING launched > 0
)"""

_RECENT_CARDS = f"""
recent AS (
    SELECT *, row_number() OVER (PARTITION BY oblast ORDER BY day DESC, card_no)::INT AS newness
    FROM (SELECT *, {parse_timestamp("date")}::DATE AS day, {split_pipe_delimited("image_urls")} AS urls,
                 {split_pipe_delimited("image_alts")} AS alts
          FROM event_cards)
    WHERE lower(is_verified) = 'true' AND day BETWEEN {_FEED_DATE_RANGE}
)"""

_OFFICIAL_URL_PATTERN = (
    r"'^https://(rescue|north|south|www\.council|press)\.example([/?#]|$)'"
)

KNOWN_OBLASTS_SQL = f"""
WITH {_KNOWN_OBLASTS}
SELECT oblast, oblast IN (SELECT oblast FROM mapped) AS on_map,
       oblast IN (SELECT oblast FROM attack_days) AS in_attacks,
       oblast IN (SELECT oblast FROM incident_days) AS in_incidents,
       oblast IN (SELECT oblast FROM alert_days) AS in_alerts
FROM known
"""

SOURCE_COVERAGE_SQL = f"""
WITH {_KNOWN_OBLASTS},
days (source, day) AS (
    SELECT 'attacks', day FROM dated
    UNION SELECT 'incidents', day FROM incident_days
    UNION SELECT 'alerts', day FROM alert_days
),
spans AS (
    SELECT source, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days_with_data,
           (SELECT max(day) FROM dated) AS latest
    FROM days GROUP BY source
)
SELECT * EXCLUDE (latest), (latest - last_day)::INT AS days_behind, days_behind > 30 AS stale,
       first_day <= latest AND last_day >= latest - 29 AS covers_last_30,
       (SELECT min(day) FROM days) AS overall_first_day
FROM spans
"""

SOURCE_AGREEMENT_SQL = f"""
WITH {ATTACK_DAYS}, {INCIDENT_DAYS}
SELECT oblast, count(attack_events + incidents) AS both_days,
       count(attack_events) - both_days AS attack_only_days,
       count(incidents) - both_days AS incident_only_days, both_days / count(*) AS agreement
FROM attack_days FULL JOIN incident_days USING (day, oblast)
WHERE day BETWEEN (SELECT min(day) FROM attack_days) AND (SELECT max(day) FROM attack_days)
  AND day BETWEEN (SELECT min(day) FROM incident_days) AND (SELECT max(day) FROM incident_days)
GROUP BY oblast
"""

PERIOD_KPIS_SQL = f"""
WITH {_DAILY_METRICS}
SELECT period, territory AS oblast, (last_day - start + 1)::INT AS period_days,
       {_total("attacks")}::BIGINT AS attack_events,
       CASE WHEN start <= (SELECT max(day) FROM incident_days)
             AND last_day >= (SELECT min(day) FROM incident_days)
            THEN {_total("incidents")}::BIGINT END AS incidents,
       {_total("alerts")}::BIGINT AS alert_count, {_total("minutes")} / 60 AS alert_hours,
       (count(DISTINCT day) FILTER (measure = 'alerts'))::INT AS alert_days,
       100 * alert_days / period_days AS alert_day_pct,
       ['low', 'moderate', 'high', 'very_high', 'very_high'][floor(alert_day_pct / 25)::INT + 1]
           AS alert_level
FROM scopes
LEFT JOIN figures ON oblast IS NOT DISTINCT FROM territory AND day BETWEEN start AND last_day
GROUP BY period, territory, start, last_day
"""

PERIOD_COMPARISON_SQL = f"""
WITH {_DAILY_METRICS},
sides AS (
    SELECT period, territory,
           [{_total("attacks", "day >= first_day")}, {_total("alerts", "day >= first_day")},
            count(DISTINCT day) FILTER (measure = 'alerts' AND day >= first_day)] AS later,
           [{_total("attacks", "day < first_day")}, {_total("alerts", "day < first_day")},
            count(DISTINCT day) FILTER (measure = 'alerts' AND day < first_day)] AS earlier
    FROM scopes LEFT JOIN figures
      ON oblast IS NOT DISTINCT FROM territory AND day BETWEEN first_day - length AND last_day
    WHERE period <> 'all' GROUP BY period, territory
)
SELECT *, 100 * (current_value - previous_value) / nullif(previous_value, 0) AS change_pct
FROM (
    SELECT period, territory AS oblast,
           unnest(['attack_events', 'alert_count', 'alert_days']) AS measure,
           unnest(later)::BIGINT AS current_value, unnest(earlier)::BIGINT AS previous_value
    FROM sides
)
"""

ACTIVITY_TREND_SQL = f"""
WITH {_DAILY_METRICS},
points AS (
    SELECT period, measure AS source, oblast,
           CASE WHEN last_day - start >= 180 THEN 'month'
                WHEN last_day - start >= 45 THEN 'week' ELSE 'day' END AS grain, day, value
    FROM scopes JOIN figures
      ON oblast IS NOT DISTINCT FROM territory AND day BETWEEN start AND last_day
    WHERE measure IN ('attacks', 'incidents')
),
padded AS (
    SELECT * FROM points
    UNION ALL
    SELECT period, source, oblast, grain, {generate_date_range("min(day)", "max(day)")}, 0
    FROM points GROUP BY 1, 2, 3, 4
)
SELECT period, source, oblast, grain, {_bucket("day")} AS bucket, sum(value)::BIGINT AS events
FROM padded GROUP BY ALL
"""

EVENT_TYPE_BREAKDOWN_SQL = f"""
WITH {ATTACK_DAYS}, {INCIDENT_DAYS}, {_OPEN_PERIODS},
tagged AS (
    SELECT day, oblast, unnest(['uav', 'airstrike']) AS tag,
           unnest([uav_incidents, airstrike_incidents]) AS value
    FROM incident_days
),
kinds (day, oblast, source, event_type, value) AS (
    SELECT day, oblast, 'incidents', tag, value FROM tagged
    UNION ALL SELECT day, NULL, 'incidents', tag, value FROM tagged
    UNION ALL SELECT day, oblast, 'attacks', attack_type, 1 FROM links
    UNION ALL SELECT day, NULL, 'attacks', attack_type, 1 FROM dated
)
SELECT period, oblast, source, event_type, sum(value)::BIGINT AS events,
       CASE WHEN source = 'attacks'
            THEN 100 * sum(value) / sum(sum(value)) OVER (PARTITION BY period, oblast, source)
       END AS share_pct
FROM periods JOIN kinds ON day BETWEEN first_day AND last_day
WHERE source = 'incidents' OR event_type IN ('uav', 'missile', 'guided_bomb')
GROUP BY 1, 2, 3, 4 HAVING sum(value) > 0
"""

ALERT_CALENDAR_SQL = f"""
WITH {DATED}, {ALERT_DAYS},
calendar AS (
    SELECT cell, unnest((SELECT list_append(list(DISTINCT oblast), NULL) FROM alerts)) AS territory
    FROM ({_CALENDAR})
),
cells AS (
    SELECT territory AS oblast, cell AS day, date_trunc('week', cell)::DATE AS week_start,
           (isodow(cell) - 1)::INT AS weekday, coalesce(sum(alert_count), 0)::BIGINT AS alert_count,
           coalesce(fsum(alert_minutes), 0) / 60 AS alert_hours
    FROM calendar LEFT JOIN alert_days ON day = cell AND coalesce(territory = oblast, true)
    GROUP BY territory, cell
)
SELECT *, day = min(day) OVER (PARTITION BY date_trunc('month', day)) AS month_tick,
       (sum(sign(alert_count)) OVER (PARTITION BY oblast))::INT AS active_days,
       90 - active_days AS quiet_days
FROM cells
"""

OBLAST_CONSENSUS_SQL = f"""
WITH {_OBLAST_RANKINGS}
SELECT period, oblast, attack_events, incidents, alert_count, alert_minutes, attack_share_pct,
       incident_share_pct, consensus_share_pct, evidence_sources, active_sources
FROM standings
"""

OBLAST_MAP_LAYER_SQL = f"""
WITH {_OBLAST_RANKINGS}
SELECT period, s.oblast, position, consensus_share_pct, s.attack_events, incidents, alert_count,
       count(day) AS active_days, coalesce(sum(uav_events), 0)::BIGINT AS uav_events,
       coalesce(sum(missile_events), 0)::BIGINT AS missile_events,
       coalesce(sum(guided_bomb_events), 0)::BIGINT AS guided_bomb_events
FROM standings s JOIN periods USING (period)
LEFT JOIN attack_days a ON a.oblast = s.oblast AND day BETWEEN first_day AND last_day
WHERE s.oblast IN (SELECT oblast FROM mapped)
GROUP BY ALL
"""

OBLAST_COMPARISON_SQL = f"""
WITH {_OBLAST_RANKINGS}
SELECT period, oblast, position, consensus_share_pct, attack_share_pct, incident_share_pct,
       alert_share_pct
FROM standings WHERE active_sources > 0 AND position <= 4
"""

OBLAST_LEADERBOARD_SQL = f"""
WITH {_OBLAST_RANKINGS}
SELECT period, position, oblast, consensus_share_pct, attack_share_pct, incident_share_pct,
       attack_events, incidents, alert_count, evidence_sources, active_sources
FROM standings WHERE active_sources > 0 AND position <= 15
"""

RELATIVE_ACTIVITY_INDEX_SQL = f"""
WITH {_KNOWN_OBLASTS},
attack_ages AS (SELECT *, max(day) OVER () - day AS age FROM attack_days),
alert_ages AS (SELECT *, max(day) OVER () - day AS age FROM alert_days),
components (oblast, weight, value) AS (
    SELECT oblast, unnest([0.45e0, 0.25, 0.10]), unnest([
        coalesce(sum(attack_events) FILTER (age < 30), 0),
        coalesce(sum(attack_events) FILTER (age < 90), 0),
        exp(-coalesce(min(age), 365) / 30)
    ])
    FROM known LEFT JOIN attack_ages USING (oblast)
    WHERE EXISTS (SELECT * FROM attack_days) GROUP BY oblast
    UNION ALL
    SELECT oblast, 0.20, coalesce(sum(alert_count) FILTER (age < 14), 0)
    FROM known LEFT JOIN alert_ages USING (oblast) GROUP BY oblast
),
used AS (
    SELECT *, sum(value) OVER (PARTITION BY weight) AS total FROM components QUALIFY total > 0
)
SELECT *, CASE WHEN index_pct > 8 THEN 'highest' WHEN index_pct > 5 THEN 'elevated'
               WHEN index_pct > 2.5 THEN 'moderate' ELSE 'lower' END AS level,
       row_number() OVER (ORDER BY index_pct DESC, oblast)::INT AS position
FROM (
    SELECT oblast, 100 * sum(weight * value / total ORDER BY weight) / sum(weight ORDER BY weight)
        AS index_pct
    FROM used GROUP BY oblast
)
"""

INTERCEPTION_RATES_SQL = f"""
WITH {_CATEGORY_TOTALS}
SELECT *, 100 * intercepted / launched AS intercepted_pct,
       100 * sum(intercepted) OVER whole / sum(launched) OVER whole AS overall_intercepted_pct
FROM totals WINDOW whole AS (PARTITION BY period)
"""

LAUNCH_STRUCTURE_SQL = f"""
WITH {_CATEGORY_TOTALS}
SELECT period, category, launched, 100 * launched / sum(launched) OVER whole AS share_pct,
       coalesce(sum(launched) FILTER (category = 'uav') OVER whole, 0)
           / sum(launched) FILTER (category = 'missile') OVER whole AS uav_per_missile
FROM totals WHERE category IN ('uav', 'missile') WINDOW whole AS (PARTITION BY period)
"""

INTERCEPTION_TREND_SQL = f"""
WITH {COMPARABLE}, {_CHARTED},
calendar AS (
    SELECT day, unnest(['day', 'week', 'month']) AS grain
    FROM (SELECT {generate_date_range("min(day)", "max(day)")} AS day FROM charted)
)
SELECT grain, {_bucket("day")} AS bucket, {INTERCEPTION_SUMS}
FROM calendar LEFT JOIN charted USING (day) GROUP BY ALL
"""

CARD_FEED_VIOLATIONS_SQL = f"""
WITH checked AS (
    SELECT card_no, event_id,
           count(*) OVER (PARTITION BY event_id) > 1 AS repeated_id,
           lower(is_verified) IS DISTINCT FROM 'true' AS not_verified,
           NOT regexp_matches(coalesce(source_url, ''), {_OFFICIAL_URL_PATTERN}) AS unofficial_source,
           {is_blank("title")} OR {is_blank("summary")} OR {is_blank("damage")} AS missing_text,
           len(urls) <> len({split_pipe_delimited("image_alts")}) AS caption_count,
           len(urls) > 3 AS too_many_images,
           len([u FOR u IN urls IF u LIKE '%:%' AND NOT regexp_matches(u, {_OFFICIAL_URL_PATTERN})]) > 0
               AS unofficial_image
    FROM (SELECT *, {split_pipe_delimited("image_urls")} AS urls FROM event_cards)
)
SELECT card_no, event_id, rule
FROM checked UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (card_no, event_id))))
WHERE broken
"""

RECENT_VERIFIED_CARDS_SQL = f"""
WITH {_RECENT_CARDS}
SELECT oblast, newness AS position, card_no, event_id, day, title, source_url, urls[:3] AS images,
       [coalesce(alts[n], 'Photo from the cited source') FOR n IN range(1, len(urls[:3]) + 1)]
           AS captions
FROM recent WHERE oblast IS NOT NULL AND newness <= 4
"""

FEATURED_CARDS_SQL = f"""
WITH {_RECENT_CARDS},
firsts AS (
    SELECT * FROM recent WHERE image_urls <> ''
    QUALIFY newness = min(newness) OVER (PARTITION BY oblast)
)
SELECT row_number() OVER (ORDER BY day DESC, card_no)::INT AS position, card_no, oblast, day,
       title, urls[1] AS image
FROM firsts QUALIFY position <= 3
"""

CARD_FEED_METRICS_SQL = f"""
WITH {_RECENT_CARDS}
SELECT oblast, count(*) AS cards, count(DISTINCT source_name) AS sources,
       sum(len(urls))::BIGINT AS photos,
       (sum(len(urls)) FILTER (newness <= 4))::BIGINT AS visible_photos
FROM recent WHERE oblast IS NOT NULL GROUP BY oblast
"""

# View name -> (SQL query, expressions for oblast, day and item, key columns).
_SERVED_VIEWS = {
    "period_kpis": (PERIOD_KPIS_SQL, "oblast, NULL, NULL", "period, oblast"),
    "period_comparison": (
        PERIOD_COMPARISON_SQL,
        "oblast, NULL, measure",
        "period, oblast, measure",
    ),
    "activity_trend": (
        ACTIVITY_TREND_SQL,
        "oblast, bucket, source",
        "period, source, oblast, bucket",
    ),
    "event_type_breakdown": (
        EVENT_TYPE_BREAKDOWN_SQL,
        "oblast, NULL, source || '/' || event_type",
        "period, oblast, source, event_type",
    ),
    "oblast_consensus": (OBLAST_CONSENSUS_SQL, "oblast, NULL, NULL", "period, oblast"),
    "oblast_map_layer": (OBLAST_MAP_LAYER_SQL, "oblast, NULL, NULL", "period, oblast"),
    "oblast_comparison": (
        OBLAST_COMPARISON_SQL,
        "oblast, NULL, NULL",
        "period, oblast",
    ),
    "interception_rates": (
        INTERCEPTION_RATES_SQL,
        "NULL, NULL, category",
        "period, category",
    ),
    "launch_structure": (
        LAUNCH_STRUCTURE_SQL,
        "NULL, NULL, category",
        "period, category",
    ),
    "interception_trend": (
        INTERCEPTION_TREND_SQL,
        "NULL, bucket, NULL",
        "grain, bucket",
    ),
    "alert_calendar": (ALERT_CALENDAR_SQL, "oblast, day, NULL", "oblast, day"),
    "card_feed_metrics": (CARD_FEED_METRICS_SQL, "oblast, NULL, NULL", "oblast"),
}


def build_served_cells_sql(
    first_day: str, last_day: str, grain: str, snapshot_day: str
) -> str:
    """Build a union of all served views for a custom period, unpivoted to one row per value."""
    start, end, snapshot = (
        f"DATE '{day}'" for day in (first_day, last_day, snapshot_day)
    )
    replacements = {
        _OPEN_PERIODS: f"""periods AS (
            SELECT 'custom' AS period, ({end} - {start} + 1)::INT AS length,
                   {end} AS last_day, {start} AS first_day)""",
        _EFFECTIVE_START_DAY: "first_day",
        _CALENDAR: f"SELECT {generate_date_range(f'greatest({start}, {end} - 89)', end)} AS cell",
        _CHARTED: f"charted AS (SELECT * FROM comparable WHERE day BETWEEN {start} AND {end})",
        "['day', 'week', 'month']": f"['{grain}']",
        _FEED_DATE_RANGE: f"{snapshot} - 29 AND {snapshot}",
    }
    view_queries = []
    for name, (query, dimensions, key_cols) in _SERVED_VIEWS.items():
        for default_sql, custom_sql in replacements.items():
            query = query.replace(default_sql, custom_sql)
        view_queries.append(
            f"""
            SELECT '{name}', {dimensions}, field, cell
            FROM (SELECT {key_cols}, COLUMNS(* EXCLUDE ({key_cols}))::VARCHAR FROM ({query}))
            UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE ({key_cols}))))"""
        )
    return f"""
        SELECT view_name, oblast, day, item, field, try_cast(cell AS DOUBLE) AS value,
               CASE WHEN value IS NULL THEN cell END AS label
        FROM ({" UNION ALL ".join(view_queries)}) AS cells (view_name, oblast, day, item, field, cell)
        WHERE EXISTS (SELECT * FROM attacks WHERE started_at IS NOT NULL)"""
