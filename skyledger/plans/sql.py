"""DuckDB reference SQL for the batch job outputs, assuming each job runs as a single batch."""

from skyledger.context.sql import ALERT_DAYS, INCIDENT_DAYS
from skyledger.dashboard.sql import build_served_cells_sql
from skyledger.functions.sql import (
    is_blank,
    canonicalize_name,
    parse_timestamp,
    trim_whitespace,
    to_utc,
)
from skyledger.health.sql import RUN_RECOMMENDATIONS, RUNS, SCORED_RUNS
from skyledger.learning.sql import FEATURES
from skyledger.quality.sql import REPORT
from skyledger.records.sql import FIELD_ERRORS, MENTIONS, RECORDS, WEAPON_RECORDS_SQL
from skyledger.register.sql import (
    INTERCEPTION_BY_TYPE_DAILY_SQL,
    NATIONAL_DAILY_SQL,
    OBLAST_DAILY_SQL,
)

BUILD_PROCESSED_TABLES_SQL = f"""
WITH {MENTIONS},
single AS (
    SELECT record_no, min(name) AS oblast FROM mentions WHERE recognised
    GROUP BY record_no HAVING count(DISTINCT name) = 1
)
SELECT attack_id, started_at, {parse_timestamp("time_end")} AS ended_at, oblast, category AS attack_type,
       'reported' AS confidence, model AS description
FROM records LEFT JOIN single USING (record_no)
"""

PROCESSED_TABLES_UPSERT_SQL = f"""
WITH {RECORDS}
SELECT attack_id, source_record_hash, min(fetched_on) AS first_seen_on,
       max(fetched_on) AS last_seen_on, count(*) AS deliveries
FROM delivered WHERE started_at IS NOT NULL GROUP BY ALL
"""

RAW_RECORD_REJECTS_SQL = f"""
WITH {FIELD_ERRORS}
SELECT record_no, field, problem, raw_value FROM faults WHERE problem IS NOT NULL
"""

DATA_QUALITY_REPORT_SQL = f"WITH {REPORT} SELECT * FROM report"

MULTISOURCE_CONTEXT_BUILD_SQL = f"""
WITH {INCIDENT_DAYS}, {ALERT_DAYS}
SELECT 'incidents' AS source, 'independent_aerial_incident_evidence' AS role,
       count(*) > 0 AS active, count(*) AS daily_rows, min(day) AS first_day, max(day) AS last_day
FROM incident_days
UNION ALL
SELECT 'alerts', 'air_raid_context_not_attack_labels', count(*) > 0, count(*), min(day), max(day)
FROM alert_days
UNION ALL
VALUES ('attacks', 'attack_records', true, NULL, NULL, NULL),
       ('conflict_events', 'conflict_events_optional', false, NULL, NULL, NULL),
       ('casualty_reports', 'civilian_casualty_verification', false, NULL, NULL, NULL)
"""

OBLAST_DAY_FEATURES_SQL = f"WITH {FEATURES} SELECT * FROM features"

DASHBOARD_SNAPSHOT_SQL = f"""
WITH {REPORT},
runs AS (
    SELECT *, TIMESTAMP '2026-01-05 03:00:00' AS generated_at, latest_attack_at AS latest_event,
           false AS blocked, NULL::BOOLEAN AS beats_baseline, NULL::BOOLEAN AS model_ready,
           NULL::DOUBLE AS candidate_ap, NULL::DOUBLE AS baseline_ap
    FROM report
), {RUN_RECOMMENDATIONS}
SELECT generated_at, latest_event AS latest_source_event_at, attack_rows,
       region_rows AS region_links, weapon_rows,
       (SELECT count(*) FROM ({NATIONAL_DAILY_SQL})) AS national_daily_rows,
       (SELECT count(*) FROM ({OBLAST_DAILY_SQL})) AS oblast_daily_rows,
       (SELECT count(*) FROM ({INTERCEPTION_BY_TYPE_DAILY_SQL})) AS interception_daily_rows,
       technical_readiness_score, priorities
FROM advised
"""

HEALTH_HISTORY_UPSERT_SQL = f"""
WITH {RUNS}, {SCORED_RUNS},
resent_last AS (
    SELECT * FROM scored QUALIFY run_id = max(run_id) OVER (PARTITION BY deployment, generated_at)
)
SELECT deployment, {to_utc("generated_at")} AS generated_at, run_id,
       latest_event AS latest_source_event_at, technical_readiness_score, region_coverage_rate,
       recent_region_coverage_90d, candidate_ap AS candidate_average_precision,
       brier AS candidate_brier_score, coalesce(model_ready, false) AS model_ready,
       trunc(warnings)::BIGINT AS warnings
FROM resent_last
QUALIFY rank() OVER (PARTITION BY deployment ORDER BY run_id DESC) <= 104
"""

CHAMPION_REGISTRY_SQL = f"""
WITH {RUNS},
registry AS (
    SELECT deployment, max(run_id) AS candidate_run_id, count(*) FILTER (promoted) AS promotions,
           max(run_id) FILTER (promoted) AS champion_run_id
    FROM runs WHERE reason IS NOT NULL GROUP BY deployment
)
SELECT registry.*, {to_utc("generated_at")} AS promoted_at, reason AS promotion_reason,
       brier AS champion_brier_score
FROM registry LEFT JOIN runs ON run_id = champion_run_id
"""

WEEKLY_REFRESH_SQL = f"""
WITH {MENTIONS}, {INCIDENT_DAYS}, {ALERT_DAYS},
attack_days AS (
    SELECT started_at::DATE AS day, name AS oblast, count(DISTINCT attack_id) AS attack_events
    FROM records JOIN mentions USING (record_no) WHERE recognised GROUP BY ALL
)
SELECT day, oblast, attack_events, incidents, alert_count
FROM attack_days FULL JOIN incident_days USING (day, oblast)
FULL JOIN alert_days USING (day, oblast)
"""

DASHBOARD_VIEWS_FROM_SNAPSHOT_SQL = build_served_cells_sql(
    "2025-08-14", "2025-11-26", "week", "2026-01-05"
)

_REPORT_KEY = ", ".join(
    f"coalesce({trim_whitespace(name)}, '')"
    for name in (
        "time_start",
        "time_end",
        "model",
        "affected_region",
        "target_main",
        "source",
    )
)

SOURCE_RECORD_CORRECTIONS_SQL = f"""
WITH {RECORDS}
SELECT attack_id, first(attack_id) OVER versions AS report_id,
       (row_number() OVER versions)::INT AS version, fetched_on AS first_seen_on,
       lead(attack_id) OVER versions AS superseded_by, quantity, intercepted_quantity,
       row_number() OVER versions > 1 AND (
           quantity IS DISTINCT FROM lag(quantity) OVER versions
           OR intercepted_quantity IS DISTINCT FROM lag(intercepted_quantity) OVER versions
       ) AS counts_changed
FROM records JOIN ({WEAPON_RECORDS_SQL}) USING (attack_id)
WHERE NOT {is_blank("source")}
WINDOW versions AS (PARTITION BY {_REPORT_KEY} ORDER BY record_no)
QUALIFY version > 1 OR superseded_by IS NOT NULL
"""

RELATIONAL_MODEL_LOAD_SQL = f"""
WITH {MENTIONS},
cited AS (
    SELECT attack_id, nullif({trim_whitespace("source")}, '') AS url, min(fetched_on)::TIMESTAMP AS seen
    FROM delivered WHERE started_at IS NOT NULL GROUP BY ALL
),
stored (table_name, label, instant) AS (
    SELECT 'attacks', oblast, started_at FROM ({BUILD_PROCESSED_TABLES_SQL})
    UNION ALL SELECT 'attack_regions', name, NULL FROM (
        SELECT DISTINCT attack_id, name FROM records JOIN mentions USING (record_no)
        WHERE recognised
    )
    UNION ALL SELECT 'weapons', url, NULL FROM cited
    UNION ALL SELECT 'attack_sources', url, seen FROM cited WHERE url IS NOT NULL
    UNION ALL SELECT DISTINCT 'sources', url, NULL FROM cited WHERE url IS NOT NULL
    UNION ALL SELECT DISTINCT 'geography', oblast, NULL FROM oblast_aliases
    UNION ALL SELECT 'alerts', nullif({canonicalize_name("region")}, ''), {parse_timestamp("started_at")}
        FROM raw_alerts WHERE {parse_timestamp("started_at")} IS NOT NULL
)
SELECT table_name, label, count(*) AS row_count, min(instant) AS first_at FROM stored GROUP BY ALL
"""

SNAPSHOT_HISTORY_BACKFILL_SQL = f"""
WITH entered AS (
    SELECT DISTINCT attack_id, {to_utc("started_at")}::DATE AS day,
           date_trunc('week', {to_utc("coalesce(created_at, started_at)")} - INTERVAL 3 HOUR
               - INTERVAL 1 MICROSECOND)::TIMESTAMP + INTERVAL '7 days 3 hours' AS valid_from
    FROM attacks WHERE started_at IS NOT NULL
),
counted AS (
    SELECT *, NULL AS oblast FROM entered
    UNION SELECT entered.*, oblast FROM entered JOIN attack_regions USING (attack_id)
)
SELECT day, oblast, valid_from, lead(valid_from) OVER runs AS valid_to, count(*) AS added,
       (sum(count(*)) OVER runs)::BIGINT AS attack_events,
       day < valid_from::DATE - 7 AS restated
FROM counted GROUP BY day, oblast, valid_from
WINDOW runs AS (PARTITION BY day, oblast ORDER BY valid_from)
"""
