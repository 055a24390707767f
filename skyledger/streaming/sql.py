"""DuckDB reference queries for each streaming job's output after all input is processed."""

from skyledger.context.sql import ALERT_OBLAST_DAILY_SQL, INCIDENT_OBLAST_DAILY_SQL
from skyledger.functions.sql import full_days_between
from skyledger.records.sql import MENTIONS
from skyledger.register.sql import KEY_PARTS, OBLAST_DAILY_SQL

STREAM_ALERT_DAILY_SQL = ALERT_OBLAST_DAILY_SQL

STREAM_INCIDENT_DAILY_SQL = INCIDENT_OBLAST_DAILY_SQL

STREAM_OBLAST_DAILY_SQL = OBLAST_DAILY_SQL

STREAM_ATTACK_INGEST_SQL = f"""
WITH {MENTIONS},
named AS (
    SELECT record_no, list(name ORDER BY first_mention) AS oblasts
    FROM (SELECT record_no, name, min(mention) AS first_mention FROM mentions
          WHERE recognised GROUP BY ALL)
    GROUP BY record_no
)
SELECT attack_id, started_at, category AS attack_type, coalesce(oblasts, []) AS oblasts
FROM records LEFT JOIN named USING (record_no)
"""

STREAM_INTAKE_QUALITY_SQL = f"""
WITH {MENTIONS}
SELECT fetched_on, count(DISTINCT record_no) AS records,
       count(DISTINCT record_no) FILTER (started_at IS NULL) AS bad_start,
       count(DISTINCT record_no) FILTER (recognised) AS with_region,
       count(DISTINCT record_no) FILTER (NOT recognised) AS with_unmapped,
       max(started_at) AS latest_started_at,
       CASE WHEN latest_started_at IS NOT NULL
            THEN greatest({full_days_between("latest_started_at", "fetched_on::TIMESTAMP")}, 0)
       END AS source_age_days,
       source_age_days > 7 AS stale
FROM delivered LEFT JOIN mentions USING (record_no)
GROUP BY fetched_on
"""

STREAM_POSSIBLE_DUPLICATES_SQL = f"""
WITH {KEY_PARTS}
SELECT hour_start, oblast, attack_type, count(*) AS group_size,
       min(attack_id) AS first_attack_id, max(attack_id) AS last_attack_id
FROM key_parts WHERE hour_start IS NOT NULL AND oblast IS NOT NULL AND attack_type IS NOT NULL
GROUP BY ALL HAVING group_size > 1
"""
