"""What the quality queries return, stated for DuckDB. Only the display labels are shared."""

from skyledger.functions.sql import (
    is_blank,
    generate_date_range,
    full_days_between,
    parse_timestamp,
    to_utc,
)
from skyledger.quality.report import MEASURE_LABELS
from skyledger.register.sql import DATED

LABELS = f"""
marked AS (
    SELECT *, EXISTS (SELECT * FROM attack_regions r WHERE r.attack_id = a.attack_id) AS linked,
           epoch_us(started_at) >= epoch_us(max(started_at) OVER ()) - 2160 * 3600000000 AS recent
    FROM attacks a
),
labels AS (
    SELECT count(*) AS attack_rows,
           count(DISTINCT attack_id) FILTER (linked) AS attacks_with_region,
           coalesce(attacks_with_region / nullif(attack_rows, 0), 0) AS region_coverage_rate,
           count(*) FILTER (recent) AS recent_attack_rows_90d,
           count(DISTINCT attack_id) FILTER (recent AND linked) AS recent_attacks_with_region_90d,
           coalesce(recent_attacks_with_region_90d / nullif(recent_attack_rows_90d, 0), 0)
               AS recent_region_coverage_90d,
           {to_utc("max(started_at)")} AS latest_attack_at,
           {to_utc("max(started_at) FILTER (linked)")} AS latest_labeled_at,
           {full_days_between("latest_labeled_at", "latest_attack_at")}::BIGINT AS region_label_lag_days,
           count(*) - count(DISTINCT attack_id) AS duplicate_attack_ids,
           count(*) - count(started_at) AS invalid_attack_dates,
           count(*) - count(attack_type) AS missing_attack_types
    FROM marked
)"""

REPORT = f"""{LABELS},
findings AS (
    SELECT attack_rows,
           (SELECT count(*) FROM attack_regions) AS region_rows,
           (SELECT count(*) FROM weapons) AS weapon_rows,
           * EXCLUDE (attack_rows),
           (SELECT count(*) FROM attack_regions ANTI JOIN attacks USING (attack_id))
               AS orphan_region_links,
           (SELECT count(*) FROM weapons WHERE least(quantity, intercepted_quantity) < 0)
               AS negative_weapon_quantities,
           (SELECT count(*) FROM weapons WHERE intercepted_quantity > quantity)
               AS intercepted_above_launched,
           0::BIGINT AS unmapped_region_rows, 0::BIGINT AS source_duplicate_groups
    FROM labels
),
report AS (
    SELECT *,
           duplicate_attack_ids + invalid_attack_dates + missing_attack_types
               + orphan_region_links + negative_weapon_quantities AS blocking_errors,
           intercepted_above_launched + coalesce(region_label_lag_days > 14, false)::INT
               + (recent_region_coverage_90d < 0.25)::INT AS warnings,
           blocking_errors = 0 AS gate_passed
    FROM findings
)"""

CERTIFICATES = f"""
certificates AS (
    SELECT *, instant IS NULL OR instant <> instant::DATE AS invalid_day,
           instant IS NOT NULL AND count(*) OVER (PARTITION BY oblast, instant) > 1 AS repeated,
           observed_complete IS NOT TRUE AS incomplete,
           {is_blank("source_reference")} AS no_reference
    FROM (SELECT *, {parse_timestamp("day")} AS instant FROM observation_days)
)"""

_LABEL_ROWS = ", ".join(
    f"('{name}', '{label}')" for name, (label, _) in MEASURE_LABELS.items()
)

QUALITY_REPORT_ROWS_SQL = f"""
WITH {REPORT},
numbers AS (
    SELECT COLUMNS(* EXCLUDE (latest_attack_at, latest_labeled_at, gate_passed))::DOUBLE FROM report
),
stacked AS (SELECT * FROM numbers UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*))))
SELECT measure, label, figure * CASE WHEN measure LIKE '%coverage%' THEN 100 ELSE 1 END AS value,
       CASE WHEN measure LIKE '%coverage%' THEN 'percent'
            WHEN measure LIKE '%days' THEN 'days' ELSE 'count' END AS unit
FROM stacked LEFT JOIN (VALUES {_LABEL_ROWS}) names (measure, label) USING (measure)
"""

MODEL_READINESS_SQL = f"""
WITH {LABELS},
criteria (criterion, value, threshold, passed, complaint) AS (
    SELECT 'coverage', region_coverage_rate, 0.25e0, region_coverage_rate >= 0.25,
           'Only ' || round(100 * region_coverage_rate, 1) || '% of all attacks have an oblast.'
    FROM labels
    UNION ALL
    SELECT 'recent_coverage', recent_region_coverage_90d, 0.25, recent_region_coverage_90d >= 0.25,
           'Only ' || round(100 * recent_region_coverage_90d, 1)
               || '% of the attacks of the last 90 days have an oblast.'
    FROM labels
    UNION ALL
    SELECT 'label_lag_days', region_label_lag_days, 14,
           coalesce(region_label_lag_days <= 14, false),
           coalesce('Oblast labels end ' || region_label_lag_days || ' days before the attacks.',
                    'No dated attack has an oblast, so the freshness of the labels is unknown.')
    FROM labels
)
SELECT criterion, value, threshold, passed, bool_and(passed) OVER () AS model_ready,
       CASE WHEN NOT passed THEN complaint END AS reason
FROM criteria
"""

REGION_COVERAGE_TREND_SQL = f"""
WITH {DATED},
daily AS (
    SELECT day, count(*) AS total,
           count(*) FILTER (attack_id IN (SELECT attack_id FROM attack_regions)) AS linked
    FROM dated GROUP BY day
),
calendar AS (SELECT {generate_date_range("min(day)", "max(day)")} AS today FROM daily)
SELECT today AS day,
       coalesce(max(total) FILTER (day = today), 0) AS attacks,
       coalesce(max(linked) FILTER (day = today), 0) AS linked_attacks,
       sum(linked) / sum(total) AS coverage_to_date,
       coalesce(sum(linked) FILTER (today - day < 90) / sum(total) FILTER (today - day < 90), 0)
           AS coverage_90d,
       (max(day) - max(day) FILTER (linked > 0))::INT AS label_lag_days,
       coalesce(coverage_to_date >= 0.25 AND coverage_90d >= 0.25 AND label_lag_days <= 14, false)
           AS ready
FROM calendar JOIN daily ON day <= today
GROUP BY today
"""

ATTACK_VALIDATION_ERRORS_SQL = """
SELECT * FROM (
    SELECT 'duplicate_attack_id' AS error, '' AS value,
           count(*) - count(DISTINCT attack_id) AS row_count
    FROM attacks
    UNION ALL
    SELECT 'missing_started_at', '', count(*) - count(started_at) FROM attacks
    UNION ALL
    SELECT 'invalid_confidence', confidence, count(*) FROM attacks
    WHERE confidence NOT IN ('confirmed', 'probable', 'reported', 'unverified') GROUP BY confidence
)
WHERE row_count > 0
"""

_UNKNOWN_ATTACK_COUNT = (
    """count(attack_id) FILTER (attack_id NOT IN (SELECT attack_id FROM attacks))"""
)

CONSTRAINT_VIOLATIONS_SQL = f"""
WITH checked (table_name, rows_checked, repeated_key, null_required, unknown_attack) AS (
    SELECT 'attacks', count(*), count(*) - count(DISTINCT attack_id),
           count(*) FILTER (started_at IS NULL OR attack_type IS NULL OR confidence IS NULL), NULL
    FROM attacks
    UNION ALL
    SELECT 'attack_regions', count(*), count(*) - count(DISTINCT (attack_id, oblast)),
           count(*) FILTER (attack_id IS NULL OR oblast IS NULL), {_UNKNOWN_ATTACK_COUNT}
    FROM attack_regions
    UNION ALL
    SELECT 'weapons', count(*), count(*) - count(DISTINCT weapon_id),
           count(*) FILTER (attack_id IS NULL OR category IS NULL), {_UNKNOWN_ATTACK_COUNT}
    FROM weapons
    UNION ALL
    SELECT 'casualties', count(*), count(*) - count(DISTINCT casualty_id),
           count(*) FILTER (attack_id IS NULL OR killed IS NULL OR injured IS NULL),
           {_UNKNOWN_ATTACK_COUNT}
    FROM casualties
)
SELECT table_name, rule, rows_checked, violations
FROM checked UNPIVOT (violations FOR rule IN (repeated_key, null_required, unknown_attack))
"""

OBSERVATION_DAY_CHECKS_SQL = f"""
WITH {CERTIFICATES}
SELECT oblast, day, problem
FROM certificates UNPIVOT (applies FOR problem IN (invalid_day, repeated, incomplete, no_reference))
WHERE applies
"""
