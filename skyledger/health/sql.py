"""What the queries on run reports return, stated for DuckDB. Only the wording is shared."""

from skyledger.functions.sql import full_days_between, parse_number, parse_timestamp
from skyledger.health.advice import ALL_CLEAR, RULES
from skyledger.learning.promotion import REASON_LABELS


def _parse_metric(name: str) -> str:
    text = f"(quality ->> '{name}')"
    return f"{parse_number(text)} AS {name}"


def _compare(left: str, operator: str, right: str) -> str:
    are_numbers = f"NOT isnan({left}) AND NOT isnan({right})"
    return f"coalesce({are_numbers} AND {left} {operator} {right}, false)"


def _rows(rows) -> str:
    return ", ".join(
        "(" + ", ".join(f"$${value}$$" for value in row) + ")" for row in rows
    )


RUNS = f"""
parsed AS (
    SELECT *, {_parse_metric("region_coverage_rate")}, {_parse_metric("recent_region_coverage_90d")},
           {_parse_metric("unmapped_region_rows")}, {_parse_metric("blocking_errors")}, {_parse_metric("warnings")},
           {parse_timestamp("latest_source_event_at")} AS latest_event,
           coalesce(status = 'blocked_unverified_outcomes', false) AS blocked,
           coalesce((quality -> 'model_ready_for_serving')::VARCHAR = 'true', false)
               AS quality_ready,
           champion IS NULL OR coalesce(
               {parse_timestamp("champion_data_end")} < {parse_timestamp("holdout_start")}, false
           ) AS holdout_clean,
           candidate.brier_score AS brier, candidate.average_precision AS candidate_ap,
           baseline.average_precision AS baseline_ap
    FROM (SELECT *, try_cast(quality_json AS JSON) AS quality FROM run_reports)
),
decisions AS (
    SELECT run_id, {_compare("brier", "<", "baseline.brier_score")} AS calibrated,
           calibrated AND (candidate_ap IS NULL OR baseline_ap IS NULL
               OR {_compare("candidate_ap", ">", "baseline_ap")}) AS beats_baseline,
           beats_baseline AND holdout_clean AND quality_ready AS model_ready,
           coalesce(candidate_ap - champion.average_precision, 0) AS change,
           CASE WHEN NOT holdout_clean THEN 'holdout_seen'
                WHEN NOT quality_ready THEN 'quality_gate'
                WHEN NOT calibrated THEN 'baseline_brier'
                WHEN NOT beats_baseline THEN 'baseline_ap'
                WHEN champion IS NULL THEN 'no_champion'
                WHEN {_compare("champion.brier_score - brier", ">=", "0.002e0")}
                     AND {_compare("change", ">=", "-0.02e0")} THEN 'brier_improved'
                WHEN {_compare("brier", "<=", "champion.brier_score + 0.002e0")}
                     AND {_compare("change", ">=", "0.02e0")} THEN 'ap_improved'
                ELSE 'below_thresholds' END AS reason,
           reason IN ('no_champion', 'brier_improved', 'ap_improved') AS promoted
    FROM parsed WHERE brier IS NOT NULL AND baseline.brier_score IS NOT NULL
),
runs AS (SELECT * FROM parsed LEFT JOIN decisions USING (run_id))"""

# Both of these need `runs`.
SCORED_RUNS = f"""
scored AS (
    SELECT *, CASE WHEN latest_event IS NOT NULL
                   THEN greatest({full_days_between("latest_event", "generated_at")}, 0) END AS age,
           round_even(least(100, greatest(0,
               CASE WHEN coalesce(blocking_errors, 0) = 0 THEN 30e0 ELSE 0 END
               + 25 * least(1, coalesce(region_coverage_rate, 0) / 0.4e0)
               + 20 * least(1, coalesce(recent_region_coverage_90d, 0) / 0.4e0)
               + 15 * CASE WHEN age > 14 THEN 0.1e0 WHEN age > 7 THEN 0.4 WHEN age > 3 THEN 0.75
                           WHEN age >= 0 THEN 1 ELSE 0 END
               + CASE WHEN beats_baseline AND NOT blocked THEN 10 ELSE 0 END
           )), 0)::INT AS technical_readiness_score
    FROM runs
)"""

RUN_RECOMMENDATIONS = f"""{SCORED_RUNS},
advised AS (
    SELECT *, CASE WHEN fired = [] THEN [10] ELSE fired END AS priorities
    FROM (
        SELECT *, list_reverse_sort(list_distinct([
            CASE WHEN blocking_errors > 0 THEN 100 END,
            CASE WHEN blocked THEN 99 END,
            CASE WHEN coalesce(region_coverage_rate, 0) < 0.25 THEN 95 END,
            CASE WHEN coalesce(recent_region_coverage_90d, 0) < 0.25 THEN 92 END,
            CASE WHEN blocked OR NOT beats_baseline THEN 90
                 WHEN candidate_ap IS NULL OR baseline_ap IS NULL THEN NULL
                 WHEN candidate_ap < 0.25 THEN 68 ELSE 25 END,
            CASE WHEN blocked OR NOT coalesce(model_ready, false) THEN 88 END,
            CASE WHEN age > 7 THEN 85 WHEN age IS NULL THEN 70 END,
            CASE WHEN unmapped_region_rows > 0 THEN 75 END,
            CASE WHEN warnings > 0 THEN 55 END
        ])) AS fired
        FROM scored
    )
)"""

_RECOMMENDATION_ROWS = _rows(
    (r.priority, r.title, r.finding, r.action) for r in (*RULES, ALL_CLEAR)
)

PROMOTION_DECISIONS_SQL = f"""
WITH {RUNS}
SELECT run_id, beats_baseline, holdout_clean, quality_ready, model_ready, promoted, reason
FROM runs WHERE reason IS NOT NULL
"""

READINESS_SCORE_SQL = f"""
WITH {RUNS}, {SCORED_RUNS}
SELECT run_id, age AS source_age_days, technical_readiness_score FROM scored
"""

IMPROVEMENT_RECOMMENDATIONS_SQL = f"""
WITH {RUNS}, {RUN_RECOMMENDATIONS},
advice AS (
    SELECT *, unnest(priorities) AS priority, generate_subscripts(priorities, 1)::INT AS position
    FROM advised
)
SELECT run_id, priority, position,
       CASE WHEN priority = 100 THEN 'critical' WHEN priority BETWEEN 85 AND 99 THEN 'high'
            WHEN priority BETWEEN 55 AND 75 THEN 'medium' ELSE 'good' END AS level,
       priority NOT IN (99, 95, 92, 68) AS automatic, title,
       replace(template, '{{}}', CASE priority
           WHEN 100 THEN trunc(blocking_errors)::BIGINT::VARCHAR
           WHEN 95 THEN round(100 * coalesce(region_coverage_rate, 0), 1)::VARCHAR
           WHEN 92 THEN round(100 * coalesce(recent_region_coverage_90d, 0), 1)::VARCHAR
           WHEN 85 THEN age::VARCHAR
           WHEN 75 THEN trunc(unmapped_region_rows)::BIGINT::VARCHAR
           WHEN 55 THEN trunc(warnings)::BIGINT::VARCHAR
           ELSE coalesce(round(candidate_ap, 3)::VARCHAR, '') END) AS finding,
       action
FROM advice JOIN (VALUES {_RECOMMENDATION_ROWS}) wording (rule, title, template, action) ON rule::INT = priority
"""

MODEL_METRIC_ROWS_SQL = """
SELECT run_id, deployment, model_role, model.roc_auc, model.average_precision, model.brier_score,
       model.balanced_accuracy
FROM (
    SELECT run_id, deployment, unnest(['candidate', 'baseline', 'champion']) AS model_role,
           unnest([candidate, baseline, champion]) AS model
    FROM run_reports
)
WHERE model IS NOT NULL
"""

RUN_STATUS_BOARD_SQL = f"""
WITH {RUNS},
latest AS (
    SELECT deployment, run_id,
           strftime(timezone('Europe/Kyiv', generated_at), '%d.%m.%Y %H:%M') AS updated_local,
           CASE WHEN blocked THEN 'unverified_outcomes' ELSE coalesce(reason, 'unknown') END
               AS reason,
           coalesce(model_ready AND NOT blocked, false) AS model_ready
    FROM runs
    QUALIFY row_number() OVER (PARTITION BY deployment ORDER BY generated_at DESC, run_id DESC) = 1
)
SELECT * FROM latest
JOIN (VALUES {_rows(REASON_LABELS.items())}) wording (reason, reason_label) USING (reason)
"""
