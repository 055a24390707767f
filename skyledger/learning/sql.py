"""DuckDB reference SQL for the feature and metric queries."""

from skyledger.functions.sql import generate_date_range, to_utc
from skyledger.quality.sql import CERTIFICATES
from skyledger.register.sql import DATED

OUTCOMES = f"""{DATED}, {CERTIFICATES},
counts AS (
    SELECT oblast, day, count(*) AS events FROM attack_regions JOIN dated USING (attack_id)
    WHERE oblast IS NOT NULL GROUP BY ALL
),
certified AS (
    SELECT oblast, instant::DATE AS day, 0 AS negative FROM certificates
    WHERE NOT (invalid_day OR repeated OR incomplete OR no_reference)
),
grid AS (
    SELECT unnest(oblasts) AS oblast, day
    FROM (SELECT list(DISTINCT oblast) AS oblasts, {generate_date_range("min(day)", "max(day)")} AS day
          FROM counts)
),
outcomes AS (
    SELECT oblast, day, coalesce(events, 0) AS attack_count,
           CASE WHEN events > 0 THEN 1 ELSE negative END AS target_next_24h
    FROM grid LEFT JOIN counts USING (oblast, day) LEFT JOIN certified USING (oblast, day)
)"""


def _previous(days: int) -> str:
    frame = f"RANGE BETWEEN INTERVAL {days} DAY PRECEDING AND INTERVAL 1 DAY PRECEDING"
    window = f"OVER (PARTITION BY o.oblast ORDER BY o.day {frame})"
    return f"(sum(attack_count) {window})::BIGINT AS attacks_prev_{days}d"


FEATURES = f"""{OUTCOMES},
features AS (
    SELECT o.*, {_previous(1)}, {_previous(7)}, {_previous(30)},
           (isodow(o.day) - 1)::INT AS day_of_week, month(o.day)::INT AS month,
           (o.day - c.day)::INT AS days_since_last_attack
    FROM outcomes o ASOF LEFT JOIN counts c ON o.oblast = c.oblast AND o.day > c.day
    QUALIFY o.day >= min(o.day) OVER () + 30 AND o.day < max(o.day) OVER ()
)"""

_SPLIT = f"""{FEATURES},
split AS (
    SELECT *, dense_rank() OVER (ORDER BY day) * 5 <= (SELECT count(DISTINCT day) FROM features) * 4
        AS is_training
    FROM features
),
training AS (SELECT * FROM split WHERE is_training AND target_next_24h IS NOT NULL),
holdout AS (SELECT *, target_next_24h AS y FROM split WHERE NOT is_training AND y IS NOT NULL)"""

ATTACK_TIME_FEATURES_SQL = f"""
SELECT *, hour(started_at)::INT AS hour, (isodow(started_at) - 1)::INT AS day_of_week,
       month(started_at)::INT AS month
FROM (SELECT attack_id, {to_utc("started_at")} AS started_at FROM attacks)
"""


def _recent_count_sql(hours: int) -> str:
    frame = (
        f"RANGE BETWEEN INTERVAL {hours} HOUR PRECEDING AND CURRENT ROW EXCLUDE GROUP"
    )
    window = f"OVER (PARTITION BY oblast ORDER BY started_at {frame})"
    return f"count(*) {window} AS attacks_last_{hours}h"


ATTACK_RECENT_COUNTS_SQL = f"""
SELECT *, {_recent_count_sql(6)}, {_recent_count_sql(24)}, {_recent_count_sql(168)}
FROM (SELECT attack_id, oblast, {to_utc("started_at")} AS started_at FROM attacks)
WHERE started_at IS NOT NULL
"""

UNVERIFIED_DAY_GAPS_SQL = f"""
WITH {OUTCOMES}
SELECT oblast, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days
FROM (SELECT *, count(target_next_24h) OVER (PARTITION BY oblast ORDER BY day) AS known_so_far
      FROM outcomes)
WHERE target_next_24h IS NULL GROUP BY oblast, known_so_far
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {_SPLIT}
SELECT oblast, day, target_next_24h, CASE WHEN is_training THEN 'train' ELSE 'holdout' END AS side,
       (SELECT min(day) FROM split WHERE NOT is_training) AS holdout_start
FROM split WHERE (SELECT count(DISTINCT day) FROM split) >= 10
"""


def _dataset_metrics_sql(dataset: str, from_clause: str) -> str:
    return f"""
    SELECT '{dataset}' AS dataset,
           unnest(['row_count', 'distinct_days', 'distinct_oblasts', 'repeated_keys',
                   'unknown_targets', 'non_binary_targets', 'positive_rate']) AS criterion,
           unnest([count(*), count(DISTINCT day), count(DISTINCT oblast),
                   count(*) - count(DISTINCT (oblast, day)), count(*) - count(target_next_24h),
                   count(*) FILTER (target_next_24h NOT IN (0, 1)),
                   CASE WHEN count(*) = count(target_next_24h) THEN avg(target_next_24h) END])
               AS value
    FROM {from_clause}"""


TRAINING_SET_CHECKS_SQL = f"""
WITH {_SPLIT}
SELECT *, coalesce(CASE criterion
    WHEN 'row_count' THEN value >= 500 WHEN 'distinct_days' THEN value >= 60
    WHEN 'distinct_oblasts' THEN value >= 3 WHEN 'positive_rate' THEN value BETWEEN 0.005 AND 0.8
    ELSE value = 0 END, false) AS passed
FROM ({_dataset_metrics_sql("all", "split WHERE is_training")} UNION ALL {_dataset_metrics_sql("verified", "training")})
"""


def _scaling_stats_sql(feature: str) -> str:
    imputed = f"coalesce({feature}, (SELECT median({feature}) FROM training))"
    return f"""
    SELECT '{feature}' AS feature, count(*) - count({feature}) AS missing_rows,
           median({feature})::DOUBLE AS fill_value, avg({imputed}) AS mean,
           CASE WHEN min({feature}) = max({feature}) THEN 1 ELSE stddev_pop({imputed}) END AS scale
    FROM training"""


FEATURE_SCALING_SQL = f"""
WITH {_SPLIT}
{_scaling_stats_sql("day_of_week")} UNION ALL {_scaling_stats_sql("month")}
UNION ALL {_scaling_stats_sql("attacks_prev_1d")} UNION ALL {_scaling_stats_sql("attacks_prev_7d")}
UNION ALL {_scaling_stats_sql("attacks_prev_30d")} UNION ALL {_scaling_stats_sql("days_since_last_attack")}
"""

PREVALENCE_BASELINE_SQL = f"""
WITH {_SPLIT}
SELECT probability, count(*) AS test_rows, sum(y)::BIGINT AS positives, avg(y) AS positive_rate,
       avg((probability - y) ** 2) AS brier_score,
       CASE WHEN min(y) < max(y) THEN avg(y) END AS average_precision,
       CASE WHEN min(y) < max(y) THEN 0.5e0 END AS roc_auc,
       CASE WHEN min(y) < max(y) THEN 0.5e0 ELSE ((probability >= 0.5)::INT = min(y))::INT END
           AS balanced_accuracy
FROM (SELECT y, (SELECT avg(target_next_24h) FROM training) AS probability FROM holdout)
WHERE probability IS NOT NULL GROUP BY probability
"""

HOLDOUT_SCORE_METRICS_SQL = f"""
WITH {_SPLIT},
scored AS (
    SELECT unnest([oblast, NULL]) AS oblast, y,
           coalesce(1 / (1 + days_since_last_attack), 0) AS score
    FROM holdout
),
ranked AS (
    SELECT *, avg(y) OVER (PARTITION BY oblast ORDER BY score DESC) AS precision_at_score,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM scored WINDOW rising AS (PARTITION BY oblast ORDER BY score)
)
SELECT oblast, count(*) AS test_rows, sum(y)::BIGINT AS positives, avg(y) AS positive_rate,
       avg((score - y) ** 2) AS brier_score,
       CASE WHEN min(y) < max(y) THEN avg(precision_at_score) FILTER (y = 1) END
           AS average_precision,
       (sum(mid_rank * y) - positives * (positives + 1) / 2)
           / nullif(positives * (test_rows - positives), 0) AS roc_auc,
       list_avg([avg((score >= 0.5)::INT) FILTER (y = 1), avg((score < 0.5)::INT) FILTER (y = 0)])
           AS balanced_accuracy
FROM ranked GROUP BY oblast
"""
