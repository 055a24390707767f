"""DuckDB reference SQL for the queries on raw attack records."""

from skyledger.functions.sql import (
    is_blank,
    canonicalize_name,
    parse_number,
    parse_timestamp,
    parse_tokens,
    trim_whitespace,
)

_RECORD_HASH_INPUT = r" || '\x1f' || ".join(
    f"'{name}=' || coalesce({trim_whitespace(name)}, '')"
    for name in (
        "affected_region",
        "destroyed",
        "launched",
        "model",
        "source",
        "target_main",
        "time_end",
        "time_start",
    )
)

RECORDS = f"""
delivered AS (
    SELECT *, sha256({_RECORD_HASH_INPUT}) AS source_record_hash,
           ('0x' || source_record_hash[:15])::BIGINT AS attack_id,
           {parse_timestamp("time_start")} AS started_at,
           CASE WHEN regexp_matches(lower(model), 'uav|shahed|geran|gerbera|drone') THEN 'uav'
                WHEN regexp_matches(lower(model), 'kab|guided bomb') THEN 'guided_bomb'
                ELSE 'missile' END AS category
    FROM raw_attacks
),
records AS (
    SELECT * FROM delivered WHERE started_at IS NOT NULL
    QUALIFY record_no = min(record_no) OVER (PARTITION BY source_record_hash)
)"""

MENTIONS = f"""{RECORDS},
tokens AS (
    SELECT record_no, unnest(list) AS token, generate_subscripts(list, 1) AS mention
    FROM (SELECT record_no, {parse_tokens("affected_region")} || {parse_tokens("target_main")} AS list
          FROM raw_attacks)
),
mentions AS (
    SELECT *, name IN (SELECT oblast FROM oblast_aliases) AS recognised
    FROM (SELECT *, {canonicalize_name("token")} AS name FROM tokens)
)"""


def _parse_count(text: str) -> str:
    number = parse_number(text)
    return f"CASE WHEN {number} = floor({number}) THEN try_cast({trim_whitespace(text)} AS BIGINT) END"


ATTACK_PROVENANCE_SQL = f"""
WITH {RECORDS}
SELECT attack_id, record_no, source_record_hash, attack_id::VARCHAR AS source_event_id,
       source AS source_reference
FROM records
"""

SOURCE_DUPLICATE_GROUPS_SQL = f"""
WITH {RECORDS}
SELECT source_record_hash, time_start, model, source, count(*) OVER copies AS duplicate_count
FROM delivered
WINDOW copies AS (PARTITION BY source_record_hash)
QUALIFY duplicate_count > 1 AND record_no = min(record_no) OVER copies
"""

WEAPON_RECORDS_SQL = f"""
WITH {RECORDS}
SELECT attack_id, category, model AS type, {_parse_count("launched")} AS quantity,
       {_parse_count("destroyed")} AS intercepted_quantity
FROM records
"""

ATTACK_REGION_LINKS_SQL = f"""
WITH {MENTIONS}
SELECT attack_id, name AS oblast,
       row_number() OVER (PARTITION BY attack_id ORDER BY min(mention))::INT AS position
FROM records JOIN mentions USING (record_no)
WHERE recognised
GROUP BY attack_id, name
"""

UNMAPPED_REGION_TOKENS_SQL = f"""
WITH {MENTIONS}
SELECT attack_id, token AS raw_region,
       row_number() OVER (PARTITION BY attack_id ORDER BY min(mention))::INT AS position
FROM records JOIN mentions USING (record_no)
WHERE NOT recognised
GROUP BY attack_id, token
"""

# DuckDB measures edit distance in bytes, so first encode each pair as single-byte characters.
UNMAPPED_REVIEW_QUEUE_SQL = f"""
WITH {MENTIONS},
queue AS (
    SELECT lower(token) AS token, count(DISTINCT attack_id) AS records,
           min(started_at)::DATE AS first_day, max(started_at)::DATE AS last_day
    FROM records JOIN mentions USING (record_no)
    WHERE NOT recognised
    GROUP BY 1
),
distances AS (
    SELECT token, oblast, levenshtein(
        array_to_string([chr(instr(alias, c)::INT + 1) FOR c IN string_split(token, '')], ''),
        array_to_string([chr(instr(alias, c)::INT + 1) FOR c IN string_split(alias, '')], '')
    ) AS distance
    FROM queue JOIN oblast_aliases ON abs(length(token) - length(alias)) <= 2
),
nearest AS (
    SELECT * FROM distances WHERE distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY token)
)
SELECT *, row_number() OVER (ORDER BY records DESC, token) AS queue_rank,
       (SELECT CASE WHEN count(DISTINCT oblast) = 1 THEN min(oblast) END
        FROM nearest WHERE nearest.token = queue.token) AS suggested_oblast
FROM queue
"""

FIELD_ERRORS = f"""
fields AS (
    SELECT record_no, {parse_number("launched")} AS launched_number,
           unnest(['time_start', 'time_end', 'launched', 'destroyed', 'source']) AS field,
           unnest([time_start, time_end, launched, destroyed, source]) AS raw_value
    FROM raw_attacks
),
faults AS (
    SELECT *, {parse_number("raw_value")} AS number, CASE
        WHEN {is_blank("raw_value")}
            THEN CASE WHEN field IN ('time_start', 'source') THEN 'missing' END
        WHEN field = 'source' THEN NULL
        WHEN field LIKE 'time%' THEN CASE WHEN {parse_timestamp("raw_value")} IS NULL THEN 'unreadable' END
        WHEN number IS NULL THEN 'unreadable'
        WHEN number <> floor(number) THEN 'fractional'
        WHEN number < 0 THEN 'negative'
        WHEN launched_number = floor(launched_number) AND launched_number >= 0
             AND number > launched_number THEN 'above_launched'
    END AS problem
    FROM fields
)"""
