"""What the queries on incidents, alerts and the map return, stated for DuckDB."""

from skyledger.functions.sql import (
    is_blank,
    canonicalize_name,
    parse_number,
    parse_timestamp,
    trim_whitespace,
)
from skyledger.register.sql import CLUSTERS, LINKS

RINGS = """
shapes AS (
    SELECT feature_id, name AS oblast, try(CASE geometry ->> 'type'
        WHEN 'Polygon' THEN [(geometry -> 'coordinates')::DOUBLE[][][]]
        WHEN 'MultiPolygon' THEN (geometry -> 'coordinates')::DOUBLE[][][][] END) AS polygons
    FROM (SELECT * REPLACE (try_cast(geometry AS JSON) AS geometry) FROM boundaries)
    WHERE admin_level = '4' AND name IS NOT NULL
),
polygons AS (
    SELECT feature_id, oblast, generate_subscripts(polygons, 1)::INT AS polygon_no,
           unnest(polygons) AS polygon
    FROM shapes
),
rings AS (
    SELECT * FROM (
        SELECT feature_id, oblast, polygon_no, generate_subscripts(polygon, 1)::INT AS ring_no,
               unnest(polygon) AS ring
        FROM polygons
    )
    QUALIFY bool_and(len(ring) >= 4 AND ring[1] = ring[-1]) OVER (PARTITION BY feature_id)
)"""

INCIDENTS = f"""
reports AS (
    SELECT incident_no, file_month, {parse_timestamp("datetime")} AS occurred_at,
           {parse_number("lon")} + 0 AS lon, {parse_number("lat")} + 0 AS lat,
           place_name, event_type, headline,
           list_contains(string_split(coalesce(event_type, ''), '|'), 'uav') AS is_uav,
           list_contains(string_split(coalesce(event_type, ''), '|'), 'airstrike') AS is_airstrike
    FROM raw_incidents
),
incidents AS (
    SELECT * FROM reports
    WHERE (is_uav OR is_airstrike) AND occurred_at IS NOT NULL AND lon + lat IS NOT NULL
    QUALIFY incident_no
        = min(incident_no) OVER (PARTITION BY occurred_at, lon, lat, event_type, headline)
)"""

# The ray runs north here and east in the job, so the two do not share their corner cases.
MATCHES = f"""{RINGS}, {INCIDENTS},
outline AS (
    SELECT feature_id, oblast, polygon_no, ring_no,
           ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
    FROM (SELECT *, unnest(range(1, len(ring))) AS i FROM rings)
),
beside AS (
    SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS turn
    FROM incidents JOIN outline ON lon BETWEEN least(x1, x2) AND greatest(x1, x2)
),
ring_tests AS (
    SELECT incident_no, feature_id, oblast, polygon_no, ring_no,
           bool_or(turn = 0 AND lat BETWEEN least(y1, y2) AND greatest(y1, y2)) AS touches,
           count(*) FILTER (lon < greatest(x1, x2) AND turn * (x2 - x1) < 0) % 2 = 1 AS encloses
    FROM beside GROUP BY ALL
),
matches AS (
    SELECT DISTINCT incident_no, feature_id, oblast FROM ring_tests
    GROUP BY incident_no, feature_id, oblast, polygon_no
    HAVING bool_or(ring_no = 1 AND encloses) AND NOT bool_or(touches OR ring_no > 1 AND encloses)
)"""

INCIDENT_DAYS = f"""{MATCHES},
incident_days AS (
    SELECT occurred_at::DATE AS day, oblast, count(*) AS incidents,
           count(*) FILTER (is_uav) AS uav_incidents,
           count(*) FILTER (is_airstrike) AS airstrike_incidents
    FROM incidents JOIN matches USING (incident_no) GROUP BY ALL
)"""

ALERTS = f"""
alerts AS (
    SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 60e6 AS minutes
    FROM (
        SELECT oblast, started_at, CASE
            WHEN finished_at < started_at THEN started_at
            WHEN finished_at > started_at + INTERVAL 24 HOUR THEN started_at + INTERVAL 24 HOUR
            ELSE finished_at END AS ended_at
        FROM (
            SELECT {canonicalize_name("region")} AS oblast, {parse_timestamp("started_at")} AS started_at,
                   {parse_timestamp("finished_at")} AS finished_at
            FROM raw_alerts WHERE NOT {is_blank("region")}
        )
        WHERE started_at IS NOT NULL
    )
)"""

ALERT_DAYS = f"""{ALERTS},
alert_days AS (
    SELECT started_at::DATE AS day, oblast, count(*) AS alert_count,
           coalesce(fsum(minutes), 0) AS alert_minutes
    FROM alerts GROUP BY ALL
)"""

BOUNDARY_LOAD_SQL = f"""
WITH {RINGS}
SELECT feature_id, oblast, polygon_no, ring_no, ring_no > 1 AS is_hole,
       (len(ring) - 1)::INT AS vertices,
       list_min([p[1] FOR p IN ring]) AS min_lon, list_min([p[2] FOR p IN ring]) AS min_lat,
       list_max([p[1] FOR p IN ring]) AS max_lon, list_max([p[2] FOR p IN ring]) AS max_lat
FROM rings
"""

AERIAL_INCIDENT_EXTRACT_SQL = (
    f"WITH {INCIDENTS} SELECT * EXCLUDE (file_month) FROM incidents"
)

INCIDENT_OBLAST_MATCH_SQL = f"""
WITH {MATCHES}
SELECT matches.*, occurred_at::DATE AS day FROM matches JOIN incidents USING (incident_no)
"""

INCIDENT_OBLAST_DAILY_SQL = f"WITH {INCIDENT_DAYS} SELECT * FROM incident_days"

INCIDENT_INTAKE_AUDIT_SQL = f"""
WITH {MATCHES},
fates AS (
    SELECT file_month, CASE
        WHEN NOT (is_uav OR is_airstrike) THEN 'not_aerial'
        WHEN occurred_at IS NULL OR lon IS NULL OR lat IS NULL THEN 'unreadable'
        WHEN incident_no NOT IN (SELECT incident_no FROM incidents) THEN 'repeated'
        WHEN incident_no NOT IN (SELECT incident_no FROM matches) THEN 'unlocated'
        ELSE 'located' END AS fate
    FROM reports
)
SELECT file_month, count(*) AS file_rows,
       count(*) FILTER (fate = 'not_aerial') AS not_aerial,
       count(*) FILTER (fate = 'unreadable') AS unreadable,
       count(*) FILTER (fate = 'repeated') AS repeated,
       count(*) FILTER (fate = 'unlocated') AS unlocated,
       count(*) FILTER (fate = 'located') AS located
FROM fates GROUP BY file_month
"""

INCIDENT_STORY_CLUSTERS_SQL = f"""
WITH RECURSIVE {INCIDENTS},
members AS (
    SELECT incident_no AS item,
           concat_ws(' ', 'at', date_trunc('hour', occurred_at), lon, lat) AS link
    FROM incidents
    UNION ALL
    SELECT incident_no, concat_ws(' ', 'on', occurred_at::DATE, lower({trim_whitespace("headline")}))
    FROM incidents WHERE NOT {is_blank("headline")}
), {CLUSTERS}
SELECT item AS incident_no, cluster_id, cluster_size FROM clusters
"""

FREQUENT_INCIDENT_PLACES_SQL = f"""
SELECT {trim_whitespace("place_name")} AS place_name, count(*) AS reports,
       (sum(count(*)) OVER ())::BIGINT AS total_reports
FROM raw_incidents WHERE NOT {is_blank("place_name")}
GROUP BY 1
QUALIFY reports * 200 >= total_reports
"""

ALERT_OBLAST_DAILY_SQL = f"WITH {ALERT_DAYS} SELECT * FROM alert_days"

ALERT_EPISODES_SQL = f"""
WITH {ALERTS},
lasting AS (SELECT * FROM alerts WHERE minutes > 0),
openings AS (
    SELECT DISTINCT oblast, started_at FROM lasting this
    WHERE NOT EXISTS (
        SELECT * FROM lasting other
        WHERE other.oblast = this.oblast
          AND other.started_at < this.started_at AND other.ended_at >= this.started_at
    )
)
SELECT o.oblast, o.started_at, max(ended_at) AS ended_at, count(*) AS alert_count,
       (epoch_us(max(ended_at)) - epoch_us(o.started_at)) / 60e6 AS minutes
FROM lasting a ASOF JOIN openings o ON a.oblast = o.oblast AND a.started_at >= o.started_at
GROUP BY 1, 2
"""

# The exact lengths that `alert_duration_quantiles` summarizes.
ALERT_MINUTES_SQL = (
    f"WITH {ALERTS} SELECT oblast, minutes FROM alerts WHERE minutes IS NOT NULL"
)

ATTACKS_UNDER_ALERT_SQL = f"""
WITH {LINKS}, {ALERTS},
warned AS (
    SELECT *, EXISTS (
        SELECT * FROM alerts
        WHERE alerts.oblast = links.oblast
          AND alerts.started_at <= links.started_at AND links.started_at < alerts.ended_at
    ) AS in_force
    FROM links
)
SELECT oblast, date_trunc('month', day)::DATE AS month, count(*) AS attack_events,
       count(*) FILTER (in_force) AS under_alert,
       100 * under_alert / attack_events AS under_alert_pct
FROM warned GROUP BY 1, 2
"""
