"""DuckDB reference SQL for the incident queries."""

from wardhouse.plans.inputs_sql import DRIFT, SCORED_RUNS, UNDETECTED_INCIDENTS

# Replays each incident's requests in order. `replayed` holds the incident's state after each request.
REQUEST_REPLAY = r"""
requests AS MATERIALIZED (
    SELECT * REPLACE (
            lower(regexp_replace(incident_type, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS incident_type,
            upper(regexp_replace(severity, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS severity),
        row_number() OVER (PARTITION BY incident_id ORDER BY requested_at, request_id) AS turn
    FROM (SELECT DISTINCT * FROM incident_requests)),
replayed AS (
    SELECT incident_id, 0::BIGINT AS turn, NULL::VARCHAR AS reason, incident_type, affected_model,
        injected_at, detected_at, resolved_at, status, severity, z_score, blast_radius_rank, actual_rank
    FROM incidents FULL JOIN (SELECT DISTINCT incident_id FROM requests) USING (incident_id)
    UNION ALL
    SELECT r.incident_id, r.turn, refusal,
        if(action = 'create', r.incident_type, s.incident_type),
        if(action = 'create', upper(r.affected_model), s.affected_model),
        if(action = 'create', r.requested_at, s.injected_at),
        if(action = 'detect', r.requested_at, s.detected_at),
        if(action = 'resolve', r.requested_at, s.resolved_at),
        CASE action WHEN 'create' THEN 'INJECTED' WHEN 'detect' THEN 'DETECTED'
            WHEN 'resolve' THEN 'RESOLVED' ELSE s.status END,
        coalesce(if(action IN ('create', 'detect'), r.severity, NULL), s.severity),
        coalesce(if(action IN ('create', 'detect'), r.z_score, NULL), s.z_score),
        coalesce(if(action = 'detect', r.rank_value, NULL), s.blast_radius_rank),
        if(action IN ('create', 'set_rank'), r.rank_value, s.actual_rank)
    FROM (
        SELECT s, r, CASE
                WHEN r.request_type NOT IN ('create', 'detect', 'resolve', 'set_rank')
                    THEN 'unknown_request'
                WHEN r.incident_id IS NULL THEN 'missing_id'
                WHEN r.request_type = 'create' AND coalesce(r.incident_type, '') NOT IN
                    ('schema_drift', 'volume_anomaly', 'sla_breach', 'null_surge') THEN 'invalid_type'
                WHEN (r.request_type = 'create' OR r.request_type = 'detect' AND r.severity IS NOT NULL)
                    AND coalesce(r.severity, '') NOT IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW')
                    THEN 'invalid_severity'
                WHEN r.request_type = 'create' AND r.affected_model IS NULL THEN 'missing_model'
                WHEN r.request_type = 'set_rank' AND coalesce(r.rank_value, 0) < 1 THEN 'invalid_rank'
                WHEN r.request_type = 'create' AND s.status IS NOT NULL THEN 'duplicate_id'
                WHEN r.request_type != 'create' AND s.status IS NULL THEN 'unknown_incident'
                WHEN r.request_type = 'detect' AND s.detected_at IS NOT NULL THEN 'already_detected'
                WHEN r.request_type = 'resolve' AND s.detected_at IS NULL THEN 'not_detected'
                WHEN r.request_type = 'resolve' AND s.resolved_at IS NOT NULL THEN 'already_resolved'
            END AS refusal,
            if(refusal IS NULL, r.request_type, 'none') AS action
        FROM replayed s
        JOIN requests r ON r.incident_id IS NOT DISTINCT FROM s.incident_id AND r.turn = s.turn + 1)),
decided AS (
    SELECT r.*, s.reason FROM requests r
    JOIN replayed s ON r.incident_id IS NOT DISTINCT FROM s.incident_id AND r.turn = s.turn)"""

INCIDENT_LIFECYCLE = f"""
WITH RECURSIVE {REQUEST_REPLAY}
SELECT * EXCLUDE (turn, reason) FROM replayed WHERE status IS NOT NULL
QUALIFY turn = max(turn) OVER (PARTITION BY incident_id)"""

INCIDENT_REJECTIONS = f"""
WITH RECURSIVE {REQUEST_REPLAY}
SELECT request_id, request_type, incident_id, reason FROM decided WHERE reason IS NOT NULL"""

# Omits `value_json`, whose formatting is implementation-defined.
INCIDENT_DETAILS_MERGE = f"""
WITH RECURSIVE {REQUEST_REPLAY},
texts AS (
    FROM (SELECT incident_id, 0 AS turn, NULL AS request_id, incident_details AS details FROM incidents
    UNION ALL SELECT incident_id, turn, request_id, details FROM decided
    WHERE reason IS NULL AND request_type != 'set_rank')),
objects AS (SELECT *, CASE WHEN json_valid(details) THEN details END::JSON AS object FROM texts),
members AS (
    SELECT incident_id, turn, request_id, unnest(json_keys(object)) AS detail_key,
        generate_subscripts(json_keys(object), 1) AS position, unnest(json_extract(object, '$.*')) AS v
    FROM objects WHERE json_type(object) = 'OBJECT')
SELECT incident_id, detail_key, request_id AS set_by_request,
    CASE coalesce(json_type(v), 'NULL') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        ELSE 'number' END AS value_kind,
    CASE WHEN value_kind = 'string' THEN json_extract_string(v, '$') END AS string_value
FROM members
QUALIFY row_number() OVER (PARTITION BY incident_id, detail_key ORDER BY turn DESC, position DESC) = 1"""

# Omits `incident_id`, which is implementation-defined for new incidents.
ANOMALY_INCIDENT_LINKING = f"""
WITH {SCORED_RUNS}, {UNDETECTED_INCIDENTS},
found AS (
    SELECT model_name, 'volume_anomaly' AS incident_type, collected_at, z_score FROM latest_runs
    WHERE is_volume_anomaly
    UNION ALL SELECT model_name, 'null_surge', collected_at, null_z_score FROM latest_runs
    WHERE is_null_anomaly)
SELECT model_name, incident_type, incident_id AS matched_incident_id,
    coalesce(injected_at, collected_at) AS injected_at, collected_at AS detected_at,
    'DETECTED' AS status, coalesce(severity, 'HIGH') AS severity,
    coalesce(undetected.z_score, found.z_score) AS z_score
FROM found LEFT JOIN undetected USING (model_name, incident_type)"""

# Omits `incident_id` for the same reason.
DRIFT_INCIDENT_LINKING = f"""
WITH {DRIFT}, {UNDETECTED_INCIDENTS},
found AS (
    SELECT upper(model_name) AS model_name, 'schema_drift' AS incident_type, max(after_at) AS seen_at
    FROM schema_changes WHERE severity = 'HIGH' GROUP BY 1)
SELECT model_name, incident_type, incident_id AS matched_incident_id,
    coalesce(injected_at, seen_at) AS injected_at, seen_at AS detected_at, 'DETECTED' AS status,
    coalesce(severity, 'CRITICAL') AS severity
FROM found LEFT JOIN undetected USING (model_name, incident_type)"""

INCIDENT_DURATIONS = """
SELECT incident_id, incident_type, affected_model, status, severity,
    date_diff('millisecond', injected_at, detected_at) / 1000 AS mttd_seconds,
    date_diff('millisecond', detected_at, resolved_at) / 1000 AS mttr_seconds
FROM incidents"""

RECENT_INCIDENTS = """
SELECT status_filter,
    (row_number() OVER (PARTITION BY status_filter ORDER BY injected_at DESC, incident_id))::INT
        AS list_position,
    * EXCLUDE (status_filter, incident_details, created_at)
FROM (SELECT 'ALL' AS status_filter, * FROM incidents
    UNION ALL SELECT status, * FROM incidents WHERE status IN ('INJECTED', 'DETECTED', 'RESOLVED'))
QUALIFY list_position <= 100"""

INCIDENT_RESPONSE_SUMMARY = f"""
WITH timed AS (
    SELECT d.*, detected_at, resolved_at FROM ({INCIDENT_DURATIONS}) d JOIN incidents USING (incident_id))
SELECT incident_type, coalesce(severity, 'UNKNOWN') AS severity, count(*) AS incident_count,
    count(detected_at) AS detected_count, count(resolved_at) AS resolved_count,
    avg(mttd_seconds) AS mean_mttd_seconds, quantile_disc(mttd_seconds, 0.95) AS p95_mttd_seconds,
    avg(mttr_seconds) AS mean_mttr_seconds, quantile_disc(mttr_seconds, 0.95) AS p95_mttr_seconds
FROM timed GROUP BY 1, 2"""

INCIDENT_BACKLOG_BY_DAY = """
WITH seen AS (
    SELECT *, unnest((
        SELECT generate_series(min(injected_at)::DATE, max(injected_at)::DATE, INTERVAL 1 DAY)
        FROM incidents))::DATE AS backlog_date
    FROM incidents),
states AS (
    SELECT *, (detected_at::DATE <= backlog_date) IS TRUE AS is_detected,
        injected_at::DATE <= backlog_date AND (resolved_at::DATE <= backlog_date) IS NOT TRUE AS is_open
    FROM seen)
SELECT backlog_date, incident_type, count(*) FILTER (injected_at::DATE = backlog_date) AS opened,
    count(*) FILTER (is_open AND NOT is_detected) AS undetected,
    count(*) FILTER (is_open AND is_detected) AS in_progress
FROM states GROUP BY ALL"""

RANK_ACCURACY = """
SELECT incident_type, count(*) AS incident_count,
    count(*) FILTER (blast_radius_rank = actual_rank) / count(*) AS exact_share,
    count(*) FILTER (abs(blast_radius_rank::BIGINT - actual_rank) <= 1) / count(*) AS within_one_share,
    avg(abs(blast_radius_rank::BIGINT - actual_rank)) AS mean_abs_error,
    count(*) FILTER (actual_rank = 1 AND blast_radius_rank = 1)
        / nullif(count(*) FILTER (actual_rank = 1), 0) AS top_recall
FROM incidents WHERE blast_radius_rank IS NOT NULL AND actual_rank IS NOT NULL GROUP BY ALL"""
