"""DuckDB reference SQL for the quality and freshness queries."""

from wardhouse.plans.inputs_sql import (
    FRESHNESS,
    SCORED_RUNS,
    UNDETECTED_INCIDENTS,
    stable_deviation_sql,
)
from wardhouse.plans.profiles_sql import COLUMN_NULL_PROFILE


def faulty_runs(*incident_types: str) -> str:
    """Return SQL that selects the first run within 24 hours after each incident of the given types."""
    return f"""
    SELECT first(metric_id ORDER BY collected_at, metric_id)
    FROM incidents JOIN quality_history ON upper(model_name) = upper(affected_model)
        AND collected_at BETWEEN injected_at AND injected_at + INTERVAL 24 HOUR
    WHERE incident_type IN {list(incident_types)} GROUP BY incident_id"""


# Shadows the stored quality_history table with a CTE that ends with a new run for the ten models.
HISTORY_WITH_NEW_RUN = f"""
profiled AS ({COLUMN_NULL_PROFILE}),
new_run AS (
    SELECT 'new' AS metric_id, model_name, TIMESTAMP '2025-04-01' AS collected_at, k.row_count,
        k.null_count AS null_pk_count, k.null_rate AS null_pk_rate,
        w.null_rate AS max_null_rate, w.column_name AS max_null_column
    FROM profiled k JOIN profiled w USING (model_name)
    WHERE k.ordinal_position = 1 AND w.ordinal_position > 1
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY w.null_count DESC, w.ordinal_position) = 1),
longer_history AS (
    FROM (FROM main.quality_history WHERE collected_at < TIMESTAMP '2025-04-01'
        UNION ALL BY NAME FROM new_run)),
quality_history AS (FROM longer_history)"""

QUALITY_MONITOR = f"""
WITH {HISTORY_WITH_NEW_RUN}, {SCORED_RUNS}
SELECT model_name, row_count, null_pk_count, null_pk_rate, max_null_column, max_null_rate,
    n AS baseline_sample_count, z_score, is_volume_anomaly, null_z_score, is_null_anomaly
FROM scored WHERE metric_id = 'new'"""

FRESHNESS_MONITOR = f"""
WITH {FRESHNESS}, {UNDETECTED_INCIDENTS}
SELECT f.model_name, last_updated_at, sla_hours, age_hours, is_breached,
    CASE WHEN override_id IS NOT NULL THEN 'TEST_OVERRIDE' WHEN last_updated_at IS NULL THEN 'UNKNOWN'
        ELSE 'INFORMATION_SCHEMA.TABLES' END AS freshness_source,
    CASE WHEN is_breached THEN coalesce(nullif(f.incident_id, ''), u.incident_id) END linked_incident_id,
    is_breached IS TRUE AND linked_incident_id IS NULL AS opens_incident
FROM freshness f
LEFT JOIN undetected u ON u.model_name = upper(f.model_name) AND u.incident_type = 'sla_breach'"""

DATA_FRESHNESS = """
WITH newest(models, sla_hours, extract_date) AS (
    SELECT ['STG_CUSTOMER', 'DIM_CUSTOMER'], 48, max(extract_date) FROM src_customer
    UNION ALL SELECT ['STG_SUPPLIER', 'DIM_SUPPLIER'], 48, max(extract_date) FROM src_supplier
    UNION ALL SELECT ['STG_PART', 'DIM_PART'], 48, max(extract_date) FROM src_part
    UNION ALL SELECT ['STG_ORDERS', 'FACT_ORDERS'], 24, max(extract_date) FROM src_orders
    UNION ALL SELECT ['STG_LINEITEM', 'FACT_LINEITEM'], 24, max(extract_date) FROM src_lineitem)
SELECT unnest(models) AS model_name, extract_date::TIMESTAMP AS last_updated_at, sla_hours,
    if(extract_date > DATE '2025-04-01', 0, 24 * (DATE '2025-04-01' - extract_date))::DOUBLE AS age_hours,
    age_hours > sla_hours AS is_breached
FROM newest"""

VOLUME_ANOMALY_HISTORY = f"""
WITH {SCORED_RUNS}
SELECT metric_id, model_name, collected_at, row_count, n AS baseline_sample_count,
    rows_mean AS rolling_mean, rows_sd AS rolling_stddev,
    rows_mean - 2.5 * rows_sd AS expected_range_low, rows_mean + 2.5 * rows_sd AS expected_range_high,
    z_score, is_volume_anomaly
FROM scored"""

NULL_SURGE_HISTORY = f"""
WITH {SCORED_RUNS}
SELECT metric_id, model_name, collected_at, max_null_column, max_null_rate,
    n AS baseline_sample_count, null_mean AS baseline_mean, null_z_score, is_null_anomaly
FROM scored"""

COLUMN_NULL_SURGES = f"""
WITH measured AS (
    SELECT *, if(row_count = 0, 0, null_count / row_count) AS null_rate
    FROM (SELECT metric_id, upper(model_name) AS model_name, collected_at, row_count, max_null_column,
        unnest(column_nulls, recursive := true) FROM quality_history)),
baselines AS (
    SELECT *, count(*) OVER earlier AS n, avg(null_rate) OVER earlier AS baseline_mean,
        {stable_deviation_sql("null_rate")}
    FROM measured
    WINDOW earlier AS (PARTITION BY model_name, column_name ORDER BY collected_at, metric_id
        ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT metric_id, column_name, model_name, collected_at, null_rate, baseline_mean,
    CASE WHEN sd > 1e-12 THEN excess / sd END AS z_score,
    column_name IS DISTINCT FROM max_null_column AS is_hidden
FROM baselines WHERE n >= 10 AND coalesce(z_score > 2, excess > 1e-12)"""

ANOMALY_EPISODES = f"""
WITH {SCORED_RUNS},
numbered AS (
    SELECT *, row_number() OVER timeline AS run_number, lead(collected_at) OVER timeline AS next_at
    FROM scored WINDOW timeline AS (PARTITION BY model_name ORDER BY collected_at, metric_id)),
flagged AS (
    SELECT 'volume_anomaly' AS anomaly_type, * FROM numbered WHERE is_volume_anomaly
    UNION ALL SELECT 'null_surge', * FROM numbered WHERE is_null_anomaly),
islands AS (
    SELECT *, run_number - row_number() OVER (PARTITION BY anomaly_type, model_name ORDER BY run_number)
        AS island
    FROM flagged)
SELECT anomaly_type, first(metric_id ORDER BY run_number) AS first_metric_id, model_name,
    min(collected_at) AS started_at, max(collected_at) AS last_seen_at, count(*) AS run_count,
    last(next_at ORDER BY run_number) AS cleared_at
FROM islands GROUP BY anomaly_type, model_name, island"""

EVENT_VOLUME_MONITOR = """
WITH counted AS (
    SELECT event_type, date_trunc('hour', ts) AS hour_start, count(*) AS seen FROM events
    WHERE ts IS NOT NULL AND event_type IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT event_type, unnest((SELECT list(DISTINCT hour_start) FROM counted)) AS hour_start
    FROM (SELECT DISTINCT event_type FROM counted)),
filled AS (
    SELECT event_type, hour_start, coalesce(seen, 0) AS row_count
    FROM grid LEFT JOIN counted USING (event_type, hour_start)),
baselines AS (
    SELECT *, (count(*) OVER earlier)::INT AS n, avg(row_count) OVER earlier AS mean,
        stddev_samp(row_count) OVER earlier AS sd
    FROM filled WINDOW earlier AS (PARTITION BY event_type ORDER BY hour_start
        ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT event_type, hour_start, row_count, n AS baseline_sample_count,
    CASE WHEN n >= 10 AND sd > 1e-12 THEN (row_count - mean) / sd END AS z_score,
    n >= 10 AND coalesce(abs(z_score) > 2.5, abs(row_count - mean) > 1e-9 * greatest(row_count, mean))
        AS is_volume_anomaly
FROM baselines"""

THRESHOLD_BACKTEST = f"""
WITH runs AS (SELECT * REPLACE (upper(model_name) AS model_name) FROM quality_history),
faulty AS ({faulty_runs("volume_anomaly")}),
baselines AS (
    SELECT window_runs, row_count, metric_id IN (FROM faulty) AS is_faulty, count(*) OVER earlier AS n,
        avg(row_count) OVER earlier AS mean, stddev_samp(row_count) OVER earlier AS sd
    FROM (SELECT *, unnest([14, 30, 60]) AS window_runs FROM runs)
    WINDOW earlier AS (PARTITION BY window_runs, model_name ORDER BY collected_at, metric_id
        ROWS BETWEEN window_runs PRECEDING AND 1 PRECEDING)),
settings AS (
    SELECT window_runs, unnest([2.0, 2.5, 3.0, 4.0]) AS z_threshold
    FROM (SELECT unnest([14, 30, 60]) AS window_runs)),
verdicts AS (
    SELECT window_runs, z_threshold, is_faulty, n >= 10 AND CASE
        WHEN sd > 1e-12 THEN abs(row_count - mean) / sd > z_threshold
        ELSE abs(row_count - mean) > 1e-9 * greatest(row_count, mean) END AS alarm
    FROM settings LEFT JOIN baselines USING (window_runs))
SELECT window_runs, z_threshold, count(*) FILTER (alarm) AS alarms,
    count(*) FILTER (is_faulty) AS faulty_runs, count(*) FILTER (alarm AND is_faulty) AS true_alarms,
    true_alarms / nullif(alarms, 0) AS alarm_precision, true_alarms / nullif(faulty_runs, 0) fault_recall
FROM verdicts GROUP BY window_runs, z_threshold"""

LATEST_QUALITY = f"""
WITH {SCORED_RUNS}
SELECT model_name, metric_id, collected_at, row_count, null_pk_rate FROM latest_runs"""

DAILY_QUALITY_TREND = """
WITH days AS (
    SELECT upper(model_name) AS model_name, collected_at::DATE AS run_date, count(*) AS run_count,
        last(row_count ORDER BY collected_at, metric_id) AS row_count,
        last(null_pk_rate ORDER BY collected_at, metric_id) AS null_pk_rate
    FROM quality_history GROUP BY 1, 2)
SELECT b.*, a.run_date AS previous_date, b.row_count - a.row_count AS row_change
FROM days b ASOF LEFT JOIN days a ON a.model_name = b.model_name AND b.run_date > a.run_date"""
