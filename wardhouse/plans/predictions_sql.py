"""DuckDB reference SQL for the rows scored by the ML models, excluding the prediction columns."""

from wardhouse.plans.quality_sql import faulty_runs

LEARNED_IMPACT_RANK = "SELECT incident_id, actual_rank FROM incidents WHERE injected_at >= TIMESTAMP '2025-03-01'"

LEARNED_FAULT_DETECTOR = f"""
SELECT metric_id, upper(model_name) AS model_name, collected_at,
    metric_id IN ({faulty_runs("volume_anomaly", "null_surge")}) AS is_faulty
FROM quality_history WHERE collected_at >= TIMESTAMP '2025-03-18'"""

ROW_COUNT_FORECAST = """
WITH runs AS (SELECT metric_id, upper(model_name) AS model_name, collected_at, row_count FROM quality_history),
trained AS (
    SELECT model_name, list_avg(list(row_count ORDER BY collected_at DESC, metric_id DESC)[1:30]) AS baseline_rows
    FROM runs WHERE collected_at < TIMESTAMP '2025-03-25' GROUP BY model_name HAVING count(*) >= 14)
FROM runs JOIN trained USING (model_name) WHERE collected_at >= TIMESTAMP '2025-03-25'"""
