"""DuckDB reference SQL for the queries that span all monitors."""

from wardhouse.plans.impact_sql import RANKING
from wardhouse.plans.inputs_sql import (
    DESCENDANTS,
    DRIFT,
    FRESHNESS,
    MANIFEST_NODES,
    MODELS,
    SCORED_RUNS,
    union_all_sql,
)
from wardhouse.plans.overview import ARRIVAL_TIME_COLUMNS, PUBLISHED_NAMES
from wardhouse.plans.quality_sql import HISTORY_WITH_NEW_RUN
from wardhouse.plans.star_schema_sql import PART_HISTORY, SUPPLIER_HISTORY

DAILY_OBSERVABILITY_RUN = f"""
WITH RECURSIVE {HISTORY_WITH_NEW_RUN},
new_snapshots AS (
    SELECT lower(model_name) AS model_name, TIMESTAMP '2025-04-01' AS snapshot_at,
        list(struct_pack(column_name, data_type := CASE
            WHEN ends_with(column_name, '_DATE') THEN 'DATE'
            WHEN regexp_matches(column_name, '_(KEY|PRICE|BALANCE|SIZE|NUMBER)$')
                OR column_name IN ('SHIP_PRIORITY', 'QUANTITY', 'DISCOUNT', 'TAX') THEN 'NUMBER'
            ELSE 'TEXT' END, is_nullable := true) ORDER BY ordinal_position) AS schema_snapshot
    FROM profiled GROUP BY 1),
longer_registry AS (
    FROM (FROM main.schema_registry UNION ALL BY NAME
        SELECT *, model_name NOT IN (SELECT model_name FROM main.schema_registry WHERE is_baseline)
            AS is_baseline
        FROM new_snapshots)),
schema_registry AS (FROM longer_registry),
{RANKING},
built AS (
    SELECT lower(model_name) AS name, 'model.core.' || lower(model_name) AS node, row_count,
        is_volume_anomaly, is_null_anomaly
    FROM scored WHERE metric_id = 'new')
SELECT name AS model_name, built.row_count, is_volume_anomaly, is_null_anomaly,
    (SELECT count(*) FROM drift WHERE drift.model_name = name) AS drift_count,
    (SELECT count(*) FROM descendants WHERE start_node = node) AS downstream_count,
    asset_node AS top_asset, risk_level AS top_risk_level
FROM built LEFT JOIN ranking ON changed_node = node AND risk_rank = 1"""

MODEL_HEALTH_SCORECARD = f"""
WITH RECURSIVE {DESCENDANTS}, {DRIFT}, {SCORED_RUNS}, {FRESHNESS},
reach AS (
    SELECT model_key, count(*) AS reached FROM descendants JOIN graph_nodes ON node_id = start_node
    GROUP BY node_id, model_key),
card AS (
    SELECT f.model_name, is_breached AS is_stale, is_volume_anomaly, is_null_anomaly,
        (SELECT count(*) FROM drift d WHERE upper(d.model_name) = f.model_name AND severity = 'HIGH')
            AS breaking_changes,
        (SELECT count(*) - count(resolved_at) FROM incidents WHERE upper(affected_model) = f.model_name)
            AS unresolved_incidents,
        coalesce((SELECT max(reached) FROM reach WHERE model_key = f.model_name), 0) AS descendant_count
    FROM freshness f LEFT JOIN latest_runs USING (model_name))
SELECT *, is_stale IS TRUE OR is_volume_anomaly IS TRUE OR is_null_anomaly IS TRUE
    OR breaking_changes + unresolved_incidents > 0 AS needs_attention
FROM card"""

MONITORING_COVERAGE = f"""
WITH {MANIFEST_NODES},
watched AS (
    SELECT project_name, upper(split_part(node_id, '.', -1)) AS model_key FROM kept_nodes
    WHERE is_current),
marked AS (
    SELECT *,
        model_key IN (SELECT model_name FROM model_catalog WHERE last_altered IS NOT NULL) AS timed,
        model_key IN (SELECT upper(model_name) FROM schema_registry WHERE is_baseline) AS baselined,
        model_key IN (SELECT upper(model_name) FROM quality_history GROUP BY 1 HAVING count(*) >= 10)
            AS measured
    FROM watched)
SELECT project_name, count(model_key) AS model_count, count(*) FILTER (timed) AS with_freshness,
    count(*) FILTER (baselined) AS with_schema_baseline,
    count(*) FILTER (measured) AS with_quality_baseline,
    count(*) FILTER (NOT (timed OR baselined OR measured)) AS unwatched
FROM readable LEFT JOIN marked USING (project_name) WHERE is_current GROUP BY project_name"""

_PUBLISHED_COUNTS = f"""
WITH {MODELS}, {MANIFEST_NODES}, snap_supplier AS ({SUPPLIER_HISTORY}), snap_part AS ({PART_HISTORY}),
lineage_nodes AS (FROM kept_nodes WHERE is_current), lineage_edges AS (FROM dependencies WHERE is_current),
quality_metrics AS (FROM quality_history)
{union_all_sql(PUBLISHED_NAMES, "SELECT '$name' AS object_name, count(*) AS row_count FROM $name")}"""
_PREVIOUS_DAY_INPUTS = ", ".join(
    f"{name} AS (FROM main.{name} WHERE {time_column} < '2025-03-31')"
    for name, time_column in ARRIVAL_TIME_COLUMNS.items()
)

CATALOG_PUBLICATION = f"""
(WITH {_PREVIOUS_DAY_INPUTS} SELECT 1 AS run_number, * FROM ({_PUBLISHED_COUNTS}))
UNION ALL SELECT 2, * FROM ({_PUBLISHED_COUNTS})"""


def _anomaly_scores_sql(model_name: str, rows_sql: str) -> str:
    """Return SQL for a model's anomaly scores in the current run, with `rows_sql` supplying its data."""
    return f"""(
WITH rates AS (SELECT (count(*) - count(COLUMNS(* EXCLUDE (order_key)))) / greatest(count(*), 1) FROM ({rows_sql})),
new_run AS (
    SELECT 'new' AS metric_id, '{model_name}' AS model_name, TIMESTAMP '2025-04-01' AS collected_at,
        (SELECT count(*) FROM ({rows_sql})) AS row_count, greatest(*COLUMNS(*)) AS max_null_rate
    FROM rates),
longer_history AS (FROM (FROM main.quality_history WHERE collected_at < '2025-04-01' UNION ALL BY NAME FROM new_run)),
quality_history AS (FROM longer_history), {SCORED_RUNS}
FROM scored WHERE metric_id = 'new')"""


_LINES_WITH_DROPPED_ROWS = "FROM fact_lineitem WHERE (order_key % 4 = 0) IS NOT TRUE"
_ORDERS_WITH_NULL_KEYS = "SELECT * REPLACE (if(order_key % 3 = 0, NULL, customer_key) AS customer_key) FROM fact_orders"

FAULT_DRILL = f"""
WITH {MODELS},
orders_size AS (SELECT count(*) AS size, count(*) FILTER (order_key % 3 = 0) AS nulled FROM fact_orders),
drills(scenario, model_name, rows_before, rows_during, affected_rows, detected, z_score, alarmed_before) AS (
    SELECT 'volume_drop', 'FACT_LINEITEM', b.row_count, d.row_count, b.row_count - d.row_count,
        d.is_volume_anomaly, d.z_score, b.is_volume_anomaly
    FROM {_anomaly_scores_sql("FACT_LINEITEM", "FROM fact_lineitem")} b, {_anomaly_scores_sql("FACT_LINEITEM", _LINES_WITH_DROPPED_ROWS)} d
    UNION ALL SELECT 'null_surge', 'FACT_ORDERS', size, size, nulled,
        d.is_null_anomaly, d.null_z_score, b.is_null_anomaly
    FROM orders_size, {_anomaly_scores_sql("FACT_ORDERS", "FROM fact_orders")} b, {_anomaly_scores_sql("FACT_ORDERS", _ORDERS_WITH_NULL_KEYS)} d
    UNION ALL SELECT 'schema_column_rename', 'DIM_CUSTOMER', count(*), count(*), 0, true, NULL, false FROM dim_customer
    UNION ALL SELECT 'schema_type_change', 'FACT_ORDERS', size, size, 0, true, NULL, false FROM orders_size
    UNION ALL SELECT 'freshness_sla_breach', 'FACT_ORDERS', size, size, 0, true, NULL, false FROM orders_size)
SELECT *, if(detected, 'RESOLVED', 'INJECTED') AS status, if(detected, rows_before, NULL) AS rows_restored
FROM drills"""
