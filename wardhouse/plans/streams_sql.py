"""DuckDB reference SQL for each stream's final output, computed in batch over the full input table."""

from wardhouse.plans.incidents_sql import INCIDENT_LIFECYCLE
from wardhouse.plans.inputs_sql import (
    DEDUPLICATED_SOURCES,
    SCHEMA_CHANGES,
    SCORED_RUNS,
    SNAPSHOT_COLUMNS,
    day,
)

STREAM_RAW_UPSERT = f"""
WITH {DEDUPLICATED_SOURCES}
SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal AS c_accountbalance,
    c_mktsegment AS c_marketsegment, c_comment,
    coalesce((SELECT min(s.extract_date) FROM src_customer s WHERE s.c_custkey = r.c_custkey),
        extract_date)::TIMESTAMP AS _loaded_at,
    'postgres' AS _source
FROM customer_rows r"""

STREAM_SOURCE_CHECKS = f"""
WITH tested AS (
    SELECT extract_date,
        l_orderkey IS NULL OR l_partkey IS NULL OR l_suppkey IS NULL OR l_linenumber IS NULL AS keyless,
        least(l_quantity, l_extendedprice, l_discount, l_tax) < 0 AS negative,
        {day("l_receiptdate")} < {day("l_shipdate")} AS reversed
    FROM src_lineitem)
SELECT extract_date, count(*) AS row_count, count(*) FILTER (keyless) AS null_key_rows,
    count(*) FILTER (negative) AS negative_rows, count(*) FILTER (reversed) AS date_order_rows,
    count(*) FILTER (keyless OR negative OR reversed) AS failed_rows
FROM tested GROUP BY extract_date"""

STREAM_VOLUME_ALERTS = f"""
WITH {SCORED_RUNS}
SELECT metric_id, model_name, collected_at, row_count, rows_mean AS rolling_mean, z_score
FROM scored WHERE is_volume_anomaly"""

STREAM_SCHEMA_DRIFT = f"""
WITH {SNAPSHOT_COLUMNS},
compared AS (
    SELECT s.model_name, b.snapshot_at AS before_at, s.snapshot_at AS after_at
    FROM (FROM snapshots WHERE NOT is_baseline) s ASOF JOIN (FROM snapshots WHERE is_baseline) b
        ON s.model_name = b.model_name AND s.snapshot_at > b.snapshot_at),
{SCHEMA_CHANGES}
SELECT model_name, after_at AS snapshot_at, before_at AS baseline_at,
    (count(*) FILTER (change_type = 'column_dropped'))::INT AS dropped_columns,
    (count(*) FILTER (change_type = 'type_changed'))::INT AS retyped_columns,
    (count(*) FILTER (change_type = 'column_added'))::INT AS added_columns, min(severity) AS severity
FROM schema_changes GROUP BY ALL"""

STREAM_SILENT_MODELS = """
WITH gaps AS (
    SELECT *, lead(last_seen_at) OVER (PARTITION BY model_name ORDER BY last_seen_at) AS resumed_at
    FROM (SELECT DISTINCT upper(model_name) model_name, collected_at last_seen_at FROM quality_history)),
measured AS (
    SELECT *, (epoch_us(coalesce(resumed_at, (SELECT max(collected_at) FROM quality_history)))
        - epoch_us(last_seen_at)) / 1e6 / 3600 AS silent_hours
    FROM gaps)
FROM measured WHERE silent_hours > 48"""

STREAM_INCIDENT_STATE = INCIDENT_LIFECYCLE
