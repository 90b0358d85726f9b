"""Shared DuckDB SQL for query inputs. The SQL constants are lists of common table expressions (CTEs)."""

DEDUPLICATED_SOURCES = """
customer_rows AS (
    FROM src_customer QUALIFY c_custkey IS NULL
        OR row_number() OVER (PARTITION BY c_custkey ORDER BY extract_date DESC, row_id DESC) = 1),
supplier_rows AS (
    FROM src_supplier QUALIFY s_suppkey IS NULL
        OR row_number() OVER (PARTITION BY s_suppkey ORDER BY extract_date DESC, row_id DESC) = 1),
part_rows AS (
    FROM src_part QUALIFY p_partkey IS NULL
        OR row_number() OVER (PARTITION BY p_partkey ORDER BY extract_date DESC, row_id DESC) = 1),
orders_rows AS (
    FROM src_orders QUALIFY o_orderkey IS NULL
        OR row_number() OVER (PARTITION BY o_orderkey ORDER BY extract_date DESC, row_id DESC) = 1),
lineitem_rows AS (
    FROM src_lineitem QUALIFY l_orderkey IS NULL OR l_linenumber IS NULL OR row_number() OVER (
        PARTITION BY l_orderkey, l_linenumber ORDER BY extract_date DESC, row_id DESC) = 1)"""

# Every extracted row with its key as a string, which is null if any key column is null.
EXTRACTED_KEYS = """
extracted AS (
    SELECT 'customer' AS table_name, extract_date, c_custkey::VARCHAR AS key_value FROM src_customer
    UNION ALL SELECT 'supplier', extract_date, s_suppkey::VARCHAR FROM src_supplier
    UNION ALL SELECT 'part', extract_date, p_partkey::VARCHAR FROM src_part
    UNION ALL SELECT 'orders', extract_date, o_orderkey::VARCHAR FROM src_orders
    UNION ALL SELECT 'lineitem', extract_date, l_orderkey || '/' || l_linenumber FROM src_lineitem)"""

TABLE_NAMES = ("customer", "supplier", "part", "orders", "lineitem")
MODEL_NAMES = (
    *[f"stg_{name}" for name in TABLE_NAMES],
    "dim_customer",
    "dim_supplier",
    "dim_part",
    "fact_orders",
    "fact_lineitem",
)


def day(column: str) -> str:
    """Return SQL that parses a strict yyyy-MM-dd string as a date, or yields null if it is invalid."""
    is_valid_sql = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {column} >= '0001'"
    return f"(CASE WHEN {is_valid_sql} THEN try_cast({column} AS DATE) END)"


def stable_deviation_sql(rate_column: str) -> str:
    """Return SQL for a rate's standard deviation (`sd`) and `excess` over the mean in window `earlier`.

    Both are computed from differences between rates to preserve precision when the rates are nearly constant.
    """
    return f"""list({rate_column}) OVER earlier AS rates,
        list_stddev_samp([r - rates[1] FOR r IN rates]) AS sd, list_avg([{rate_column} - r FOR r IN rates]) AS excess"""


def union_all_sql(names: tuple[str, ...], query_template: str) -> str:
    """Return the UNION ALL of `query_template` with each name substituted for `$name`."""
    return "\nUNION ALL\n".join(
        f"({query_template.replace('$name', name)})" for name in names
    )


MODELS = f"""{DEDUPLICATED_SOURCES},
stg_customer AS (
    SELECT c_custkey AS customer_key, c_name AS customer_name, c_address AS address,
        c_nationkey AS nation_key, c_phone AS phone, c_acctbal AS account_balance,
        c_mktsegment AS market_segment, c_comment AS comment
    FROM customer_rows),
stg_supplier AS (
    SELECT s_suppkey AS supplier_key, s_name AS supplier_name, s_address AS address,
        s_nationkey AS nation_key, s_phone AS phone, s_acctbal AS account_balance,
        s_comment AS comment
    FROM supplier_rows),
stg_part AS (
    SELECT p_partkey AS part_key, p_name AS part_name, p_mfgr AS manufacturer, p_brand AS brand,
        p_type AS part_type, p_size AS part_size, p_container AS container,
        p_retailprice AS retail_price, p_comment AS comment
    FROM part_rows),
stg_orders AS (
    SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS order_status,
        o_totalprice AS total_price, {day("o_orderdate")} AS order_date,
        o_orderpriority AS order_priority, o_clerk AS clerk, o_shippriority AS ship_priority,
        o_comment AS comment
    FROM orders_rows),
stg_lineitem AS (
    SELECT l_orderkey AS order_key, l_partkey AS part_key, l_suppkey AS supplier_key,
        l_linenumber AS line_number, l_quantity AS quantity, l_extendedprice AS extended_price,
        l_discount AS discount, l_tax AS tax, l_returnflag AS return_flag,
        l_linestatus AS line_status, {day("l_shipdate")} AS ship_date,
        {day("l_commitdate")} AS commit_date, {day("l_receiptdate")} AS receipt_date,
        l_shipinstruct AS ship_instruct, l_shipmode AS ship_mode, l_comment AS comment
    FROM lineitem_rows),
dim_customer AS (SELECT * EXCLUDE (comment) FROM stg_customer),
dim_supplier AS (SELECT * EXCLUDE (comment) FROM stg_supplier),
dim_part AS (SELECT * EXCLUDE (comment) FROM stg_part),
fact_orders AS (
    SELECT * EXCLUDE (clerk, comment) FROM stg_orders
    WHERE customer_key IN (SELECT customer_key FROM dim_customer)),
fact_lineitem AS (
    SELECT * EXCLUDE (ship_instruct, comment) FROM stg_lineitem
    WHERE part_key IN (SELECT part_key FROM dim_part)
        AND supplier_key IN (SELECT supplier_key FROM dim_supplier))"""

SCORED_RUNS = f"""
runs AS (SELECT * REPLACE (upper(model_name) AS model_name) FROM quality_history),
baselines AS (
    SELECT *, (count(*) OVER earlier)::INT AS n,
        avg(row_count) OVER earlier AS rows_mean, stddev_samp(row_count) OVER earlier AS rows_sd,
        avg(max_null_rate) OVER earlier AS null_mean,
        {stable_deviation_sql("max_null_rate")}
    FROM runs
    WINDOW earlier AS (PARTITION BY model_name ORDER BY collected_at, metric_id
        ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)),
scored AS (
    SELECT *,
        CASE WHEN n >= 10 AND rows_sd > 1e-12 THEN (row_count - rows_mean) / rows_sd END AS z_score,
        CASE WHEN n >= 10 AND sd > 1e-12 THEN excess / sd END AS null_z_score,
        n >= 10 AND coalesce(abs(z_score) > 2.5,
            abs(row_count - rows_mean) > 1e-9 * greatest(row_count, rows_mean)) AS is_volume_anomaly,
        n >= 10 AND coalesce(null_z_score > 2, excess > 1e-12) AS is_null_anomaly
    FROM baselines),
latest_runs AS (
    FROM scored
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY collected_at DESC, metric_id DESC) = 1)"""

UNDETECTED_INCIDENTS = """
undetected AS (
    SELECT *, upper(affected_model) AS model_name FROM incidents WHERE detected_at IS NULL
    QUALIFY row_number() OVER (PARTITION BY upper(affected_model), incident_type
        ORDER BY injected_at DESC, incident_id DESC) = 1)"""

FRESHNESS = """
overrides AS (
    FROM freshness_overrides WHERE active
    QUALIFY row_number() OVER (PARTITION BY upper(model_name)
        ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, override_id DESC) = 1),
effective AS (
    SELECT c.model_name, coalesce(o.simulated_last_updated_at, c.last_altered) AS last_updated_at,
        coalesce(o.sla_hours, c.sla_hours) AS sla_hours, o.override_id, o.incident_id
    FROM model_catalog c LEFT JOIN overrides o ON upper(o.model_name) = upper(c.model_name)),
freshness AS (
    SELECT *,
        CASE WHEN last_updated_at IS NOT NULL THEN greatest(
            (epoch_us(TIMESTAMP '2025-04-01') - epoch_us(last_updated_at)) / 1e6 / 3600, 0)
        END AS age_hours,
        age_hours > sla_hours AS is_breached
    FROM effective)"""

SNAPSHOT_COLUMNS = """
snapshots AS (SELECT DISTINCT * FROM schema_registry),
snapshot_columns AS (
    SELECT model_name, snapshot_at, unnest(schema_snapshot, recursive := true) FROM snapshots)"""

# Requires a `compared` CTE that pairs a model's snapshot timestamps as `before_at` and `after_at`.
SCHEMA_CHANGES = """
old_columns AS (
    SELECT p.*, column_name, data_type AS old_type FROM compared p
    JOIN snapshot_columns c ON c.model_name = p.model_name AND c.snapshot_at = p.before_at),
new_columns AS (
    SELECT p.*, column_name, data_type AS new_type FROM compared p
    JOIN snapshot_columns c ON c.model_name = p.model_name AND c.snapshot_at = p.after_at),
schema_changes AS (
    SELECT model_name, before_at, after_at, column_name,
        CASE WHEN new_type IS NULL THEN 'column_dropped' WHEN old_type IS NULL THEN 'column_added'
            ELSE 'type_changed' END AS change_type,
        CASE WHEN change_type = 'type_changed' THEN old_type END AS from_type,
        CASE WHEN change_type = 'type_changed' THEN new_type END AS to_type,
        CASE WHEN change_type = 'column_added' THEN 'LOW' ELSE 'HIGH' END AS severity
    FROM old_columns FULL JOIN new_columns USING (model_name, before_at, after_at, column_name)
    WHERE old_type IS DISTINCT FROM new_type AND before_at IS NOT NULL AND after_at IS NOT NULL)"""

DRIFT = f"""{SNAPSHOT_COLUMNS},
compared AS (
    SELECT model_name, max(snapshot_at) FILTER (is_baseline) AS before_at,
        max(snapshot_at) FILTER (NOT is_baseline) AS after_at
    FROM snapshots GROUP BY model_name),
{SCHEMA_CHANGES},
drift AS (SELECT * EXCLUDE (before_at, after_at) FROM schema_changes)"""

MANIFEST_NODES = """
documents AS (
    SELECT * EXCLUDE (manifest_json),
        json_extract(CASE WHEN json_valid(manifest_json) THEN manifest_json END, '$.nodes') AS members
    FROM manifests),
readable AS (
    SELECT *, lag(manifest_id) OVER builds AS previous_manifest_id,
        lead(manifest_id) OVER builds IS NULL AS is_current
    FROM documents WHERE json_type(members) = 'OBJECT'
    WINDOW builds AS (PARTITION BY project_name ORDER BY built_at, manifest_id)),
listed_nodes AS (
    SELECT manifest_id, project_name, is_current, unnest(json_keys(members)) AS node_id,
        unnest(json_extract(members, '$.*')) AS node
    FROM readable),
kept_nodes AS (
    FROM listed_nodes WHERE json_extract_string(node, '$.resource_type') IN ('model', 'snapshot')),
dependencies AS (
    FROM (
        SELECT manifest_id, project_name, is_current, node_id AS downstream_node,
            unnest(json_extract_string(node, '$.depends_on.nodes[*]')) AS upstream_node
        FROM kept_nodes)
    WHERE upstream_node IS NOT NULL)"""

GRAPH = f"""{MANIFEST_NODES},
edges AS MATERIALIZED (
    SELECT DISTINCT upstream_node, downstream_node FROM dependencies WHERE is_current),
graph_nodes AS (
    SELECT node_id, upper(split_part(node_id, '.', -1)) AS model_key
    FROM (SELECT upstream_node AS node_id FROM edges UNION SELECT downstream_node FROM edges))"""


def shortest_paths_sql(name: str, edges_table: str) -> str:
    """Return a recursive CTE `name` with the shortest distance from each start node to every reachable node.

    Start nodes are those with an outgoing edge in `edges_table`. Each is paired with itself at depth 0.
    """
    return f"""
{name}(start_node, asset_node, depth) USING KEY (start_node, asset_node) AS (
    SELECT DISTINCT upstream_node, upstream_node, 0 FROM {edges_table}
    UNION ALL
    SELECT DISTINCT p.start_node, e.downstream_node, p.depth + 1
    FROM {name} p JOIN {edges_table} e ON e.upstream_node = p.asset_node
    ANTI JOIN recurring.{name} seen
        ON seen.start_node = p.start_node AND seen.asset_node = e.downstream_node)"""


DESCENDANTS = f"""{GRAPH}, {shortest_paths_sql("paths", "edges")},
descendants AS (FROM paths WHERE depth > 0)"""
