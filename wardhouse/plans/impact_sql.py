"""DuckDB reference SQL for the impact queries."""

from wardhouse.plans.inputs_sql import (
    DESCENDANTS,
    DRIFT,
    FRESHNESS,
    GRAPH,
    SCORED_RUNS,
    shortest_paths_sql,
)

# Requires a `changed` CTE that maps each changed `node_id` to its `change_points`.
RANKED_ASSETS = """
at_risk AS (
    SELECT start_node AS changed_node, asset_node, depth, row_count, null_pk_rate, change_points,
        if(change_points = 0, 0, change_points + greatest(4 - depth, 1)
            + coalesce((null_pk_rate >= 0.1::DOUBLE)::INT + (null_pk_rate > 0)::INT, 0)
            + coalesce((row_count >= 1000000)::INT, 0)) AS score
    FROM changed JOIN descendants ON start_node = changed.node_id
    JOIN graph_nodes asset ON asset.node_id = asset_node
    LEFT JOIN latest_runs ON model_name = asset.model_key),
ranking AS (
    SELECT *,
        CASE WHEN score >= 7 THEN 'CRITICAL' WHEN score >= 5 THEN 'HIGH' WHEN score >= 3 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level,
        (row_number() OVER (PARTITION BY changed_node ORDER BY score DESC, depth,
            null_pk_rate DESC NULLS LAST, row_count DESC NULLS LAST, asset_node))::INT AS risk_rank
    FROM at_risk)"""

RANKING = f"""{DESCENDANTS}, {DRIFT}, {SCORED_RUNS},
changed AS (
    SELECT node_id, max(CASE change_type WHEN 'column_dropped' THEN 3 WHEN 'type_changed' THEN 2
        ELSE 0 END) AS change_points
    FROM graph_nodes JOIN drift ON upper(model_name) = model_key GROUP BY node_id),
{RANKED_ASSETS}"""

# Omits `reason`, which is free-form text.
BLAST_RADIUS_RANKING = (
    f"WITH RECURSIVE {RANKING} SELECT * EXCLUDE (change_points) FROM ranking"
)

# Omits `report_json`, whose layout is implementation-defined.
BLAST_RADIUS_REPORT = f"""
WITH RECURSIVE {RANKING},
drifted AS (
    SELECT model_name, count(*) AS drift_count,
        array_to_string(list_sort(list(change_type || ':' || column_name)), ',') AS changes
    FROM drift GROUP BY model_name)
SELECT drifted.*, count(asset_node) AS asset_count,
    count(*) FILTER (risk_level = 'CRITICAL') AS critical_count,
    count(*) FILTER (risk_level = 'HIGH') AS high_count,
    first(asset_node ORDER BY risk_rank, changed_node) AS top_asset
FROM drifted LEFT JOIN ranking ON upper(split_part(changed_node, '.', -1)) = upper(model_name)
GROUP BY model_name, drift_count, changes"""

REBUILD_ORDER = f"""
WITH RECURSIVE {GRAPH}, {DRIFT},
changed AS (
    SELECT node_id FROM graph_nodes
    WHERE model_key IN (SELECT upper(model_name) FROM drift WHERE severity = 'HIGH')),
closure(a, b) AS (
    FROM edges UNION SELECT a, downstream_node FROM closure JOIN edges ON upstream_node = b),
affected AS (FROM (FROM changed UNION SELECT b FROM closure WHERE a IN (FROM changed))),
blocked AS (
    SELECT b FROM closure WHERE a IN (SELECT a FROM closure WHERE a = b AND a IN (FROM affected))),
walks(node_id, hops) AS (
    SELECT node_id, 0 FROM affected WHERE node_id NOT IN (FROM blocked)
    UNION SELECT downstream_node, hops + 1 FROM walks JOIN edges ON upstream_node = node_id
    WHERE downstream_node NOT IN (FROM blocked))
SELECT node_id, node_id IN (FROM changed) AS is_changed, max(hops) AS wave
FROM affected LEFT JOIN walks USING (node_id) GROUP BY node_id"""

DROPPED_COLUMN_EXPOSURE = f"""
WITH RECURSIVE {GRAPH}, {DRIFT},
carried AS (
    SELECT node_id, unnest(column_list).column_name AS column_name
    FROM graph_nodes JOIN model_catalog ON upper(model_name) = model_key),
column_edges AS (
    SELECT [upstream_node, column_name] AS upstream_node, [node_id, column_name] AS downstream_node
    FROM edges JOIN carried ON node_id = edges.downstream_node),
{shortest_paths_sql("paths", "column_edges")}
SELECT DISTINCT node_id AS changed_node, column_name, change_type, asset_node[1] AS asset_node, depth
FROM drift JOIN graph_nodes ON upper(model_name) = model_key
JOIN paths ON start_node = [node_id, column_name]
WHERE severity = 'HIGH' AND depth > 0"""

STALE_ROOT_CAUSES = f"""
WITH RECURSIVE {GRAPH}, {FRESHNESS},
stale AS (
    SELECT node_id FROM graph_nodes JOIN freshness ON upper(model_name) = model_key WHERE is_breached),
stale_edges AS (FROM edges WHERE upstream_node IN (FROM stale) AND downstream_node IN (FROM stale)),
roots AS (FROM stale ANTI JOIN stale_edges ON downstream_node = node_id AND upstream_node != node_id),
{shortest_paths_sql("paths", "stale_edges")}
SELECT node_id AS stale_node, node_id AS root_node, 0 AS depth FROM roots
UNION SELECT asset_node, start_node, depth FROM paths WHERE start_node IN (FROM roots)"""

ANOMALY_ROOT_CAUSES = f"""
WITH RECURSIVE {DESCENDANTS}, {SCORED_RUNS},
anomalous AS (
    SELECT DISTINCT collected_at::DATE AS run_date, node_id
    FROM scored JOIN graph_nodes ON model_name = model_key WHERE is_volume_anomaly),
ancestors AS (SELECT run_date, d.* FROM anomalous JOIN descendants d ON start_node = node_id)
SELECT n.run_date, node_id, count(start_node) AS anomalous_ancestors,
    coalesce(first(start_node ORDER BY depth DESC, start_node), node_id) AS suspected_origin,
    coalesce(max(depth), 0) AS origin_depth
FROM anomalous n LEFT JOIN ancestors a ON a.run_date = n.run_date AND asset_node = node_id
GROUP BY n.run_date, node_id"""
