"""DuckDB reference SQL for the exact (non-approximate) lineage queries."""

from wardhouse.plans.inputs_sql import DESCENDANTS, GRAPH, MANIFEST_NODES

LINEAGE_REFRESH = f"""
WITH {MANIFEST_NODES}
SELECT project_name, upstream_node, downstream_node, TIMESTAMP '2025-04-01' AS parsed_at
FROM dependencies WHERE is_current"""

LINEAGE_NODES = f"""
WITH {MANIFEST_NODES}
SELECT project_name, node_id, json_extract_string(node, '$.name') AS node_name,
    json_extract_string(node, '$.resource_type') AS resource_type,
    coalesce(json_extract_string(node, '$.schema'), '') AS schema_name,
    coalesce(json_extract_string(node, '$.database'), '') AS database_name,
    coalesce(array_to_string(json_keys(node, '$.columns'), ','), '') AS column_names,
    coalesce(len(json_keys(node, '$.columns')), 0)::INT AS column_count
FROM kept_nodes WHERE is_current"""

UNREADABLE_MANIFESTS = f"""
WITH {MANIFEST_NODES}
SELECT m.manifest_id, m.project_name, m.built_at, c.manifest_id AS current_manifest_id,
    c.manifest_id IS NULL OR (m.built_at, m.manifest_id) > (c.built_at, c.manifest_id) AS hides_changes
FROM manifests m LEFT JOIN readable c ON c.project_name = m.project_name AND c.is_current
WHERE m.manifest_id NOT IN (SELECT manifest_id FROM readable)"""

LINEAGE_CHANGES = f"""
WITH {MANIFEST_NODES},
later AS (SELECT manifest_id, upstream_node, downstream_node FROM dependencies),
earlier AS (
    SELECT r.manifest_id, upstream_node, downstream_node
    FROM readable r JOIN dependencies d ON d.manifest_id = r.previous_manifest_id),
changes AS (
    SELECT *, 'edge_added' AS change_type FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'edge_removed' FROM (FROM earlier EXCEPT FROM later))
SELECT manifest_id, upstream_node, downstream_node, project_name, previous_manifest_id, change_type
FROM changes JOIN readable USING (manifest_id) WHERE previous_manifest_id IS NOT NULL"""

LINEAGE_GRAPH_SUMMARY = f"""
WITH {GRAPH},
degrees AS (
    SELECT (SELECT count(*) FROM edges WHERE upstream_node = node_id) AS leaving,
        (SELECT count(*) FROM edges WHERE downstream_node = node_id) AS entering
    FROM graph_nodes)
SELECT count(*) AS node_count, (SELECT count(*) FROM edges) AS edge_count,
    count(*) FILTER (entering = 0) AS root_count, count(*) FILTER (leaving = 0) AS leaf_count,
    coalesce(max(leaving), 0) AS max_out_degree, coalesce(max(entering), 0) AS max_in_degree
FROM degrees"""

DOWNSTREAM_ASSETS = f"WITH RECURSIVE {DESCENDANTS} FROM descendants"

UPSTREAM_ASSETS = f"""
WITH RECURSIVE {DESCENDANTS}
SELECT d.asset_node, d.start_node AS upstream_node, d.depth, min(e.downstream_node) AS next_node,
    starts_with(d.start_node, 'source.') AS is_source
FROM descendants d JOIN edges e ON e.upstream_node = d.start_node
LEFT JOIN descendants rest ON rest.start_node = e.downstream_node AND rest.asset_node = d.asset_node
WHERE d.asset_node NOT IN (SELECT upstream_node FROM edges)
    AND (e.downstream_node = d.asset_node OR rest.depth = d.depth - 1)
GROUP BY d.asset_node, d.start_node, d.depth"""

LINEAGE_REACH = f"""
WITH RECURSIVE {DESCENDANTS}
SELECT node_id, count(*) FILTER (depth = 1) AS child_count, count(depth) AS descendant_count,
    coalesce(max(depth), 0) AS max_depth
FROM graph_nodes LEFT JOIN descendants ON start_node = node_id GROUP BY node_id"""

LINEAGE_CYCLES = f"""
WITH RECURSIVE {GRAPH},
closure(a, b) AS (
    FROM edges UNION SELECT a, downstream_node FROM closure JOIN edges ON upstream_node = b)
SELECT there.a AS node_id, min(there.b) AS cycle_group, count(*) AS group_size
FROM closure there JOIN closure back ON back.a = there.b AND back.b = there.a GROUP BY there.a"""
