"""DuckDB reference SQL for the model catalog and schema registry queries."""

from wardhouse.plans.inputs_sql import DRIFT, SCHEMA_CHANGES, SNAPSHOT_COLUMNS


def _format_columns_sql(array_column: str) -> str:
    column_expr = "c.column_name || ':' || c.data_type || ':' || c.is_nullable"
    return f"array_to_string([{column_expr} FOR c IN {array_column}], ',')"


CATALOG_COLUMNS = """
SELECT model_name, position::INT AS ordinal_position, c.column_name,
    CASE
        WHEN upper(c.data_type) = 'NUMBER' AND c.numeric_precision + c.numeric_scale IS NOT NULL
            THEN format('NUMBER({},{})', c.numeric_precision, c.numeric_scale)
        WHEN upper(c.data_type) IN ('TEXT', 'VARCHAR') AND c.max_length IS NOT NULL
            THEN format('VARCHAR({})', c.max_length)
        ELSE upper(c.data_type)
    END AS full_type,
    c.is_nullable, coalesce(c.column_name = key_column, false) AS is_key
FROM (SELECT model_name, key_column, unnest(column_list) AS c,
    generate_subscripts(column_list, 1) AS position FROM model_catalog)"""

SCHEMA_REGISTRATION = f"""
SELECT lower(model_name) AS model_name, TIMESTAMP '2025-04-01' AS snapshot_at,
    lower(model_name) NOT IN (SELECT model_name FROM schema_registry WHERE is_baseline) AS is_baseline,
    len(column_list)::INT AS column_count, {_format_columns_sql("column_list")} AS schema_text
FROM model_catalog WHERE len(column_list) > 0"""

SCHEMA_BASELINE_AND_LATEST = f"""
WITH newest AS (
    SELECT DISTINCT ON (model_name, is_baseline) *, {_format_columns_sql("schema_snapshot")} AS schema_text
    FROM schema_registry ORDER BY snapshot_at DESC)
SELECT model_name, b.snapshot_at AS baseline_at, b.schema_text AS baseline_schema,
    l.snapshot_at AS latest_at, l.schema_text AS latest_schema
FROM (FROM newest WHERE is_baseline) b FULL JOIN (FROM newest WHERE NOT is_baseline) l USING (model_name)"""

SCHEMA_DRIFT = f"WITH {DRIFT} FROM drift"

LIKELY_COLUMN_RENAMES = f"""
WITH {DRIFT},
placed AS (
    SELECT model_name, snapshot_at, generate_subscripts(schema_snapshot, 1)::INT AS ordinal_position,
        unnest(schema_snapshot, recursive := true)
    FROM snapshots),
anchored AS (
    SELECT p.*, change_type,
        arg_max(p.column_name, ordinal_position) FILTER (change_type IS NULL) OVER earlier AS anchor,
        ordinal_position - coalesce(max(ordinal_position) FILTER (change_type IS NULL) OVER earlier, 0) AS steps
    FROM placed p JOIN compared c ON c.model_name = p.model_name AND snapshot_at IN (c.before_at, c.after_at)
    LEFT JOIN drift d ON d.model_name = p.model_name AND d.column_name = p.column_name AND change_type != 'type_changed'
    WINDOW earlier AS (PARTITION BY p.model_name, snapshot_at ORDER BY ordinal_position)),
candidates AS (
    SELECT model_name, a.ordinal_position, d.column_name AS old_name, a.column_name AS new_name, data_type,
        [least(levenshtein(old_name, new_name) / greatest(length(old_name), length(new_name)), 0.5),
            abs(d.steps - a.steps), d.steps, a.steps] AS cost
    FROM anchored d JOIN anchored a USING (model_name, data_type)
    WHERE d.change_type = 'column_dropped' AND a.change_type = 'column_added'
        AND d.anchor IS NOT DISTINCT FROM a.anchor)
SELECT * EXCLUDE (cost) FROM candidates
QUALIFY cost = min(cost) OVER (PARTITION BY model_name, old_name)
    AND cost = min(cost) OVER (PARTITION BY model_name, new_name)"""

SCHEMA_CHANGE_TIMELINE = f"""
WITH {SNAPSHOT_COLUMNS},
compared AS (
    SELECT model_name, lag(snapshot_at) OVER (PARTITION BY model_name ORDER BY snapshot_at) before_at,
        snapshot_at AS after_at
    FROM snapshots),
{SCHEMA_CHANGES}
SELECT model_name, after_at AS snapshot_at, column_name, before_at AS previous_snapshot_at,
    change_type, from_type, to_type, severity
FROM schema_changes"""

SCHEMA_ACTIVITY_BY_DAY = """
SELECT snapshot_at::DATE AS snapshot_date, count(*) AS snapshot_count,
    count(*) FILTER (is_baseline) AS baseline_count, count(DISTINCT model_name) AS model_count
FROM (SELECT DISTINCT * FROM schema_registry) GROUP BY 1"""
