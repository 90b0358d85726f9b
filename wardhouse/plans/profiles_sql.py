"""DuckDB reference SQL for the exact profiling queries."""

from wardhouse.plans.inputs_sql import MODEL_NAMES, MODELS, union_all_sql
from wardhouse.plans.profiles import PROFILED_TABLES

_NULLS_PER_COLUMN = """
SELECT '$name' AS table_name, unnest(json_keys(counts)) AS column_name,
    generate_subscripts(json_keys(counts), 1)::INT AS ordinal_position,
    (SELECT count(*) FROM $name) AS row_count,
    unnest(json_extract(counts, '$.*'))::BIGINT AS null_count
FROM (SELECT to_json(t) AS counts FROM (SELECT count(*) - count(COLUMNS(*)) FROM $name) t)"""

_NULL_RATE = "if(row_count = 0, 0, null_count / row_count) AS null_rate"

COLUMN_NULL_PROFILE = f"""
WITH {MODELS}
SELECT upper(table_name) AS model_name, upper(column_name) AS column_name, ordinal_position,
    row_count, null_count, {_NULL_RATE}
FROM ({union_all_sql(MODEL_NAMES, _NULLS_PER_COLUMN)})"""

ANY_TABLE_PROFILE = f"""
SELECT *, {_NULL_RATE}, row_number() OVER (PARTITION BY table_name
    ORDER BY ordinal_position = 1, null_count DESC, ordinal_position) = 1 AS is_worst
FROM ({union_all_sql(PROFILED_TABLES, _NULLS_PER_COLUMN)})"""

_NULLS_PER_EXTRACT = """
SELECT '$name' AS table_name, * FROM (
    UNPIVOT (
        SELECT extract_date, count(*) AS size, count(*) - count(COLUMNS(* EXCLUDE (row_id, extract_date)))
        FROM src_$name GROUP BY extract_date)
    ON COLUMNS(* EXCLUDE (extract_date, size)) INTO NAME column_name VALUE missing)"""

TABLE_VERSION_COMPARE = f"""
WITH versions AS ({union_all_sql(("customer", "supplier", "part"), _NULLS_PER_EXTRACT)})
SELECT b.table_name, b.extract_date, b.column_name, a.extract_date AS previous_date,
    a.size AS rows_before, b.size AS rows_after, a.size - b.size AS rows_lost,
    (a.size - b.size) / a.size AS lost_fraction, a.missing AS nulls_before, b.missing AS nulls_after,
    b.missing - a.missing AS new_nulls
FROM versions b ASOF JOIN versions a
    ON a.table_name = b.table_name AND a.column_name = b.column_name AND b.extract_date > a.extract_date"""
