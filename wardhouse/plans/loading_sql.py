"""DuckDB reference SQL for the loading queries."""

from wardhouse.plans.inputs_sql import (
    EXTRACTED_KEYS,
    DEDUPLICATED_SOURCES,
    TABLE_NAMES,
    day,
    union_all_sql,
)

RAW_LAYER_LOAD = f"""
WITH {EXTRACTED_KEYS},
dated AS (
    SELECT *, min(extract_date) OVER (PARTITION BY table_name, key_value) AS first_date FROM extracted),
counted AS (
    SELECT table_name, extract_date, count(*) AS extracted_rows,
        count(*) - count(key_value) + count(DISTINCT key_value) FILTER (extract_date = first_date)
            AS inserted_rows,
        count(DISTINCT key_value) FILTER (extract_date > first_date) AS updated_rows,
        count(key_value) - count(DISTINCT key_value) AS superseded_rows
    FROM dated GROUP BY ALL)
SELECT *, (sum(inserted_rows) OVER (PARTITION BY table_name ORDER BY extract_date))::BIGINT rows_after
FROM counted"""

RAW_LOAD_RESTART = f"""
WITH {DEDUPLICATED_SOURCES}
SELECT * EXCLUDE (row_id, extract_date) REPLACE ({day("o_orderdate")} AS o_orderdate),
    coalesce((SELECT min(s.extract_date) FROM src_orders s WHERE s.o_orderkey = r.o_orderkey),
        extract_date)::TIMESTAMP AS _loaded_at,
    'postgres' AS _source
FROM orders_rows r"""

RAW_LINEITEM_UPSERT = f"""
WITH {DEDUPLICATED_SOURCES},
dated AS (
    SELECT *, (SELECT max(extract_date) FROM src_lineitem) AS newest, coalesce((
        SELECT min(s.extract_date) FROM src_lineitem s
        WHERE s.l_orderkey = r.l_orderkey AND s.l_linenumber = r.l_linenumber), extract_date) first_date
    FROM lineitem_rows r)
SELECT l_orderkey, l_partkey, l_suppkey AS l_supplierkey, l_linenumber, l_quantity, l_extendedprice,
    l_discount, l_tax, l_returnflag, l_linestatus, {day("l_shipdate")} AS l_shipdate,
    {day("l_commitdate")} AS l_commitdate, {day("l_receiptdate")} AS l_receiptdate, l_shipinstruct,
    l_shipmode, l_comment, first_date::TIMESTAMP AS _loaded_at, 'postgres' AS _source,
    CASE WHEN first_date = newest THEN 'inserted' WHEN extract_date = newest THEN 'updated'
        ELSE 'untouched' END AS merge_action
FROM dated"""

LATE_EXTRACT_LOAD = f"""
WITH {DEDUPLICATED_SOURCES},
deliveries AS (
    SELECT l_orderkey, l_linenumber, bool_or(extract_date = DATE '2025-03-29') AS came_late,
        min(extract_date) FILTER (extract_date != DATE '2025-03-29') AS first_on_time
    FROM src_lineitem GROUP BY ALL)
SELECT l_orderkey, l_partkey, l_suppkey AS l_supplierkey, l_linenumber, l_quantity, l_extendedprice,
    l_discount, l_tax, l_returnflag, l_linestatus, {day("l_shipdate")} AS l_shipdate,
    {day("l_commitdate")} AS l_commitdate, {day("l_receiptdate")} AS l_receiptdate, l_shipinstruct,
    l_shipmode, l_comment, coalesce(first_on_time, extract_date)::TIMESTAMP AS _loaded_at, 'postgres' AS _source,
    CASE WHEN extract_date = DATE '2025-03-29' THEN if(first_on_time IS NULL, 'inserted', 'updated')
        WHEN came_late THEN 'kept_newer' ELSE 'untouched' END AS late_action
FROM lineitem_rows LEFT JOIN deliveries USING (l_orderkey, l_linenumber)"""


def _load_outcomes_sql(
    table: str,
    key_columns: list[str],
    foreign_keys: dict[str, str],
    extra_checks: str = "",
) -> str:
    """Return CTEs for each row's load outcome (`<table>_outcomes`) and each key's first load date (`<table>_keys`)."""
    parent_joins = " ".join(
        f"LEFT JOIN {parent}_keys ON {parent}_keys.value = {column}"
        for parent, column in foreign_keys.items()
    )
    orphan_clauses = {
        parent: f"WHEN ({parent}_keys.since <= extract_date) IS NOT TRUE THEN"
        for parent in foreign_keys
    }
    return f"""
{table}_faults AS (
    SELECT s.*, CASE WHEN {" OR ".join(f"{column} IS NULL" for column in [*key_columns, *foreign_keys.values()])} THEN 'null_key'
        WHEN row_id < max(row_id) OVER (PARTITION BY extract_date, {", ".join(key_columns)}) THEN 'superseded' {extra_checks}
        {" ".join(f"{orphan_clauses[parent]} 'missing_{parent.removesuffix('s')}'" for parent in foreign_keys)} END AS fault,
        CASE WHEN fault NOT LIKE 'missing%' THEN NULL
        {" ".join(f"{orphan_clauses[parent]} {foreign_keys[parent]}" for parent in foreign_keys)} END missing
    FROM src_{table} s {parent_joins}),
{table}_keys AS (
    SELECT {key_columns[0]} AS value, min(extract_date) AS since FROM {table}_faults WHERE fault IS NULL GROUP BY 1),
{table}_outcomes AS (
    SELECT '{table}' AS table_name, extract_date, missing, coalesce(fault, if(extract_date =
        min(extract_date) FILTER (fault IS NULL) OVER (PARTITION BY {", ".join(key_columns)}),
        'inserted', 'updated')) AS outcome
    FROM {table}_faults)"""


_LINE_CHECKS = f"""WHEN least(l_quantity, l_extendedprice, l_discount, l_tax) < 0 THEN 'negative_amount'
    WHEN {day("l_receiptdate")} < {day("l_shipdate")} THEN 'date_order'"""
_LINE_PARENTS = {"orders": "l_orderkey", "part": "l_partkey", "supplier": "l_suppkey"}

QUARANTINED_LOAD = f"""
WITH {_load_outcomes_sql("customer", ["c_custkey"], {})},
{_load_outcomes_sql("supplier", ["s_suppkey"], {})},
{_load_outcomes_sql("part", ["p_partkey"], {})},
{_load_outcomes_sql("orders", ["o_orderkey"], {"customer": "o_custkey"}, "WHEN o_totalprice < 0 THEN 'negative_amount'")},
{_load_outcomes_sql("lineitem", ["l_orderkey", "l_linenumber"], _LINE_PARENTS, _LINE_CHECKS)}
SELECT table_name, extract_date, outcome, count(*) AS row_count,
    if(outcome LIKE 'missing%', array_to_string(list_sort(list(DISTINCT missing))[1:10], ','), NULL) AS sample_keys
FROM ({union_all_sql(TABLE_NAMES, "FROM $name_outcomes")}) GROUP BY table_name, extract_date, outcome"""

STAGED_TEXT_LANDING = """
SELECT row_id::VARCHAR AS row_id, extract_date::VARCHAR AS extract_date,
    c_custkey::VARCHAR AS c_custkey, c_name, c_address, c_nationkey::VARCHAR AS c_nationkey, c_phone,
    c_acctbal::VARCHAR AS c_accountbalance, c_mktsegment AS c_marketsegment, c_comment,
    extract_date::VARCHAR || ' 00:00:00' AS _loaded_at, 'postgres' AS _source
FROM src_customer"""

CAST_REJECTS = f"""
WITH dates AS (
    SELECT 'orders' AS table_name, row_id, 'o_orderdate' AS column_name, extract_date,
        o_orderdate AS bad_value
    FROM src_orders
    UNION ALL
    SELECT 'lineitem', row_id, unnest(['l_shipdate', 'l_commitdate', 'l_receiptdate']), extract_date,
        unnest([l_shipdate, l_commitdate, l_receiptdate])
    FROM src_lineitem)
FROM dates WHERE bad_value IS NOT NULL AND {day("bad_value")} IS NULL"""

LOAD_AUDIT = f"""
WITH {EXTRACTED_KEYS},
loaded AS (
    SELECT table_name, min(extract_date) AS loaded_on FROM extracted WHERE key_value IS NOT NULL
    GROUP BY table_name, key_value
    UNION ALL SELECT table_name, extract_date FROM extracted WHERE key_value IS NULL),
marked AS (SELECT *, loaded_on = max(loaded_on) OVER (PARTITION BY table_name) AS newest FROM loaded)
SELECT table_name, count(loaded_on) AS row_count, max(loaded_on)::TIMESTAMP AS newest_loaded_at,
    count(*) FILTER (newest) AS newest_rows
FROM (SELECT unnest({list(TABLE_NAMES)}) AS table_name) LEFT JOIN marked USING (table_name)
GROUP BY table_name"""
