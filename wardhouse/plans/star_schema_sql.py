"""DuckDB reference SQL for the star schema queries."""

from wardhouse.plans.inputs_sql import MODEL_NAMES, MODELS, union_all_sql

STG_CUSTOMER = f"WITH {MODELS} FROM stg_customer"
STG_SUPPLIER = f"WITH {MODELS} FROM stg_supplier"
STG_PART = f"WITH {MODELS} FROM stg_part"
STG_ORDERS = f"WITH {MODELS} FROM stg_orders"
STG_LINEITEM = f"WITH {MODELS} FROM stg_lineitem"
DIM_CUSTOMER = f"WITH {MODELS} FROM dim_customer"
DIM_SUPPLIER = f"WITH {MODELS} FROM dim_supplier"
DIM_PART = f"WITH {MODELS} FROM dim_part"
FACT_ORDERS = f"WITH {MODELS} FROM fact_orders"
FACT_LINEITEM = f"WITH {MODELS} FROM fact_lineitem"

_MODEL_SUMMARY = """
SELECT '$name' AS model_name, if(starts_with('$name', 'stg_'), 'view', 'table') AS materialization,
    (SELECT count(*) FROM $name) AS row_count,
    array_to_string(json_keys(to_json(layout)), ',') AS column_names
FROM (SELECT m.* FROM (SELECT 1) LEFT JOIN $name m ON false) layout"""

WAREHOUSE_BUILD = f"WITH {MODELS} {union_all_sql(MODEL_NAMES, _MODEL_SUMMARY)}"

FACT_LINEITEM_NARROW_SOURCE = """
SELECT l_orderkey AS order_key, l_partkey AS part_key, l_suppkey AS supplier_key,
    l_linenumber AS line_number, l_quantity AS quantity, l_extendedprice AS extended_price,
    l_discount AS discount, l_tax AS tax, l_returnflag AS return_flag, l_linestatus AS line_status,
    l_shipdate AS ship_date
FROM lineitem
WHERE l_partkey IN (SELECT p_partkey FROM part) AND l_suppkey IN (SELECT s_suppkey FROM supplier)"""

SUPPLIER_HISTORY = """
WITH daily AS (
    FROM src_supplier WHERE s_suppkey IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY s_suppkey, extract_date)),
opened AS (
    FROM daily WINDOW days AS (PARTITION BY s_suppkey ORDER BY extract_date)
    QUALIFY lag(row_id) OVER days IS NULL OR s_acctbal IS DISTINCT FROM lag(s_acctbal) OVER days
        OR s_address IS DISTINCT FROM lag(s_address) OVER days
        OR s_phone IS DISTINCT FROM lag(s_phone) OVER days)
SELECT s_suppkey AS supplier_key, s_name AS supplier_name, s_address AS address,
    s_nationkey AS nation_key, s_phone AS phone, s_acctbal AS account_balance,
    extract_date::TIMESTAMP AS valid_from,
    lead(extract_date::TIMESTAMP) OVER (PARTITION BY s_suppkey ORDER BY extract_date) AS valid_to
FROM opened"""

PART_HISTORY = """
WITH daily AS (
    FROM src_part WHERE p_partkey IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY p_partkey, extract_date)),
opened AS (
    FROM daily WINDOW days AS (PARTITION BY p_partkey ORDER BY extract_date)
    QUALIFY lag(row_id) OVER days IS NULL OR p_brand IS DISTINCT FROM lag(p_brand) OVER days
        OR p_retailprice IS DISTINCT FROM lag(p_retailprice) OVER days
        OR p_type IS DISTINCT FROM lag(p_type) OVER days)
SELECT p_partkey AS part_key, p_name AS part_name, p_mfgr AS manufacturer, p_brand AS brand,
    p_type AS part_type, p_size AS part_size, p_container AS container, p_retailprice AS retail_price,
    extract_date::TIMESTAMP AS valid_from,
    lead(extract_date::TIMESTAMP) OVER (PARTITION BY p_partkey ORDER BY extract_date) AS valid_to
FROM opened"""

LINES_WITH_PART_VERSION = f"""
SELECT row_id, extract_date, l_partkey AS part_key, valid_from, valid_to, brand, part_type, retail_price
FROM src_lineitem l ASOF LEFT JOIN ({PART_HISTORY}) h
    ON l.l_partkey = h.part_key AND l.extract_date::TIMESTAMP >= h.valid_from"""

REVENUE_BY_SEGMENT = f"""
WITH {MODELS}
SELECT market_segment, date_trunc('month', order_date)::DATE AS order_month,
    count(DISTINCT order_key) AS order_count, count(*) AS line_count,
    coalesce(sum(extended_price), 0)::DECIMAL(38, 2) AS gross_revenue,
    coalesce(sum(extended_price::DECIMAL(20, 2) * (1 - coalesce(discount, 0))), 0)::DECIMAL(38, 4)
        AS net_revenue
FROM fact_lineitem JOIN fact_orders USING (order_key) JOIN dim_customer USING (customer_key)
GROUP BY ALL"""
