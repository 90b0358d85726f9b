"""DuckDB reference SQL for the constraint queries."""

from wardhouse.plans.inputs_sql import (
    EXTRACTED_KEYS,
    DEDUPLICATED_SOURCES,
    MODELS,
    TABLE_NAMES,
    day,
)

SOURCE_ROW_VIOLATIONS = f"""
WITH tested AS (
    SELECT 'customer' AS table_name, row_id, extract_date, 'not_null' AS check_name,
        'c_custkey' AS column_name, c_custkey IS NULL AS failed FROM src_customer
    UNION ALL SELECT 'supplier', row_id, extract_date, 'not_null', 's_suppkey', s_suppkey IS NULL
    FROM src_supplier
    UNION ALL SELECT 'part', row_id, extract_date, 'not_null', 'p_partkey', p_partkey IS NULL
    FROM src_part
    UNION ALL SELECT 'orders', row_id, extract_date, 'not_null', unnest(['o_orderkey', 'o_custkey']),
        unnest([o_orderkey, o_custkey]) IS NULL FROM src_orders
    UNION ALL SELECT 'orders', row_id, extract_date, 'nonnegative', 'o_totalprice', o_totalprice < 0
    FROM src_orders
    UNION ALL SELECT 'lineitem', row_id, extract_date, 'not_null',
        unnest(['l_orderkey', 'l_partkey', 'l_suppkey', 'l_linenumber']),
        unnest([l_orderkey, l_partkey, l_suppkey, l_linenumber]) IS NULL FROM src_lineitem
    UNION ALL SELECT 'lineitem', row_id, extract_date, 'nonnegative',
        unnest(['l_quantity', 'l_extendedprice', 'l_discount', 'l_tax']),
        unnest([l_quantity, l_extendedprice, l_discount, l_tax]) < 0 FROM src_lineitem
    UNION ALL SELECT 'lineitem', row_id, extract_date, 'date_order', 'l_receiptdate',
        {day("l_receiptdate")} < {day("l_shipdate")} FROM src_lineitem)
SELECT table_name, row_id, check_name, column_name, extract_date FROM tested WHERE failed"""

_DAILY_ORPHANS = """
orphans AS (
    SELECT extract_date, 'orders' AS table_name, 'o_custkey' AS column_name, o_custkey AS missing
    FROM src_orders c ANTI JOIN src_customer p ON o_custkey = c_custkey AND c.extract_date = p.extract_date
    UNION ALL SELECT extract_date, 'lineitem', 'l_orderkey', l_orderkey FROM src_lineitem c
    ANTI JOIN src_orders p ON l_orderkey = o_orderkey AND c.extract_date = p.extract_date
    UNION ALL SELECT extract_date, 'lineitem', 'l_partkey', l_partkey FROM src_lineitem c
    ANTI JOIN src_part p ON l_partkey = p_partkey AND c.extract_date = p.extract_date
    UNION ALL SELECT extract_date, 'lineitem', 'l_suppkey', l_suppkey FROM src_lineitem c
    ANTI JOIN src_supplier p ON l_suppkey = s_suppkey AND c.extract_date = p.extract_date)"""

SOURCE_VALIDATION = f"""
WITH {EXTRACTED_KEYS}, {_DAILY_ORPHANS},
checks AS (
    SELECT table_name, check_name, unnest(checked) AS column_name FROM (VALUES
        ('customer', 'duplicate_key', ['c_custkey']), ('customer', 'not_null', ['c_custkey']),
        ('supplier', 'duplicate_key', ['s_suppkey']), ('supplier', 'not_null', ['s_suppkey']),
        ('part', 'duplicate_key', ['p_partkey']), ('part', 'not_null', ['p_partkey']),
        ('orders', 'duplicate_key', ['o_orderkey']),
        ('orders', 'not_null', ['o_orderkey', 'o_custkey']),
        ('orders', 'foreign_key', ['o_custkey']), ('orders', 'nonnegative', ['o_totalprice']),
        ('lineitem', 'duplicate_key', ['l_orderkey,l_linenumber']),
        ('lineitem', 'not_null', ['l_orderkey', 'l_partkey', 'l_suppkey', 'l_linenumber']),
        ('lineitem', 'foreign_key', ['l_orderkey', 'l_partkey', 'l_suppkey']),
        ('lineitem', 'nonnegative', ['l_quantity', 'l_extendedprice', 'l_discount', 'l_tax']),
        ('lineitem', 'date_order', ['l_receiptdate'])) listed(table_name, check_name, checked)),
whole_keys AS (
    SELECT extract_date, table_name, concat(key_value) AS whole_key FROM extracted
    WHERE table_name != 'lineitem'
    UNION ALL SELECT extract_date, 'lineitem', concat(l_orderkey, '/', l_linenumber) FROM src_lineitem),
sizes AS (
    SELECT extract_date, table_name, count(*) AS size, count(*) - count(DISTINCT whole_key) AS surplus
    FROM whole_keys GROUP BY ALL),
failures AS (
    SELECT extract_date, table_name, check_name, column_name, count(*) AS failed
    FROM ({SOURCE_ROW_VIOLATIONS}) GROUP BY ALL
    UNION ALL SELECT extract_date, table_name, 'foreign_key', column_name, count(DISTINCT missing)
    FROM orphans GROUP BY ALL),
results AS (
    SELECT extract_date, table_name, check_name, column_name,
        coalesce(if(check_name = 'duplicate_key', surplus, failed), 0) AS violations,
        coalesce(size, 0) AS row_count
    FROM (SELECT DISTINCT extract_date, checks.* FROM sizes, checks)
    LEFT JOIN sizes USING (extract_date, table_name)
    LEFT JOIN failures USING (extract_date, table_name, check_name, column_name))
SELECT *, if(max(violations) OVER (PARTITION BY extract_date) > 0, 'FAILED', 'PASSED') extract_status
FROM results"""

REPEATED_KEYS = """
WITH versions AS (
    SELECT 'customer' AS table_name, extract_date, c_custkey::VARCHAR AS key_value, to_json(t) AS body
    FROM (SELECT * EXCLUDE (row_id) FROM src_customer) t
    UNION ALL SELECT 'supplier', extract_date, s_suppkey::VARCHAR, to_json(t)
    FROM (SELECT * EXCLUDE (row_id) FROM src_supplier) t
    UNION ALL SELECT 'part', extract_date, p_partkey::VARCHAR, to_json(t)
    FROM (SELECT * EXCLUDE (row_id) FROM src_part) t
    UNION ALL SELECT 'orders', extract_date, o_orderkey::VARCHAR, to_json(t)
    FROM (SELECT * EXCLUDE (row_id) FROM src_orders) t
    UNION ALL SELECT 'lineitem', extract_date, l_orderkey || '/' || l_linenumber, to_json(t)
    FROM (SELECT * EXCLUDE (row_id) FROM src_lineitem) t)
SELECT table_name, extract_date, key_value, count(*) AS row_count, count(DISTINCT body) version_count
FROM versions WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

ORPHAN_KEY_VALUES = f"""
WITH {_DAILY_ORPHANS}
SELECT extract_date, column_name, count(DISTINCT missing) AS missing_values, count(*) AS affected_rows,
    array_to_string(list_sort(list(DISTINCT missing))[1:10], ',') AS sample_keys
FROM orphans WHERE missing IS NOT NULL GROUP BY ALL"""

ORPHAN_ROWS = f"""
WITH {DEDUPLICATED_SOURCES},
unmatched AS (
    SELECT 'orders' AS table_name, row_id, 'o_custkey' AS column_name, o_custkey AS missing_key
    FROM orders_rows ANTI JOIN src_customer ON o_custkey = c_custkey
    UNION ALL SELECT 'lineitem', row_id, 'l_orderkey', l_orderkey
    FROM lineitem_rows ANTI JOIN src_orders ON l_orderkey = o_orderkey
    UNION ALL SELECT 'lineitem', row_id, 'l_partkey', l_partkey
    FROM lineitem_rows ANTI JOIN src_part ON l_partkey = p_partkey
    UNION ALL SELECT 'lineitem', row_id, 'l_suppkey', l_suppkey
    FROM lineitem_rows ANTI JOIN src_supplier ON l_suppkey = s_suppkey)
FROM unmatched WHERE missing_key IS NOT NULL"""

VANISHED_KEYS = f"""
WITH {EXTRACTED_KEYS},
newest AS (FROM extracted QUALIFY extract_date = max(extract_date) OVER (PARTITION BY table_name))
SELECT table_name, key_value::BIGINT AS key_value, min(extract_date) AS first_seen,
    max(extract_date) AS last_seen
FROM extracted ANTI JOIN newest USING (table_name, key_value)
WHERE table_name IN ('customer', 'supplier', 'part') AND key_value IS NOT NULL GROUP BY 1, 2"""

ROW_COUNT_RECONCILIATION = f"""
WITH {EXTRACTED_KEYS},
counted AS (
    SELECT g.extract_date, g.table_name, count(e.table_name) AS actual_rows,
        count(DISTINCT key_value) AS key_count
    FROM (SELECT DISTINCT extract_date, unnest({list(TABLE_NAMES)}) AS table_name FROM extracted) g
    LEFT JOIN extracted e ON e.extract_date = g.extract_date AND e.table_name = g.table_name
    GROUP BY ALL)
SELECT c.extract_date, c.table_name, c.actual_rows,
    if(c.table_name = 'lineitem', 2 * o.actual_rows, c.key_count) AS expected_min,
    if(c.table_name = 'lineitem', 4 * o.actual_rows, c.key_count) AS expected_max,
    c.actual_rows BETWEEN expected_min AND expected_max AS passed
FROM counted c JOIN counted o ON o.extract_date = c.extract_date AND o.table_name = 'orders'"""

_UNACCEPTED_SEGMENTS = """
SELECT market_segment, count(*) AS row_count FROM dim_customer
WHERE market_segment NOT IN ('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'MACHINERY', 'HOUSEHOLD')
GROUP BY ALL"""
_NEGATIVE_PRICE_LINES = (
    "FROM fact_lineitem WHERE least(extended_price, discount, tax) < 0"
)

UNACCEPTED_SEGMENTS = f"WITH {MODELS} {_UNACCEPTED_SEGMENTS}"
NEGATIVE_PRICE_LINES = f"WITH {MODELS} {_NEGATIVE_PRICE_LINES}"

MART_TESTS = f"""
WITH {MODELS},
mart_keys AS (
    SELECT 'dim_customer' AS model_name, customer_key AS key_value FROM dim_customer
    UNION ALL SELECT 'dim_supplier', supplier_key FROM dim_supplier
    UNION ALL SELECT 'dim_part', part_key FROM dim_part
    UNION ALL SELECT 'fact_orders', order_key FROM fact_orders),
keyed(model_name, column_name) AS (VALUES ('dim_customer', 'customer_key'),
    ('dim_supplier', 'supplier_key'), ('dim_part', 'part_key'), ('fact_orders', 'order_key')),
key_counts AS (
    FROM keyed LEFT JOIN (SELECT *, count(*) AS copies FROM mart_keys GROUP BY ALL) USING (model_name)),
tests(model_name, column_name, test_name, failures) AS (
    SELECT model_name, column_name, 'unique', count(key_value) FILTER (copies > 1)
    FROM key_counts GROUP BY ALL
    UNION ALL SELECT model_name, column_name, 'not_null',
        coalesce(sum(copies) FILTER (key_value IS NULL), 0)::BIGINT FROM key_counts GROUP BY ALL
    UNION ALL SELECT 'fact_orders', 'customer_key', 'not_null', count(*) - count(customer_key)
    FROM fact_orders
    UNION ALL SELECT 'fact_lineitem', 'order_key', 'not_null', count(*) - count(order_key)
    FROM fact_lineitem
    UNION ALL SELECT 'fact_orders', 'customer_key', 'relationships', count(customer_key)
    FROM fact_orders ANTI JOIN dim_customer USING (customer_key)
    UNION ALL SELECT 'fact_lineitem', 'part_key', 'relationships', count(part_key)
    FROM fact_lineitem ANTI JOIN dim_part USING (part_key)
    UNION ALL SELECT 'dim_customer', 'market_segment', 'accepted_values', count(*)
    FROM ({_UNACCEPTED_SEGMENTS})
    UNION ALL SELECT 'fact_lineitem', 'extended_price', 'no_negative_prices', count(*)
    {_NEGATIVE_PRICE_LINES}
    UNION ALL SELECT 'fact_orders', 'order_key', 'orders_have_lines', count(*)
    FROM fact_orders ANTI JOIN fact_lineitem USING (order_key))
SELECT *, failures = 0 AS passed FROM tests"""

ORDERS_WITHOUT_LINES = f"""
WITH {MODELS}
SELECT order_key, customer_key,
    (SELECT count(*) FROM stg_lineitem l WHERE l.order_key = o.order_key) AS dropped_lines
FROM fact_orders o ANTI JOIN fact_lineitem USING (order_key)"""

FACT_JOIN_LOSS = f"""
WITH {DEDUPLICATED_SOURCES},
outcomes AS (
    SELECT 'fact_orders' AS fact_name, o_totalprice AS price, CASE
        WHEN o_custkey IS NULL THEN 'null_customer'
        WHEN NOT EXISTS (FROM src_customer WHERE c_custkey = o_custkey) THEN 'unknown_customer'
        ELSE 'kept' END AS outcome
    FROM orders_rows
    UNION ALL SELECT 'fact_lineitem', l_extendedprice, CASE
        WHEN l_partkey IS NULL THEN 'null_part'
        WHEN NOT EXISTS (FROM src_part WHERE p_partkey = l_partkey) THEN 'unknown_part'
        WHEN l_suppkey IS NULL THEN 'null_supplier'
        WHEN NOT EXISTS (FROM src_supplier WHERE s_suppkey = l_suppkey) THEN 'unknown_supplier'
        ELSE 'kept' END
    FROM lineitem_rows)
SELECT fact_name, outcome, count(*) AS row_count, coalesce(sum(price), 0)::DECIMAL(38, 2) AS amount,
    count(*) / sum(count(*)) OVER (PARTITION BY fact_name) AS row_share
FROM outcomes GROUP BY fact_name, outcome"""

ORDER_TOTAL_RECONCILIATION = f"""
WITH {MODELS},
totals AS (
    SELECT order_key, total_price, count(*) AS line_count,
        coalesce(sum(extended_price), 0)::DECIMAL(38, 2) AS line_total
    FROM stg_orders JOIN stg_lineitem USING (order_key) GROUP BY ALL)
SELECT *, total_price - line_total AS difference FROM totals
WHERE total_price IS DISTINCT FROM line_total"""

_ROW_COUNT_COLUMNS = ", ".join(
    f"max(row_count) FILTER (table_name = '{t}') AS {t}_rows" for t in TABLE_NAMES
)

VALIDATION_REPORT = f"""
WITH worded AS (
    SELECT *, table_name || '.' || column_name || ': ' || violations || ' ' || CASE check_name
        WHEN 'duplicate_key' THEN 'rows repeat a key' WHEN 'not_null' THEN 'values are missing'
        WHEN 'foreign_key' THEN 'distinct values have no parent row, such as ' || sample_keys
        WHEN 'nonnegative' THEN 'values are negative' ELSE 'dates are out of order' END AS message
    FROM ({SOURCE_VALIDATION}) LEFT JOIN ({ORPHAN_KEY_VALUES}) USING (extract_date, column_name))
SELECT extract_date, extract_status AS status, {_ROW_COUNT_COLUMNS},
    (count(*) FILTER (violations > 0))::INT AS error_count,
    coalesce(string_agg(message, '; ' ORDER BY message) FILTER (violations > 0), '') AS errors
FROM worded GROUP BY extract_date, extract_status"""
