"""Reconciliation reports and business rollups over the extracts, the raw layer and the models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardhouse.operators.checks import Tables
from wardhouse.operators.keyed import skew_join, union_with_source_name
from wardhouse.warehouse.models import MARTS
from wardhouse.warehouse.rules import LINES_PER_ORDER_RANGE
from wardhouse.warehouse.tables import LINEITEM, SOURCE_TABLES

FACT_AMOUNT_COLUMNS = {"fact_orders": "total_price", "fact_lineitem": "extended_price"}


def build_load_audit(raw_tables: Tables) -> DataFrame:
    """Return each raw table's total row count, latest load timestamp and latest load row count."""
    audits = {
        table_name: df.groupBy("_LOADED_AT")
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) AS row_count",
            "max(_LOADED_AT) AS newest_loaded_at",
            "coalesce(max_by(count, _LOADED_AT), 0) AS newest_rows",
        )
        for table_name, df in raw_tables.items()
    }
    return union_with_source_name(audits, "table_name")


def reconcile_row_counts(extracts: Tables) -> DataFrame:
    """Compare the actual row count with the expected range for each extract date and table.

    The expected line item count is proportional to that day's order count. All other tables
    are expected to have one row per distinct key.
    """
    counts_by_table, stack_rows = {}, []
    for table in SOURCE_TABLES:
        key_count_sql = (
            "0L" if table is LINEITEM else f"count(DISTINCT {', '.join(table.key)})"
        )
        counts_by_table[table.name] = (
            extracts[table.name]
            .groupBy("extract_date")
            .agg(expr(f"struct(count(*) AS size, {key_count_sql} AS keys) AS counts"))
        )
        if table is LINEITEM:
            bounds = [
                f"{factor} * seen['orders'].size" for factor in LINES_PER_ORDER_RANGE
            ]
        else:
            bounds = [f"seen['{table.name}'].keys"] * 2
        stack_rows.append(
            f"'{table.name}', seen['{table.name}'].size, {', '.join(bounds)}"
        )
    stack_columns = "table_name, actual_rows, expected_min, expected_max"
    return (
        union_with_source_name(counts_by_table, "table_name")
        .groupBy("extract_date")
        .agg(expr("map_from_entries(collect_list((table_name, counts))) AS seen"))
        .selectExpr(
            "extract_date",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({stack_columns})",
        )
        .fillna(0)
        .selectExpr("*", "actual_rows BETWEEN expected_min AND expected_max AS passed")
    )


def add_join_outcome(models: Tables, fact_name: str) -> DataFrame:
    """Return a fact's staging rows with their dimension join `outcome`: `kept` or a drop reason."""
    mart = MARTS[fact_name]
    df, when_clauses = models[mart.staging_model], []
    for dimension, join_key in mart.dimensions:
        entity = dimension.removeprefix("dim_")
        dim_keys_df = models[dimension].selectExpr(join_key, f"true AS has_{entity}")
        df = skew_join(df, dim_keys_df, [join_key], "left")
        when_clauses.append(f"WHEN {join_key} IS NULL THEN 'null_{entity}'")
        when_clauses.append(f"WHEN has_{entity} IS NULL THEN 'unknown_{entity}'")
    return df.selectExpr(
        *models[mart.staging_model].columns,
        f"CASE {' '.join(when_clauses)} ELSE 'kept' END AS outcome",
    )


def summarize_join_loss(models: Tables) -> DataFrame:
    """Return the staging row count, total amount and row share for each fact and join outcome."""
    outcomes_by_fact = {
        fact_name: add_join_outcome(models, fact_name).selectExpr(
            "outcome", f"{amount_column} AS amount"
        )
        for fact_name, amount_column in FACT_AMOUNT_COLUMNS.items()
    }
    return (
        union_with_source_name(outcomes_by_fact, "fact_name")
        .groupBy("fact_name", "outcome")
        .agg(
            expr("count(*) AS row_count"),
            expr(f"{_build_decimal_sum_sql('amount')} AS amount"),
        )
        .selectExpr(
            "*", "row_count / sum(row_count) OVER (PARTITION BY fact_name) AS row_share"
        )
    )


def find_orders_without_lines(models: Tables) -> DataFrame:
    """Return fact orders with no fact line items, and the number dropped by dimension joins."""
    lines_by_order = add_join_outcome(models, "fact_lineitem").groupBy("order_key")
    line_counts_df = lines_by_order.agg(
        expr("count(*) AS lines"), expr("any(outcome = 'kept') AS has_line")
    )
    return (
        skew_join(models["fact_orders"], line_counts_df, ["order_key"], "left")
        .filter("has_line IS NOT TRUE")
        .selectExpr("order_key", "customer_key", "coalesce(lines, 0) AS dropped_lines")
    )


def reconcile_order_totals(models: Tables) -> DataFrame:
    """Return orders whose `total_price` is null or differs from the sum of their line items.

    Orders without line items are excluded.
    """
    lines_by_order = models["stg_lineitem"].groupBy("order_key")
    line_totals_df = lines_by_order.agg(
        expr("count(*) AS line_count"),
        expr(f"{_build_decimal_sum_sql('extended_price')} AS line_total"),
    )
    return (
        models["stg_orders"]
        .select("order_key", "total_price")
        .join(line_totals_df, "order_key")
        .selectExpr("*", "total_price - line_total AS difference")
        .filter("NOT difference <=> 0")
    )


def compute_revenue_by_segment(models: Tables) -> DataFrame:
    """Aggregate order count, line item count and revenue by market segment and order month.

    Line items are pre-aggregated by order before joining to orders and customers. This reduces
    the input to both joins and avoids a distinct count of orders.
    """
    lines_by_order = models["fact_lineitem"].groupBy("order_key")
    order_revenue_df = lines_by_order.agg(
        expr("count(*) AS lines"),
        expr("sum(extended_price) AS gross"),
        expr("sum(extended_price * (1 - coalesce(discount, 0))) AS net"),
    )
    orders_df = models["stg_orders"].join(order_revenue_df, "order_key")
    segments_df = models["dim_customer"].select("customer_key", "market_segment")
    return (
        skew_join(orders_df, segments_df, ["customer_key"])
        .groupBy("market_segment", expr("trunc(order_date, 'month') AS order_month"))
        .agg(
            expr("count(*) AS order_count"),
            expr("sum(lines) AS line_count"),
            expr(f"{_build_decimal_sum_sql('gross')} AS gross_revenue"),
            expr(f"{_build_decimal_sum_sql('net', scale=4)} AS net_revenue"),
        )
    )


def _build_decimal_sum_sql(column: str, scale: int = 2) -> str:
    return f"CAST(coalesce(sum({column}), 0) AS decimal(38,{scale}))"
