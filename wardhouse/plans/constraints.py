"""Queries that validate the extracts and marts and identify the failing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from wardhouse.jobs.source_validation import validate_sources
from wardhouse.jobs.warehouse_build import write_marts
from wardhouse.operators import checks, history
from wardhouse.operators.keyed import union_all, union_with_source_name
from wardhouse.operators.upsert import deduplicate_by_key
from wardhouse.plans.inputs import Inputs
from wardhouse.session import materialize
from wardhouse.warehouse import reports, rules
from wardhouse.warehouse.rules import MART_TESTS, SOURCE_RULES
from wardhouse.warehouse.tables import (
    CUSTOMER,
    EXTRACT_SORT_COLUMNS,
    LINEITEM,
    ORDERS,
    PART,
    SOURCE_TABLES,
    SUPPLIER,
)


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 24 source checks on each day's extracts and return one row per day and check."""
    inputs = Inputs(spark, data_dir)
    return validate_sources(inputs.new_store(), inputs.extracts()).checks.drop(
        "sample_keys"
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's validation status, row counts and an error message per failed check."""
    inputs = Inputs(spark, data_dir)
    return validate_sources(inputs.new_store(), inputs.extracts()).reports.selectExpr(
        "extract_date",
        "status",
        *[
            f"row_counts['{table.name}'] AS {table.name}_rows"
            for table in SOURCE_TABLES
        ],
        "error_count",
        "array_join(errors, '; ') AS errors",
    )


def source_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows that fail not-null, non-negative or date-order checks."""
    violations_by_table = {
        name: checks.find_row_violations(
            df, SOURCE_RULES.row_checks[name], EXTRACT_SORT_COLUMNS
        )
        for name, df in Inputs(spark, data_dir).extracts().items()
    }
    return union_with_source_name(violations_by_table, "table_name").select(
        "table_name", "row_id", "check_name", "column_name", "extract_date"
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in each extract, with their row and distinct version counts."""
    inputs = Inputs(spark, data_dir)
    duplicates_by_table = {
        table.name: checks.find_duplicate_keys(
            inputs.extract(table).drop("row_id"), ["extract_date", *table.key]
        ).select(
            "extract_date",
            concat_ws("/", *table.key).alias("key_value"),
            "row_count",
            "version_count",
        )
        for table in SOURCE_TABLES
    }
    return union_with_source_name(duplicates_by_table, "table_name")


def orphan_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphan values per extract and foreign key, and list the ten smallest."""
    extracts = Inputs(spark, data_dir).extracts()
    orphans_df = checks.find_orphan_values(
        extracts, SOURCE_RULES.foreign_keys, "extract_date"
    )
    return checks.summarize_orphans(materialize(orphans_df), "extract_date").drop(
        "table_name"
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders and line items that reference a parent row that was never loaded."""
    extracts = Inputs(spark, data_dir).extracts()
    orphan_dfs = (
        checks.find_foreign_key_violations(
            deduplicate_by_key(
                extracts[table.name],
                table.key,
                EXTRACT_SORT_COLUMNS,
                row_id=EXTRACT_SORT_COLUMNS,
            ),
            [key for key in SOURCE_RULES.foreign_keys if key.table == table.name],
            extracts,
            keep=["row_id"],
        )
        for table in (ORDERS, LINEITEM)
    )
    return union_all(orphan_dfs).select(
        "table_name", "row_id", "column_name", "missing_key"
    )


def vanished_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer, supplier and part keys deleted from the source but still in the marts."""
    inputs = Inputs(spark, data_dir)
    deleted_keys_by_table = {
        table.name: history.find_deleted_keys(
            inputs.extract(table).withColumnRenamed(table.key[0], "key_value"),
            "key_value",
            "extract_date",
        )
        for table in (CUSTOMER, SUPPLIER, PART)
    }
    return union_with_source_name(deleted_keys_by_table, "table_name")


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each extract's row count with its expected range to detect truncated or inflated files."""
    return reports.reconcile_row_counts(Inputs(spark, data_dir).extracts())


def mart_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, run their 15 data tests and return one row per test."""
    inputs = Inputs(spark, data_dir)
    return checks.run_data_tests(
        write_marts(inputs.new_store(), inputs.models()), MART_TESTS
    )


def unaccepted_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market segments in the customer dimension that are not accepted values."""
    return rules.unaccepted_segments(Inputs(spark, data_dir).models())


def negative_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact line items with a negative price, discount or tax."""
    return rules.negative_price_lines(Inputs(spark, data_dir).models())


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact orders with no fact line items, and how many of their lines the build dropped."""
    return reports.find_orders_without_lines(Inputs(spark, data_dir).models())


def fact_join_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and value of orders and line items kept or dropped by the dimension joins."""
    return reports.summarize_join_loss(Inputs(spark, data_dir).models())


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose total price differs from the sum of their line items."""
    return reports.reconcile_order_totals(Inputs(spark, data_dir).models())
