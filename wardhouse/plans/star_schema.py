"""Queries that build the star schema and read from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardhouse.functions.times import start_of_day
from wardhouse.jobs.warehouse_build import (
    build_warehouse,
    update_scd2_history_from_extracts,
)
from wardhouse.operators.history import join_version_as_of
from wardhouse.plans.inputs import RUN_AT, Inputs
from wardhouse.warehouse import reports
from wardhouse.warehouse.extracts import rename_to_raw_columns
from wardhouse.warehouse.models import PART_SNAPSHOT, SUPPLIER_SNAPSHOT, WarehouseModels
from wardhouse.warehouse.tables import LINEITEM, PART, SUPPLIER


def warehouse_build(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Publish the ten models, run their snapshots and tests, and return a build summary."""
    inputs = Inputs(spark, data_dir)
    return build_warehouse(inputs.new_store(), run_at, inputs.raw).summary()


def stg_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw customers with staging column names."""
    return Inputs(spark, data_dir).models()["stg_customer"]


def stg_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw suppliers with staging column names."""
    return Inputs(spark, data_dir).models()["stg_supplier"]


def stg_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw parts with staging column names."""
    return Inputs(spark, data_dir).models()["stg_part"]


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders with staging column names, including those with no matching customer."""
    return Inputs(spark, data_dir).models()["stg_orders"]


def stg_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw line items with staging column names, including those with no matching part or supplier."""
    return Inputs(spark, data_dir).models()["stg_lineitem"]


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension."""
    return Inputs(spark, data_dir).models()["dim_customer"]


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier dimension."""
    return Inputs(spark, data_dir).models()["dim_supplier"]


def dim_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the part dimension."""
    return Inputs(spark, data_dir).models()["dim_part"]


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders fact table, limited to orders with a matching customer."""
    return Inputs(spark, data_dir).models()["fact_orders"]


def fact_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line item fact table, limited to rows with a matching part and supplier."""
    return Inputs(spark, data_dir).models()["fact_lineitem"]


def fact_lineitem_narrow_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line item fact table from plain `lineitem`, `part` and `supplier` tables with fewer columns."""
    inputs = Inputs(spark, data_dir)
    return WarehouseModels(
        lambda table: rename_to_raw_columns(inputs.discover(table.name), table)
    )["fact_lineitem"]


def supplier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of supplier balance, address and phone across extracts."""
    inputs = Inputs(spark, data_dir)
    return update_scd2_history_from_extracts(
        inputs.new_store(), SUPPLIER_SNAPSHOT, inputs.extract(SUPPLIER)
    )


def part_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of part price, brand and type across extracts."""
    inputs = Inputs(spark, data_dir)
    return update_scd2_history_from_extracts(
        inputs.new_store(), PART_SNAPSHOT, inputs.extract(PART)
    )


def lines_with_part_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line item to its part's brand, type and price as of the extract date."""
    extract_df = Inputs(spark, data_dir).extract(LINEITEM)
    line_items_df = extract_df.selectExpr(
        "row_id", "extract_date", "l_partkey AS part_key"
    )
    part_versions_df = part_history(spark, data_dir).select(
        "part_key", "valid_from", "valid_to", "brand", "part_type", "retail_price"
    )
    return join_version_as_of(
        line_items_df, part_versions_df, "part_key", start_of_day(col("extract_date"))
    )


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, line item count, and gross and net revenue by market segment and month."""
    return reports.compute_revenue_by_segment(Inputs(spark, data_dir).models())
