"""Queries that load the source extracts into the raw layer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardhouse.jobs import raw_load
from wardhouse.jobs.quarantine import load_with_quarantine
from wardhouse.jobs.store import Store
from wardhouse.operators import layout
from wardhouse.operators.keyed import union_with_source_name
from wardhouse.operators.upsert import deduplicate_with_audit, compute_upsert_changes
from wardhouse.plans.inputs import Inputs
from wardhouse.sources.files import get_storage_summary
from wardhouse.warehouse import extracts, reports
from wardhouse.warehouse.extracts import AUDIT_COLUMN_NAMES
from wardhouse.warehouse.tables import (
    CUSTOMER,
    EXTRACT_SORT_COLUMNS,
    LINEITEM,
    ORDERS,
    SOURCE_TABLES,
)


def raw_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all extracts into five empty raw tables and return the merge metrics for each extract."""
    inputs = Inputs(spark, data_dir)
    return raw_load.load_raw_layer(inputs.new_store(), inputs.extracts()).log


def raw_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders after restarting a load that was interrupted after staging its last extract."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store()
    orders_df = inputs.extract(ORDERS)
    raw_load.load_table(store, ORDERS, orders_df.filter(~_is_latest_extract(orders_df)))
    raw_load.stage_extracts(store, ORDERS, orders_df)
    restarted_store = Store(spark, store.root)
    raw_load.load_table(restarted_store, ORDERS, orders_df)
    return layout.lowercase_column_names(
        restarted_store.raw(ORDERS).read().drop(*EXTRACT_SORT_COLUMNS)
    )


def raw_lineitem_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest extract and return the raw line items with each row's merge action."""
    inputs = Inputs(spark, data_dir)
    lineitem_df = extracts.conform_to_raw_schema(inputs.extract(LINEITEM), LINEITEM)
    key_columns = LINEITEM.raw_key
    is_latest = _is_latest_extract(lineitem_df)
    table = inputs.new_store().table("raw/lineitem", keys=key_columns)
    table.replace(
        deduplicate_with_audit(
            lineitem_df.filter(~is_latest),
            key_columns,
            EXTRACT_SORT_COLUMNS,
            AUDIT_COLUMN_NAMES,
        ).drop(*EXTRACT_SORT_COLUMNS)
    )
    changes_df = compute_upsert_changes(
        table.read(),
        lineitem_df.filter(is_latest),
        key_columns,
        EXTRACT_SORT_COLUMNS,
        AUDIT_COLUMN_NAMES,
    )
    table.update(changes_df.drop(*EXTRACT_SORT_COLUMNS))
    return layout.lowercase_column_names(
        table.read().fillna({"merge_action": "untouched"})
    )


def late_extract_load(
    spark: SparkSession, data_dir: str, late_date: date = date(2025, 3, 29)
) -> DataFrame:
    """Load the `late_date` extract last and return the raw line items with that load's merge actions."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store()
    lineitem_df = inputs.extract(LINEITEM)
    raw_load.load_table(
        store, LINEITEM, lineitem_df.filter(lineitem_df.extract_date != late_date)
    )
    late_load = raw_load.load_table(
        store, LINEITEM, lineitem_df.filter(lineitem_df.extract_date == late_date)
    )
    return layout.lowercase_column_names(
        late_load.with_actions("late_action").drop(*EXTRACT_SORT_COLUMNS)
    )


def quarantined_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the valid rows of each extract and count the loaded and quarantined rows by outcome."""
    inputs = Inputs(spark, data_dir)
    return load_with_quarantine(inputs.new_store(), inputs.extracts()).outcomes


def staged_text_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the customer extracts with their raw column names and read them back as strings."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store()
    raw_load.stage_extracts(store, CUSTOMER, inputs.extract(CUSTOMER))
    columns = [
        "row_id",
        "extract_date",
        *[field.raw_name for field in CUSTOMER.fields],
        *AUDIT_COLUMN_NAMES,
    ]
    return layout.lowercase_column_names(
        store.staging.read_as_text(CUSTOMER.name, columns)
    )


def cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted order and line item values that cannot be cast to their raw column types."""
    inputs = Inputs(spark, data_dir)
    failures_by_table = {
        table.name: layout.find_cast_failures(
            inputs.extract(table),
            {f.source_name: f.data_type for f in table.fields},
            EXTRACT_SORT_COLUMNS,
        )
        for table in (ORDERS, LINEITEM)
    }
    return union_with_source_name(failures_by_table, "table_name").select(
        "table_name", "row_id", "column_name", "extract_date", "bad_value"
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw table's row count and latest load timestamp, to verify that a load ran."""
    inputs = Inputs(spark, data_dir)
    conformed_dfs = {
        table: extracts.conform_to_raw_schema(inputs.extract(table), table)
        for table in SOURCE_TABLES
    }
    return reports.build_load_audit(
        {
            t.name: deduplicate_with_audit(
                df, t.raw_key, EXTRACT_SORT_COLUMNS, AUDIT_COLUMN_NAMES
            )
            for t, df in conformed_dfs.items()
        }
    )


def table_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source table's row count, latest extract date, and file count, size and age."""
    inputs = Inputs(spark, data_dir)
    file_stats = {
        t.name: get_storage_summary(spark, inputs.path(f"src_{t.name}"))
        for t in SOURCE_TABLES
    }
    row_stats = {
        name: df.selectExpr(
            "count(*) AS row_count", "max(extract_date) AS newest_extract"
        )
        for name, df in inputs.extracts().items()
    }
    return union_with_source_name(row_stats, "table_name").join(
        union_with_source_name(file_stats, "table_name"), "table_name"
    )


def _is_latest_extract(df: DataFrame) -> Column:
    return col("extract_date") == df.agg(F.max("extract_date")).first()[0]
