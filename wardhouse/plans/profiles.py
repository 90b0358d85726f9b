"""Queries that profile table columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardhouse.operators import profile
from wardhouse.operators.keyed import union_all, union_with_source_name
from wardhouse.plans.inputs import Inputs
from wardhouse.warehouse.rules import AMOUNT_COLUMNS
from wardhouse.warehouse.tables import CUSTOMER, LINEITEM, ORDERS, PART, SUPPLIER

PROFILED_TABLES = (
    "events",
    "documents",
    "embeddings",
    "incidents",
    "incident_requests",
    "quality_history",
)
QUANTILE_PERCENTS = (1, 25, 50, 75, 99)
NULL_PROFILE_COLUMNS = ("ordinal_position", "row_count", "null_count", "null_rate")


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and null rate of every column in the ten models."""
    metrics_df = profile.measure_tables(Inputs(spark, data_dir).model_null_patterns())
    return profile.per_column_nulls(metrics_df).selectExpr(
        "upper(model_name) AS model_name",
        "upper(column_name) AS column_name",
        *NULL_PROFILE_COLUMNS,
    )


def any_table_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Profile nulls per column for tables of any schema, flagging each table's column with the highest null rate."""
    inputs = Inputs(spark, data_dir)
    table_dfs = {name: inputs.discover(name) for name in tables}
    return profile.per_column_nulls(
        profile.measure_tables(table_dfs, None, "table_name")
    ).selectExpr(
        "table_name",
        "column_name",
        *NULL_PROFILE_COLUMNS,
        "column_name <=> max_null_column AS is_worst",
    )


def table_version_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consecutive full extracts for row count drops and increases in nulls."""
    extracts = Inputs(spark, data_dir).extracts(CUSTOMER, SUPPLIER, PART)
    versioned_dfs = {name: df.drop("row_id") for name, df in extracts.items()}
    comparison_df = profile.compare_versions(versioned_dfs, "extract_date")
    return comparison_df.withColumnRenamed("previous_version", "previous_date")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each source column in each extract."""
    profiles = {
        name: profile.distinct_profile(df.drop("row_id"), ["extract_date"])
        for name, df in Inputs(spark, data_dir).extracts().items()
    }
    return union_with_source_name(profiles, "table_name")


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the amount columns in each extract."""
    return union_all(
        profile.quantile_profile(
            df.select("extract_date", *AMOUNT_COLUMNS[name]),
            QUANTILE_PERCENTS,
            ["extract_date"],
        )
        for name, df in Inputs(spark, data_dir).extracts(ORDERS, LINEITEM).items()
    )


def sampled_null_profile(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate each line item column's null rate from a sample, along with its sampling error."""
    lineitem_df = Inputs(spark, data_dir).extract(LINEITEM).drop("extract_date")
    return profile.sampled_null_profile(lineitem_df, "row_id", fraction)
