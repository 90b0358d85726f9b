"""The star schema: five staging views, three dimensions, two facts and two SCD Type 2 snapshots."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, upper

from wardhouse.functions.times import start_of_day
from wardhouse.operators.keyed import skew_join, union_with_source_name
from wardhouse.warehouse.tables import PART, SOURCE_TABLES, SUPPLIER, SourceTable

STAGING_MODELS = {f"stg_{table.name}": table for table in SOURCE_TABLES}


class MartSpec(NamedTuple):
    """A mart definition: a staging model without the `dropped` columns, inner-joined to its `dimensions`."""

    staging_model: str
    dropped: tuple[str, ...]
    dimensions: tuple[tuple[str, str], ...] = ()


MARTS = {
    "dim_customer": MartSpec("stg_customer", ("comment",)),
    "dim_supplier": MartSpec("stg_supplier", ("comment",)),
    "dim_part": MartSpec("stg_part", ("comment",)),
    "fact_orders": MartSpec(
        "stg_orders", ("clerk", "comment"), (("dim_customer", "customer_key"),)
    ),
    "fact_lineitem": MartSpec(
        "stg_lineitem",
        ("ship_instruct", "comment"),
        (("dim_part", "part_key"), ("dim_supplier", "supplier_key")),
    ),
}

MODEL_NAMES = (*STAGING_MODELS, *MARTS)

# Freshness SLA: the maximum age, in hours, of the models built from each source table.
SLA_HOURS = {"customer": 48, "supplier": 48, "part": 48, "orders": 24, "lineitem": 24}


class SnapshotSpec(NamedTuple):
    """A dimension whose changes in the `tracked` columns are recorded as SCD Type 2 history."""

    name: str
    table: SourceTable
    dimension: str
    key: str
    tracked: tuple[str, ...]


SUPPLIER_SNAPSHOT = SnapshotSpec(
    "snap_supplier",
    SUPPLIER,
    "dim_supplier",
    "supplier_key",
    ("account_balance", "address", "phone"),
)
PART_SNAPSHOT = SnapshotSpec(
    "snap_part", PART, "dim_part", "part_key", ("retail_price", "brand", "part_type")
)
SNAPSHOTS = (SUPPLIER_SNAPSHOT, PART_SNAPSHOT)


def get_source_table(model_name: str) -> SourceTable:
    """Return the source table that a model's rows come from."""
    return STAGING_MODELS[
        MARTS[model_name].staging_model if model_name in MARTS else model_name
    ]


def build_freshness_catalog(
    last_altered_by_model: Mapping[str, DataFrame],
) -> DataFrame:
    """Build the freshness monitor's catalog from a single-value DataFrame of each model's last update time."""
    catalog_dfs = {
        name: df.toDF("last_altered").withColumn(
            "sla_hours", lit(SLA_HOURS[get_source_table(name).name])
        )
        for name, df in last_altered_by_model.items()
    }
    return union_with_source_name(catalog_dfs, "model_name").withColumn(
        "model_name", upper("model_name")
    )


def staging_model(raw_df: DataFrame, table: SourceTable) -> DataFrame:
    return raw_df.selectExpr(build_staging_select_exprs(raw_df, table))


def build_staging_select_exprs(raw_df: DataFrame, table: SourceTable) -> list[str]:
    """Build SQL expressions that alias a raw table's business columns to their model names.

    Key columns are required. Other missing columns are omitted: filling them with nulls
    would pin the model's maximum null rate at 1 and mask real anomalies from the null monitor.
    """
    raw_columns = {name.upper() for name in raw_df.columns}
    missing_keys = [name for name in table.raw_key if name not in raw_columns]
    if missing_keys:
        raise ValueError(
            f"The raw table {table.name} lacks its key columns {missing_keys}"
        )
    fields = [field for field in table.fields if field.raw_name in raw_columns]
    return [f"{field.raw_name} AS {field.model_name}" for field in fields]


def build_mart_model(mart: MartSpec, models: Mapping[str, DataFrame]) -> DataFrame:
    """Build a dimension or fact table from its upstream models.

    The joins are inner, so rows with no matching dimension key are dropped. There is no broadcast hint,
    because dimensions grow with the data.
    """
    df = models[mart.staging_model].drop(*mart.dropped)
    for dimension, join_key in mart.dimensions:
        if join_key not in df.columns:
            raise ValueError(f"{mart.staging_model} lacks its key column {join_key}")
        df = skew_join(df, models[dimension].select(join_key), [join_key])
    return df


class WarehouseModels(Mapping[str, DataFrame]):
    """Maps the ten model names to lazily built DataFrames. Only the required raw tables are read."""

    def __init__(self, read_raw: Callable[[SourceTable], DataFrame]):
        self._read_raw = read_raw
        self._defined: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._defined:
            if table := STAGING_MODELS.get(name):
                self._defined[name] = staging_model(self._read_raw(table), table)
            else:
                self._defined[name] = build_mart_model(MARTS[name], self)
        return self._defined[name]

    def __iter__(self) -> Iterator[str]:
        return iter(MODEL_NAMES)

    def __len__(self) -> int:
        return len(MODEL_NAMES)


def build_snapshot_source(extracts_df: DataFrame, snapshot: SnapshotSpec) -> DataFrame:
    """Project extracts to the columns of the snapshot's dimension, plus `row_id` and `valid_from`."""
    dropped_columns = MARTS[snapshot.dimension].dropped
    fields = [
        field
        for field in snapshot.table.fields
        if field.model_name not in dropped_columns
    ]
    return extracts_df.withColumn(
        "valid_from", start_of_day(col("extract_date"))
    ).selectExpr(
        *[f"{field.source_name} AS {field.model_name}" for field in fields],
        "row_id",
        "valid_from",
    )
