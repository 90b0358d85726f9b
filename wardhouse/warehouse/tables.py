"""Schemas for the five source tables: primary keys, and column names and types in each layer.

An extract is one table's daily batch. Each row has an `extract_date` and a `row_id` that
increases monotonically within the extract.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

EXTRACT_COLUMNS_SCHEMA = "row_id bigint, extract_date date"
EXTRACT_SORT_COLUMNS = ["extract_date", "row_id"]
MONEY_TYPE = "decimal(15,2)"


class SourceField(NamedTuple):
    """A business column. Its raw layer name is the uppercased source name unless `renamed` is set."""

    source_name: str
    data_type: str
    model_name: str
    renamed: str | None = None

    @property
    def raw_name(self) -> str:
        return self.renamed or self.source_name.upper()

    @property
    def source_type(self) -> str:
        """The column's type in the extract. Dates arrive as strings and may be invalid."""
        return "string" if self.data_type == "date" else self.data_type


@dataclass(frozen=True)
class SourceTable:
    name: str
    key: tuple[str, ...]
    fields: tuple[SourceField, ...]

    @property
    def raw_key(self) -> list[str]:
        return [
            field.raw_name for field in self.fields if field.source_name in self.key
        ]

    @property
    def extract_schema(self) -> str:
        column_defs = (
            f"{field.source_name} {field.source_type}" for field in self.fields
        )
        return ", ".join([EXTRACT_COLUMNS_SCHEMA, *column_defs])


# Each field lists its source name, type, model name and raw name (if it differs by more than case).
CUSTOMER = SourceTable(
    "customer",
    ("c_custkey",),
    (
        SourceField("c_custkey", "bigint", "customer_key"),
        SourceField("c_name", "string", "customer_name"),
        SourceField("c_address", "string", "address"),
        SourceField("c_nationkey", "int", "nation_key"),
        SourceField("c_phone", "string", "phone"),
        SourceField("c_acctbal", MONEY_TYPE, "account_balance", "C_ACCOUNTBALANCE"),
        SourceField("c_mktsegment", "string", "market_segment", "C_MARKETSEGMENT"),
        SourceField("c_comment", "string", "comment"),
    ),
)

SUPPLIER = SourceTable(
    "supplier",
    ("s_suppkey",),
    (
        SourceField("s_suppkey", "bigint", "supplier_key", "S_SUPPLIERKEY"),
        SourceField("s_name", "string", "supplier_name"),
        SourceField("s_address", "string", "address"),
        SourceField("s_nationkey", "int", "nation_key"),
        SourceField("s_phone", "string", "phone"),
        SourceField("s_acctbal", MONEY_TYPE, "account_balance", "S_ACCOUNTBALANCE"),
        SourceField("s_comment", "string", "comment"),
    ),
)

PART = SourceTable(
    "part",
    ("p_partkey",),
    (
        SourceField("p_partkey", "bigint", "part_key"),
        SourceField("p_name", "string", "part_name"),
        SourceField("p_mfgr", "string", "manufacturer", "P_MANUFACTURER"),
        SourceField("p_brand", "string", "brand"),
        SourceField("p_type", "string", "part_type"),
        SourceField("p_size", "int", "part_size"),
        SourceField("p_container", "string", "container"),
        SourceField("p_retailprice", MONEY_TYPE, "retail_price"),
        SourceField("p_comment", "string", "comment"),
    ),
)

ORDERS = SourceTable(
    "orders",
    ("o_orderkey",),
    (
        SourceField("o_orderkey", "bigint", "order_key"),
        SourceField("o_custkey", "bigint", "customer_key"),
        SourceField("o_orderstatus", "string", "order_status"),
        SourceField("o_totalprice", MONEY_TYPE, "total_price"),
        SourceField("o_orderdate", "date", "order_date"),
        SourceField("o_orderpriority", "string", "order_priority"),
        SourceField("o_clerk", "string", "clerk"),
        SourceField("o_shippriority", "int", "ship_priority"),
        SourceField("o_comment", "string", "comment"),
    ),
)

LINEITEM = SourceTable(
    "lineitem",
    ("l_orderkey", "l_linenumber"),
    (
        SourceField("l_orderkey", "bigint", "order_key"),
        SourceField("l_partkey", "bigint", "part_key"),
        SourceField("l_suppkey", "bigint", "supplier_key", "L_SUPPLIERKEY"),
        SourceField("l_linenumber", "int", "line_number"),
        SourceField("l_quantity", MONEY_TYPE, "quantity"),
        SourceField("l_extendedprice", MONEY_TYPE, "extended_price"),
        SourceField("l_discount", MONEY_TYPE, "discount"),
        SourceField("l_tax", MONEY_TYPE, "tax"),
        SourceField("l_returnflag", "string", "return_flag"),
        SourceField("l_linestatus", "string", "line_status"),
        SourceField("l_shipdate", "date", "ship_date"),
        SourceField("l_commitdate", "date", "commit_date"),
        SourceField("l_receiptdate", "date", "receipt_date"),
        SourceField("l_shipinstruct", "string", "ship_instruct"),
        SourceField("l_shipmode", "string", "ship_mode"),
        SourceField("l_comment", "string", "comment"),
    ),
)

# Parent tables load before their child tables. Tables within a tier don't depend on each other.
LOAD_TIERS = ((CUSTOMER, SUPPLIER, PART), (ORDERS,), (LINEITEM,))
SOURCE_TABLES = tuple(table for tier in LOAD_TIERS for table in tier)
