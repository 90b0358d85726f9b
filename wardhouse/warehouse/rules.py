"""Data quality rules: 24 checks on the source extracts and 15 tests on the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardhouse.operators import checks
from wardhouse.operators.checks import (
    DataTest,
    ForeignKey,
    Tables,
    date_order,
    nonnegative,
    not_null,
)
from wardhouse.operators.keyed import anti_join
from wardhouse.operators.validation import ValidationRules
from wardhouse.warehouse.tables import SOURCE_TABLES

# Accepted values for a customer's market segment.
MARKET_SEGMENTS = ("AUTOMOBILE", "BUILDING", "FURNITURE", "MACHINERY", "HOUSEHOLD")

# Expected (min, max) for the average number of line items per order in an extract.
LINES_PER_ORDER_RANGE = (2, 4)

AMOUNT_COLUMNS = {
    "orders": ["o_totalprice"],
    "lineitem": ["l_quantity", "l_extendedprice", "l_discount", "l_tax"],
}

SOURCE_RULES = ValidationRules(
    keys={table.name: table.key for table in SOURCE_TABLES},
    row_checks={
        "customer": [not_null("c_custkey")],
        "supplier": [not_null("s_suppkey")],
        "part": [not_null("p_partkey")],
        "orders": [
            *map(not_null, ["o_orderkey", "o_custkey"]),
            *map(nonnegative, AMOUNT_COLUMNS["orders"]),
        ],
        "lineitem": [
            *map(not_null, ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"]),
            *map(nonnegative, AMOUNT_COLUMNS["lineitem"]),
            date_order("l_shipdate", "l_receiptdate"),
        ],
    },
    foreign_keys=[
        ForeignKey("orders", "o_custkey", "customer", "c_custkey"),
        ForeignKey("lineitem", "l_orderkey", "orders", "o_orderkey"),
        ForeignKey("lineitem", "l_partkey", "part", "p_partkey"),
        ForeignKey("lineitem", "l_suppkey", "supplier", "s_suppkey"),
    ],
)


def negative_price_lines(models: Tables) -> DataFrame:
    """Return fact line items with a negative price, discount or tax."""
    return models["fact_lineitem"].filter(
        "extended_price < 0 OR discount < 0 OR tax < 0"
    )


def orders_without_lines(models: Tables) -> DataFrame:
    """Return fact orders with no matching fact line items, including orders with a null key."""
    return anti_join(models["fact_orders"], models["fact_lineitem"], ["order_key"])


def unaccepted_segments(models: Tables) -> DataFrame:
    """Return market segments not in `MARKET_SEGMENTS`, with the customer count for each."""
    return checks.find_unaccepted_values(
        models["dim_customer"], "market_segment", MARKET_SEGMENTS
    )


def _build_unique_test(model: str, column: str) -> DataTest:
    return DataTest(
        model,
        column,
        "unique",
        lambda models: checks.find_duplicate_values(models[model], [column]),
    )


def _build_not_null_test(model: str, column: str) -> DataTest:
    return DataTest(
        model,
        column,
        "not_null",
        lambda models: models[model].filter(f"{column} IS NULL"),
    )


def _build_relationships_test(model: str, column: str, parent_model: str) -> DataTest:
    def find_orphans(models: Tables) -> DataFrame:
        return checks.find_orphan_rows(
            models[model], column, models[parent_model], column
        )

    return DataTest(model, column, "relationships", find_orphans)


MART_KEYS = {
    "dim_customer": "customer_key",
    "dim_supplier": "supplier_key",
    "dim_part": "part_key",
    "fact_orders": "order_key",
}

MART_TESTS = (
    *[
        build_test(model, key)
        for model, key in MART_KEYS.items()
        for build_test in (_build_unique_test, _build_not_null_test)
    ],
    _build_not_null_test("fact_orders", "customer_key"),
    _build_not_null_test("fact_lineitem", "order_key"),
    _build_relationships_test("fact_orders", "customer_key", "dim_customer"),
    _build_relationships_test("fact_lineitem", "part_key", "dim_part"),
    DataTest("dim_customer", "market_segment", "accepted_values", unaccepted_segments),
    DataTest(
        "fact_lineitem", "extended_price", "no_negative_prices", negative_price_lines
    ),
    DataTest("fact_orders", "order_key", "orders_have_lines", orders_without_lines),
)
