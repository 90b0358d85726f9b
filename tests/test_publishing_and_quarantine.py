import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tests.support import collect_sorted_rows, table
from wardhouse.jobs import raw_load
from wardhouse.jobs.lineage_refresh import refresh_lineage
from wardhouse.jobs.quarantine import (
    load_with_quarantine,
    get_quarantine_table,
    get_reports_table,
)
from wardhouse.jobs.warehouse_build import publish_models
from wardhouse.sources.schemas import MANIFESTS_SCHEMA
from wardhouse.warehouse.tables import CUSTOMER, LINEITEM, ORDERS, SOURCE_TABLES

NOW = datetime(2025, 4, 1)


def extracts(spark, **rows_by_table):
    """Build the five source extracts from (day of March, values) pairs, assigning `row_id` in input order."""
    return {
        source.name: table(
            spark,
            source.extract_schema,
            [
                {"row_id": n, "extract_date": date(2025, 3, day), **values}
                for n, (day, values) in enumerate(rows_by_table.get(source.name, []))
            ],
        )
        for source in SOURCE_TABLES
    }


def read_published_rows(store, name, *columns):
    return collect_sorted_rows(
        store.spark.newSession().sql(f"SELECT * FROM {store.database}.{name}"), *columns
    )


def test_new_session_reads_latest_models_and_failed_publish_changes_nothing(
    spark, store
):
    sources = extracts(
        spark,
        customer=[
            (1, {"c_custkey": 1, "c_name": "old"}),
            (2, {"c_custkey": 1, "c_name": "new"}),
        ],
    )
    for last_day, name in ((1, "old"), (2, "new")):
        raw_load.load_raw_layer(
            store,
            {
                n: df.filter(F.day("extract_date") <= last_day)
                for n, df in sources.items()
            },
        )
        publish_models(store)
        assert (
            read_published_rows(store, "stg_customer", "customer_name")
            == read_published_rows(store, "dim_customer", "customer_name")
            == [(name,)]
        )
    table_types = [
        spark.catalog.getTable(f"{store.database}.{name}").tableType
        for name in ("stg_customer", "fact_orders")
    ]
    assert table_types == ["VIEW", "EXTERNAL"]
    with pytest.raises(Exception, match="disk full"):
        publish_models(
            store,
            lambda source: store.raw(source)
            .read()
            .withColumn("C_NAME", raise_error("disk full").cast("string")),
        )
    assert (
        read_published_rows(store, "stg_customer", "customer_name")
        == read_published_rows(store, "dim_customer", "customer_name")
        == [("new",)]
    )


def test_published_table_picks_up_schema_change_but_never_replaces_view(spark, store):
    stored_table = store.table("t")
    for df in (spark.range(1), spark.range(2).selectExpr("string(id) AS name")):
        stored_table.replace(df)
        store.publisher.table("t", stored_table)
    assert read_published_rows(store, "t", "name") == [("0",), ("1",)]
    store.publisher.query("v", "SELECT 1 AS one")
    with pytest.raises(ValueError, match="no external table"):
        store.publisher.table("v", stored_table)


def test_lineage_nodes_and_edges_are_updated_atomically(spark, store):
    for version, name in enumerate(["old", "new"], start=1):
        manifest = json.dumps(
            {
                "nodes": {
                    name: {"resource_type": "model", "depends_on": {"nodes": ["s"]}}
                }
            }
        )
        refresh_lineage(
            store,
            table(spark, MANIFESTS_SCHEMA, [(version, "p", NOW, manifest)]),
            NOW + timedelta(version),
        )
        assert (
            read_published_rows(store, "lineage_nodes", "node_id")
            == read_published_rows(store, "lineage_edges", "downstream_node")
            == [(name,)]
        )
        assert store.lineage.version().number == version


def test_quarantine_assigns_first_matching_outcome_and_is_idempotent(spark, store):
    def make_line_item(line_number, **values):
        return {
            "l_orderkey": 1,
            "l_linenumber": line_number,
            "l_partkey": 1,
            "l_suppkey": 1,
            **values,
        }

    reversed_dates = {"l_shipdate": "2025-01-02", "l_receiptdate": "2025-01-01"}
    sources = extracts(
        spark,
        customer=[(1, {"c_custkey": 1}), (2, {"c_custkey": 1}), (2, {"c_custkey": 2})],
        supplier=[(1, {"s_suppkey": 1}), (2, {})],
        part=[(1, {"p_partkey": 1})],
        orders=[
            (day, {"o_orderkey": key, "o_custkey": key})
            for day, key in [*[(1, key) for key in range(1, 14)], (2, 2)]
        ],
        lineitem=[
            *[
                (1, values)
                for values in (
                    make_line_item(1),
                    make_line_item(2),
                    make_line_item(2, l_partkey=None),
                    make_line_item(3, l_tax=Decimal(-1), **reversed_dates),
                )
            ],
            *[
                (1, values)
                for values in (
                    make_line_item(4, l_partkey=9, **reversed_dates),
                    make_line_item(5, l_orderkey=2, l_partkey=9),
                )
            ],
            *[
                (2, values)
                for values in (
                    make_line_item(1),
                    make_line_item(6, l_partkey=9, l_suppkey=8),
                    make_line_item(7, l_suppkey=8),
                    make_line_item(1, l_orderkey=2),
                )
            ],
        ],
    )
    assert load_with_quarantine(
        store,
        {name: df.filter(F.day("extract_date") == 1) for name, df in sources.items()},
    ).any_quarantined
    outcomes = load_with_quarantine(store, sources).outcomes.withColumn(
        "extract_date", F.day("extract_date")
    )
    assert collect_sorted_rows(outcomes) == [
        ("customer", 1, "inserted", 1, None),
        ("customer", 2, "inserted", 1, None),
        ("customer", 2, "updated", 1, None),
        ("lineitem", 1, "date_order", 1, None),
        ("lineitem", 1, "inserted", 1, None),
        ("lineitem", 1, "missing_order", 1, "2"),
        ("lineitem", 1, "negative_amount", 1, None),
        ("lineitem", 1, "null_key", 1, None),
        ("lineitem", 1, "superseded", 1, None),
        ("lineitem", 2, "inserted", 1, None),
        ("lineitem", 2, "missing_part", 1, "9"),
        ("lineitem", 2, "missing_supplier", 1, "8"),
        ("lineitem", 2, "updated", 1, None),
        ("orders", 1, "inserted", 1, None),
        ("orders", 1, "missing_customer", 12, "2,3,4,5,6,7,8,9,10,11"),
        ("orders", 2, "inserted", 1, None),
        ("part", 1, "inserted", 1, None),
        ("supplier", 1, "inserted", 1, None),
        ("supplier", 2, "null_key", 1, None),
    ]
    assert [
        store.raw(source).read().count() for source in (CUSTOMER, ORDERS, LINEITEM)
    ] == [2, 2, 2]
    line_items = sources["lineitem"]
    assert collect_sorted_rows(
        get_quarantine_table(store, LINEITEM).read(), *line_items.columns
    ) == collect_sorted_rows(line_items.filter("row_id NOT IN (0, 6, 9)"))
    assert collect_sorted_rows(get_reports_table(store).read(), "quarantined_rows") == [
        (3,),
        (17,),
    ]
    assert list(
        Path(store.root).glob("reports/quarantine/*/extract_date=2025-03-02/*.json")
    )
