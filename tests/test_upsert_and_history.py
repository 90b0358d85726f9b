import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from tests.odd_tables import EdgeCaseTables
from tests.support import sort_rows, plan_of, collect_sorted_rows, table, written_frames
from wardhouse.jobs import raw_load
from wardhouse.jobs.store import Store
from wardhouse.jobs.warehouse_build import (
    publish_models,
    update_scd2_history_from_extracts,
)
from wardhouse.operators.history import compute_scd2_changes
from wardhouse.operators.layout import cast_columns, find_cast_failures
from wardhouse.operators.upsert import (
    upsert,
    compute_upsert_changes,
    count_upsert_actions,
)
from wardhouse.session import session_settings
from wardhouse.warehouse.models import PART_SNAPSHOT, WarehouseModels
from wardhouse.warehouse.tables import ORDERS, PART, SOURCE_TABLES

ROWS_SCHEMA = "k int, v string, loaded int"


def orders(spark, *rows):
    """Build an orders extract DataFrame from (row ID, extract day in March 2025, order key, order date) tuples."""
    records = [
        {
            "row_id": row_id,
            "extract_date": date(2025, 3, day),
            "o_orderkey": order_key,
            "o_orderdate": order_date,
        }
        for row_id, day, order_key, order_date in rows
    ]
    return table(spark, ORDERS.extract_schema, records)


def test_upsert_overwrites_with_nulls_but_preserves_audit_columns(spark):
    target_df = table(
        spark, ROWS_SCHEMA, [(1, "a", 1), (2, "b", 1), (3, "c", None), (None, "d", 1)]
    )
    source_df = table(
        spark, ROWS_SCHEMA, [(1, None, 2), (3, "c", 2), (4, "e", 2), (None, "d", 2)]
    )
    assert collect_sorted_rows(
        upsert(target_df, source_df, ["k"], audit=["loaded"])
    ) == [
        (None, "d", 1, "untouched"),
        (None, "d", 2, "inserted"),
        (1, None, 1, "updated"),
        (2, "b", 1, "untouched"),
        (3, "c", None, "updated"),
        (4, "e", 2, "inserted"),
    ]


def test_duplicate_source_keys_require_ordering_columns(spark):
    target_df = table(spark, ROWS_SCHEMA, [])
    source_df = table(spark, ROWS_SCHEMA, [(1, "late", 2), (1, "early", 1)])
    with pytest.raises(ValueError, match="repeats"):
        upsert(target_df, source_df, ["k"])
    assert collect_sorted_rows(upsert(target_df, source_df, ["k"], ["loaded"])) == [
        (1, "late", 2, "inserted")
    ]


@pytest.mark.parametrize("audit", [[], ["loaded"]])
def test_null_key_rows_are_not_deduplicated_even_with_ordering_ties(spark, audit):
    source_df = table(
        spark, ROWS_SCHEMA, [(None, "a", 1), (None, "a", 1), (None, "b", 1)]
    )
    merged_df = upsert(
        table(spark, ROWS_SCHEMA, []), source_df, ["k"], ["loaded"], audit
    )
    assert collect_sorted_rows(merged_df, "v", "merge_action") == [
        ("a", "inserted"),
        ("a", "inserted"),
        ("b", "inserted"),
    ]


def test_upsert_matches_narrower_source_key_type(spark):
    target_df = table(spark, "k bigint, v string", [(1, "old")])
    source_df = table(spark, "k int, v string", [(1, "new")])
    assert collect_sorted_rows(upsert(target_df, source_df, ["k"])) == [
        (1, "new", "updated")
    ]


def test_multi_batch_upsert_matches_row_by_row_merge(spark):
    choice = random.Random(5).choice
    rows_by_key = {(1, n): ("stored", 0) for n in range(3)}
    target_df = table(
        spark,
        "a int, b int, v string, loaded int",
        [(*k, *row) for k, row in rows_by_key.items()],
    )
    source_rows = sorted(
        (
            choice([1, 2, 3]),
            n,
            choice([1, 2, None]),
            choice([0, 1, 5]),
            choice(["x", None]),
        )
        for n in range(40)
    )
    null_key_rows = []
    expected_counts = {batch: [0, 0, 0, 0] for batch in (1, 2, 3)}
    for batch, n, a, b, value in source_rows:
        is_superseded = a is not None and any(
            (r[0], *r[2:4]) == (batch, a, b) and r[1] > n for r in source_rows
        )
        expected_counts[batch][0] += 1
        expected_counts[batch][
            3 if is_superseded else 2 if (a, b) in rows_by_key else 1
        ] += 1
        if a is None:
            null_key_rows.append((a, b, value, batch))
        elif not is_superseded:
            rows_by_key[a, b] = (value, rows_by_key.get((a, b), (None, batch))[1])
    source_df = table(
        spark, "batch int, n int, a int, b int, v string", source_rows
    ).selectExpr("*", "batch AS loaded")
    merged_df = upsert(
        target_df, source_df, ["a", "b"], ["batch", "n"], ["loaded"]
    ).drop("merge_action")
    assert collect_sorted_rows(merged_df) == sort_rows(
        null_key_rows + [(*key, *row) for key, row in rows_by_key.items()]
    )
    changes_df = compute_upsert_changes(
        target_df, source_df, ["a", "b"], ["batch", "n"], ["loaded"], "batch"
    )
    assert collect_sorted_rows(
        count_upsert_actions(changes_df, source_df, "batch")
    ) == [(b, *c) for b, c in expected_counts.items()]


def test_supports_column_names_with_spaces_and_sql_keywords(spark):
    schema = "`order id` int, `from` string, `loaded at` int"
    old_df = table(spark, schema, [(1, "a", 1)])
    new_df = table(spark, schema, [(1, "b", 2)])
    assert collect_sorted_rows(
        upsert(old_df, new_df, ["order id"], ["from"], ["loaded at"])
    ) == [(1, "b", 1, "updated")]
    snapshots_df = old_df.union(new_df).withColumnRenamed("loaded at", "valid_from")
    assert collect_sorted_rows(
        compute_scd2_changes(snapshots_df, "order id", ["from"])
    ) == [(1, "a", 1, 2), (1, "b", 2, None)]


def test_cast_failures_are_nulled_reported_or_raised(spark):
    raw_df = table(
        spark,
        "id int, day string, n string",
        [(1, "2025-01-02", "7"), (2, "", "7.5"), (3, None, None)],
    )
    column_types = {"id": "int", "day": "date", "n": "int"}
    assert collect_sorted_rows(cast_columns(raw_df, column_types)) == [
        (1, date(2025, 1, 2), 7),
        (2, None, None),
        (3, None, None),
    ]
    assert collect_sorted_rows(find_cast_failures(raw_df, column_types, ["id"])) == [
        (2, "day", ""),
        (2, "n", "7.5"),
    ]
    assert collect_sorted_rows(find_cast_failures(raw_df, {"id": "int"}, ["id"])) == []
    assert (
        len(cast_columns(raw_df.filter("id != 2"), column_types, strict=True).collect())
        == 2
    )
    with pytest.raises(Exception, match="day does not fit date"):
        cast_columns(raw_df, column_types, strict=True).collect()


def test_load_requires_staging_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Staging folder"):
        raw_load.load_raw_layer(Store(spark, tmp_path), {})
    assert not list(tmp_path.iterdir())


def test_build_requires_loaded_raw_tables_but_allows_empty_ones(spark, store):
    with pytest.raises(FileNotFoundError, match="has not been loaded"):
        publish_models(store)
    raw_load.load_raw_layer(
        store, {t.name: table(spark, t.extract_schema, []) for t in SOURCE_TABLES}
    )
    assert publish_models(store)["fact_lineitem"].isEmpty()


def test_failed_load_resumes_without_losing_or_duplicating_rows(spark, store):
    first_day_rows = [(1, 1, 1, "2025-01-01"), (2, 1, None, None)]
    both_days_df = orders(spark, *first_day_rows, (3, 2, 1, "soon"), (4, 2, None, None))
    raw_load.load_table(store, ORDERS, orders(spark, *first_day_rows))
    with pytest.raises(Exception, match="O_ORDERDATE does not fit date: soon"):
        raw_load.load_table(store, ORDERS, both_days_df, strict=True)
    assert store.raw(ORDERS).read().count() == 2
    assert raw_load.get_loaded_extract_dates(store, ORDERS) == [date(2025, 3, 1)]

    restarted_store = Store(spark, store.root)
    assert raw_load.merge_staged(restarted_store, ORDERS).merged == [date(2025, 3, 2)]
    version = restarted_store.raw(ORDERS).version()
    assert raw_load.load_table(restarted_store, ORDERS, both_days_df).skipped == [
        date(2025, 3, 1),
        date(2025, 3, 2),
    ]
    assert restarted_store.raw(ORDERS).version() == version
    assert collect_sorted_rows(
        restarted_store.raw(ORDERS).read(), "O_ORDERKEY", "O_ORDERDATE", "_LOADED_AT"
    ) == [
        (None, None, datetime(2025, 3, 1)),
        (None, None, datetime(2025, 3, 2)),
        (1, None, datetime(2025, 3, 1)),
    ]
    assert collect_sorted_rows(raw_load.read_load_log(restarted_store)) == [
        ("orders", date(2025, 3, 1), 2, 2, 0, 0, 2),
        ("orders", date(2025, 3, 2), 2, 1, 1, 0, 3),
    ]


def test_late_arriving_extract_does_not_overwrite_newer_rows(spark, store):
    jan_1 = "2025-01-01"
    jan_2 = "2025-01-02"
    jan_3 = "2025-01-03"
    raw_load.load_table(
        store, ORDERS, orders(spark, (1, 1, 1, jan_1), (2, 3, 2, jan_3))
    )
    raw_load.load_table(
        store,
        ORDERS,
        orders(spark, (3, 2, 1, jan_2), (4, 2, 2, jan_2), (5, 2, 3, jan_2)),
    )
    raw_df = store.raw(ORDERS).read().selectExpr("O_ORDERKEY", "string(O_ORDERDATE)")
    assert collect_sorted_rows(raw_df) == [(1, jan_2), (2, jan_3), (3, jan_2)]
    assert raw_load.get_loaded_extract_dates(store, ORDERS) == [
        date(2025, 3, day) for day in (1, 2, 3)
    ]


def test_incremental_load_scans_target_once_with_column_pruning_and_writes_only_changes(
    spark, store, monkeypatch
):
    large_df = orders(spark, (0, 1, 0, "2025-01-01")).withColumn(
        "row_id", explode(sequence(lit(0), lit(49_999).cast("bigint")))
    )
    raw_load.load_table(store, ORDERS, large_df.withColumn("o_orderkey", col("row_id")))
    [base_write] = store.raw(ORDERS).version().current
    monkeypatch.setattr(type(large_df), "count", None)
    with written_frames() as written_dfs:
        result = raw_load.load_table(
            store,
            ORDERS,
            orders(spark, *[(n, 2, 49_995 + n, "2025-01-02") for n in range(10)]),
        )
    monkeypatch.undo()
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        [scan] = [
            line
            for df in written_dfs
            for line in plan_of(df).splitlines()
            if base_write.name in line
        ]
    assert (
        "ReadSchema: struct<O_ORDERKEY:bigint,_LOADED_AT:timestamp_ntz,_SOURCE:string>"
        in scan
    )
    assert store.raw(ORDERS).version().current[0] == base_write
    assert (
        collect_sorted_rows(result.counts()) == [("inserted", 5), ("updated", 5)]
        and result.rows.count() == 50_005
    )
    assert collect_sorted_rows(raw_load.read_load_log(store))[1] == (
        "orders",
        date(2025, 3, 2),
        10,
        5,
        5,
        0,
        50_005,
    )


def test_reload_corrects_extract_without_duplicating_rows_or_reverting_later_loads(
    spark, store
):
    extract_date = date(2025, 3, 2)
    wrong_date = "2025-01-01"
    corrected_date = "2025-01-02"
    later_date = "2025-01-03"
    initial_rows = [
        (1, 1, None, wrong_date),
        (2, 2, 1, wrong_date),
        (3, 2, 2, wrong_date),
        (4, 2, None, wrong_date),
        (5, 3, 2, later_date),
    ]
    corrected_df = orders(
        spark,
        (1, 2, 1, corrected_date),
        (3, 2, 2, corrected_date),
        (6, 2, 3, corrected_date),
        (7, 2, None, corrected_date),
    )
    raw_load.load_table(store, ORDERS, orders(spark, *initial_rows))
    assert raw_load.load_table(store, ORDERS, corrected_df).skipped == [extract_date]
    rows_before = collect_sorted_rows(store.raw(ORDERS).read())
    with pytest.raises(Exception, match="does not fit"):
        raw_load.reload_extract(
            store, ORDERS, orders(spark, (1, 2, 1, "soon")), extract_date, strict=True
        )
    assert collect_sorted_rows(store.raw(ORDERS).read()) == rows_before

    result = raw_load.reload_extract(store, ORDERS, corrected_df, extract_date)
    assert collect_sorted_rows(
        result.with_actions().selectExpr(
            "O_ORDERKEY", "string(O_ORDERDATE)", "day(_LOADED_AT)", "merge_action"
        )
    ) == [
        (None, wrong_date, 1, "untouched"),
        (None, corrected_date, 2, "replaced"),
        (1, corrected_date, 2, "updated"),
        (2, later_date, 2, "kept_newer"),
        (3, corrected_date, 2, "inserted"),
    ]
    assert collect_sorted_rows(
        raw_load.reload_extract(store, ORDERS, corrected_df, extract_date).rows
    ) == collect_sorted_rows(result.rows)
    assert collect_sorted_rows(
        raw_load.read_load_log(store), "extract_date", "rows_after"
    )[1] == (extract_date, 5)
    store.publisher.view("raw_orders", store.raw(ORDERS))
    assert collect_sorted_rows(
        spark.table(f"{store.database}.raw_orders")
    ) == collect_sorted_rows(result.rows)


def test_load_adds_audit_columns_to_existing_raw_table(spark, store):
    store.raw(ORDERS).replace(table(spark, "O_ORDERKEY bigint", [(1,), (2,)]))
    raw_load.load_table(store, ORDERS, orders(spark, (1, 1, 2, None), (2, 1, 3, None)))
    store.publisher.view("raw_orders", store.raw(ORDERS))
    raw_df = spark.table(f"{store.database}.raw_orders")
    assert collect_sorted_rows(raw_df, "O_ORDERKEY", "_SOURCE") == [
        (1, None),
        (2, None),
        (3, "postgres"),
    ]
    assert collect_sorted_rows(raw_load.read_load_log(store), "rows_after") == [(3,)]


def test_incremental_scd2_history_matches_full_load(spark, tmp_path):
    extract_rows = EdgeCaseTables(2).extracts(PART) + EdgeCaseTables(3).extracts(PART)
    rows = [{**row, "row_id": row_id} for row_id, row in enumerate(extract_rows)]
    extracts_df = table(spark, PART.extract_schema, rows)
    full_load_df = update_scd2_history_from_extracts(
        Store(spark, tmp_path / "a"), PART_SNAPSHOT, extracts_df
    )
    extract_dates = sorted({row["extract_date"] for row in rows})
    for extract_date in [*extract_dates, extract_dates[-1], extract_dates[0]]:
        daily_extract_df = extracts_df.filter(extracts_df.extract_date == extract_date)
        incremental_df = update_scd2_history_from_extracts(
            Store(spark, tmp_path / "b"), PART_SNAPSHOT, daily_extract_df
        )
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(full_load_df)
    current_keys = collect_sorted_rows(
        incremental_df.filter("valid_to IS NULL"), "part_key"
    )
    assert current_keys == sorted(
        {(row["p_partkey"],) for row in rows if row["p_partkey"]}
    )


def test_scd2_history_rejects_out_of_order_snapshot(spark, store):
    def apply_snapshots(*days_and_brands):
        rows = [
            {
                "row_id": 1,
                "extract_date": date(2025, 1, day),
                "p_partkey": 1,
                "p_brand": brand,
            }
            for day, brand in days_and_brands
        ]
        return update_scd2_history_from_extracts(
            store, PART_SNAPSHOT, table(spark, PART.extract_schema, rows)
        )

    apply_snapshots((1, "A"), (3, "A"))
    with pytest.raises(ValueError, match="2025-01-02 00:00:00 is too late"):
        apply_snapshots((2, "B"))
    assert collect_sorted_rows(apply_snapshots((3, "A")), "brand", "valid_to") == [
        ("A", None)
    ]


def test_source_with_missing_key_columns_raises(spark):
    with pytest.raises(ValueError, match="L_LINENUMBER"):
        WarehouseModels(lambda source: table(spark, "L_ORDERKEY int", []))[
            "stg_lineitem"
        ]
    with pytest.raises(ValueError, match="customer_key"):
        WarehouseModels(lambda source: table(spark, "O_ORDERKEY int", []))[
            "fact_orders"
        ]
