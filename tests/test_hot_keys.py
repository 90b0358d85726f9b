"""Check that skewed keys produce correct results and are split across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, last, lead, row_number

from tests.support import data_dir, plan_of, collect_sorted_rows, table
from wardhouse.operators.keyed import get_latest_per_key, skew_join, anti_join
from wardhouse.operators.series import (
    SLICE_ROWS_CONF_KEY,
    forward_fill,
    add_row_numbers,
    apply_series_window,
)
from wardhouse.plans import constraints
from wardhouse.session import session_settings

# Lower the AQE thresholds so that a few kilobytes trigger the same skew handling as gigabytes on a cluster.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": 32,
}
ORDER = ["at", "id"]


@pytest.fixture(scope="module")
def series(spark):
    choice = random.Random(3).choice
    keys = ["hot"] * 6 + [None] * 3 + list("abcdefgh")
    rows = [
        (choice(keys), choice(range(9)), n, choice([None] * 12 + [n]))
        for n in range(300)
    ]
    return table(spark, "k string, at int, id int, v int", rows)


def neighbours(rows, window):
    return rows.withColumns(
        {
            "earlier": collect_list("id").over(window.rowsBetween(-7, -1)),
            "later": lead("id", 2).over(window),
        }
    )


@pytest.mark.parametrize("slice_rows", [1, 5, 40, 1000])
def test_sliced_series_match_native_window(spark, series, slice_rows):
    native_window = Window.partitionBy("k").orderBy(*ORDER)
    expected_numbered = series.withColumn("n", row_number().over(native_window))
    expected_filled = series.withColumn(
        "v", last("v", ignorenulls=True).over(native_window)
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with session_settings(spark, {SLICE_ROWS_CONF_KEY: slice_rows, **no_coalesce_conf}):
        assert collect_sorted_rows(
            add_row_numbers(series, ["k"], ORDER, "n")
        ) == collect_sorted_rows(expected_numbered)
        assert collect_sorted_rows(
            forward_fill(series, ["k"], ORDER, "v")
        ) == collect_sorted_rows(expected_filled)
        sliced = apply_series_window(
            series, ["k"], ORDER, neighbours, before=7, after=2
        )
        assert collect_sorted_rows(sliced) == collect_sorted_rows(
            neighbours(series, native_window)
        )


def test_results_are_correct_with_too_many_hot_keys_to_slice(spark, series):
    with session_settings(
        spark, {SLICE_ROWS_CONF_KEY: 3, "spark.sql.shuffle.partitions": 1}
    ):
        sliced = apply_series_window(
            series, ["k"], ORDER, neighbours, before=7, after=2
        )
    assert collect_sorted_rows(sliced) == collect_sorted_rows(
        neighbours(series, Window.partitionBy("k").orderBy(*ORDER))
    )


def test_window_size_is_bounded_by_slice_size_plus_overlap(spark, series):
    def add_window_size(rows, window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return rows.withColumn("size", count("*").over(unbounded_window))

    with session_settings(spark, {SLICE_ROWS_CONF_KEY: 20}):
        sizes = apply_series_window(
            series, ["k"], ORDER, add_window_size, before=3, after=1
        )
    assert sizes.agg(F.max("size")).first()[0] == 24


def test_latest_per_key_applies_partial_group_limit_before_shuffle(series):
    pre_shuffle_plan = plan_of(get_latest_per_key(series, ["k"], ORDER)).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, how):
    facts = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 1, id) AS k", "xxhash64(id) AS v"
    )
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        joined = skew_join(
            facts, facts.filter("k < 20000").groupBy("k").count(), ["k"], how
        )
        aggregated = joined.groupBy("k").max()
        aggregated.collect()
        assert "skew=true" in plan_of(aggregated)


def test_anti_join_does_not_match_null_keys(spark):
    df = table(spark, "k int", [(1,), (2,), (None,)])
    assert collect_sorted_rows(
        anti_join(df, table(spark, "k int", [(1,), (1,), (None,)]), ["k"])
    ) == [(None,), (2,)]


def test_scans_prune_unused_columns(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = plan_of(constraints.unaccepted_segments(spark, data_dir("sf0.001")))
    assert (
        "ReadSchema: struct<row_id:bigint,extract_date:date,c_custkey:bigint,c_mktsegment:string>"
        in plan
    )


@pytest.mark.parametrize(
    "left_type, right_type",
    [("int", "bigint"), ("bigint", "decimal(9,2)"), ("decimal(5,0)", "decimal(25,3)")],
)
def test_skew_join_matches_native_join_for_mixed_key_types(
    spark, left_type, right_type
):
    left = spark.range(5).selectExpr(
        f"CAST(nullif(id, 0) AS {left_type}) AS k", "id AS l"
    )
    right = spark.range(3, 8).selectExpr(f"CAST(id AS {right_type}) AS k", "id AS r")
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert (
            collect_sorted_rows(skew_join(left, right, ["k"], how))
            == collect_sorted_rows(left.join(right, "k", how))
            != []
        )
