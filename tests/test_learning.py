"""Evaluate the accuracy of the ML models on held-out data."""

import math
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta
from statistics import mean, median

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import data_dir, connect_duckdb, collect_sorted_rows, table
from wardhouse.learning import forecast, impact_rank
from wardhouse.plans import predictions
from wardhouse.session import session_settings
from wardhouse.sources import schemas

START_TIME = datetime(2025, 1, 6)
ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def test_rank_model_beats_training_median_baseline(spark):
    ranks = collect_sorted_rows(
        predictions.learned_impact_rank(spark, data_dir("sf0.01"))
    )
    median_sql = (
        "SELECT median(actual_rank) FROM incidents WHERE injected_at < '2025-03-01'"
    )
    [(baseline,)] = connect_duckdb(data_dir("sf0.01")).sql(median_sql).fetchall()
    labeled = [
        (actual, predicted) for _, actual, predicted in ranks if actual is not None
    ]
    assert len(labeled) >= 50
    assert mean(abs(a - p) for a, p in labeled) <= 0.7 * mean(
        abs(a - baseline) for a, _ in labeled
    )
    with session_settings(spark, ALTERNATE_PARTITIONING_CONF):
        assert (
            collect_sorted_rows(
                predictions.learned_impact_rank(spark, data_dir("sf0.01"))
            )
            == ranks
        )


@pytest.mark.parametrize(
    "trained_ranks, predicted", [([], 1.0), ([None], 1.0), ([4, 4], 4.0), ([2, 4], 3.0)]
)
def test_rank_model_handles_empty_or_minimal_training_data(
    spark, trained_ranks, predicted
):
    model = impact_rank.train_rank_model(
        table(
            spark, schemas.INCIDENTS_SCHEMA, [{"actual_rank": r} for r in trained_ranks]
        )
    )
    test_df = table(
        spark,
        schemas.INCIDENTS_SCHEMA,
        [{"incident_type": "new", "z_score": float("nan")}],
    )
    assert collect_sorted_rows(
        impact_rank.with_predicted_rank(test_df, model), "predicted_rank"
    ) == [(predicted,)]


def test_fault_detector_meets_auc_threshold(spark):
    scored = collect_sorted_rows(
        predictions.learned_fault_detector(spark, data_dir("sf0.01")),
        "fault_score",
        "is_faulty",
    )
    faulty, healthy = (
        [score for score, label in scored if label is target]
        for target in (True, False)
    )
    u_statistic = (
        sum(
            bisect_left(healthy, score) + bisect_right(healthy, score)
            for score in faulty
        )
        / 2
    )
    assert u_statistic / (len(faulty) * len(healthy)) >= 0.7
    with session_settings(spark, ALTERNATE_PARTITIONING_CONF):
        rescored = predictions.learned_fault_detector(spark, data_dir("sf0.01"))
        assert collect_sorted_rows(rescored, "fault_score", "is_faulty") == scored


def test_forecast_beats_rolling_mean_baseline(spark):
    runs = (
        predictions.row_count_forecast(spark, data_dir("sf0.01"))
        .filter("row_count > 0")
        .collect()
    )

    def median_relative_error(column):
        return median(abs(run[column] - run.row_count) / run.row_count for run in runs)

    assert len(runs) >= 200 and median_relative_error(
        "predicted_rows"
    ) <= 0.8 * median_relative_error("baseline_rows")


def test_forecast_recovers_trend_and_weekly_seasonality_despite_outliers(spark):
    def true_row_count(day):
        return round(1e6 * 1.01**day * (0.6 if day % 7 >= 5 else 1))

    def make_history(name, days, outliers=()):
        rows = [
            (
                f"{name}{d}",
                name,
                START_TIME + timedelta(d),
                0 if d in outliers else true_row_count(d),
            )
            for d in days
        ]
        return table(spark, schemas.QUALITY_HISTORY_SCHEMA, rows)

    trends = forecast.fit_trends(
        make_history("m", range(42), outliers=(9, 38)).union(
            make_history("short", range(13))
        )
    )
    held_out = forecast.with_forecast(
        make_history("m", range(42, 49)).union(make_history("short", [42])), trends
    )
    assert collect_sorted_rows(held_out, "collected_at", "predicted_rows") == [
        (START_TIME + timedelta(day), pytest.approx(true_row_count(day), rel=1e-3))
        for day in range(42, 49)
    ]


def test_forecast_extrapolates_growth_unless_capped(spark):
    def make_history(days):
        rows = [
            (f"m{day}", "m", START_TIME + timedelta(day), round(1e6 * 1.01**day))
            for day in days
        ]
        return table(spark, schemas.QUALITY_HISTORY_SCHEMA, rows)

    trends = forecast.fit_trends(make_history(range(21)))
    for growth_days, last_growth_day in ((None, 220), (30, 50)):
        predicted = collect_sorted_rows(
            forecast.with_forecast(make_history([220]), trends, growth_days),
            "predicted_rows",
        )
        assert predicted == [(pytest.approx(1e6 * 1.01**last_growth_day, rel=1e-3),)]


def test_rank_model_distinguishes_large_blast_radius_ranks(spark):
    training_rows = [
        {"blast_radius_rank": rank, "actual_rank": rank}
        for rank in range(100, 2100, 20)
    ]
    model = impact_rank.train_rank_model(
        table(spark, schemas.INCIDENTS_SCHEMA, training_rows)
    )
    test_df = table(
        spark,
        schemas.INCIDENTS_SCHEMA,
        [{"blast_radius_rank": rank} for rank in (510, 1510)],
    )
    predicted = collect_sorted_rows(
        impact_rank.with_predicted_rank(test_df, model), "predicted_rank"
    )
    assert predicted == [(pytest.approx(rank, rel=0.05),) for rank in (510, 1510)]


def test_edge_case_rows_get_finite_predictions(spark, tmp_path):
    write_edge_case_tables(tmp_path)
    for query, column, low, high in (
        (predictions.learned_impact_rank, "predicted_rank", 1, math.inf),
        (predictions.learned_fault_detector, "fault_score", 0, 1),
        (predictions.row_count_forecast, "predicted_rows", 0, math.inf),
    ):
        values = [
            value for (value,) in collect_sorted_rows(query(spark, tmp_path), column)
        ]
        assert values and all(
            math.isfinite(value) and low <= value <= high for value in values
        )
