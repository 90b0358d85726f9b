from datetime import datetime, timedelta

import pytest

from tests.support import collect_sorted_rows, table
from wardhouse.operators import anomalies, backtest, episodes
from wardhouse.operators.freshness import check_freshness
from wardhouse.sources import schemas

START_TIME = datetime(2025, 1, 1)

# Each case is (baseline values, current value, expected z-score, expected anomaly flag).
VOLUME_CASES = {
    "no history": ([], 100, None, False),
    "too few runs": ([100] * 9, 0, None, False),
    "flat and unchanged": ([100] * 10, 100, None, False),
    "flat and changed": ([100] * 10, 101, None, True),
    "flat within rounding": ([10**12] * 10, 10**12 + 1, None, False),
    "just inside": ([98, 102] * 5, 105, 2.371708, False),
    "growth": ([98, 102] * 5, 106, 2.846050, True),
    "drop": ([98, 102] * 5, 75, -11.858541, True),
    "outlier has left the window": ([0] + [100] * 30, 101, None, True),
}
NULL_CASES = {
    "just inside": ([0.01, 0.03] * 5, 0.04, 1.897367, False),
    "surge": ([0.01, 0.03] * 5, 0.05, 2.846050, True),
    "fall": ([0.10, 0.12] * 5, 0.0, -10.435516, False),
    "flat and unchanged": ([0.1] * 10, 0.1, None, False),
    "flat and risen": ([0.1] * 10, 0.1001, None, True),
}


def history(spark, column, values_by_model):
    runs = [
        {
            "metric_id": f"{name}-{n:02}",
            "model_name": name,
            "collected_at": START_TIME + timedelta(n),
            column: value,
        }
        for name, values in values_by_model.items()
        for n, value in enumerate(values)
    ]
    return table(
        spark,
        schemas.QUALITY_HISTORY_SCHEMA,
        [{"row_count": 1, "max_null_rate": 0.0, **run} for run in runs],
    )


@pytest.mark.parametrize(
    "cases, column, outputs",
    [
        (VOLUME_CASES, "row_count", ["z_score", "is_volume_anomaly"]),
        (NULL_CASES, "max_null_rate", ["null_z_score", "is_null_anomaly"]),
    ],
)
def test_anomaly_rule_boundary_conditions(spark, cases, column, outputs):
    runs = history(
        spark, column, {name: [*case[0], case[1]] for name, case in cases.items()}
    )
    expected = sorted(
        (name.upper(), pytest.approx(z, abs=1e-6), flag)
        for name, (_, _, z, flag) in cases.items()
    )
    assert (
        collect_sorted_rows(anomalies.score_latest_runs(runs), "model_name", *outputs)
        == expected
    )


def test_z_score_is_numerically_stable_for_near_constant_baseline(spark):
    # When one of n values differs, the others are exactly 1 / sqrt(n) standard deviations from the mean.
    rate = 0.19668740340977878
    runs = history(
        spark, "max_null_rate", {"m": [rate] * 17 + [rate + 1e-8] + [rate] * 13}
    )
    assert collect_sorted_rows(anomalies.score_latest_runs(runs), "null_z_score") == [
        (pytest.approx(-(30**-0.5), abs=1e-14),)
    ]


def test_expected_range_requires_two_prior_runs_and_may_be_negative(spark):
    scored = anomalies.score_volumes(history(spark, "row_count", {"m": [0, 2, 5]}))
    ranges = [
        row[1:]
        for row in collect_sorted_rows(
            scored, "metric_id", "expected_range_low", "expected_range_high"
        )
    ]
    assert ranges == [
        (None, None),
        (None, None),
        pytest.approx((1 - 2.5 * 2**0.5, 1 + 2.5 * 2**0.5)),
    ]


def test_consecutive_anomalies_form_one_episode(spark):
    runs = history(spark, "row_count", {"m": [100] * 20 + [0, 0, 100, 900]})
    assert collect_sorted_rows(
        episodes.find_anomaly_episodes(runs),
        "first_metric_id",
        "run_count",
        "cleared_at",
    ) == [
        ("m-20", 2, START_TIME + timedelta(22)),
        ("m-23", 1, None),
    ]


def test_incident_labels_only_first_run_within_24_hours(spark):
    runs = history(spark, "row_count", {"m": [1, 1, 1]})
    injection_times = [
        START_TIME - timedelta(hours=24, microseconds=1),
        START_TIME + timedelta(1),
        START_TIME + timedelta(3),
    ]
    incidents = [
        {"incident_id": "z" + str(ts), "affected_model": "M", "injected_at": ts}
        for ts in injection_times
    ]
    assert collect_sorted_rows(
        backtest.faulty_runs(runs, table(spark, schemas.INCIDENTS_SCHEMA, incidents))
    ) == [("m-01",)]


def test_freshness_boundary_conditions(spark):
    ages = {
        "AT_LIMIT": timedelta(hours=24),
        "FUTURE": timedelta(-1),
        "OVER": timedelta(hours=24, microseconds=1),
    }
    models = [(name, None, 24, START_TIME - age) for name, age in ages.items()] + [
        ("UNKNOWN", None, 24, None)
    ]
    overrides = table(
        spark, schemas.FRESHNESS_OVERRIDES_SCHEMA, [(1, "over", START_TIME, 24, False)]
    )
    checks = check_freshness(
        table(spark, schemas.MODEL_CATALOG_SCHEMA, models), overrides, START_TIME
    )
    assert collect_sorted_rows(checks, "model_name", "age_hours", "is_breached") == [
        ("AT_LIMIT", 24.0, False),
        ("FUTURE", 0.0, False),
        ("OVER", pytest.approx(24.0), True),
        ("UNKNOWN", None, None),
    ]
