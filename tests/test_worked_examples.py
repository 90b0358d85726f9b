"""Test named queries on small synthetic tables against hand-computed results."""

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import arrow_table, assert_same_rows, collect_sorted_rows
from wardhouse.plans import (
    constraints,
    impact,
    incidents,
    lineage,
    overview,
    quality,
    schemas,
    star_schema,
)
from wardhouse.plans.inputs import DECLARED_SCHEMAS, RUN_AT

TABLE_SCHEMAS = {**DECLARED_SCHEMAS, "events": "event_type string, ts timestamp_ntz"}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given rows. All other tables are empty."""

    def run_query(query, **tables):
        for name, schema in TABLE_SCHEMAS.items():
            pq.write_table(
                arrow_table(schema, tables.get(name, [])), tmp_path / f"{name}.parquet"
            )
        return query(spark, str(tmp_path))

    return run_query


def march_datetime(day, hours=0):
    return datetime(2025, 3, day) + timedelta(hours=hours)


def extract(*rows):
    return [
        {"row_id": n, "extract_date": date(2025, 3, day), **values}
        for n, (day, values) in enumerate(rows)
    ]


def make_manifest(parents, manifest_id=1, project="p"):
    """Build a manifest row from a mapping of model name to a string of single-letter parent names."""
    nodes = {
        f"m.{name}": {
            "resource_type": "model",
            "depends_on": {"nodes": [f"m.{p}" for p in parent_names]},
        }
        for name, parent_names in parents.items()
    }
    return (
        manifest_id,
        project,
        march_datetime(manifest_id),
        json.dumps({"nodes": nodes}),
    )


def snapshots(model, baseline, latest):
    """Build baseline and latest schema snapshots. Columns are `NAME:TYPE`, or just `NAME` for TEXT."""
    column_lists = [
        [(*(column + ":TEXT").split(":")[:2], True) for column in spec.split()]
        for spec in (baseline, latest)
    ]
    return [
        (model, march_datetime(1), column_lists[0], True),
        (model, march_datetime(20), column_lists[1], False),
    ]


def catalog(model, age_hours, columns=""):
    last_altered = None if age_hours is None else RUN_AT - timedelta(hours=age_hours)
    return (
        model,
        None,
        24,
        last_altered,
        [{"column_name": name, "data_type": "TEXT"} for name in columns.split()],
    )


def runs(model, *row_counts):
    """Build quality history with one run per day at noon, starting on 1 March."""
    return [
        (f"{model}{n}", model, march_datetime(n, 12), count, 0, 0.0, 0.0)
        for n, count in enumerate(row_counts, 1)
    ]


def make_incident(
    name, kind, model, injected_at, detected_at=None, resolved_at=None, severity="HIGH"
):
    status = "RESOLVED" if resolved_at else "DETECTED" if detected_at else "INJECTED"
    return {"created_at": injected_at} | dict(
        zip(
            "incident_id incident_type affected_model injected_at detected_at resolved_at status severity".split(),
            (
                name,
                kind,
                model,
                injected_at,
                detected_at,
                resolved_at,
                status,
                severity,
            ),
        )
    )


def test_detects_column_renames_among_other_drops_and_adds(run):
    registry = [
        *snapshots("after_drop", "ID TMP PHONE Z", "ID PHONE_NO Z"),
        *snapshots("after_add", "ID NAME Z", "NEW:DATE ID LABEL Z"),
        *snapshots("two", "FIRST LAST Z", "GIVEN FAMILY Z"),
        *snapshots("retyped", "ID CODE", "ID CODE_NO:NUMBER"),
        *snapshots("elsewhere", "OLD ID", "ID OLD_2"),
    ]
    assert collect_sorted_rows(
        run(schemas.likely_column_renames, schema_registry=registry)
    ) == [
        ("after_add", 3, "NAME", "LABEL", "TEXT"),
        ("after_drop", 2, "PHONE", "PHONE_NO", "TEXT"),
        ("two", 1, "FIRST", "GIVEN", "TEXT"),
        ("two", 2, "LAST", "FAMILY", "TEXT"),
    ]


def test_key_is_deleted_only_if_missing_from_latest_extract_of_its_table(run):
    customers = extract(
        *[
            (day, {"c_custkey": key})
            for day, key in [(1, 1), (2, 1), (1, 2), (3, 2), (1, None)]
        ]
    )
    result = run(
        constraints.vanished_keys,
        src_customer=customers,
        src_part=extract((1, {"p_partkey": 7})),
    )
    assert collect_sorted_rows(result) == [
        ("customer", 1, date(2025, 3, 1), date(2025, 3, 2))
    ]


def test_data_freshness_uses_latest_extract_date(run):
    result = run(
        quality.data_freshness,
        src_customer=extract((1, {}), (30, {})),
        src_orders=extract((30, {})),
    )
    assert collect_sorted_rows(result.filter("last_updated_at IS NOT NULL")) == [
        ("DIM_CUSTOMER", march_datetime(30), 48, 48.0, False),
        ("FACT_ORDERS", march_datetime(30), 24, 48.0, True),
        ("STG_CUSTOMER", march_datetime(30), 48, 48.0, False),
        ("STG_ORDERS", march_datetime(30), 24, 48.0, True),
    ]
    assert (
        collect_sorted_rows(result.filter("last_updated_at IS NULL"), "is_breached")
        == [(None,)] * 6
    )


def test_breaking_drift_reuses_latest_undetected_incident_or_opens_new_one(run):
    registry = [
        *snapshots("a", "X Y", "X"),
        *snapshots("b", "X", "X:DATE"),
        *snapshots("c", "X", "X Y"),
    ]
    incident_rows = [
        make_incident("OLDER", "schema_drift", "A", march_datetime(2)),
        make_incident("NEWER", "schema_drift", "a", march_datetime(3), severity="LOW"),
        make_incident(
            "SEEN", "schema_drift", "B", march_datetime(2), march_datetime(3)
        ),
        make_incident("OTHER", "sla_breach", "B", march_datetime(2)),
    ]
    result = run(
        incidents.drift_incident_linking,
        schema_registry=registry,
        incidents=incident_rows,
    )
    assert collect_sorted_rows(
        result, "model_name", "matched_incident_id", "severity", "detected_at"
    ) == [
        ("A", "NEWER", "LOW", march_datetime(20)),
        ("B", None, "CRITICAL", march_datetime(20)),
    ]


def test_staleness_is_traced_only_through_stale_tables(run):
    ages = {"A": 30, "B": 30, "C": 30, "D": 1, "E": 30, "F": None, "X": 30, "Y": 30}
    manifest = make_manifest(
        {"a": "a", "c": "ab", "d": "c", "e": "df", "x": "y", "y": "x"}
    )
    result = run(
        impact.stale_root_causes,
        manifests=[manifest],
        model_catalog=[catalog(*entry) for entry in ages.items()],
    )
    assert collect_sorted_rows(result) == [
        ("m.a", "m.a", 0),
        ("m.b", "m.b", 0),
        ("m.c", "m.a", 1),
        ("m.c", "m.b", 1),
        ("m.e", "m.e", 0),
    ]


def test_anomaly_root_cause_is_farthest_ancestor_with_same_day_anomaly(run):
    baseline_counts = [100] * 10
    history = [
        *runs("a", *baseline_counts, 5),
        *runs("z", *baseline_counts, 5),
        *runs("C", *baseline_counts, 5),
        *runs("d", *baseline_counts, 100, 5),
    ]
    result = run(
        impact.anomaly_root_causes,
        manifests=[make_manifest({"b": "az", "c": "b", "d": "c"})],
        quality_history=history,
    )
    assert collect_sorted_rows(result) == [
        (date(2025, 3, 11), "m.a", 0, "m.a", 0),
        (date(2025, 3, 11), "m.c", 2, "m.a", 2),
        (date(2025, 3, 11), "m.z", 0, "m.z", 0),
        (date(2025, 3, 12), "m.d", 0, "m.d", 0),
    ]


def test_dropped_column_impact_propagates_only_through_models_with_that_column(run):
    result = run(
        impact.dropped_column_exposure,
        manifests=[make_manifest({"b": "a", "c": "b", "d": "a", "e": "d", "f": "c"})],
        schema_registry=snapshots("a", "ID PHONE", "ID EXTRA"),
        model_catalog=[
            catalog(*entry)
            for entry in [
                ("B", 1, "PHONE EXTRA"),
                ("C", 1, "PHONE"),
                ("D", 1, "phone"),
                ("E", 1, "PHONE"),
            ]
        ],
    )
    assert collect_sorted_rows(result) == [
        ("m.a", "PHONE", "column_dropped", "m.b", 1),
        ("m.a", "PHONE", "column_dropped", "m.c", 2),
    ]


def test_backlog_includes_days_without_activity_and_uses_only_timestamps(run):
    incident_rows = [
        make_incident(
            "1",
            "a",
            "M",
            march_datetime(1, 5),
            march_datetime(2, 23),
            march_datetime(3, 1),
        ),
        make_incident("2", "a", "M", march_datetime(1)),
        make_incident("3", "b", "M", march_datetime(3, 9), march_datetime(1)),
    ]
    result = run(incidents.incident_backlog_by_day, incidents=incident_rows)
    assert collect_sorted_rows(
        result.selectExpr(
            "incident_type", "day(backlog_date)", "opened", "undetected", "in_progress"
        )
    ) == [
        ("a", 1, 2, 2, 0),
        ("a", 2, 0, 1, 1),
        ("a", 3, 0, 1, 0),
        ("b", 1, 0, 0, 0),
        ("b", 2, 0, 0, 0),
        ("b", 3, 1, 0, 1),
    ]


def test_response_summary_reports_mean_and_nearest_rank_p95(run):
    incident_rows = [
        make_incident(
            str(n),
            "a",
            "M",
            march_datetime(1),
            march_datetime(1) + timedelta(seconds=n),
        )
        for n in range(1, 22)
    ]
    incident_rows += [
        make_incident(
            "x",
            "a",
            "M",
            march_datetime(2),
            march_datetime(1),
            march_datetime(1, 1),
            None,
        ),
        make_incident("y", "a", "M", march_datetime(1), severity=None),
    ]
    assert collect_sorted_rows(
        run(incidents.incident_response_summary, incidents=incident_rows)
    ) == [
        ("a", "HIGH", 21, 21, 0, 11.0, 20.0, None, None),
        ("a", "UNKNOWN", 2, 1, 1, -86400.0, -86400.0, 3600.0, 3600.0),
    ]


def test_scorecard_flags_model_on_any_unhealthy_signal(run):
    result = run(
        overview.model_health_scorecard,
        model_catalog=[
            catalog(*entry)
            for entry in [
                ("A", 1),
                ("B", 30),
                ("C", 1),
                ("D", 1),
                ("E", 1),
                ("F", None),
            ]
        ],
        manifests=[make_manifest({"b": "ac", "c": "b"})],
        quality_history=[*runs("a", *[9] * 10, 1, 9), *runs("c", *[9] * 10, 1)],
        schema_registry=[
            *snapshots("d", "X Y", "X:DATE Z"),
            *snapshots("a", "X", "X Y"),
        ],
        incidents=[
            make_incident("1", "a", "e", march_datetime(1), march_datetime(2)),
            make_incident(
                "2", "a", "A", march_datetime(1), march_datetime(2), march_datetime(3)
            ),
        ],
    )
    assert collect_sorted_rows(result) == [
        ("A", False, False, False, 0, 0, 2, False),
        ("B", True, None, None, 0, 0, 1, True),
        ("C", False, True, False, 0, 0, 1, True),
        ("D", False, None, None, 2, 0, 0, True),
        ("E", False, None, None, 0, 1, 0, True),
        ("F", None, None, None, 0, 0, 0, False),
    ]


def test_coverage_counts_each_model_once_per_monitor_with_enough_data(run):
    result = run(
        overview.monitoring_coverage,
        manifests=[
            make_manifest({"gone": ""}),
            make_manifest(dict.fromkeys("abcd", ""), 2),
            make_manifest({}, 3, "empty"),
        ],
        model_catalog=[catalog("A", 1), catalog("D", None)],
        schema_registry=[
            *snapshots("a", "X", "X") * 2,
            *snapshots("b", "X", "X"),
            snapshots("d", "X", "X")[1],
        ],
        quality_history=[
            *runs("c", *[1] * 5),
            *runs("C", *[1] * 5),
            *runs("D", *[1] * 9),
        ],
    )
    assert collect_sorted_rows(result) == [
        ("empty", 0, 0, 0, 0, 0),
        ("p", 4, 1, 2, 1, 1),
    ]


def test_line_item_joins_to_part_version_valid_on_its_extract_date(run):
    parts = extract(
        *[
            (day, {"p_partkey": 1, "p_brand": brand})
            for day, brand in [(2, "typo"), (2, "A"), (3, "A"), (4, "B")]
        ]
    )
    line_items = extract(
        *[
            (day, {"l_partkey": key})
            for day, key in [(1, 1), (3, 1), (4, 1), (9, 1), (4, 2), (4, None)]
        ]
    )
    result = run(
        star_schema.lines_with_part_version, src_part=parts, src_lineitem=line_items
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result, "row_id", "brand", "valid_from", "valid_to"
        )
    ] == [
        (None, None, None),
        ("A", march_datetime(2), march_datetime(4)),
        *[("B", march_datetime(4), None)] * 2,
        *[(None, None, None)] * 2,
    ]


def test_event_volume_is_zero_for_event_type_missing_from_an_hour(run):
    events = [("steady", march_datetime(1, hour + 0.5)) for hour in range(10)] + [
        (None, march_datetime(5)),
        ("steady", None),
    ]
    events += [
        ("noisy", march_datetime(1, hour))
        for hour in range(10)
        for _ in range(1 + 2 * (hour % 2))
    ] + [("noisy", march_datetime(2))] * 4
    result = run(quality.event_volume_monitor, events=events)
    expected_last_hour = [
        ("noisy", march_datetime(2), 4, 10, 2 / math.sqrt(10 / 9), False),
        ("steady", march_datetime(2), 0, 10, None, True),
    ]
    assert_same_rows(
        collect_sorted_rows(result.filter("baseline_sample_count >= 10")),
        expected_last_hour,
    )
    assert result.count() == 22


def test_lineage_changes_compare_each_manifest_with_previous_valid_one(run):
    # The second manifest is synthetic, deliberately truncated JSON.
    manifests = [
        make_manifest({"c": "ab"}),
        (2, "p", march_datetime(2), '{"nodes"'),
        make_manifest({"c": "dbb"}, 3),
        make_manifest({"c": "bd"}, 4),
    ]
    assert collect_sorted_rows(
        run(
            lineage.lineage_changes,
            manifests=[*manifests, make_manifest({"x": "y"}, 5, "other")],
        )
    ) == [
        (3, "m.a", "m.c", "p", 1, "edge_removed"),
        (3, "m.d", "m.c", "p", 1, "edge_added"),
    ]


def test_threshold_backtest_trades_recall_for_precision(run):
    # Ten runs alternating 99 and 101 have a standard deviation of 1.054, so the z-score is 2.85 for 103 and 3.79 for 104.
    history = [
        *runs("a", *[99, 101] * 5, 103),
        *runs("b", *[99, 101] * 5, 104),
        *runs("c", 5),
    ]
    incident_rows = [
        make_incident(str(n), "volume_anomaly", model, injected_at)
        for n, (model, injected_at) in enumerate(
            [
                ("B", march_datetime(11)),
                ("b", march_datetime(11, 1)),
                ("C", march_datetime(1)),
            ]
        )
    ]
    result = run(
        quality.threshold_backtest,
        quality_history=history,
        incidents=[
            *incident_rows,
            make_incident("x", "null_surge", "A", march_datetime(11)),
        ],
    )
    expected_by_threshold = {
        "2.0": (2, 2, 1, 0.5, 0.5),
        "2.5": (2, 2, 1, 0.5, 0.5),
        "3.0": (1, 2, 1, 1.0, 0.5),
        "4.0": (0, 2, 0, None, 0.0),
    }
    assert collect_sorted_rows(result) == [
        (window, Decimal(z), *metrics)
        for window in (14, 30, 60)
        for z, metrics in expected_by_threshold.items()
    ]
