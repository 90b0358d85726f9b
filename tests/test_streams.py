"""Test that streams produce the same output after a restart between writes and with different micro-batch boundaries."""

from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
    stop_after_write,
    table,
)
from wardhouse.jobs.store import Store
from wardhouse.operators.layout import lowercase_column_names
from wardhouse.plans import incidents_sql, streams_sql
from wardhouse.plans.inputs import Inputs
from wardhouse.sources import schemas
from wardhouse.streaming import loading, monitors
from wardhouse.streaming.batches import TableReplay, start
from wardhouse.warehouse.tables import CUSTOMER, LINEITEM

NOW = datetime(2025, 4, 1)

# Stream name -> (input table, batch ordering expressions, start function, output table getter, reference SQL).
STREAMS = {
    "upsert_customer": (
        "src_customer",
        ["-unix_date(extract_date)"],
        lambda store, stream_df: loading.start_raw_upsert(store, CUSTOMER, stream_df),
        lambda store: store.raw(CUSTOMER),
        streams_sql.STREAM_RAW_UPSERT,
    ),
    "checks_lineitem": (
        "src_lineitem",
        ["row_id"],
        lambda store, stream_df: loading.start_source_checks(
            store, LINEITEM, stream_df
        ),
        partial(loading.check_counts_table, table=LINEITEM),
        streams_sql.STREAM_SOURCE_CHECKS,
    ),
    "volume_alerts": (
        "quality_history",
        ["collected_at", "metric_id"],
        monitors.start_volume_alerts,
        monitors.volume_alerts_table,
        streams_sql.STREAM_VOLUME_ALERTS,
    ),
    "schema_drift": (
        "schema_registry",
        ["snapshot_at"],
        monitors.start_drift_alerts,
        monitors.drift_alerts_table,
        streams_sql.STREAM_SCHEMA_DRIFT,
    ),
    "silent_models": (
        "quality_history",
        ["collected_at"],
        monitors.start_silence_alerts,
        monitors.silences_table,
        streams_sql.STREAM_SILENT_MODELS,
    ),
    "incident_requests": (
        "incident_requests",
        ["requested_at", "request_id"],
        monitors.start_incident_requests,
        lambda store: store.incidents,
        streams_sql.STREAM_INCIDENT_STATE,
    ),
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(input_dir, seed=2)
    return Inputs(spark, input_dir)


def append_to_file_stream(spark, input_dir, schema, rows):
    """Append rows to a Parquet directory and return a streaming DataFrame that reads from it."""
    table(spark, schema, rows).write.parquet(str(input_dir), mode="append")
    return spark.readStream.schema(schema).parquet(str(input_dir))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_after_interruption(spark, tmp_path, inputs, name):
    input_table, order_by, start_stream, get_output_table, expected_sql = STREAMS[name]
    replay = TableReplay(
        inputs[input_table], [expr(expression) for expression in order_by], batches=4
    )
    open_store = partial(Store, spark, tmp_path, incidents=inputs["incidents"])
    with stop_after_write(f"{name}-2"), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        replay.feed(partial(start_stream, open_store()))
    replay.feed(partial(start_stream, open_store()))
    connection = connect_duckdb(inputs.folder)
    assert_matches_sql(
        lowercase_column_names(get_output_table(open_store()).read()).toArrow(),
        connection,
        expected_sql,
    )
    if name == "incident_requests":
        rejected_df = open_store().requests.read().filter("reason IS NOT NULL")
        assert_matches_sql(
            rejected_df.toArrow(), connection, incidents_sql.INCIDENT_REJECTIONS
        )


def test_replay_delivers_batches_in_order(spark, store):
    batches = []
    replay = TableReplay(spark.range(0, 9, 1, 3).selectExpr("8 - id AS n"), ["n"])
    replay.feed(
        partial(
            start,
            store,
            "test",
            handle=lambda batch_df, label: batches.append(
                (label, collect_sorted_rows(batch_df))
            ),
        )
    )
    assert batches == [
        (f"test-{b}", [(3 * b,), (3 * b + 1,), (3 * b + 2,)]) for b in range(3)
    ]


def test_silence_alert_is_stored_while_open_and_closed_when_metrics_resume(
    spark, store, tmp_path
):
    def process_metrics(*model_offsets):
        rows = [(model, NOW + timedelta(hours=hours)) for model, hours in model_offsets]
        stream_df = append_to_file_stream(
            spark,
            tmp_path / "in",
            "model_name string, collected_at timestamp_ntz",
            rows,
        )
        monitors.start_silence_alerts(store, stream_df).awaitTermination()
        return collect_sorted_rows(monitors.silences_table(store).read())

    assert process_metrics(("quiet", 0), ("busy", 2), ("busy", 50)) == [
        ("QUIET", NOW, None, 50.0)
    ]
    assert process_metrics(("QUIET", 60)) == [
        ("QUIET", NOW, NOW + timedelta(hours=60), 60.0)
    ]


def test_late_snapshot_is_reported_and_duplicate_of_latest_is_ignored(
    spark, store, tmp_path
):
    baseline, late, latest = (
        ("m", NOW + timedelta(n), [(column_name, "TEXT", True)], n == 0)
        for n, column_name in enumerate("ABC")
    )
    for batch in ([baseline, latest], [late, latest]):
        monitors.start_drift_alerts(
            store,
            append_to_file_stream(
                spark, tmp_path / "in", schemas.SCHEMA_REGISTRY_SCHEMA, batch
            ),
        ).awaitTermination()
    assert collect_sorted_rows(
        monitors.drift_alerts_table(store).read(), "snapshot_at"
    ) == [(latest[1],)]
    assert collect_sorted_rows(
        monitors.get_late_snapshots_table(store).read(),
        "snapshot_at",
        "checked_through",
    ) == [(late[1], latest[1])]


def test_rejected_request_is_not_retried_on_redelivery(spark, store, tmp_path):
    create_request, resolve_request, detect_request = (
        (request_id, action, NOW, "A", "sla_breach", "m", "LOW")
        for request_id, action in enumerate(["create", "resolve", "detect"])
    )
    for batch in (
        [create_request, resolve_request, detect_request],
        [resolve_request, create_request],
    ):
        stream_df = append_to_file_stream(
            spark, tmp_path / "in", schemas.INCIDENT_REQUESTS_SCHEMA, batch
        )
        monitors.start_incident_requests(store, stream_df).awaitTermination()
    assert collect_sorted_rows(store.incidents.read(), "status") == [("DETECTED",)]
    assert collect_sorted_rows(store.requests.read(), "request_id", "reason") == [
        (0, None),
        (1, "not_detected"),
        (2, None),
    ]
