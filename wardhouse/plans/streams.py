"""Queries that replay a table through a streaming job and return the final contents of its sink."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardhouse.operators.anomalies import RUN_ORDER
from wardhouse.operators.layout import lowercase_column_names
from wardhouse.plans.incidents import METADATA_COLUMNS
from wardhouse.plans.inputs import Inputs
from wardhouse.streaming import loading, monitors
from wardhouse.streaming.batches import TableReplay
from wardhouse.warehouse.tables import CUSTOMER, EXTRACT_SORT_COLUMNS, LINEITEM


def stream_raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customer records that may arrive out of order, and return the raw customer table."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store()
    TableReplay(inputs.extract(CUSTOMER)).feed(
        partial(loading.start_raw_upsert, store, CUSTOMER)
    )
    return lowercase_column_names(
        store.raw(CUSTOMER).read().drop(*EXTRACT_SORT_COLUMNS)
    )


def stream_source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of invalid line items per extract."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store()
    TableReplay(inputs.extract(LINEITEM)).feed(
        partial(loading.start_source_checks, store, LINEITEM)
    )
    return loading.check_counts_table(store, LINEITEM).read()


def stream_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quality metrics and return the resulting volume alerts."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store()
    history_df = inputs["quality_history"]
    replay = TableReplay(
        history_df.select("model_name", *RUN_ORDER, "row_count"), RUN_ORDER
    )
    replay.feed(partial(monitors.start_volume_alerts, store))
    return monitors.volume_alerts_table(store).read()


def stream_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the schema snapshots and return the resulting drift alerts."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store()
    replay = TableReplay(inputs["schema_registry"], ["snapshot_at"])
    replay.feed(partial(monitors.start_drift_alerts, store))
    return monitors.drift_alerts_table(store).read()


def stream_silent_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps of more than 48 hours in which a model reported no metrics."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store()
    history_df = inputs["quality_history"]
    replay = TableReplay(
        history_df.select("model_name", "collected_at"), ["collected_at"]
    )
    replay.feed(partial(monitors.start_silence_alerts, store))
    return monitors.silences_table(store).read()


def stream_incident_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply incident requests with at-least-once delivery, and return the incident table."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store("incidents")
    replay = TableReplay(inputs["incident_requests"], ["requested_at", "request_id"])
    replay.feed(partial(monitors.start_incident_requests, store))
    return store.incidents.read().drop(*METADATA_COLUMNS)
