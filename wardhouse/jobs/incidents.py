"""Update the incident table from its two inputs: user requests and detections.

Both paths first log their decisions under the run label, then update the incidents from that log.
A retry reuses the logged decisions, so it cannot open an incident or reject a request twice.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from wardhouse.functions.times import to_naive_utc
from wardhouse.jobs.store import Store, make_run_label
from wardhouse.operators import detections as findings
from wardhouse.operators.anomalies import score_latest_runs
from wardhouse.operators.incident_requests import (
    changed_incidents,
    validate_requests,
    filter_unprocessed_requests,
)
from wardhouse.sources.literals import create_literal_df
from wardhouse.sources.schemas import INCIDENT_REQUESTS_SCHEMA
from wardhouse.sources.tables import StoredTable


@dataclass(frozen=True)
class RequestBatchResult:
    """The updated incident table and the run's rejected requests with their `reason`."""

    incidents: DataFrame
    rejected: DataFrame


def apply_requests(store: Store, requests: DataFrame, label: str) -> RequestBatchResult:
    """Apply a batch of requests, skipping any that an earlier batch already processed."""

    def validate_new_requests(incidents: DataFrame) -> DataFrame:
        new_requests = (
            filter_unprocessed_requests(requests, store.requests.read())
            if store.requests.exists()
            else requests
        )
        return validate_requests(incidents, new_requests)

    decisions = _log_and_apply_decisions(
        store, store.requests, label, validate_new_requests, changed_incidents
    )
    return RequestBatchResult(
        store.incidents.read(), decisions.filter("reason IS NOT NULL")
    )


def submit_request(
    store: Store, request_type: str, requested_at: datetime, **fields: object
) -> str:
    """Apply a single manual request and return its incident ID, or raise `ValueError` if it is rejected.

    `fields` holds additional request columns, with `details` as a dict. An `incident_id` is generated
    for a create request that has none. Resubmitting the same request is a no-op.
    """
    request = {
        "request_type": request_type,
        "requested_at": to_naive_utc(requested_at).isoformat(),
        **fields,
    }
    unknown_fields = request.keys() - set(store.requests.read().columns)
    if unknown_fields:
        raise TypeError(f"A request has no {sorted(unknown_fields)}")
    digest = (
        hashlib.sha256(json.dumps(request, sort_keys=True).encode()).hexdigest().upper()
    )
    request["request_id"] = int(digest[:15], 16)
    if request_type == "create":
        request.setdefault("incident_id", f"INC-{digest[:12]}")
    request_df = create_literal_df(store.spark, [request], INCIDENT_REQUESTS_SCHEMA)
    if rejected := apply_requests(
        store, request_df, f"manual-{digest[:15]}"
    ).rejected.first():
        raise ValueError(
            f"Refused to {request_type} {rejected.incident_id}: {rejected.reason}"
        )
    return request["incident_id"]


def raise_incidents(store: Store, detections: DataFrame, label: str) -> DataFrame:
    """Link new detections to incidents, upsert those incidents as detected, and return the links."""
    new_detections = detections.join(
        store.detections.read(), [*findings.DETECTION_KEY, "detected_at"], "left_anti"
    )
    link_to_incidents = partial(findings.link_detections, new_detections)
    return _log_and_apply_decisions(
        store, store.detections, label, link_to_incidents, findings.detected_incidents
    )


def raise_current_anomalies(store: Store, run_at: datetime) -> DataFrame:
    """Raise and return an incident for each anomaly in a model's latest metrics."""
    detections = findings.build_quality_detections(
        score_latest_runs(store.quality_metrics.read())
    )
    return _raise_and_read_incidents(
        store, detections, make_run_label("anomalies", run_at)
    )


def raise_current_drift(store: Store, run_at: datetime) -> DataFrame:
    """Raise and return an incident for each model whose latest schema has a breaking change from its baseline."""
    detections = findings.build_drift_detections(store.schema_registry.read())
    return _raise_and_read_incidents(store, detections, make_run_label("drift", run_at))


def _log_and_apply_decisions(
    store: Store,
    decision_log: StoredTable,
    label: str,
    build_decisions: Callable[[DataFrame], DataFrame],
    build_changes: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Log `build_decisions(incidents)`, upsert `build_changes(incidents, decisions)`, and return the decisions."""

    def apply_batch(batch_label: str) -> None:
        if not store.incidents.has(batch_label):
            store.incidents.update(
                build_changes(store.incidents.read(), decision_log.batch(batch_label)),
                batch_label,
            )

    if not decision_log.has(label):
        if previous_batch := decision_log.version().newest:
            # The previous batch may have failed between logging and applying, and never been retried.
            apply_batch(previous_batch.label)
        decision_log.append(build_decisions(store.incidents.read()), label)
    apply_batch(label)
    return decision_log.batch(label)


def _raise_and_read_incidents(
    store: Store, detections: DataFrame, label: str
) -> DataFrame:
    links = raise_incidents(store, detections, label)
    incident_ids = links.select("model_name", "matched_incident_id", "incident_id")
    return incident_ids.join(store.incidents.batch(label), "incident_id")
