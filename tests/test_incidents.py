import json
import re
from datetime import datetime, timedelta

import pytest

from tests.support import collect_sorted_rows, stop_after_write, table
from wardhouse.jobs.incidents import (
    apply_requests,
    raise_current_anomalies,
    raise_incidents,
    submit_request,
)
from wardhouse.jobs.store import Store
from wardhouse.operators import incident_reports as reports
from wardhouse.operators.detections import link_detections
from wardhouse.sources import schemas

NOW = datetime(2025, 4, 1)


def make_incident(incident_id, **fields):
    defaults = {
        "incident_type": "null_surge",
        "affected_model": "m",
        "injected_at": NOW,
        "status": "INJECTED",
    }
    return {"incident_id": incident_id, **defaults, **fields}


def request(number, kind, incident_id="A", **fields):
    return dict(
        request_id=number,
        request_type=kind,
        requested_at=NOW,
        incident_id=incident_id,
        **fields,
    )


def detections(spark, *models, **fields):
    defaults = {
        "incident_type": "null_surge",
        "detected_at": NOW,
        "severity": "HIGH",
        "z_score": 3.0,
    }
    rows = [
        {"model_name": model, **defaults, "evidence": '{"b": null}', **fields}
        for model in models
    ]
    return table(spark, schemas.DETECTIONS_SCHEMA, rows).drop("incident_id")


def make_store_with_incidents(spark, store_dir, *incidents):
    return Store(
        spark, store_dir, incidents=table(spark, schemas.INCIDENTS_SCHEMA, incidents)
    )


def test_requests_apply_in_order_and_invalid_ones_are_rejected(spark, store):
    create_fields = dict(
        incident_type=" Null_Surge", severity="low\t", affected_model="m", z_score=1.0
    )
    requests = [
        request(1, "detect"),
        request(2, "create", details='{"a": 1, "b": {"x": 1}}', **create_fields),
        request(3, "resolve", details='{"lost": true}'),
        request(
            4, "detect", z_score=3.0, rank_value=2, details='{"a": null, "b": {"y": 2}}'
        ),
        request(5, "resolve"),
        request(6, "resolve"),
        request(7, "set_rank", rank_value=0),
        request(8, "create", "B", **create_fields),
    ]
    result = apply_requests(
        store, table(spark, schemas.INCIDENT_REQUESTS_SCHEMA, requests[::-1] * 2), "run"
    )
    assert collect_sorted_rows(result.rejected, "request_id", "reason") == [
        (1, "unknown_incident"),
        (3, "not_detected"),
        (6, "already_resolved"),
        (7, "invalid_rank"),
    ]
    assert collect_sorted_rows(
        result.incidents,
        "incident_id",
        "status",
        "severity",
        "z_score",
        "incident_details",
    ) == [
        ("A", "RESOLVED", "LOW", 3.0, '{"a":null,"b":{"y":2}}'),
        ("B", "INJECTED", "LOW", 1.0, "{}"),
    ]


def test_requests_from_interrupted_run_are_not_lost(spark, tmp_path):
    store = make_store_with_incidents(spark, tmp_path, make_incident("A"))
    detect = request(1, "detect")
    resolve = request(2, "resolve")
    with stop_after_write("first"), pytest.raises(RuntimeError, match="stopped"):
        apply_requests(
            store, table(spark, schemas.INCIDENT_REQUESTS_SCHEMA, [detect]), "first"
        )
    assert collect_sorted_rows(store.incidents.read(), "status") == [("INJECTED",)]
    result = apply_requests(
        store,
        table(spark, schemas.INCIDENT_REQUESTS_SCHEMA, [detect, resolve]),
        "second",
    )
    assert (
        collect_sorted_rows(result.incidents, "status") == [("RESOLVED",)]
        and result.rejected.isEmpty()
    )


def test_submit_request_validates_and_applies_manual_transitions(store):
    fields = {
        "incident_type": "sla_breach",
        "affected_model": "m",
        "severity": "low",
        "details": {"a": [1]},
    }
    [created_id] = {submit_request(store, "create", NOW, **fields) for _ in range(2)}
    with pytest.raises(ValueError, match="not_detected"):
        submit_request(store, "resolve", NOW, incident_id=created_id)
    with pytest.raises(TypeError, match="rank"):
        submit_request(store, "detect", NOW, incident_id=created_id, rank=2)
    submit_request(store, "detect", NOW, incident_id=created_id, rank_value=2)
    state = collect_sorted_rows(
        store.incidents.read(),
        "incident_id",
        "status",
        "blast_radius_rank",
        "incident_details",
    )
    assert state == [(created_id, "DETECTED", 2, '{"a":[1]}')] and re.fullmatch(
        "INC-[0-9A-F]{12}", created_id
    )


@pytest.mark.parametrize(
    "overrules, severity, z_score", [(False, "LOW", 1.0), (True, "HIGH", 3.0)]
)
def test_detection_links_to_latest_undetected_incident(
    spark, tmp_path, overrules, severity, z_score
):
    store = make_store_with_incidents(
        spark,
        tmp_path,
        make_incident("older", injected_at=NOW - timedelta(1)),
        make_incident(
            "newest", severity="LOW", z_score=1.0, incident_details='{"a": 1, "b": 1}'
        ),
        make_incident("noticed", injected_at=NOW + timedelta(1), detected_at=NOW),
    )
    links = raise_incidents(store, detections(spark, "M", overrules=overrules), "run")
    assert collect_sorted_rows(links, "matched_incident_id", "incident_id") == [
        ("newest", "newest")
    ]
    detected = store.incidents.read().filter("status = 'DETECTED'")
    assert collect_sorted_rows(
        detected,
        "incident_id",
        "detected_at",
        "severity",
        "z_score",
        "incident_details",
    ) == [("newest", NOW, severity, z_score, '{"a":1,"b":null}')]


def test_incident_id_is_regenerated_on_collision(spark):
    def generate_ids(*used_ids):
        existing = table(
            spark,
            schemas.INCIDENTS_SCHEMA,
            [make_incident(i, affected_model="other") for i in used_ids],
        )
        return dict(
            collect_sorted_rows(
                link_detections(detections(spark, "A", "B"), existing),
                "model_name",
                "incident_id",
            )
        )

    first = generate_ids()
    second = generate_ids(first["A"])
    third = generate_ids(first["A"], second["A"])
    assert (
        len({first["A"], second["A"], third["A"]}) == 3
        and first["B"] == second["B"] == third["B"]
    )
    assert all(
        re.fullmatch("INC-[0-9A-F]{12}", incident_id) for incident_id in third.values()
    )


def test_repeated_detection_of_same_anomaly_opens_one_incident(spark, tmp_path):
    runs = [
        (f"{n:02}", "m", NOW + timedelta(n), 100 if n < 10 else 5, 0, 0.0, 0.0)
        for n in range(11)
    ]
    store = Store(
        spark,
        tmp_path,
        quality_history=table(spark, schemas.QUALITY_HISTORY_SCHEMA, runs),
    )
    for run_at in (NOW, NOW, NOW + timedelta(1)):
        raise_current_anomalies(store, run_at)
    [incident] = store.incidents.read().collect()
    assert (incident.status, incident.injected_at) == ("DETECTED", NOW + timedelta(10))
    assert json.loads(incident.incident_details) == {
        "metric": "row_count",
        "metric_id": "10",
        "value": 5,
        "baseline_mean": 100.0,
        "baseline_stddev": 0.0,
        "z_score": None,
        "threshold": 2.5,
    }


def test_list_incidents_validates_arguments_and_serializes_to_json(spark):
    timestamps = {
        "detected_at": NOW + timedelta(seconds=90.5),
        "resolved_at": NOW + timedelta(seconds=690.5),
    }
    rows = [
        make_incident("A"),
        make_incident("B"),
        make_incident(
            "C", status="RESOLVED", incident_details='{"a": [1]}', **timestamps
        ),
    ]
    incidents = table(spark, schemas.INCIDENTS_SCHEMA, rows)
    assert collect_sorted_rows(
        reports.list_incidents(incidents, limit=2), "list_position", "incident_id"
    ) == [(1, "A"), (2, "B")]
    document = json.loads(
        reports.add_incident_json(reports.list_incidents(incidents, " resolved"))
        .first()
        .incident_json
    )
    assert (document["mttd_seconds"], document["mttr_seconds"]) == (90.5, 600.0)
    assert document["incident_details"] == {"a": [1]} and document["severity"] is None
    assert collect_sorted_rows(
        reports.find_incident(incidents, "C"), "mttr_seconds"
    ) == [(600.0,)]
    with pytest.raises(ValueError, match="at least 1"):
        reports.list_incidents(incidents, limit=0)
    with pytest.raises(ValueError, match="Unknown status"):
        reports.list_incidents(incidents, "CLOSED")
