"""Process requests that move incidents from INJECTED to DETECTED to RESOLVED.

Requests are applied in (`requested_at`, `request_id`) order; the `*_turn` columns hold this sort key.
Status only moves forward, so requests need no sequential replay: the accepted create is the first
valid one, the accepted detect is the first valid one after that, and so on. Each step is a `min`
with map-side partial aggregation, so many requests for one incident do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lower,
    posexplode,
    upper,
    when,
)

from wardhouse.functions.json_objects import merge_json_objects, object_members
from wardhouse.functions.text import strip
from wardhouse.operators.keyed import get_latest_per_key, skew_join, semi_join
from wardhouse.session import materialize

# The valid incident types, severities and statuses.
INCIDENT_TYPES = ("schema_drift", "volume_anomaly", "sla_breach", "null_surge")
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
STATUSES = ("INJECTED", "DETECTED", "RESOLVED")

LIFECYCLE_STEPS = ("create", "detect", "resolve")
REQUEST_TYPES = (*LIFECYCLE_STEPS, "set_rank")

REQUEST_ORDER_SQL = "struct(requested_at, request_id)"

# Sort key for a step the stored incident has already completed. Nulls sort before any request.
MIN_REQUEST_ORDER_SQL = (
    "struct(CAST(NULL AS timestamp_ntz) AS requested_at, bigint(NULL) AS request_id)"
)

MALFORMED_REASON_SQL = f"""CASE
    WHEN request_type NOT IN {REQUEST_TYPES} THEN 'unknown_request'
    WHEN incident_id IS NULL THEN 'missing_id'
    WHEN request_type = 'create' THEN CASE
        WHEN (incident_type IN {INCIDENT_TYPES}) IS NOT TRUE THEN 'invalid_type'
        WHEN (severity IN {SEVERITIES}) IS NOT TRUE THEN 'invalid_severity'
        WHEN affected_model IS NULL THEN 'missing_model'
    END
    WHEN request_type = 'detect' AND severity NOT IN {SEVERITIES} THEN 'invalid_severity'
    WHEN request_type = 'set_rank' AND (rank_value >= 1) IS NOT TRUE THEN 'invalid_rank'
END"""

INVALID_TRANSITION_REASON_SQL = f"""CASE
    WHEN request_type = 'create' THEN if(create_turn < {REQUEST_ORDER_SQL}, 'duplicate_id', NULL)
    WHEN (create_turn < {REQUEST_ORDER_SQL}) IS NOT TRUE THEN 'unknown_incident'
    WHEN request_type = 'detect' AND detect_turn < {REQUEST_ORDER_SQL} THEN 'already_detected'
    WHEN request_type = 'resolve' AND (detect_turn < {REQUEST_ORDER_SQL}) IS NOT TRUE THEN 'not_detected'
    WHEN request_type = 'resolve' AND resolve_turn < {REQUEST_ORDER_SQL} THEN 'already_resolved'
END"""


def filter_unprocessed_requests(requests: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the requests that are not redeliveries of `processed` ones.

    A redelivery keeps its original timestamp, so the scan can skip the log's files for earlier days.
    """
    recent = processed.filter(
        col("requested_at") >= requests.agg(F.min("requested_at")).scalar()
    )
    return skew_join(requests, recent.select("request_id"), ["request_id"], "left_anti")


def validate_requests(incidents: DataFrame, requests: DataFrame) -> DataFrame:
    """Deduplicate and normalize requests, and add a rejection `reason` that is null if accepted."""
    normalized = get_latest_per_key(
        requests, ["request_id"], ["requested_at"]
    ).withColumns(
        {
            "incident_type": lower(strip("incident_type")),
            "severity": upper(strip("severity")),
            "affected_model": upper("affected_model"),
        }
    )
    checked = materialize(
        normalized.selectExpr("*", f"{MALFORMED_REASON_SQL} AS reason")
    )
    transitions = _resolve_accepted_transitions(
        incidents, checked.filter("reason IS NULL")
    )
    return skew_join(checked, transitions, ["incident_id"], "left").selectExpr(
        *requests.columns,
        f"coalesce(reason, {INVALID_TRANSITION_REASON_SQL}) AS reason",
    )


def changed_incidents(incidents: DataFrame, decided: DataFrame) -> DataFrame:
    """Return the new state of each incident affected by a request that `validate_requests` accepted."""
    accepted = decided.filter("reason IS NULL")
    fields = "incident_type, affected_model, severity, z_score, rank_value, details"
    request_struct = f"struct(requested_at, request_id, {fields})"
    # At most one request is accepted per lifecycle step. For rank requests, the latest is used.
    per_incident = accepted.groupBy("incident_id").agg(
        *[
            expr(
                f"max({request_struct}) FILTER (WHERE request_type = '{request_type}') AS by_{request_type}"
            )
            for request_type in REQUEST_TYPES
        ]
    )
    existing = semi_join(incidents, accepted, ["incident_id"])
    merged = merge_json_objects(
        col("incident_details"),
        *[col(f"by_{step}.details") for step in LIFECYCLE_STEPS],
    )
    is_rank_only = isnull(coalesce(*[f"by_{step}" for step in LIFECYCLE_STEPS]))
    details = when(is_rank_only, col("incident_details")).otherwise(merged)
    return (
        per_incident.join(existing, "incident_id", "left")
        .withColumn("incident_details", details)
        .selectExpr(
            "incident_id",
            "coalesce(incident_type, by_create.incident_type) AS incident_type",
            "coalesce(affected_model, by_create.affected_model) AS affected_model",
            "coalesce(injected_at, by_create.requested_at) AS injected_at",
            "coalesce(detected_at, by_detect.requested_at) AS detected_at",
            "coalesce(resolved_at, by_resolve.requested_at) AS resolved_at",
            """CASE
                WHEN by_resolve IS NOT NULL THEN 'RESOLVED'
                WHEN by_detect IS NOT NULL THEN 'DETECTED'
                ELSE coalesce(status, 'INJECTED')
            END AS status""",
            "coalesce(by_detect.severity, by_create.severity, severity) AS severity",
            "coalesce(by_detect.z_score, by_create.z_score, z_score) AS z_score",
            "coalesce(by_detect.rank_value, blast_radius_rank) AS blast_radius_rank",
            "coalesce(by_set_rank.rank_value, by_create.rank_value, actual_rank) AS actual_rank",
            "incident_details",
            "coalesce(created_at, by_create.requested_at) AS created_at",
        )
    )


def get_detail_provenance(incidents: DataFrame, decided: DataFrame) -> DataFrame:
    """Return one row per incident and merged detail key, with the request that set the value.

    `set_by_request` is null where no request overwrote the stored value.
    """
    existing = incidents.selectExpr(
        "incident_id", f"{MIN_REQUEST_ORDER_SQL} AS turn", "incident_details AS details"
    )
    updates = decided.filter(
        f"reason IS NULL AND request_type IN {LIFECYCLE_STEPS}"
    ).selectExpr("incident_id", f"{REQUEST_ORDER_SQL} AS turn", "details")
    members = existing.unionByName(updates).select(
        "incident_id", "turn", posexplode(object_members(col("details")))
    )
    return get_latest_per_key(
        members, ["incident_id", "col.key"], ["turn", "pos"]
    ).selectExpr(
        "incident_id",
        "col.key AS detail_key",
        "turn.request_id AS set_by_request",
        "col.value_kind",
        "col.string_value",
        "col.value_json",
    )


def _resolve_accepted_transitions(
    incidents: DataFrame, well_formed: DataFrame
) -> DataFrame:
    """Return the sort key of each lifecycle step per existing or new incident, or null if not reached."""
    existing = semi_join(incidents, well_formed, ["incident_id"])
    completed_sql = {
        "create": "true",
        "detect": "detected_at IS NOT NULL",
        "resolve": "resolved_at IS NOT NULL",
    }
    transitions = existing.selectExpr(
        "incident_id",
        *[
            f"if({completed_sql[step]}, {MIN_REQUEST_ORDER_SQL}, NULL) AS {step}_turn"
            for step in LIFECYCLE_STEPS
        ],
    )
    for step, previous_step in zip(LIFECYCLE_STEPS, (None, *LIFECYCLE_STEPS)):
        candidates = well_formed.filter(f"request_type = '{step}'").selectExpr(
            "incident_id", f"{REQUEST_ORDER_SQL} AS {step}_turn"
        )
        if previous_step:
            prerequisites = transitions.select("incident_id", f"{previous_step}_turn")
            candidates = skew_join(candidates, prerequisites, ["incident_id"])
            candidates = candidates.filter(f"{previous_step}_turn < {step}_turn")
        transitions = (
            transitions.unionByName(candidates, allowMissingColumns=True)
            .groupBy("incident_id")
            .agg(
                *[expr(f"min({name}_turn) AS {name}_turn") for name in LIFECYCLE_STEPS]
            )
        )
    return transitions
