"""Conversion of monitor detections into incidents.

A detection has `model_name`, `incident_type`, `detected_at`, `evidence` (a JSON object) and the
`OPTIONAL_COLUMNS`. A batch contains at most one detection per model and incident type.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, coalesce, col, expr, lit, upper

from wardhouse.functions.json_objects import to_json_object, merge_json_objects
from wardhouse.functions.text import deterministic_id
from wardhouse.operators.baseline import NULL_RULE, VOLUME_RULE, AnomalyRule
from wardhouse.operators.drift import schema_drift
from wardhouse.operators.keyed import (
    get_latest_per_key,
    get_top_n_per_key,
    union_all,
    semi_join,
)
from wardhouse.operators.layout import NewColumn, add_missing_columns
from wardhouse.session import materialize_with_metric

DETECTION_KEY = ["model_name", "incident_type"]

OPTIONAL_COLUMNS = (
    NewColumn("severity", "string", "'HIGH'"),
    NewColumn("z_score", "double"),
    # Whether the detection's severity and z-score overwrite those of the matched incident.
    NewColumn("overrules", "boolean", "false"),
    # Set when the monitor already knows the incident ID.
    NewColumn("matched_incident_id", "string"),
)


def build_quality_detections(
    scored_runs: DataFrame,
    volume_rule: AnomalyRule = VOLUME_RULE,
    null_rule: AnomalyRule = NULL_RULE,
) -> DataFrame:
    """Build a detection for each volume or null-rate anomaly in the scored runs."""
    volume_evidence = to_json_object(
        metric=lit("row_count"),
        metric_id="metric_id",
        value="row_count",
        baseline_mean="rolling_mean",
        baseline_stddev="rolling_stddev",
        z_score="z_score",
        threshold=lit(volume_rule.threshold),
    )
    null_evidence = to_json_object(
        metric=lit("column_null_rate"),
        metric_id="metric_id",
        column="max_null_column",
        value="max_null_rate",
        baseline_mean="max_null_baseline_mean",
        baseline_stddev="max_null_baseline_stddev",
        z_score="null_z_score",
        threshold=lit(null_rule.threshold),
    )
    candidates = scored_runs.withColumns(
        {"volume": volume_evidence, "nulls": null_evidence}
    ).selectExpr(
        "model_name",
        "collected_at AS detected_at",
        """stack(2,
            'volume_anomaly', is_volume_anomaly, z_score, volume,
            'null_surge', is_null_anomaly, null_z_score, nulls
        ) AS (incident_type, is_flagged, z_score, evidence)""",
    )
    return _normalize_detections(candidates.filter("is_flagged").drop("is_flagged"))


def build_freshness_detections(checks: DataFrame) -> DataFrame:
    """Build a detection for each SLA breach. An override's incident takes precedence over other matches."""
    evidence = to_json_object(
        last_updated_at="last_updated_at",
        sla_hours="sla_hours",
        age_hours=bround("age_hours", 4),
        freshness_source="freshness_source",
    )
    breaches = checks.filter("is_breached").select(
        "model_name",
        expr("'sla_breach' AS incident_type"),
        expr("checked_at AS detected_at"),
        evidence.alias("evidence"),
        expr("true AS overrules"),
        expr("override_incident_id AS matched_incident_id"),
    )
    return _normalize_detections(breaches)


def build_drift_detections(registry: DataFrame) -> DataFrame:
    """Build a CRITICAL detection for each model with breaking schema drift, as of its latest snapshot."""
    changes = expr(
        "sort_array(collect_set((column_name, change_type, from_type, to_type)))"
    )
    breaking_changes = schema_drift(registry, keep=["latest_at"]).filter(
        "severity = 'HIGH'"
    )
    detections = breaking_changes.groupBy(expr("upper(model_name) AS model_name")).agg(
        expr("'schema_drift' AS incident_type"),
        expr("max(latest_at) AS detected_at"),
        to_json_object(changes=changes).alias("evidence"),
        expr("'CRITICAL' AS severity"),
    )
    return _normalize_detections(detections)


def link_detections(detections: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add `incident_id`: the latest undetected incident with the same model and type, or a new unique ID.

    `matched_incident_id` holds the matched ID and is null for a new incident. Only undetected
    incidents are matched, so a persistent fault opens a new incident on every run.
    """
    undetected = incidents.filter("detected_at IS NULL").selectExpr(
        "upper(affected_model) AS model_name",
        "incident_type",
        "injected_at",
        "incident_id",
    )
    latest_undetected = get_latest_per_key(
        undetected, DETECTION_KEY, ["injected_at", "incident_id"]
    )
    matched = (
        detections.join(latest_undetected, DETECTION_KEY, "left")
        .withColumn(
            "matched_incident_id", coalesce("matched_incident_id", "incident_id")
        )
        .select(detections.columns)
    )
    return _assign_incident_ids(matched, incidents.select("incident_id"))


def detected_incidents(incidents: DataFrame, links: DataFrame) -> DataFrame:
    """Return the incident rows to upsert for the output of `link_detections`, with the evidence merged in.

    Links to already detected or nonexistent incidents are ignored.
    """

    def coalesce_with_override(column: str) -> str:
        return f"coalesce(if(found.overrules, found.{column}, NULL), {column}, found.{column}) AS {column}"

    earliest_links = get_top_n_per_key(
        links, ["incident_id"], ["detected_at", *DETECTION_KEY], 1, "position"
    )
    upserts = (
        earliest_links.selectExpr("incident_id", "struct(*) AS found")
        .join(semi_join(incidents, links, ["incident_id"]), "incident_id", "left")
        .filter(
            "detected_at IS NULL AND (status IS NOT NULL OR found.matched_incident_id IS NULL)"
        )
    )
    details = merge_json_objects(col("incident_details"), col("found.evidence"))
    return upserts.withColumn("incident_details", details).selectExpr(
        "incident_id",
        "coalesce(incident_type, found.incident_type) AS incident_type",
        "coalesce(affected_model, found.model_name) AS affected_model",
        "coalesce(injected_at, found.detected_at) AS injected_at",
        "found.detected_at",
        "resolved_at",
        "'DETECTED' AS status",
        coalesce_with_override("severity"),
        coalesce_with_override("z_score"),
        "blast_radius_rank",
        "actual_rank",
        "incident_details",
        "coalesce(created_at, found.detected_at) AS created_at",
    )


def _normalize_detections(detections: DataFrame) -> DataFrame:
    return add_missing_columns(
        detections.withColumn("model_name", upper("model_name")), OPTIONAL_COLUMNS
    )


def _assign_incident_ids(pending: DataFrame, used_ids: DataFrame) -> DataFrame:
    """Assign each unmatched detection a deterministic ID derived from its model, type and detection time.

    With 12 hex digits, collisions do occur among millions of incidents, so an ID that is already
    in use or was generated for more than one detection is regenerated.
    """
    columns, assigned_dfs = pending.columns, []
    for attempt in count():
        generated_id = deterministic_id(
            "INC-", 12, *DETECTION_KEY, "detected_at", lit(attempt)
        )
        candidates, new_id_count = materialize_with_metric(
            pending.select(
                *columns,
                coalesce("matched_incident_id", generated_id).alias("incident_id"),
            ),
            expr("count_if(matched_incident_id IS NULL)"),
        )
        used_ids = used_ids.unionByName(candidates.select("incident_id"))
        unmatched = candidates.filter("matched_incident_id IS NULL")
        id_counts = (
            semi_join(used_ids, unmatched, ["incident_id"])
            .groupBy("incident_id")
            .count()
        )
        collisions = id_counts.filter("count > 1")
        if not new_id_count or collisions.isEmpty():
            return union_all([*assigned_dfs, candidates])
        flagged = candidates.join(collisions, "incident_id", "left")
        needs_retry = "count IS NOT NULL AND matched_incident_id IS NULL"
        assigned_dfs.append(
            flagged.filter(f"NOT ({needs_retry})").select(candidates.columns)
        )
        pending = flagged.filter(needs_retry)
