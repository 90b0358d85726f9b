"""Schemas of the tables that the monitors read and write."""

MANIFESTS_SCHEMA = "manifest_id bigint, project_name string, built_at timestamp_ntz, manifest_json string"

MODEL_CATALOG_SCHEMA = """
    model_name string, key_column string, sla_hours int, last_altered timestamp_ntz,
    column_list array<struct<
        column_name string, data_type string, max_length int,
        numeric_precision int, numeric_scale int, is_nullable boolean>>"""

SCHEMA_SNAPSHOT_TYPE = (
    "array<struct<column_name string, data_type string, is_nullable boolean>>"
)

SCHEMA_REGISTRY_SCHEMA = f"""
    model_name string, snapshot_at timestamp_ntz,
    schema_snapshot {SCHEMA_SNAPSHOT_TYPE}, is_baseline boolean"""

QUALITY_HISTORY_SCHEMA = """
    metric_id string, model_name string, collected_at timestamp_ntz, row_count bigint,
    null_pk_count bigint, null_pk_rate double, max_null_rate double, max_null_column string,
    column_nulls array<struct<column_name string, null_count bigint>>"""

# Quality history plus the anomaly scores and incident IDs assigned by the quality monitor.
QUALITY_METRICS_SCHEMA = f"""{QUALITY_HISTORY_SCHEMA},
    baseline_sample_count int, rolling_mean double, rolling_stddev double,
    expected_range_low double, expected_range_high double, z_score double,
    is_volume_anomaly boolean, max_null_baseline_mean double, max_null_baseline_stddev double,
    null_z_score double, is_null_anomaly boolean,
    volume_incident_id string, null_incident_id string"""

COLUMN_METRICS_SCHEMA = """
    metric_id string, column_name string, model_name string, collected_at timestamp_ntz,
    null_count bigint, null_rate double"""

FRESHNESS_OVERRIDES_SCHEMA = """
    override_id bigint, model_name string, simulated_last_updated_at timestamp_ntz,
    sla_hours int, active boolean, incident_id string,
    created_at timestamp_ntz, updated_at timestamp_ntz"""

INCIDENTS_SCHEMA = """
    incident_id string, incident_type string, affected_model string, injected_at timestamp_ntz,
    detected_at timestamp_ntz, resolved_at timestamp_ntz, status string, severity string,
    z_score double, blast_radius_rank int, actual_rank int, incident_details string,
    created_at timestamp_ntz"""

INCIDENT_REQUESTS_SCHEMA = """
    request_id bigint, request_type string, requested_at timestamp_ntz, incident_id string,
    incident_type string, affected_model string, severity string, z_score double,
    rank_value int, details string"""

# All processed requests; `reason` is null for accepted requests.
REQUEST_OUTCOMES_SCHEMA = f"{INCIDENT_REQUESTS_SCHEMA}, reason string"

# Monitor detections and the incident that each one is linked to.
DETECTIONS_SCHEMA = """
    model_name string, incident_type string, detected_at timestamp_ntz, severity string,
    z_score double, overrules boolean, evidence string, matched_incident_id string, incident_id string"""
