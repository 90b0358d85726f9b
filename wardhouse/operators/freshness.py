"""Freshness checks: detect SLA breaches and gaps in each table's metric collection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, upper, when

from wardhouse.functions.times import hours_between, timestamp_literal
from wardhouse.operators.keyed import get_latest_per_key
from wardhouse.operators.series import apply_series_window


def resolve_last_updated(catalog: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return each catalog model's `last_updated_at`, `sla_hours` and `freshness_source`.

    The model's latest active override takes precedence over both catalog values, and may
    reference an incident.
    """
    active_overrides = overrides.filter("active").withColumn(
        "model_name", upper("model_name")
    )
    latest_overrides = get_latest_per_key(
        active_overrides, ["model_name"], ["updated_at", "created_at", "override_id"]
    )
    override_lookup = latest_overrides.selectExpr(
        "model_name AS model_key",
        "struct(simulated_last_updated_at AS last_updated_at, sla_hours, incident_id) AS override",
    )
    return (
        catalog.withColumn("model_key", upper("model_name"))
        .join(override_lookup, "model_key", "left")
        .selectExpr(
            "model_name",
            "coalesce(override.last_updated_at, last_altered) AS last_updated_at",
            "coalesce(override.sla_hours, sla_hours) AS sla_hours",
            """CASE
                WHEN override IS NOT NULL THEN 'TEST_OVERRIDE'
                WHEN last_altered IS NOT NULL THEN 'INFORMATION_SCHEMA.TABLES'
                ELSE 'UNKNOWN'
            END AS freshness_source""",
            "nullif(override.incident_id, '') AS override_incident_id",
        )
    )


def check_freshness(
    catalog: DataFrame, overrides: DataFrame, checked_at: datetime
) -> DataFrame:
    """Add `checked_at`, `age_hours` and `is_breached` to the output of `resolve_last_updated`.

    Future timestamps get an age of 0, and an age equal to the SLA is not a breach. `age_hours`
    and `is_breached` are null when a model's last update time is unknown.
    """
    now = timestamp_literal(checked_at)
    age = hours_between(col("last_updated_at"), now)
    return (
        resolve_last_updated(catalog, overrides)
        .withColumns(
            {"checked_at": now, "age_hours": when(age < 0, 0.0).otherwise(age)}
        )
        .selectExpr("*", "age_hours > sla_hours AS is_breached")
    )


def find_activity_gaps(activity: DataFrame, threshold_hours: float) -> DataFrame:
    """Return each model's gaps longer than `threshold_hours` in `activity` (`model_name`, `last_seen_at`).

    An ongoing gap has a null `resumed_at` and is measured up to the latest timestamp across all
    models, so the result does not depend on the wall clock.
    """

    def add_resumed_at(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("resumed_at", lead("last_seen_at").over(window))

    timestamps = activity.select("model_name", "last_seen_at").distinct()
    gap_end = coalesce("resumed_at", activity.agg(F.max("last_seen_at")).scalar())
    return (
        apply_series_window(
            timestamps, ["model_name"], ["last_seen_at"], add_resumed_at, after=1
        )
        .withColumn("silent_hours", hours_between(col("last_seen_at"), gap_end))
        .filter(f"silent_hours > {threshold_hours}")
    )
