"""Rollups across the monitors, for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, upper

from wardhouse.functions.text import extract_model_name
from wardhouse.operators.anomalies import normalize_model_names
from wardhouse.operators.baseline import VOLUME_RULE
from wardhouse.operators.keyed import skew_join, union_with_source_name


def compute_daily_trend(history: DataFrame) -> DataFrame:
    """Return each model's latest metrics per day, and the row count change since its previous run date.

    Runs are aggregated by day first, so each model's window partition holds one row per day.
    """
    model_window = Window.partitionBy("model_name").orderBy("run_date")
    return (
        normalize_model_names(history)
        .groupBy("model_name", expr("date(collected_at) AS run_date"))
        .agg(
            expr("count(*) AS run_count"),
            expr(
                "max_by((row_count, null_pk_rate), (collected_at, metric_id)) AS last_run"
            ),
        )
        .select("model_name", "run_date", "run_count", "last_run.*")
        .withColumns(
            {
                "previous_date": lag("run_date").over(model_window),
                "row_change": col("row_count") - lag("row_count").over(model_window),
            }
        )
    )


def build_scorecard(
    freshness: DataFrame,
    latest_scores: DataFrame,
    drift: DataFrame,
    incidents: DataFrame,
    reach: DataFrame,
) -> DataFrame:
    """Return one row per model in `freshness`, joined with the signals from the other monitors.

    Each input is first aggregated to one row per model, so the joins share the same partitioning.
    """

    def aggregate_by_model(
        df: DataFrame, model_column: str, agg_expr: str
    ) -> DataFrame:
        return df.groupBy(upper(model_column).alias("model_key")).agg(expr(agg_expr))

    signals = [
        latest_scores.selectExpr(
            "model_name AS model_key", "is_volume_anomaly", "is_null_anomaly"
        ),
        aggregate_by_model(
            drift.filter("severity = 'HIGH'"), "model_name", "count(*) AS breaking"
        ),
        aggregate_by_model(
            incidents.filter("resolved_at IS NULL"),
            "affected_model",
            "count(*) AS unresolved",
        ),
        aggregate_by_model(
            reach.withColumn("model_name", extract_model_name("node_id")),
            "model_name",
            "max(descendant_count) AS descendants",
        ),
    ]
    scorecard = freshness.selectExpr(
        "upper(model_name) AS model_key", "model_name", "is_breached"
    )
    for signal in signals:
        scorecard = scorecard.join(signal, "model_key", "left")
    return scorecard.selectExpr(
        "model_name",
        "is_breached AS is_stale",
        "is_volume_anomaly",
        "is_null_anomaly",
        "coalesce(breaking, 0) AS breaking_changes",
        "coalesce(unresolved, 0) AS unresolved_incidents",
        "coalesce(descendants, 0) AS descendant_count",
        """(is_breached OR is_volume_anomaly OR is_null_anomaly OR breaking > 0 OR unresolved > 0)
            IS TRUE AS needs_attention""",
    )


def compute_monitoring_coverage(
    manifests: DataFrame,
    catalog: DataFrame,
    registry: DataFrame,
    history: DataFrame,
    min_runs: int = VOLUME_RULE.min_runs,
) -> DataFrame:
    """For each parsed current manifest, count the models that each monitor has enough data to cover."""
    covered_by_monitor = {
        "with_freshness": catalog.filter("last_altered IS NOT NULL"),
        "with_schema_baseline": registry.filter("is_baseline"),
        "with_quality_baseline": (
            normalize_model_names(history)
            .groupBy("model_name")
            .count()
            .filter(f"count >= {min_runs}")
        ),
    }
    model_names = {
        name: df.selectExpr("upper(model_name) AS model")
        for name, df in covered_by_monitor.items()
    }
    coverage_flags = (
        union_with_source_name(model_names, "monitor")
        .groupBy("model")
        .agg(
            *[expr(f"any(monitor = '{name}') AS {name}") for name in covered_by_monitor]
        )
    )
    models = manifests.selectExpr(
        "project_name", "explode_outer(nodes.node_id) AS node_id"
    )
    return (
        skew_join(
            models.withColumn("model", extract_model_name("node_id")),
            coverage_flags,
            ["model"],
            "left",
        )
        .groupBy("project_name")
        .agg(
            expr("count(node_id) AS model_count"),
            *[expr(f"count_if({name}) AS {name}") for name in covered_by_monitor],
            expr("count(node_id) - count(with_freshness) AS unwatched"),
        )
    )
