"""Predict an incident's actual impact rank, using manually verified ranks as labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit

from wardhouse.learning.linear import LinearModel, fit_least_squares
from wardhouse.operators.incident_requests import INCIDENT_TYPES, SEVERITIES

# Type and severity are one-hot encoded, with unknown values as all zeros. The z-score is clipped so that
# outliers can't dominate the fit, and each numeric feature has a missing-value indicator.
FEATURES = {
    **{
        incident_type: f"lower(incident_type) <=> '{incident_type}'"
        for incident_type in INCIDENT_TYPES
    },
    **{
        severity.lower(): f"upper(severity) <=> '{severity}'" for severity in SEVERITIES
    },
    "is_fact_table": "startswith(upper(affected_model), 'FACT_') IS TRUE",
    "has_z_score": "z_score IS NOT NULL",
    "z_size": "nvl2(z_score, rint(least(abs(z_score), 20) * 4) / 4, 0)",
    "has_proposed_rank": "blast_radius_rank IS NOT NULL",
    "proposed_rank": "nvl2(blast_radius_rank, greatest(blast_radius_rank, 1), 0)",
}


def train_rank_model(incidents: DataFrame) -> LinearModel:
    """Fit a linear regression on the incidents that have an `actual_rank`."""
    return fit_least_squares(
        incidents.filter("actual_rank IS NOT NULL"), FEATURES, "actual_rank"
    )


def with_predicted_rank(incidents: DataFrame, model: LinearModel) -> DataFrame:
    """Add `predicted_rank`, which is at least 1 and may be fractional."""
    return incidents.withColumn("predicted_rank", greatest(model.margin(), lit(1.0)))
