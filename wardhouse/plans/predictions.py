"""Queries that train an ML model on rows before a cutoff time and score the rows at or after it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardhouse.functions.times import timestamp_literal
from wardhouse.learning import fault_detector, forecast, impact_rank
from wardhouse.plans.inputs import Inputs
from wardhouse.plans.quality import RUN_COLUMNS
from wardhouse.session import materialize


def learned_impact_rank(
    spark: SparkSession, data_dir: str, train_until: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Train on verified ranks before `train_until` and predict the impact rank of each later incident."""
    train_df, test_df = _split_by_time(
        Inputs(spark, data_dir)["incidents"], "injected_at", train_until
    )
    predictions_df = impact_rank.with_predicted_rank(
        test_df, impact_rank.train_rank_model(train_df)
    )
    return predictions_df.select("incident_id", "actual_rank", "predicted_rank")


def learned_fault_detector(
    spark: SparkSession, data_dir: str, train_until: datetime = datetime(2025, 3, 18)
) -> DataFrame:
    """Train on incident-labelled runs before `train_until` and predict each later run's fault probability."""
    inputs = Inputs(spark, data_dir)
    labelled_runs_df = materialize(
        fault_detector.build_labelled_runs(
            inputs["quality_history"], inputs["incidents"]
        )
    )
    train_df, test_df = _split_by_time(labelled_runs_df, "collected_at", train_until)
    predictions_df = fault_detector.with_fault_score(
        test_df, fault_detector.train_fault_model(train_df)
    )
    return predictions_df.select(*RUN_COLUMNS, "is_faulty", "fault_score")


def row_count_forecast(
    spark: SparkSession, data_dir: str, train_until: datetime = datetime(2025, 3, 25)
) -> DataFrame:
    """Return the actual row count, forecast and rolling-mean baseline for each run from `train_until` on."""
    runs_df = Inputs(spark, data_dir)["quality_history"].select(
        *RUN_COLUMNS, "row_count"
    )
    train_df, test_df = _split_by_time(runs_df, "collected_at", train_until)
    return forecast.with_forecast(test_df, forecast.fit_trends(train_df))


def _split_by_time(
    df: DataFrame, time_column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col(time_column) < timestamp_literal(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
