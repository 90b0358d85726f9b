"""Reports on the incident table: response times, listings, backlog and ranking accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    concat,
    desc,
    explode,
    expr,
    greatest,
    lit,
    regexp_replace,
    struct,
    to_json,
)

from wardhouse.functions.json_objects import JSON_WRITE_OPTIONS, merge_json_objects
from wardhouse.functions.times import seconds_between
from wardhouse.operators.incident_requests import STATUSES
from wardhouse.operators.keyed import (
    WINDOW_GROUP_LIMIT_THRESHOLD,
    skew_join,
    get_top_n_per_key,
    filter_not_null,
)
from wardhouse.operators.series import add_row_numbers

ALL_STATUSES = "ALL"


def add_durations(incidents: DataFrame) -> DataFrame:
    """Add `mttd_seconds` (injection to detection) and `mttr_seconds` (detection to resolution)."""
    injected_at, detected_at, resolved_at = map(
        col, ("injected_at", "detected_at", "resolved_at")
    )
    return incidents.withColumns(
        {
            "mttd_seconds": seconds_between(injected_at, detected_at),
            "mttr_seconds": seconds_between(detected_at, resolved_at),
        }
    )


def find_incident(incidents: DataFrame, incident_id: str) -> DataFrame:
    """Return the incident with this id and its durations, or an empty DataFrame if not found."""
    return add_durations(incidents.filter(col("incident_id") == incident_id))


def add_incident_json(incidents: DataFrame) -> DataFrame:
    """Add `incident_json`: the row and its durations as JSON, with its details as a nested object."""
    fields = add_durations(incidents).drop("incident_details").columns
    json_prefix = regexp_replace(
        to_json(struct(*fields), JSON_WRITE_OPTIONS), r"\}\z", ""
    )
    details_json = merge_json_objects(col("incident_details"))
    incident_json = concat(
        json_prefix, lit(',"incident_details":'), details_json, lit("}")
    )
    return add_durations(incidents).select(
        *incidents.columns, incident_json.alias("incident_json")
    )


def list_incidents(incidents: DataFrame, *statuses: str, limit: int = 100) -> DataFrame:
    """Return the latest `limit` incidents for each status (`ALL` by default) in a single scan.

    `status_filter` identifies each list, and `list_position` numbers the rows within it.
    """
    requested_statuses = sorted(
        {status.strip().upper() for status in statuses} or {ALL_STATUSES}
    )
    unknown_statuses = set(requested_statuses) - {ALL_STATUSES, *STATUSES}
    if unknown_statuses:
        raise ValueError(
            f"Unknown status {sorted(unknown_statuses)}; choose from {STATUSES}"
        )
    if limit < 1:
        raise ValueError(f"The limit must be at least 1, not {limit}")
    matching_filters = array_intersect(
        lit(requested_statuses), array(lit(ALL_STATUSES), "status")
    )
    exploded = incidents.withColumn("status_filter", explode(matching_filters))
    newest_first = [desc("injected_at"), "incident_id"]
    if limit <= WINDOW_GROUP_LIMIT_THRESHOLD:
        top_n = get_top_n_per_key(
            exploded, ["status_filter"], newest_first, limit, "position"
        )
    else:
        top_n = add_row_numbers(
            exploded, ["status_filter"], newest_first, "position"
        ).filter(f"position <= {limit}")
    return top_n.selectExpr(
        "status_filter", "int(position) AS list_position", *incidents.columns
    )


def summarize_response_times(incidents: DataFrame) -> DataFrame:
    """Return counts and the mean and exact 95th percentile of both durations, by type and severity.

    Spark's exact percentiles collect a whole group in one task, and there are only a few groups.
    Instead, the durations are ranked with a distributed sort and the nearest-rank p95 is selected.
    """
    group_keys = ["incident_type", "severity"]
    with_durations = add_durations(incidents).fillna({"severity": "UNKNOWN"})
    totals = with_durations.groupBy(group_keys).agg(
        expr("count(*) AS incident_count"),
        expr("count(detected_at) AS detected_count"),
        expr("count(resolved_at) AS resolved_count"),
        expr("avg(mttd_seconds) AS mean_mttd_seconds"),
        expr("avg(mttr_seconds) AS mean_mttr_seconds"),
    )
    measures = ["mttd_seconds", "mttr_seconds"]
    partition_keys = [*group_keys, "measure"]
    durations = with_durations.unpivot(
        [*group_keys, "incident_id"], measures, "measure", "seconds"
    ).dropna()
    ranked = add_row_numbers(
        durations, partition_keys, ["seconds", "incident_id"], "position"
    )
    percentiles = (
        skew_join(ranked, durations.groupBy(partition_keys).count(), partition_keys)
        .filter("position = (95 * count + 99) div 100")
        .groupBy(group_keys)
        .agg(
            *[
                expr(f"max(seconds) FILTER (WHERE measure = '{m}') AS p95_{m}")
                for m in measures
            ]
        )
    )
    return totals.join(percentiles, group_keys, "left").select(
        *totals.columns[:-2],
        *[f"{statistic}_{m}" for m in measures for statistic in ("mean", "p95")],
    )


def compute_daily_backlog(incidents: DataFrame) -> DataFrame:
    """Count the incidents opened, still undetected and in progress, per type and calendar day.

    Each incident changes the two backlogs on at most three days. The backlogs are running totals
    of those daily deltas, which avoids exploding an incident into one row per day it is open.
    """
    incident_dates = incidents.selectExpr(
        "incident_type",
        "date(injected_at) AS opened_on",
        "date(least(detected_at, resolved_at)) AS noticed_on",
        "date(resolved_at) AS closed_on",
    )
    deltas = (
        incident_dates.selectExpr(
            "incident_type",
            "opened_on",
            """stack(3, opened_on, 1, 1, 0, noticed_on, 0, -1, 1, closed_on, 0, 0, -1)
                AS (day, opened, undetected, in_progress)""",
        )
        .filter("day IS NOT NULL")
        .withColumn("backlog_date", greatest("day", "opened_on"))
    )
    date_spine = (
        incident_dates.select("incident_type")
        .distinct()
        .withColumn(
            "span",
            incident_dates.selectExpr(
                "sequence(min(opened_on), max(opened_on))"
            ).scalar(),
        )
        .selectExpr(
            "incident_type", "explode(span) AS backlog_date", "true AS is_listed"
        )
    )
    cumulative_window = Window.partitionBy("incident_type").orderBy("backlog_date")
    backlog_columns = ("undetected", "in_progress")
    return (
        deltas.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("backlog_date", "incident_type")
        .agg(
            *[
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("opened", *backlog_columns)
            ],
            expr("any(is_listed) AS is_listed"),
        )
        .filter("is_listed")
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in backlog_columns}
        )
        .drop("is_listed")
    )


def compute_rank_accuracy(incidents: DataFrame) -> DataFrame:
    """Measure how closely predicted blast-radius ranks match manually verified ranks, per incident type."""
    ranked = filter_not_null(incidents, ["blast_radius_rank", "actual_rank"])
    return (
        ranked.selectExpr("*", "abs(bigint(blast_radius_rank) - actual_rank) AS error")
        .groupBy("incident_type")
        .agg(
            expr("count(*) AS incident_count"),
            expr("avg(int(error = 0)) AS exact_share"),
            expr("avg(int(error <= 1)) AS within_one_share"),
            expr("avg(error) AS mean_abs_error"),
            expr("avg(int(error = 0)) FILTER (WHERE actual_rank = 1) AS top_recall"),
        )
    )
