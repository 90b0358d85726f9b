"""Build triage documents that show the on-call engineer what changed in a model and what is at risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, concat_ws, expr, lit, rtrim, to_json

from wardhouse.functions.json_objects import JSON_WRITE_OPTIONS, to_json_object
from wardhouse.functions.text import extract_model_name
from wardhouse.operators.keyed import skew_join
from wardhouse.operators.series import add_row_numbers

ASSETS_PER_PAGE = 10_000
NO_DOWNSTREAM_MESSAGE = "Nothing is downstream of this model."


def group_changes_by_model(drift: DataFrame) -> DataFrame:
    """Return each drifted model's sorted `changes` and its `model_key`, the join key for lineage nodes."""
    change_struct = "struct(change_type, column_name, from_type, to_type, severity)"
    return drift.groupBy("model_name").agg(
        expr("upper(model_name) AS model_key"),
        expr(f"sort_array(collect_list({change_struct})) AS changes"),
    )


def build_triage_documents(
    drift: DataFrame, ranking: DataFrame, assets_per_page: int = ASSETS_PER_PAGE
) -> DataFrame:
    """Build a header (`page` 0) for each drifted model, and paginate its ranked `assets` from page 1.

    The header holds the `changes`, the counts, the `top_asset` and the `page_count`. The schema is
    the same for every model, and no group collects more than one page, regardless of fan-out.
    """
    asset_struct = """struct(
        risk_rank, changed_node, asset_node, depth, risk_level, score, row_count, null_pk_rate, reason)"""
    changes = group_changes_by_model(drift)
    assets = ranking.withColumn("model_key", extract_model_name("changed_node"))
    numbered = add_row_numbers(
        assets, ["model_key"], ["risk_rank", "changed_node"], "position"
    )
    totals = numbered.groupBy("model_key").agg(
        expr("count(*) AS assets"),
        expr("count_if(risk_level = 'CRITICAL') AS critical"),
        expr("count_if(risk_level = 'HIGH') AS high"),
        expr("max(if(position = 1, asset_node, NULL)) AS top_asset"),
    )
    headers = changes.join(totals, "model_key", "left").selectExpr(
        "model_name",
        "0 AS page",
        "changes",
        "coalesce(assets, 0) AS asset_count",
        f"int(ceil(coalesce(assets, 0) / {assets_per_page})) AS page_count",
        "coalesce(critical, 0) AS critical_count",
        "coalesce(high, 0) AS high_count",
        "top_asset",
        f"if(assets IS NULL, '{NO_DOWNSTREAM_MESSAGE}', NULL) AS note",
    )
    pages = numbered.groupBy(
        "model_key", expr(f"int((position - 1) div {assets_per_page}) + 1 AS page")
    ).agg(expr(f"sort_array(collect_list({asset_struct})) AS assets"))
    model_pages = skew_join(pages, changes.drop("changes"), ["model_key"]).drop(
        "model_key"
    )
    return headers.unionByName(model_pages, allowMissingColumns=True)


def build_triage_summaries(documents: DataFrame) -> DataFrame:
    """Return one row per model with its counts, its top-ranked asset and its full report as JSON.

    Pages are serialized before the shuffle, and `report_json` only concatenates them. If a model has
    more assets than fit in one row, do not select that column; read the pages instead.
    """
    entries = btrim(to_json("assets", JSON_WRITE_OPTIONS), lit("[]")).alias("entries")
    pages_by_model = (
        documents.filter("page > 0")
        .select("model_name", "page", entries)
        .groupBy("model_name")
    )
    assets = pages_by_model.agg(
        expr(
            "array_join(sort_array(collect_list((page, entries))).entries, ',') AS entries"
        )
    )
    header_json = rtrim(
        to_json_object(model_name="model_name", changes="changes", note="note"),
        lit("}"),
    )
    change_labels = "transform(changes, c -> concat(c.change_type, ':', c.column_name))"
    return (
        documents.filter("page = 0")
        .join(assets, "model_name", "left")
        .select(
            "model_name",
            expr("bigint(size(changes)) AS drift_count"),
            expr(f"array_join(sort_array({change_labels}), ',') AS changes"),
            "asset_count",
            "critical_count",
            "high_count",
            "top_asset",
            concat_ws("", header_json, lit(',"assets":['), "entries", lit("]}")).alias(
                "report_json"
            ),
        )
    )
