"""Rank the downstream impact of schema drift or proposed changes, and write reports for the on-call engineer."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from wardhouse.jobs.store import Store, make_run_label
from wardhouse.operators import impact
from wardhouse.operators.drift import schema_drift
from wardhouse.operators.graph import find_descendants
from wardhouse.operators.impact import DEFAULT_WEIGHTS, RiskWeights
from wardhouse.operators.keyed import anti_join
from wardhouse.operators.narrative import (
    ASSESSMENT_SCHEMA,
    Narrator,
    build_briefing_prompts,
    rank_briefings,
)
from wardhouse.operators.triage import build_triage_documents
from wardhouse.session import materialize


@dataclass(frozen=True)
class TriageResult:
    """The drift events, the ranked assets downstream of each drifted model, and all descendants found."""

    drift: DataFrame
    ranking: DataFrame
    below: DataFrame | None = None


@dataclass(frozen=True)
class WhatIfResult:
    """The ranked assets downstream of each changed node, and the changed nodes that are unknown or have no descendants."""

    ranking: DataFrame
    nothing_downstream: DataFrame


def assess_drift(
    store: Store,
    graph: DataFrame,
    weights: RiskWeights = DEFAULT_WEIGHTS,
    watched: DataFrame | None = None,
) -> TriageResult:
    """Detect drift in the schema registry and rank its impact using the stored quality metrics.

    The same graph traversal also finds the descendants of each `node_id` in `watched`.
    """
    drift = materialize(schema_drift(store.schema_registry.read()))
    changed_nodes = impact.find_changed_nodes(graph, drift)
    descendants = find_descendants(
        graph,
        (
            changed_nodes
            if watched is None
            else changed_nodes.select("node_id").union(watched.select("node_id"))
        ),
    )
    return TriageResult(
        drift,
        impact.rank_assets(
            descendants, changed_nodes, store.quality_metrics.read(), weights
        ),
        descendants,
    )


def assess_changes(
    store: Store,
    graph: DataFrame,
    changes: DataFrame,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> WhatIfResult:
    """Rank the impact of proposed changes without modifying the store.

    `changes` has `changed_node` (an exact node ID), `column_name` and `change_type`, which is
    `column_dropped`, `type_changed` or `column_added`. Express a rename as a drop and an add.
    """
    changed_nodes = impact.summarize_proposed_changes(changes)
    ranking = impact.rank_assets(
        find_descendants(graph, changed_nodes),
        changed_nodes,
        store.quality_metrics.read(),
        weights,
    )
    return WhatIfResult(
        ranking,
        anti_join(
            changed_nodes.selectExpr("node_id AS changed_node"),
            ranking,
            ["changed_node"],
        ),
    )


def write_triage_reports(
    store: Store, triage: TriageResult, run_at: datetime
) -> DataFrame:
    """Write each drifted model's header document and pages as JSON, and return the stored reports."""
    reports_table = store.reports("blast_radius")
    reports_table.replace(
        build_triage_documents(triage.drift, triage.ranking),
        make_run_label("triage", run_at),
    )
    return reports_table.read()


def write_briefings(
    store: Store,
    triage: TriageResult,
    run_at: datetime,
    narrator: Narrator | None = None,
) -> DataFrame:
    """Write and return each drifted model's ranked assets, with a one-sentence summary per asset.

    LLM assessments are cached by prompt, so a retry repeats only the failed calls.
    """
    drafts = materialize(build_briefing_prompts(triage.drift, triage.ranking))
    assessment_cache = store.table(
        "reports/judgements", ASSESSMENT_SCHEMA, keys=["prompt"]
    )
    if narrator is not None:
        prompts = drafts.select("prompt").dropna().distinct()
        successful_assessments = assessment_cache.read().filter("model_error IS NULL")
        assessment_cache.update(
            narrator.judge(prompts.join(successful_assessments, "prompt", "left_anti"))
        )
    briefings_table = store.reports("briefings")
    briefings_table.replace(
        rank_briefings(drafts, assessment_cache.read()),
        make_run_label("briefings", run_at),
    )
    return briefings_table.read()
