import io
import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from tests.support import (
    assert_matches_sql,
    data_dir,
    connect_duckdb,
    collect_sorted_rows,
    table,
)
from wardhouse.jobs.lineage_refresh import refresh_lineage
from wardhouse.jobs.schema_registration import register_schemas
from wardhouse.jobs.store import Store
from wardhouse.jobs.triage import (
    TriageResult,
    assess_changes,
    write_briefings,
    write_triage_reports,
)
from wardhouse.operators import drift, narrative
from wardhouse.operators.impact import RiskWeights, rank_blast_radius
from wardhouse.operators.triage import build_triage_documents, build_triage_summaries
from wardhouse.plans import impact, impact_sql
from wardhouse.sources import catalog, schemas
from wardhouse.sources.manifest_files import read_manifest_files

NOW = datetime(2025, 4, 1)
DRIFT_SCHEMA = "model_name string, column_name string, change_type string, from_type string, to_type string, severity string"


@pytest.fixture(scope="module")
def situation(spark):
    edges = [
        ("m.p.orders", "m.p.small"),
        ("m.p.small", "m.p.fragile"),
        ("m.p.small", "m.p.unmeasured"),
    ]
    changes = [
        ("orders", "PRIORITY", "column_dropped", None, None, "HIGH"),
        ("lonely", "PRICE", "type_changed", "NUMBER", "TEXT", "HIGH"),
    ]
    quality_metrics = [
        ("1", "SMALL", NOW, 10, 0, 0.0),
        ("2", "FRAGILE", NOW, 1_500_000, 0, 0.15),
    ]
    return (
        table(spark, "upstream_node string, downstream_node string", edges),
        table(spark, DRIFT_SCHEMA, changes),
        table(spark, schemas.QUALITY_HISTORY_SCHEMA, quality_metrics),
    )


@pytest.fixture(scope="module")
def triage(situation):
    return TriageResult(situation[1], rank_blast_radius(*situation))


def test_dataframes_are_described_in_catalog_format(spark):
    df = table(
        spark,
        "id bigint, price decimal(15,2), name string, day date, tags array<int>",
        [],
    )
    catalog_df = catalog.describe_tables(spark, {"t": df})
    assert collect_sorted_rows(
        drift.explode_catalog_columns(catalog_df),
        "ordinal_position",
        "column_name",
        "full_type",
        "is_key",
    ) == [
        (1, "ID", "NUMBER(19,0)", True),
        (2, "PRICE", "NUMBER(15,2)", False),
        (3, "NAME", "TEXT", False),
        (4, "DAY", "DATE", False),
        (5, "TAGS", "ARRAY", False),
    ]
    assert drift.exists_in_catalog(catalog_df, "t") and drift.exists_in_catalog(
        catalog_df, "T", "price"
    )
    assert not drift.exists_in_catalog(
        catalog_df, "other"
    ) and not drift.exists_in_catalog(catalog_df, "t", "other")
    df.createOrReplaceTempView("live")
    assert catalog.table_exists(spark, "live") and catalog.column_exists(
        spark, "live", "PRICE"
    )
    assert not catalog.column_exists(
        spark, "live", "other"
    ) and not catalog.column_exists(spark, "gone", "id")


def test_only_first_snapshot_is_baseline(spark, store):
    def register(schema, run_at):
        tables = {"t": table(spark, schema, []), "dropped": spark.range(1).select()}
        return register_schemas(store, catalog.describe_tables(spark, tables), run_at)

    assert collect_sorted_rows(
        register("a int, b decimal(9,2), c int", NOW).skipped
    ) == [("DROPPED",)]
    assert collect_sorted_rows(drift.schema_drift(store.schema_registry.read())) == []
    for _ in range(2):
        register("b decimal(20,4), a string, d int", NOW + timedelta(1))
    registry_df = store.schema_registry.read()
    assert collect_sorted_rows(registry_df, "snapshot_at", "is_baseline") == [
        (NOW, True),
        (NOW + timedelta(1), False),
    ]
    assert collect_sorted_rows(drift.schema_drift(registry_df)) == [
        ("t", "A", "type_changed", "NUMBER", "TEXT", "HIGH"),
        ("t", "C", "column_dropped", None, None, "HIGH"),
        ("t", "D", "column_added", None, None, "LOW"),
    ]


def test_refresh_overwrites_previous_lineage(spark, store):
    def make_manifest_row(manifest_id, node_id):
        node = {"resource_type": "model", "depends_on": {"nodes": ["source.p.s"] * 2}}
        return (manifest_id, "p", NOW, json.dumps({"nodes": {node_id: node}}))

    refresh_lineage(
        store,
        table(spark, schemas.MANIFESTS_SCHEMA, [make_manifest_row(1, "old")]),
        NOW,
    )
    # Synthetic test data: the last manifest is intentionally truncated.
    manifests = [
        make_manifest_row(1, "old"),
        make_manifest_row(2, "new"),
        (3, "p", NOW, '{"nodes": {'),
    ]
    result = refresh_lineage(
        store, table(spark, schemas.MANIFESTS_SCHEMA, manifests), NOW
    )
    assert collect_sorted_rows(result.nodes, "node_id") == [("new",)]
    assert collect_sorted_rows(result.edges) == [("p", "source.p.s", "new", NOW)] * 2
    assert collect_sorted_rows(result.unreadable) == [(3, "p", NOW, 2, True)]


def test_reads_manifest_files_recursively(spark, store, tmp_path):
    node = {"resource_type": "model", "depends_on": {"nodes": ["a"]}}
    manifest_json = json.dumps(
        {"metadata": {"project_name": "shop"}, "nodes": {"b": node}}, indent=2
    )
    # Synthetic test data: the second manifest is intentionally truncated.
    for relative_path, content in {
        "x/target/manifest.json": manifest_json,
        "y/manifest.json": "{",
        "y/notes.json": "{}",
    }.items():
        (tmp_path / "builds" / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "builds" / relative_path).write_text(content)
    result = refresh_lineage(
        store, read_manifest_files(spark, str(tmp_path / "builds")), NOW
    )
    assert collect_sorted_rows(result.edges) == [("shop", "a", "b", NOW)]
    assert [
        row.project_name.endswith("/builds/y") for row in result.unreadable.collect()
    ] == [True]


def test_large_asset_with_null_keys_outranks_closer_clean_asset(situation, triage):
    assert collect_sorted_rows(
        triage.ranking, "risk_rank", "asset_node", "score", "risk_level"
    ) == [
        (1, "m.p.fragile", 8, "CRITICAL"),
        (2, "m.p.small", 6, "HIGH"),
        (3, "m.p.unmeasured", 5, "HIGH"),
    ]
    assert collect_sorted_rows(triage.ranking, "reason")[0][0] == (
        "m.p.fragile is 2 hops below m.p.orders, which lost a column, "
        "and holds 1,500,000 rows, 15.00% of them without a key."
    )
    depth_weighted_df = rank_blast_radius(*situation, RiskWeights(by_depth=(9, 0)))
    assert collect_sorted_rows(depth_weighted_df, "risk_rank", "asset_node")[0] == (
        1,
        "m.p.small",
    )


def test_reports_include_all_changes_and_assets_regardless_of_page_size(store, triage):
    summaries_df = build_triage_summaries(write_triage_reports(store, triage, NOW))
    assert collect_sorted_rows(summaries_df) == collect_sorted_rows(
        build_triage_summaries(build_triage_documents(triage.drift, triage.ranking, 2))
    )
    isolated_report, orders_report = (
        json.loads(report_json)
        for _, report_json in collect_sorted_rows(
            summaries_df, "model_name", "report_json"
        )
    )
    assert (
        isolated_report["assets"] == []
        and "Nothing is downstream" in isolated_report["note"]
    )
    assert [change["column_name"] for change in orders_report["changes"]] == [
        "PRIORITY"
    ]
    assert [asset["asset_node"] for asset in orders_report["assets"]] == [
        "m.p.fragile",
        "m.p.small",
        "m.p.unmeasured",
    ]
    lines = [
        line
        for path in Path(store.root).rglob("*.json")
        for line in path.read_text().splitlines()
    ]
    documents = [
        (doc["model_name"], doc["page"], doc.get("page_count"))
        for doc in map(json.loads, lines)
    ]
    assert sorted(documents) == [
        ("lonely", 0, 0),
        ("orders", 0, 1),
        ("orders", 1, None),
    ]
    headers_df = build_triage_documents(triage.drift, triage.ranking, 2).filter(
        "page = 0"
    )
    assert collect_sorted_rows(
        headers_df, "model_name", "asset_count", "page_count"
    ) == [("lonely", 0, 0), ("orders", 3, 2)]


def test_proposed_changes_are_ranked_per_node_without_writing(
    spark, tmp_path, situation
):
    edges_df, _, history_df = situation
    store = Store(spark, tmp_path, quality_history=history_df)
    schema = "changed_node string, column_name string, change_type string"
    rename_changes = [
        ("m.p.orders", "A", "column_dropped"),
        ("m.p.orders", "B", "column_added"),
    ] * 2
    other_changes = [
        ("m.p.small", "C", "column_added"),
        ("m.p.fragile", "D", "type_changed"),
        ("m.p.ORDERS", "E", "type_changed"),
    ]
    result = assess_changes(
        store, edges_df, table(spark, schema, rename_changes + other_changes)
    )
    assert collect_sorted_rows(
        result.ranking, "changed_node", "risk_rank", "asset_node", "depth", "score"
    ) == [
        ("m.p.orders", 1, "m.p.fragile", 2, 8),
        ("m.p.orders", 2, "m.p.small", 1, 6),
        ("m.p.orders", 3, "m.p.unmeasured", 2, 5),
        ("m.p.small", 1, "m.p.fragile", 1, 0),
        ("m.p.small", 2, "m.p.unmeasured", 1, 0),
    ]
    assert collect_sorted_rows(result.nothing_downstream) == [
        ("m.p.ORDERS",),
        ("m.p.fragile",),
    ] and not list(tmp_path.iterdir())
    with pytest.raises(Exception, match="Unknown change type renamed"):
        assess_changes(
            store, edges_df, table(spark, schema, [("m.p.orders", "A", "renamed")])
        )


def test_briefings_fall_back_to_rules_without_llm(store, triage):
    isolated_briefing, top_briefing, *_ = (
        write_briefings(store, triage, NOW)
        .orderBy("model_name", "briefing_rank")
        .collect()
    )
    assert (isolated_briefing.what_changed, isolated_briefing.narrative) == (
        "PRICE went from NUMBER to TEXT",
        "Nothing is downstream of this model.",
    )
    assert (
        top_briefing.risk_level,
        top_briefing.written_by,
        isolated_briefing.prompt,
    ) == ("CRITICAL", "rules", None)
    assert top_briefing.narrative.startswith("m.p.fragile is 2 hops below")
    assert (
        "PRIORITY was dropped" in top_briefing.prompt
        and '"table":"m.p.fragile","hops":2,"rows":1500000' in top_briefing.prompt
    )


def test_briefings_cover_all_drifted_models_and_assets_in_sample_data(spark):
    briefings_df = impact.blast_radius_narrative(spark, data_dir("sf0.01"))
    asset_counts_df = briefings_df.groupBy("model_name").agg(
        expr("count(asset_node) AS asset_count")
    )
    expected_sql = (
        f"SELECT model_name, asset_count FROM ({impact_sql.BLAST_RADIUS_REPORT})"
    )
    assert_matches_sql(
        asset_counts_df.toArrow(), connect_duckdb(data_dir("sf0.01")), expected_sql
    )


def test_llm_can_promote_lowest_ranked_asset_and_only_failed_calls_are_retried(
    spark, store, situation
):
    _, changes_df, history_df = situation
    fan_out_edges_df = table(
        spark,
        "upstream_node string, downstream_node string",
        [("m.p.orders", f"a{n:03}") for n in range(150)],
    )
    triage = TriageResult(
        changes_df.filter("model_name = 'orders'"),
        rank_blast_radius(fan_out_edges_df, changes_df, history_df),
    )

    # Two LLM stubs with canned responses.
    def flaky_llm(prompt):
        if "a001" in prompt:
            raise TimeoutError("too slow")
        if "a149" in prompt:
            return 'Here you are: {"level": "critical", "danger": 99, "sentence": " Repair this first. "}'
        return (
            "no idea"
            if "a002" in prompt
            else '{"level": "LOW", "danger": 5, "sentence": "It can wait."}'
        )

    def healthy_llm(prompt):
        return '{"level": "MEDIUM", "danger": 40, "sentence": "Asked again."}'

    briefing_dfs = [
        write_briefings(store, triage, NOW, narrative.Narrator(llm, 2, pause_seconds=0))
        for llm in (flaky_llm, healthy_llm)
    ]
    first_run, second_run = (
        collect_sorted_rows(
            df, "briefing_rank", "asset_node", "written_by", "model_error", "narrative"
        )
        for df in briefing_dfs
    )
    assert (
        first_run[0]
        == second_run[0]
        == (1, "a149", "language_model", None, "Repair this first.")
    )
    assert [row[1:4] for row in first_run[1:3]] == [
        ("a001", "rules", "TimeoutError('too slow')"),
        ("a002", "rules", "unreadable answer"),
    ]
    assert [row[4] for row in second_run[1:]] == ["Asked again."] * 2 + [
        "It can wait."
    ] * 147
    assert (
        briefing_dfs[0].schema
        == briefing_dfs[1].schema
        == store.reports("briefings").read().schema
    )


def test_chat_client_uses_chat_completions_format(monkeypatch):
    # The URL, prompt and response are dummy values; no network request is made.
    def fake_urlopen(request, timeout):
        assert json.loads(request.data)["messages"] == [
            {"role": "user", "content": "Which first?"}
        ]
        return io.BytesIO(b'{"choices": [{"message": {"content": "This one."}}]}')

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert (
        narrative.create_chat_client("http://model.invalid/chat", "any")("Which first?")
        == "This one."
    )
