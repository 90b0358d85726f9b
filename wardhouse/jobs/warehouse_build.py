"""Build and publish the star schema, update its SCD Type 2 history tables, and run data tests."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from wardhouse.functions.times import to_naive_utc, timestamp_literal
from wardhouse.jobs.store import Store, make_run_label
from wardhouse.operators.checks import Tables, run_data_tests
from wardhouse.operators.history import compute_scd2_changes
from wardhouse.operators.keyed import union_with_source_name
from wardhouse.session import run_concurrently
from wardhouse.sources.tables import StoredTable
from wardhouse.warehouse import models as star
from wardhouse.warehouse.rules import MART_TESTS
from wardhouse.warehouse.tables import SourceTable

RawReader = Callable[[SourceTable], DataFrame]


@dataclass(frozen=True)
class WarehouseBuildResult:
    """The ten published models, keyed by name, and the mart test results."""

    models: Tables
    test_results: DataFrame
    tests_failed: bool

    def summary(self) -> DataFrame:
        """Return one row per model with its materialization, row count and column names."""
        summaries = {
            name: df.agg(
                lit("table" if name in star.MARTS else "view").alias("materialization"),
                expr("count(*) AS row_count"),
                lit(",".join(df.columns)).alias("column_names"),
            )
            for name, df in self.models.items()
        }
        return union_with_source_name(summaries, "model_name")


def build_warehouse(
    store: Store, run_at: datetime, read_raw: RawReader | None = None
) -> WarehouseBuildResult:
    """Publish all models, snapshot suppliers and parts as of `run_at`, and run the mart tests.

    Raw tables are read from the store unless `read_raw` is provided. Test failures are
    reported, not raised. Rerunning with the same `run_at` skips completed steps.
    """
    label = make_run_label("build", run_at)
    models = publish_models(store, read_raw, label)

    def take_snapshot(snapshot: star.SnapshotSpec) -> None:
        source_df = models[snapshot.dimension].withColumn(
            "valid_from", timestamp_literal(run_at)
        )
        update_scd2_history(store, snapshot, source_df, times=[to_naive_utc(run_at)])
        store.publisher.view(snapshot.name, store.history(snapshot))

    def run_mart_tests() -> None:
        if not store.mart_tests.has(label):
            store.mart_tests.replace(run_data_tests(models, MART_TESTS), label)

    run_concurrently(
        store.spark,
        [run_mart_tests, *[partial(take_snapshot, s) for s in star.SNAPSHOTS]],
    )
    results_df = store.mart_tests.batch(label)
    return WarehouseBuildResult(
        models, results_df, tests_failed=not results_df.filter("NOT passed").isEmpty()
    )


def publish_models(
    store: Store, read_raw: RawReader | None = None, label: str | None = None
) -> dict[str, DataFrame]:
    """Publish the staging models as views and the marts as tables in the store's database.

    Views must be backed by stored data, so the output of `read_raw` is materialized once. Tables
    already written under `label` are not rebuilt.
    """

    def publish_view(name: str) -> DataFrame:
        source = star.STAGING_MODELS[name]
        raw_table = (
            store.table(f"supplied/{source.name}") if read_raw else store.raw(source)
        )
        if read_raw and not raw_table.has(label):
            raw_table.replace(read_raw(source), label or "all")
        # Empty marts pass every test, so fail if a raw table was never loaded.
        if not raw_table.exists():
            raise FileNotFoundError(
                f"The raw table {source.name} has not been loaded: {raw_table.folder.path}"
            )
        return publish_staging_view(store, name, raw_table)

    views = run_concurrently(
        store.spark, [partial(publish_view, name) for name in star.STAGING_MODELS]
    )
    models = write_marts(store, dict(zip(star.STAGING_MODELS, views)), label)
    for name in star.MARTS:
        store.publisher.table(name, store.mart(name))
    return models


def publish_staging_view(store: Store, name: str, raw_table: StoredTable) -> DataFrame:
    raw_df = raw_table.read()
    select_exprs = star.build_staging_select_exprs(raw_df, star.STAGING_MODELS[name])
    store.publisher.view(name, raw_table, select_exprs)
    return raw_df.selectExpr(select_exprs)


def write_marts(
    store: Store, staging_models: Tables, label: str | None = None
) -> dict[str, DataFrame]:
    """Write the dimension tables, then the fact tables, from the staging models. Return all ten models."""
    models = {name: staging_models[name] for name in star.STAGING_MODELS}

    def write_mart(name: str) -> DataFrame:
        table = store.mart(name)
        if not table.has(label):
            table.replace(
                star.build_mart_model(star.MARTS[name], models), label or "all"
            )
        return table.read()

    dimensions = [name for name, mart in star.MARTS.items() if not mart.dimensions]
    facts = [name for name, mart in star.MARTS.items() if mart.dimensions]
    for names in (dimensions, facts):
        models.update(
            zip(
                names,
                run_concurrently(store.spark, [partial(write_mart, n) for n in names]),
            )
        )
    return models


def update_scd2_history(
    store: Store,
    snapshot: star.SnapshotSpec,
    source_df: DataFrame,
    order: Sequence[str] = (),
    times: Sequence[datetime] | None = None,
) -> DataFrame:
    """Merge snapshots into an SCD Type 2 history table and return it. Only changes are written.

    `times` lists the distinct `valid_from` values, if the caller knows them. Snapshot times that were
    already applied are skipped. A new snapshot older than the latest applied one is rejected: the history
    does not retain intermediate observations, so late-arriving values would be treated as current.
    """
    table = store.history(snapshot)
    applied_times = set(
        map(datetime.fromisoformat, table.version().notes.get("times", []))
    )
    if times is None:
        times = [
            time for (time,) in source_df.select("valid_from").distinct().collect()
        ]
    new_times = set(times) - applied_times
    if applied_times and new_times and min(new_times) < max(applied_times):
        raise ValueError(
            f"{snapshot.name} has reached {max(applied_times)}, so the snapshot of {min(new_times)} is too late"
        )
    if new_times or not table.exists():
        existing_df = table.read() if table.exists() else None
        new_df = (
            source_df.filter(col("valid_from") > timestamp_literal(max(applied_times)))
            if applied_times
            else source_df
        )
        changes_df = compute_scd2_changes(
            new_df, snapshot.key, snapshot.tracked, order, existing_df
        )
        table.update(
            changes_df,
            notes=lambda _: {"times": sorted(map(str, applied_times | new_times))},
        )
    return table.read()


def update_scd2_history_from_extracts(
    store: Store, snapshot: star.SnapshotSpec, extracts_df: DataFrame
) -> DataFrame:
    """Run `update_scd2_history` on one or more daily extracts, each effective at 00:00 on its date."""
    return update_scd2_history(
        store, snapshot, star.build_snapshot_source(extracts_df, snapshot), ["row_id"]
    )
