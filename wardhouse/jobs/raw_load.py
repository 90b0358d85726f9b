"""Daily load: rename columns, add audit columns, stage the extracts, then upsert them into the raw layer.

Regardless of how many extracts are pending, a merge scans the raw table's keys once and writes only
changed rows. The load log, which records the loaded extracts, is committed atomically with the data.
A load that fails at any point can therefore be rerun without losing or duplicating rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from wardhouse.jobs.store import Store
from wardhouse.operators.checks import Tables
from wardhouse.operators.keyed import any_null_sql, semi_join
from wardhouse.operators.upsert import compute_upsert_changes, count_upsert_actions
from wardhouse.session import run_concurrently
from wardhouse.sources.database import Database
from wardhouse.sources.literals import create_literal_df
from wardhouse.sources.tables import StoredTable
from wardhouse.warehouse import extracts
from wardhouse.warehouse.tables import (
    EXTRACT_SORT_COLUMNS,
    LOAD_TIERS,
    SOURCE_TABLES,
    SourceTable,
)

LOAD_LOG_SCHEMA = """
    table_name string, extract_date date, extracted_rows bigint, inserted_rows bigint,
    updated_rows bigint, superseded_rows bigint, rows_after bigint"""


@dataclass(frozen=True)
class TableLoadResult:
    """The updated raw table, the rows written, and the extract dates merged or skipped as already loaded."""

    rows: DataFrame
    changes: DataFrame
    merged: list[date]
    skipped: list[date] = field(default_factory=list)

    def with_actions(self, name: str = "merge_action") -> DataFrame:
        """Return the full table with a column holding this load's merge action for each row.

        The action is `inserted`, `updated` or `untouched`; `kept_newer` if a newer extract has the same
        key; or `replaced` for the null-key rows of a reloaded date.
        """
        actions = self.changes.select(
            *EXTRACT_SORT_COLUMNS, col("merge_action").alias("_action")
        )
        action = coalesce("_action", lit("untouched")).alias(name)
        return self.rows.join(actions, EXTRACT_SORT_COLUMNS, "left").select(
            *self.rows.columns, action
        )

    def counts(self) -> DataFrame:
        """Return the `row_count` of written rows per `merge_action`."""
        return self.changes.groupBy("merge_action").agg(expr("count(*) AS row_count"))


@dataclass(frozen=True)
class RawLoadResult:
    """The updated load log (see `read_load_log`) and this run's result for each table."""

    log: DataFrame
    tables: Mapping[str, TableLoadResult]


def load_raw_layer(
    store: Store,
    source: Tables | Database,
    extract_date: date | None = None,
    strict: bool = False,
) -> RawLoadResult:
    """Load all pending extracts of the five source tables, parents first.

    `source` is a mapping of table names to DataFrames, or the source database. Pass `extract_date` if the
    tables have no such column. If `strict`, a value that cannot be cast to its raw type fails the load.
    """
    store.staging.require()
    if isinstance(source, Database):
        source = extracts.read_database_tables(store.spark, source)
    source_dfs = {
        table: extracts.add_extract_columns(source[table.name], extract_date)
        for table in SOURCE_TABLES
    }
    skipped_dates = run_concurrently(
        store.spark,
        [partial(stage_extracts, store, t, source_dfs[t]) for t in SOURCE_TABLES],
    )
    results = []
    for tier in LOAD_TIERS:
        results += run_concurrently(
            store.spark, [partial(merge_staged, store, table, strict) for table in tier]
        )
    results_by_table = {
        t.name: replace(result, skipped=dates)
        for t, result, dates in zip(SOURCE_TABLES, results, skipped_dates)
    }
    return RawLoadResult(read_load_log(store), results_by_table)


def load_table(
    store: Store, table: SourceTable, rows: DataFrame, strict: bool = False
) -> TableLoadResult:
    """Stage and merge the pending extracts of a single table, including late-arriving ones."""
    skipped_dates = stage_extracts(store, table, rows)
    return replace(merge_staged(store, table, strict), skipped=skipped_dates)


def reload_extract(
    store: Store,
    table: SourceTable,
    rows: DataFrame,
    extract_date: date,
    strict: bool = False,
) -> TableLoadResult:
    """Load the extract for `extract_date` from `rows`, even if already loaded, without overwriting newer data.

    Its null-key rows replace those from the previous delivery. Keys found only in the previous delivery
    are retained, because keys are never deleted. Reloading the same rows again changes no rows.
    """
    rows = extracts.add_extract_columns(rows, extract_date).filter(
        col("extract_date") == extract_date
    )
    if not store.staging.stage(table.name, _to_raw_rows(rows, table)):
        return _merge_extracts(store, table, [], strict)
    return _merge_extracts(store, table, [extract_date], strict, reload=True)


def get_loaded_extract_dates(store: Store, table: SourceTable) -> list[date]:
    """Return the dates of the extracts loaded into the raw table, at most one per calendar day."""
    return sorted(map(date.fromisoformat, _get_log_entries(store.raw(table))))


def stage_extracts(store: Store, table: SourceTable, rows: DataFrame) -> list[date]:
    """Stage the pending extracts in `rows` with raw column names and audit columns, and return the skipped dates."""
    loaded_dates = get_loaded_extract_dates(store, table)
    is_loaded = col("extract_date").isin(loaded_dates)
    store.staging.stage(table.name, _to_raw_rows(rows.filter(~is_loaded), table))
    return extracts.get_extract_dates(rows.filter(is_loaded)) if loaded_dates else []


def merge_staged(
    store: Store, table: SourceTable, strict: bool = False
) -> TableLoadResult:
    """Merge the staged extracts that have not been loaded yet."""
    pending_dates = store.staging.extracts(table.name) - set(
        get_loaded_extract_dates(store, table)
    )
    return _merge_extracts(store, table, sorted(pending_dates), strict)


def read_load_log(store: Store) -> DataFrame:
    """Return one row per table and loaded extract, with its latest merge counts and the resulting table size."""
    entries = [
        {**entry, "table_name": table.name, "extract_date": extract_date}
        for table in SOURCE_TABLES
        for extract_date, entry in _get_log_entries(store.raw(table)).items()
    ]
    return create_literal_df(store.spark, entries, LOAD_LOG_SCHEMA)


def _to_raw_rows(rows: DataFrame, table: SourceTable) -> DataFrame:
    return extracts.add_audit_columns(extracts.rename_to_raw_columns(rows, table))


def _get_log_entries(raw_table: StoredTable) -> dict[str, dict]:
    return raw_table.version().notes.get("loads", {})


def _merge_extracts(
    store: Store,
    table: SourceTable,
    extract_dates: list[date],
    strict: bool,
    reload: bool = False,
) -> TableLoadResult:
    raw_table = store.raw(table)
    key_columns = table.raw_key
    target = raw_table.read()
    version = raw_table.version()
    if not extract_dates:
        if not raw_table.exists():
            raw_table.replace(target, "empty")
        return TableLoadResult(
            target, target.limit(0).selectExpr("*", "string(NULL) AS merge_action"), []
        )
    source = extracts.cast_to_raw_types(
        store.staging.read(table.name, extract_dates), table, strict
    ).select(target.columns)
    # Take the row count and latest date from the log, unless another writer has since modified the table.
    is_log_current = version.notes.get("logged_version", 0) == version.number
    row_count, latest_date = version.notes.get("rows", 0), version.notes.get(
        "newest", ""
    )
    if not is_log_current:
        row_count, latest_date = target.selectExpr(
            "count(*)", "coalesce(string(max(extract_date)), '')"
        ).first()

    candidates = source
    if latest_date > str(extract_dates[0]):
        # Late-arriving extract: include matching target rows from newer extracts so it cannot overwrite them.
        candidates = source.unionByName(
            semi_join(
                target.filter(col("extract_date") > extract_dates[0]),
                source,
                key_columns,
            )
        )
    changes = compute_upsert_changes(
        target,
        candidates,
        key_columns,
        EXTRACT_SORT_COLUMNS,
        extracts.AUDIT_COLUMN_NAMES,
        "extract_date",
    )
    action = when(~col("extract_date").isin(extract_dates), "kept_newer").when(
        expr(any_null_sql(key_columns)) & reload, "replaced"
    )
    previous_delivery_filter = (
        f"extract_date = DATE '{extract_dates[0]}'" if reload else None
    )
    if reload:
        row_count -= (
            target.filter(any_null_sql(key_columns))
            .filter(previous_delivery_filter)
            .count()
        )

    def build_load_log(written: DataFrame) -> dict:
        entries = dict(_get_log_entries(raw_table))
        rows_after = row_count
        counts = count_upsert_actions(
            written.replace("replaced", "inserted", "merge_action"),
            source,
            "extract_date",
        )
        for entry in (row.asDict() for row in sorted(counts.collect())):
            rows_after += entry["inserted_rows"]
            extract_date = entry.pop("extract_date")
            entries[str(extract_date)] = {**entry, "rows_after": rows_after}
        table_stats = {
            "rows": rows_after,
            "newest": max(latest_date, str(extract_dates[-1])),
            "logged_version": raw_table.version().number + 1,
        }
        return {"loads": entries, **table_stats}

    changes = changes.withColumn("merge_action", action.otherwise(col("merge_action")))
    written = raw_table.update(
        changes, drop=previous_delivery_filter, notes=build_load_log
    )
    return TableLoadResult(raw_table.read(), written.drop("batches"), extract_dates)
