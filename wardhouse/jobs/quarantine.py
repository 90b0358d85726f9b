"""Load the valid rows of each extract and quarantine the invalid rows with a rejection reason."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from wardhouse.jobs import raw_load
from wardhouse.jobs.store import Store
from wardhouse.operators.checks import ForeignKey, Tables, collect_smallest_values
from wardhouse.operators.keyed import (
    skew_join,
    union_all,
    union_with_source_name,
    filter_not_null,
)
from wardhouse.session import run_concurrently, materialize
from wardhouse.sources.tables import StoredTable
from wardhouse.warehouse.extracts import add_extract_columns, get_extract_dates
from wardhouse.warehouse.rules import SOURCE_RULES
from wardhouse.warehouse.tables import (
    EXTRACT_SORT_COLUMNS,
    LOAD_TIERS,
    SOURCE_TABLES,
    SourceTable,
)

REPORTS_SCHEMA = """
    quarantined_rows bigint,
    outcomes array<struct<table_name string, outcome string, row_count bigint, sample_keys string>>,
    extract_date date"""


@dataclass(frozen=True)
class QuarantineLoadResult:
    """One row per table, date and outcome of the given extracts, and whether any row was quarantined."""

    outcomes: DataFrame
    any_quarantined: bool


def get_quarantine_table(store: Store, table: SourceTable) -> StoredTable:
    """Return the table of rejected rows, stored as received with their `outcome` and any `missing_key`."""
    return store.table(f"quarantine/{table.name}", partition_by="extract_date")


def get_reports_table(store: Store) -> StoredTable:
    """Return the table holding one JSON report per extract date."""
    return store.reports("quarantine", REPORTS_SCHEMA, partition_by="extract_date")


def load_with_quarantine(
    store: Store, sources: Tables, extract_date: date | None = None
) -> QuarantineLoadResult:
    """Validate and load one or more days of the five source tables, parents first, as if loaded day by day.

    A row is quarantined with the first reason that applies: `null_key`, in its primary key or a foreign
    key; `superseded` by a later row in the same extract; `negative_amount`; `date_order`; or
    `missing_<parent>`, if no valid parent row arrived on or before its extract date. Quarantined rows
    are never retried. Rerunning a day does not duplicate raw rows, quarantined rows or reports.
    """
    store.staging.require()

    def load_source_table(table: SourceTable) -> set[str]:
        df = add_extract_columns(sources[table.name], extract_date)
        # Materialize newly generated row IDs so they stay stable across the scans below.
        return _load_valid_rows(
            store,
            table,
            df if "row_id" in sources[table.name].columns else materialize(df),
        )

    extract_dates: set[str] = set()
    for tier in LOAD_TIERS:
        extract_dates.update(
            *run_concurrently(
                store.spark, [partial(load_source_table, table) for table in tier]
            )
        )
    reports_table = get_reports_table(store)
    reports_table.append(
        _build_reports(store, sorted(map(date.fromisoformat, extract_dates)))
    )
    reports = reports_table.read_partitions(extract_dates)
    outcomes = reports.selectExpr("extract_date", "inline(outcomes)")
    return QuarantineLoadResult(
        outcomes.select(
            "table_name", "extract_date", "outcome", "row_count", "sample_keys"
        ),
        any_quarantined=not reports.filter("quarantined_rows > 0").isEmpty(),
    )


def _load_valid_rows(store: Store, table: SourceTable, df: DataFrame) -> set[str]:
    """Quarantine the invalid rows, load the rest, and return the extract dates in `df`.

    The quarantine is written first, so a completed load implies that it is complete too.
    """
    quarantine = get_quarantine_table(store, table)
    # A reported extract with no valid rows also counts as completed, although it never reached the raw table.
    reported_dates = map(
        date.fromisoformat,
        quarantine.partitions() & get_reports_table(store).partitions(),
    )
    completed_dates = sorted(
        {*raw_load.get_loaded_extract_dates(store, table), *reported_dates}
    )
    is_completed = col("extract_date").isin(completed_dates)
    validated = _with_outcome(store, table, df.filter(~is_completed))
    quarantine.append(validated.filter("outcome IS NOT NULL"))
    load_result = raw_load.load_table(
        store, table, validated.filter("outcome IS NULL").select(df.columns)
    )
    skipped_dates = (
        get_extract_dates(df.filter(is_completed)) if completed_dates else []
    )
    return {
        *quarantine.version().newest.partitions,
        *map(str, load_result.merged + skipped_dates),
    }


def _with_outcome(store: Store, table: SourceTable, df: DataFrame) -> DataFrame:
    """Add the `outcome` (null for a valid row) and `missing_key` columns.

    Cross-row checks run on key columns only, so the full rows are joined to just the small set of violations.
    """
    foreign_keys = [fk for fk in SOURCE_RULES.foreign_keys if fk.table == table.name]
    violations = [
        _find_superseded_rows(df, table),
        *[_find_orphan_rows(store, df, fk) for fk in foreign_keys],
    ]
    ranked = union_all(
        violation.withColumn("precedence", lit(i))
        for i, violation in enumerate(violations)
    )
    first_violations = ranked.groupBy(EXTRACT_SORT_COLUMNS).agg(
        expr("min((precedence, outcome, missing_key)) AS _fault")
    )
    outcome = coalesce(
        _outcome_if_violated(df, table, "not_null", "null_key"),
        expr("if(_fault.precedence = 0, _fault.outcome, NULL)"),
        _outcome_if_violated(df, table, "nonnegative", "negative_amount"),
        _outcome_if_violated(df, table, "date_order", "date_order"),
        col("_fault.outcome"),
    )
    missing_key = when(outcome == col("_fault.outcome"), col("_fault.missing_key"))
    joined = df.join(materialize(first_violations), EXTRACT_SORT_COLUMNS, "left")
    return joined.select(
        *df.columns, outcome.alias("outcome"), missing_key.alias("missing_key")
    )


def _outcome_if_violated(
    df: DataFrame, table: SourceTable, check_name: str, outcome: str
) -> Column:
    checks = [
        check
        for check in SOURCE_RULES.row_checks[table.name]
        if check.name == check_name
    ]
    return coalesce(
        *[when(check.is_violated(df), outcome) for check in checks], lit(None)
    )


def _find_superseded_rows(df: DataFrame, table: SourceTable) -> DataFrame:
    key_columns = ["extract_date", *table.key]
    row_keys = filter_not_null(df, table.key).select(*key_columns, "row_id")
    duplicate_keys = (
        row_keys.groupBy(key_columns)
        .agg(expr("max(row_id) AS last_row"), expr("count(*) AS size"))
        .filter("size > 1")
    )
    superseded = skew_join(row_keys, duplicate_keys, key_columns).filter(
        "row_id < last_row"
    )
    return superseded.selectExpr(
        *EXTRACT_SORT_COLUMNS, "'superseded' AS outcome", "bigint(NULL) AS missing_key"
    )


def _find_orphan_rows(
    store: Store, df: DataFrame, foreign_key: ForeignKey
) -> DataFrame:
    """Return the rows whose parent did not exist on their extract date, based on its first load time."""
    parent = next(
        table for table in SOURCE_TABLES if table.name == foreign_key.parent_table
    )
    parent_keys = (
        store.raw(parent)
        .read()
        .selectExpr(
            f"{parent.raw_key[0]} AS missing_key", "struct(_LOADED_AT) AS parent"
        )
    )
    child_keys = df.selectExpr(
        *EXTRACT_SORT_COLUMNS, f"bigint({foreign_key.column}) AS missing_key"
    )
    orphans = skew_join(child_keys, parent_keys, ["missing_key"], "left").filter(
        "parent IS NULL OR date(parent._LOADED_AT) > extract_date"
    )
    return orphans.selectExpr(
        *EXTRACT_SORT_COLUMNS,
        f"'missing_{parent.name.removesuffix('s')}' AS outcome",
        "missing_key",
    )


def _build_reports(store: Store, extract_dates: list[date]) -> DataFrame:
    group_columns = ["table_name", "extract_date", "outcome"]
    date_filter = col("extract_date").isin(extract_dates)
    quarantined_by_table = {
        t.name: get_quarantine_table(store, t)
        .read()
        .select(*group_columns[1:], "missing_key")
        for t in SOURCE_TABLES
    }
    key_counts = materialize(
        union_with_source_name(quarantined_by_table, "table_name")
        .filter(date_filter)
        .groupBy(*group_columns, "missing_key")
        .count()
    )
    samples = collect_smallest_values(
        filter_not_null(key_counts, ["missing_key"]),
        group_columns,
        "missing_key",
        "sample_keys",
    )
    quarantined_counts = (
        key_counts.groupBy(group_columns)
        .agg(expr("sum(count) AS row_count"))
        .join(samples, group_columns, "left")
    )
    unpivot_expr = "stack(2, 'inserted', inserted_rows, 'updated', updated_rows) AS (outcome, row_count)"
    loaded_counts = raw_load.read_load_log(store).selectExpr(
        "table_name", "extract_date", unpivot_expr
    )
    return (
        quarantined_counts.unionByName(
            loaded_counts.filter(date_filter).filter("row_count > 0"),
            allowMissingColumns=True,
        )
        .groupBy("extract_date")
        .agg(
            expr(
                "sum(if(outcome IN ('inserted', 'updated'), 0, row_count)) AS quarantined_rows"
            ),
            expr(
                "sort_array(collect_list((table_name, outcome, row_count, sample_keys))) AS outcomes"
            ),
        )
    )
