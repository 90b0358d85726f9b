"""Validate the source extracts before they are loaded."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardhouse.jobs.store import Store
from wardhouse.operators.checks import Tables
from wardhouse.operators.validation import (
    ValidationRules,
    count_violations,
    build_validation_reports,
)
from wardhouse.session import materialize_with_metric
from wardhouse.sources.tables import StoredTable
from wardhouse.warehouse.extracts import add_extract_columns, read_csv_tables
from wardhouse.warehouse.rules import SOURCE_RULES

REPORTS_SCHEMA = "status string, row_counts map<string, bigint>, error_count int, errors array<string>, extract_date date"


@dataclass(frozen=True)
class ValidationResult:
    """One row per extract and check, one report per extract, and whether any check failed."""

    checks: DataFrame
    reports: DataFrame
    failed: bool


def get_reports_table(store: Store) -> StoredTable:
    """Return the table holding the latest report for each validated extract."""
    return store.reports(
        "source_validation", REPORTS_SCHEMA, partition_by="extract_date"
    )


def validate_sources(
    store: Store,
    sources: Tables | str,
    extract_date: date | None = None,
    rules: ValidationRules = SOURCE_RULES,
) -> ValidationResult:
    """Run every check on each extract and write one JSON report per extract, overwriting any previous one.

    `sources` is a mapping of table names to DataFrames, or a directory of `<table>.csv` files. Pass
    `extract_date` if the tables have no such column. A missing table or file raises; a failed check does not.
    """
    tables = (
        sources
        if isinstance(sources, Mapping)
        else read_csv_tables(store.spark, sources)
    )
    missing_tables = [name for name in rules.keys if name not in tables]
    if missing_tables:
        raise ValueError(f"Source tables are missing: {missing_tables}")
    extracts = {
        name: add_extract_columns(tables[name], extract_date) for name in rules.keys
    }
    checks, failed_check_count = materialize_with_metric(
        count_violations(extracts, rules, "extract_date"),
        expr("count_if(violations > 0)"),
    )
    reports = build_validation_reports(checks, "extract_date")
    get_reports_table(store).append(reports)
    return ValidationResult(
        checks.withColumnRenamed("status", "extract_status"),
        reports,
        bool(failed_check_count),
    )
