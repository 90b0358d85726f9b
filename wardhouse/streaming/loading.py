"""Streaming ingestion of source rows: raw table upserts and row-level data quality checks."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from wardhouse.jobs.store import Store
from wardhouse.operators.keyed import semi_join
from wardhouse.operators.upsert import deduplicate_with_audit
from wardhouse.session import materialize_with_metric, session_settings
from wardhouse.sources.tables import StoredTable
from wardhouse.streaming.batches import start
from wardhouse.warehouse import extracts
from wardhouse.warehouse.rules import SOURCE_RULES
from wardhouse.warehouse.tables import EXTRACT_SORT_COLUMNS, SourceTable

STATE_PARTITIONS = 4

# Maps each row check type to the column that holds its running violation count.
CHECK_COUNT_COLUMNS = {
    "not_null": "null_key_rows",
    "nonnegative": "negative_rows",
    "date_order": "date_order_rows",
}


def start_raw_upsert(
    store: Store, table: SourceTable, source_rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert extracted rows into the raw table, allowing for out-of-order arrival.

    A late row never overwrites a newer one, though it can move the key's load time earlier.
    Each batch writes only the affected keys, and reads the existing values only if it has late rows.
    """
    raw_table = store.raw(table)
    key = table.raw_key
    audit_columns = extracts.AUDIT_COLUMN_NAMES

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        existing_df = raw_table.read()
        matched_df = semi_join(
            existing_df.selectExpr(
                *key, *EXTRACT_SORT_COLUMNS, *audit_columns, "true AS is_stored"
            ),
            batch_df,
            key,
        )
        latest_df = deduplicate_with_audit(
            batch_df.unionByName(matched_df, allowMissingColumns=True),
            key,
            EXTRACT_SORT_COLUMNS,
            audit_columns,
        )
        latest_df, late_key_count = materialize_with_metric(
            latest_df, count("is_stored")
        )
        changes_df = latest_df.filter("is_stored IS NULL").select(existing_df.columns)
        if late_key_count:
            changes_df = changes_df.unionByName(
                existing_df.drop(*audit_columns).join(
                    latest_df.filter("is_stored").select(key + audit_columns), key
                )
            )
        raw_table.update(changes_df, label)

    conformed_df = extracts.conform_to_raw_schema(source_rows, table)
    return start(store, f"upsert_{table.name}", conformed_df, upsert_batch, every)


def check_counts_table(store: Store, table: SourceTable) -> StoredTable:
    counts_ddl = ", ".join(
        f"{name} bigint"
        for name in ("row_count", *CHECK_COUNT_COLUMNS.values(), "failed_rows")
    )
    return store.table(
        f"streams/checks_{table.name}/counts", f"extract_date date, {counts_ddl}"
    )


def start_source_checks(
    store: Store, table: SourceTable, source_rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain running counts of invalid rows per extract in `check_counts_table`.

    There is no watermark, so late rows are never dropped. The state is one row per extract date.
    """
    checks = SOURCE_RULES.row_checks[table.name]
    violation_flags = {
        count_column: reduce(
            or_,
            [c.is_violated(source_rows) for c in checks if c.name == check_type],
            lit(False),
        )
        for check_type, count_column in CHECK_COUNT_COLUMNS.items()
    }
    counts_df = (
        source_rows.withColumns(violation_flags)
        .groupBy("extract_date")
        .agg(
            expr("count(*) AS row_count"),
            *[expr(f"count_if({name}) AS {name}") for name in violation_flags],
            expr(f"count_if({' OR '.join(violation_flags)}) AS failed_rows"),
        )
    )
    counts_table = check_counts_table(store, table)
    # A query keeps the settings it starts with and commits every state partition on every batch.
    # Rows are pre-aggregated before the shuffle, so a cluster's thousands of partitions would mostly be empty.
    with session_settings(
        source_rows.sparkSession, {"spark.sql.shuffle.partitions": STATE_PARTITIONS}
    ):
        return start(
            store,
            f"checks_{table.name}",
            counts_df,
            counts_table.replace,
            every,
            "complete",
        )
