"""Rule-based validation of related tables, evaluated per batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from wardhouse.functions.text import sql_string
from wardhouse.operators.checks import (
    ForeignKey,
    RowCheck,
    Tables,
    summarize_orphans,
    find_orphan_values,
)
from wardhouse.operators.keyed import union_all


@dataclass(frozen=True)
class ValidationRules:
    """Key columns and row checks by table name, plus the foreign keys between the tables."""

    keys: Mapping[str, Sequence[str]]
    row_checks: Mapping[str, Sequence[RowCheck]]
    foreign_keys: Sequence[ForeignKey] = ()

    def table_checks(self, table: str) -> list[tuple[str, str]]:
        """Return (check name, column) for each single-table check on `table`."""
        row_checks = [
            (check.name, check.column) for check in self.row_checks.get(table, ())
        ]
        return [("duplicate_key", ",".join(self.keys[table])), *row_checks]

    def all_checks(self) -> list[tuple[str, str, str]]:
        """Return (table, check name, column) for every check, including foreign keys."""
        single_table_checks = [
            (table, *check) for table in self.keys for check in self.table_checks(table)
        ]
        return single_table_checks + [
            (key.table, "foreign_key", key.column) for key in self.foreign_keys
        ]


def count_violations(
    tables: Tables, rules: ValidationRules, batch_col: str
) -> DataFrame:
    """Return one row per batch (a value of `batch_col`) and check, including passing checks.

    `violations` counts rows beyond the first per key (null-safe) for `duplicate_key`, distinct
    orphan values for `foreign_key`, and failing rows for a row check. `row_count` is the checked
    table's row count in the batch, and `status` is the batch's overall result.
    `sample_keys` lists the ten smallest orphan values of a foreign key.
    """
    count_dfs = [
        _count_table_violations(name, tables[name], rules, batch_col)
        for name in rules.keys
    ]
    if rules.foreign_keys:
        orphans_df = summarize_orphans(
            find_orphan_values(tables, rules.foreign_keys, batch_col), batch_col
        )
        counter_expr = "array(table_name, 'foreign_key', column_name) AS counter"
        count_dfs.append(
            orphans_df.selectExpr(
                batch_col, counter_expr, "missing_values AS count", "sample_keys"
            )
        )
    # Collect each batch's counters into one small map. Looking up every check in the map yields
    # zero counts for tables that are missing from the batch.
    batch_counters_df = (
        union_all(count_dfs)
        .groupBy(batch_col)
        .agg(
            expr(
                "map_from_entries(collect_list((counter, (count, sample_keys)))) AS counters"
            ),
            expr(
                "if(any(size(counter) > 1 AND count > 0), 'FAILED', 'PASSED') AS status"
            ),
        )
    )
    checks_sql = ", ".join(_string_array_sql(*check) for check in rules.all_checks())
    return batch_counters_df.selectExpr(
        "*", f"explode(array({checks_sql})) AS listed"
    ).selectExpr(
        batch_col,
        "listed[0] AS table_name",
        "listed[1] AS check_name",
        "listed[2] AS column_name",
        "coalesce(counters[listed].count, 0) AS violations",
        "coalesce(counters[array(listed[0])].count, 0) AS row_count",
        "status",
        "counters[listed].sample_keys AS sample_keys",
    )


def build_validation_reports(violations_df: DataFrame, batch_col: str) -> DataFrame:
    """Aggregate `count_violations` output into one report per batch, with a message per failed check."""
    message_expr = """if(violations > 0, format_string(
        '%s.%s: %d %s', table_name, column_name, violations,
        CASE check_name
            WHEN 'duplicate_key' THEN 'rows repeat a key'
            WHEN 'not_null' THEN 'values are missing'
            WHEN 'foreign_key' THEN concat('distinct values have no parent row, such as ', sample_keys)
            WHEN 'nonnegative' THEN 'values are negative'
            WHEN 'date_order' THEN 'dates are out of order'
            ELSE concat('rows fail ', check_name)
        END), NULL)"""
    return violations_df.groupBy(batch_col, "status").agg(
        expr(
            "map_from_entries(sort_array(collect_set((table_name, row_count)))) AS row_counts"
        ),
        expr("int(count_if(violations > 0)) AS error_count"),
        expr(f"sort_array(collect_list({message_expr})) AS errors"),
    )


def _count_table_violations(
    name: str, df: DataFrame, rules: ValidationRules, batch_col: str
) -> DataFrame:
    """Count a table's rows, duplicates and row check failures per batch in a single scan."""
    row_checks = rules.row_checks.get(name, ())
    failure_cols = [f"failed_{i}" for i in range(len(row_checks))]
    key_counts_df = df.groupBy(batch_col, *rules.keys[name]).agg(
        expr("count(*) AS size"),
        *[
            count_if(check.is_violated(df)).alias(col_name)
            for check, col_name in zip(row_checks, failure_cols)
        ],
    )
    counter_keys = [_string_array_sql(name)] + [
        _string_array_sql(name, *check) for check in rules.table_checks(name)
    ]
    sum_exprs = ["sum(size)", "sum(size - 1)"] + [
        f"sum({col_name})" for col_name in failure_cols
    ]
    entries_sql = ", ".join(
        f"{key}, {sum_expr}" for key, sum_expr in zip(counter_keys, sum_exprs)
    )
    totals_df = key_counts_df.groupBy(batch_col).agg(
        expr(f"map({entries_sql}) AS counters")
    )
    return totals_df.selectExpr(
        batch_col,
        "explode(counters) AS (counter, count)",
        "string(NULL) AS sample_keys",
    )


def _string_array_sql(*values: str) -> str:
    return f"array({', '.join(map(sql_string, values))})"
