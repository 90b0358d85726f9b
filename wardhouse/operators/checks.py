"""Constraint checks that return either the violating rows or violation counts for reporting."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from wardhouse.functions.text import quoted, sql_string
from wardhouse.functions.times import strict_date
from wardhouse.operators.keyed import (
    get_top_n_per_key,
    union_all,
    anti_join,
    filter_not_null,
)
from wardhouse.sources.literals import create_literal_df

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class RowCheck:
    """A row-level constraint. A row passes if `is_violated` evaluates to false or null."""

    name: str
    column: str
    is_violated: Callable[[DataFrame], Column]


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent_table: str
    parent_column: str


@dataclass(frozen=True)
class DataTest:
    """A test that passes when `offending_rows(tables)` is empty."""

    model_name: str
    column_name: str
    test_name: str
    offending_rows: Callable[[Tables], DataFrame]


def not_null(column: str) -> RowCheck:
    """Build a check that `column` is not null. NaN also fails in floating-point columns."""

    def is_missing(df: DataFrame) -> Column:
        is_float = _get_column_type(df, column) in ("float", "double")
        return isnull(column) | isnan(column) if is_float else isnull(column)

    return RowCheck("not_null", column, is_missing)


def nonnegative(column: str) -> RowCheck:
    """Build a check that `column` is not negative."""
    return RowCheck("nonnegative", column, lambda df: col(column) < 0)


def date_order(start_col: str, end_col: str) -> RowCheck:
    """Build a check that `end_col` is not before `start_col`. Strings that aren't valid yyyy-MM-dd dates pass."""

    def is_out_of_order(df: DataFrame) -> Column:
        def as_date(name: str) -> Column:
            return (
                strict_date(col(name))
                if _get_column_type(df, name) == "string"
                else col(name)
            )

        ends_before_start = as_date(end_col) < as_date(start_col)
        if _get_column_type(df, start_col) == _get_column_type(df, end_col) == "string":
            # Valid dates sort lexicographically, so only the few rows failing the string comparison need parsing.
            return (col(end_col) < col(start_col)) & ends_before_start
        return ends_before_start

    return RowCheck("date_order", end_col, is_out_of_order)


def find_row_violations(
    df: DataFrame, checks: Sequence[RowCheck], keep: Sequence[str]
) -> DataFrame:
    """Return one row per input row and failed check, with the `keep` columns, `check_name` and `column_name`."""
    violations = [
        when(check.is_violated(df), expr(_check_label_sql(check.name, check.column)))
        for check in checks
    ]
    invalid_rows = df.filter(isnotnull(coalesce(*violations)))
    return invalid_rows.select(*keep, inline(array_compact(array(*violations))))


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicate values of `columns` with their `row_count`. Nulls are ignored."""
    counts = filter_not_null(df, columns).groupBy(*columns).agg(_row_count_expr())
    return counts.filter("row_count > 1")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `find_duplicate_values`, but also return `version_count`, the number of distinct rows per key."""
    versions = (
        filter_not_null(df, keys).groupBy(df.columns).agg(expr("count(*) AS _copies"))
    )
    counts = versions.groupBy(*keys).agg(
        expr("sum(_copies) AS row_count"), expr("count(*) AS version_count")
    )
    return counts.filter("row_count > 1")


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Sequence[object]
) -> DataFrame:
    """Return the values of `column` that are not in `accepted`, with their `row_count`. Nulls are ignored."""
    return (
        df.filter(~col(column).isin(*accepted)).groupBy(column).agg(_row_count_expr())
    )


def find_orphan_rows(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return the rows of `child` whose non-null `column` has no match in `parent`."""
    parent_keys = parent.select(parent_column).toDF(column)
    return anti_join(filter_not_null(child, [column]), parent_keys, [column])


def find_foreign_key_violations(
    child: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    parents: Tables,
    keep: Sequence[str],
) -> DataFrame:
    """Return one row per `child` row and foreign key whose non-null value is missing from the parent table.

    The output has the `keep` columns, `table_name`, `column_name` and `missing_key`. All keys are
    checked in a single join, so `child` is computed only once.
    """
    stack_args = ", ".join(
        f"{i}, {quoted(key.column)}" for i, key in enumerate(foreign_keys)
    )
    child_keys = child.selectExpr(
        *map(quoted, keep),
        f"stack({len(foreign_keys)}, {stack_args}) AS (number, value)",
    )
    parent_keys = union_all(
        parents[key.parent_table].selectExpr(
            f"{i} AS number", f"{quoted(key.parent_column)} AS value"
        )
        for i, key in enumerate(foreign_keys)
    )
    orphans = anti_join(
        child_keys.filter("value IS NOT NULL"), parent_keys, ["number", "value"]
    )
    return orphans.select(*keep, *_decode_foreign_key_columns(foreign_keys))


def find_orphan_values(
    tables: Tables, foreign_keys: Sequence[ForeignKey], group_col: str
) -> DataFrame:
    """Return the distinct non-null child values missing from the parent, within each `group_col` value.

    The output has `group_col`, `table_name`, `column_name`, `missing_key` and `affected_rows`. Parents
    and children are unioned and aggregated instead of joined, so map-side aggregation reduces hot keys.
    """

    def select_key_values(
        key_index: int, table: str, column: str, is_parent: bool
    ) -> DataFrame:
        return filter_not_null(tables[table], [column]).selectExpr(
            group_col,
            f"{key_index} AS number",
            f"{quoted(column)} AS value",
            f"{is_parent} AS known",
        )

    key_dfs = []
    for i, key in enumerate(foreign_keys):
        key_dfs.append(select_key_values(i, key.table, key.column, is_parent=False))
        key_dfs.append(
            select_key_values(i, key.parent_table, key.parent_column, is_parent=True)
        )
    orphans = (
        union_all(key_dfs)
        .groupBy(group_col, "number", "value")
        .agg(expr("any(known) AS known"), expr("count(*) AS affected_rows"))
        .filter("NOT known")
    )
    return orphans.select(
        group_col, *_decode_foreign_key_columns(foreign_keys), "affected_rows"
    )


def summarize_orphans(
    orphans: DataFrame, group_col: str, sample_size: int = 10
) -> DataFrame:
    """Aggregate `find_orphan_values` output per group and foreign key, with the smallest values as `sample_keys`."""
    keys = [group_col, "table_name", "column_name"]
    totals = orphans.groupBy(keys).agg(
        expr("count(*) AS missing_values"), expr("sum(affected_rows) AS affected_rows")
    )
    return totals.join(
        collect_smallest_values(
            orphans, keys, "missing_key", "sample_keys", sample_size
        ),
        keys,
    )


def collect_smallest_values(
    df: DataFrame, keys: Sequence[str], column: str, name: str, limit: int = 10
) -> DataFrame:
    """Collect the `limit` smallest values of `column` per group into a comma-separated column `name`."""
    smallest = get_top_n_per_key(df, keys, [column], limit, "position")
    return smallest.groupBy(*keys).agg(
        array_join(sort_array(collect_list(column)), ",").alias(name)
    )


def run_data_tests(tables: Tables, tests: Sequence[DataTest]) -> DataFrame:
    """Return one row per test, with its number of `failures` and whether it `passed`.

    All tests run in one Spark job, so a failing test never prevents the others from running.
    """
    spark = next(iter(tables.values())).sparkSession
    test_metadata = create_literal_df(
        spark,
        (
            dict(
                test=i,
                model_name=t.model_name,
                column_name=t.column_name,
                test_name=t.test_name,
            )
            for i, t in enumerate(tests)
        ),
        "test int, model_name string, column_name string, test_name string",
    )
    violations = union_all(
        test.offending_rows(tables).selectExpr(f"{i} AS test")
        for i, test in enumerate(tests)
    )
    return test_metadata.join(
        violations.groupBy("test").count(), "test", "left"
    ).selectExpr(
        "model_name",
        "column_name",
        "test_name",
        "coalesce(count, 0) AS failures",
        "count IS NULL AS passed",
    )


def _decode_foreign_key_columns(foreign_keys: Sequence[ForeignKey]) -> list[Column]:
    """Map the foreign key index `number` to its table and column names, and alias `value` as `missing_key`."""
    return [
        get(lit([key.table for key in foreign_keys]), "number").alias("table_name"),
        get(lit([key.column for key in foreign_keys]), "number").alias("column_name"),
        expr("value AS missing_key"),
    ]


def _check_label_sql(name: str, column: str) -> str:
    return (
        f"struct({sql_string(name)} AS check_name, {sql_string(column)} AS column_name)"
    )


def _row_count_expr() -> Column:
    return expr("count(*) AS row_count")


def _get_column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.typeName()
