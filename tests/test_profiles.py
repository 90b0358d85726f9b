import math
from bisect import bisect_left, bisect_right
from datetime import datetime, timezone
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import data_dir, connect_duckdb, plan_of, table
from wardhouse.plans import loading, profiles


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, spark, tmp_path_factory):
    if request.param == "sample":
        return data_dir("sf0.1")
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


def test_each_table_is_scanned_once(spark):
    plan = plan_of(profiles.any_table_profile(spark, data_dir("sf0.001")))
    assert plan.count("FileScan") == len(profiles.PROFILED_TABLES)


def test_distinct_estimates_are_within_five_percent(spark, folder):
    connection = connect_duckdb(folder)
    estimates = profiles.approx_distinct_profile(spark, folder).collect()
    assert len({row.column_name for row in estimates}) == 49
    for name, day, column, non_null_count, estimate in estimates:
        count_sql = f"SELECT count({column}), count(DISTINCT {column}) FROM src_{name} WHERE extract_date = '{day}'"
        [(exact_non_null, exact_distinct)] = connection.sql(count_sql).fetchall()
        assert non_null_count == exact_non_null and (estimate == 0) == (
            exact_non_null == 0
        )
        assert abs(estimate - exact_distinct) <= max(0.05 * exact_distinct, 2)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    connection = connect_duckdb(folder)
    estimates = profiles.approx_quantile_profile(spark, folder).collect()
    assert len({(row.column_name, row.quantile_pct) for row in estimates}) == 25
    values_cache = {}
    for day, column, percent, count, value in estimates:
        if (day, column) not in values_cache:
            source = "src_orders" if column.startswith("o_") else "src_lineitem"
            values_sql = f"SELECT {column} FROM {source} WHERE extract_date = '{day}' AND {column} IS NOT NULL"
            values_cache[day, column] = sorted(
                row[0] for row in connection.sql(values_sql).fetchall()
            )
        values = values_cache[day, column]
        lower_rank = bisect_left(values, value)
        upper_rank = bisect_right(values, value)
        assert count == len(values) and lower_rank < upper_rank
        assert (
            lower_rank <= (percent / 100 + 0.005) * count
            and upper_rank >= (percent / 100 - 0.005) * count
        )


def test_sampled_null_rates_are_within_sampling_error(spark, folder):
    connection = connect_duckdb(folder)
    estimates = profiles.sampled_null_profile(spark, folder).collect()
    assert len(estimates) == 16
    for column, sample_size, estimate, std_error in estimates:
        [(total, rate)] = connection.sql(
            f"SELECT count(*), avg(({column} IS NULL)::INT) FROM src_lineitem"
        ).fetchall()
        assert abs(sample_size - total / 10) <= 2 * math.sqrt(total)
        assert (
            abs(estimate - rate)
            <= 6 * math.sqrt(rate * (1 - rate) / sample_size) + 10 / sample_size
        )
        assert std_error == pytest.approx(
            math.sqrt(estimate * (1 - estimate) / sample_size)
        )


def test_storage_report_matches_source_files(spark, folder):
    connection = connect_duckdb(folder)
    report = loading.table_storage_report(spark, folder).collect()
    assert len(report) == 5
    for name, row_count, latest_date, file_count, size_bytes, modified_at in report:
        file_stat = Path(folder, f"src_{name}.parquet").stat()
        mtime = datetime.fromtimestamp(file_stat.st_mtime, timezone.utc).replace(
            tzinfo=None
        )
        assert [(row_count, latest_date)] == connection.sql(
            f"SELECT count(*), max(extract_date) FROM src_{name}"
        ).fetchall()
        assert (file_count, size_bytes) == (1, file_stat.st_size) and abs(
            (modified_at - mtime).total_seconds()
        ) < 0.01
