import os
import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit, raise_error

from tests.support import collect_sorted_rows, table
from wardhouse.operators.layout import (
    NewColumn,
    add_missing_columns,
    insert_by_name,
    migrate_table,
)
from wardhouse.sources import tables
from wardhouse.sources.files import get_storage_summary
from wardhouse.sources.staging import StagingArea
from wardhouse.sources.tables import StoredTable

KEY_VALUE_SCHEMA = "k int, v string"


def test_unwritten_table_reads_as_empty_only_if_schema_is_known(spark, tmp_path):
    assert (
        collect_sorted_rows(StoredTable(spark, tmp_path, KEY_VALUE_SCHEMA).read()) == []
    )
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()


def test_table_can_be_overwritten_from_its_own_rows(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path)
    stored_table.replace(table(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]))
    original_df = stored_table.read()
    stored_table.replace(original_df.filter("k = 2"))
    assert collect_sorted_rows(StoredTable(spark, tmp_path).read()) == [(2, "b")]
    assert original_df.count() == 2
    assert stored_table.superseded() == [
        str(path) for path in tmp_path.glob("000000001-*")
    ]


def test_failed_write_leaves_data_and_metadata_unchanged(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path, keys=["k"])
    df = table(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    stored_table.update(df, notes=lambda written_df: {"rows": written_df.count()})
    failing_df = stored_table.read().withColumn(
        "v", raise_error(lit("disk full")).cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        stored_table.replace(failing_df, "second")
    with pytest.raises(ZeroDivisionError):
        stored_table.update(
            table(spark, KEY_VALUE_SCHEMA, [(1, "b")]),
            "second",
            notes=lambda written_df: {"rows": 1 / 0},
        )
    reopened_table = StoredTable(spark, tmp_path, keys=["k"])
    assert (
        collect_sorted_rows(reopened_table.read()),
        reopened_table.version().notes,
        reopened_table.has("second"),
    ) == ([(1, "a")], {"rows": 1}, False)
    stored_table.replace(table(spark, KEY_VALUE_SCHEMA, [(3, "c")]))
    assert collect_sorted_rows(reopened_table.read()) == [(3, "c")]


def test_labelled_append_is_idempotent_and_preserves_existing_files(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path, initial=table(spark, "k int", [(0,)]))
    stored_table.append(table(spark, KEY_VALUE_SCHEMA, [(1, "a")]), "first")
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}
    for _ in range(2):
        stored_table.append(table(spark, KEY_VALUE_SCHEMA, [(1, "b")]), "second")
    assert collect_sorted_rows(stored_table.read()) == [(0, None), (1, "a"), (1, "b")]
    assert collect_sorted_rows(stored_table.batch("second")) == [(1, "b")]
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())


def test_updates_replace_rows_by_key_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    initial_df = table(
        spark, KEY_VALUE_SCHEMA, [(1, "old"), (2, "kept"), (None, "keyless")]
    )
    stored_table = StoredTable(spark, tmp_path, keys=["k"], initial=initial_df)
    for value in "abcca":
        stored_table.update(
            table(spark, KEY_VALUE_SCHEMA, [(1, value), (None, value)]), value
        )
    null_key_rows = [(None, "a"), (None, "b"), (None, "c"), (None, "keyless")]
    assert collect_sorted_rows(stored_table.read()) == [
        *null_key_rows,
        (1, "c"),
        (2, "kept"),
    ]
    assert [write.label for write in stored_table.version().current] == [
        "compacted",
        "c",
    ]


def test_compaction_skips_large_base_and_labels_survive_folder_cleanup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    stored_table = StoredTable(spark, tmp_path)
    stored_table.append(spark.range(100, 50_100), "base")
    for i in range(6):
        stored_table.append(spark.range(i, i + 1, numPartitions=1), f"batch-{i}")
    assert [write.label for write in stored_table.version().current] == [
        "base",
        "compacted",
        "batch-5",
    ]
    for folder in stored_table.superseded():
        shutil.rmtree(folder)
    reopened_table = StoredTable(spark, tmp_path)
    reopened_table.append(spark.range(1), "batch-0")
    assert collect_sorted_rows(reopened_table.read().filter("id <= 100")) == [
        (i,) for i in (*range(6), 100)
    ]


def test_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        StoredTable(spark, tmp_path).append(spark.range(1), "../elsewhere")


def test_restaging_overwrites_only_matching_extract_date(spark, tmp_path):
    staging = StagingArea(spark, tmp_path)
    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)
    staging.stage(
        "t",
        table(
            spark,
            f"{KEY_VALUE_SCHEMA}, extract_date date",
            [(1, "a", monday), (2, "", tuesday)],
        ),
    )
    staging.stage(
        "t", table(spark, "extract_date date, v string, k int", [(monday, None, -3)])
    )
    staged_df = StagingArea(spark, tmp_path).read_as_text(
        "t", ["k", "v", "extract_date"]
    )
    assert collect_sorted_rows(staged_df) == [
        ("-3", None, "2025-03-03"),
        ("2", "", "2025-03-04"),
    ]


def test_storage_summary_matches_file_listing(spark, tmp_path):
    spark.range(0, 10, 1, 2).withColumn("half", expr("id div 5")).write.parquet(
        str(tmp_path / "t"), partitionBy="half"
    )
    files = list(Path(tmp_path).rglob("part-*.parquet"))
    for offset_seconds, path in enumerate(files):
        os.utime(path, (0, 86_400 - offset_seconds))
    expected = (2, sum(path.stat().st_size for path in files), datetime(1970, 1, 2))
    assert collect_sorted_rows(get_storage_summary(spark, str(tmp_path / "t"))) == [
        expected
    ]
    with pytest.raises(FileNotFoundError):
        get_storage_summary(spark, str(tmp_path / "absent"))


def test_migration_adds_only_missing_columns_without_rewriting_files(spark, tmp_path):
    new_columns = [
        NewColumn("V", "string", "'x'"),
        NewColumn("rate", "double", "0"),
        NewColumn("z", "double"),
    ]
    original_df = table(spark, KEY_VALUE_SCHEMA, [(1, None)])
    original_df.write.saveAsTable("to_migrate", path=str(tmp_path / "t"))
    files = set(tmp_path.rglob("*.parquet"))
    assert migrate_table(spark, "to_migrate", new_columns) == ["rate", "z"]
    assert set(tmp_path.rglob("*.parquet")) == files
    insert_by_name(
        table(spark, "z double, k int, v string", [(0.5, 2, "b")]), "to_migrate"
    )
    assert migrate_table(spark, "to_migrate", new_columns) == []
    assert collect_sorted_rows(spark.table("to_migrate")) == [
        (1, None, 0.0, None),
        (2, "b", 0.0, 0.5),
    ]
    assert collect_sorted_rows(add_missing_columns(original_df, new_columns)) == [
        (1, None, 0.0, None)
    ]
