"""Register stored tables in the Spark catalog so that they can be queried with SQL.

A catalog entry is pointed at a table's current directories only after a write succeeds, so a failed run
leaves the previously published version in place. Entries persist across applications if Spark has a
metastore. A session that has already read a table must run `REFRESH TABLE` to see new rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from wardhouse.functions.text import quoted, sql_string
from wardhouse.operators.keyed import any_null_sql
from wardhouse.sources.tables import StoredTable, TableWrite


class CatalogPublisher:
    """Publishes tables and views to one catalog database, which is created at `location` on first use."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location
        self._is_created = False

    def full_name(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"

    def table(self, name: str, stored_table: StoredTable) -> None:
        """Publish a table that is always fully overwritten as an external table over its current directory."""
        (write,) = stored_table.version().current
        full_name = self._prepared(name)
        location_sql = sql_string(stored_table.folder.uri(write.name))
        schema = stored_table.read().schema
        if self.spark.catalog.tableExists(full_name):
            if self.spark.catalog.getTable(full_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{full_name} is no external table, so replacing it could lose data"
                )
            if self.spark.table(full_name).schema == schema:
                self.spark.sql(f"ALTER TABLE {full_name} SET LOCATION {location_sql}")
                return
            self.spark.sql(f"DROP TABLE {full_name}")
        self.spark.sql(
            f"CREATE TABLE {full_name} ({schema.toDDL()}) USING {stored_table.file_format} LOCATION {location_sql}"
        )

    def view(
        self, name: str, stored_table: StoredTable, columns: Sequence[str] = ("*",)
    ) -> None:
        """Publish `columns` of any Parquet table as a view that merges its current directories.

        The view can only read files, so any `initial` rows are first copied into the table.
        """
        if not stored_table.exists() or (
            stored_table.initial is not None and not stored_table.version().is_whole
        ):
            stored_table.replace(stored_table.read(), "taken-over")
        self.query(
            name,
            f"SELECT {', '.join(columns)} FROM ({_build_current_rows_sql(stored_table)})",
        )

    def query(self, name: str, select_sql: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._prepared(name)} AS {select_sql}")

    def _prepared(self, name: str) -> str:
        if not self._is_created:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {sql_string(self.location)}"
            )
            self._is_created = True
        return self.full_name(name)


def _build_current_rows_sql(stored_table: StoredTable) -> str:
    """Build the SQL equivalent of `StoredTable.read`."""
    schema = stored_table.read().schema
    writes = [
        write
        for write in stored_table.version().current
        if write.partitions or not stored_table.partition_by
    ]
    base_sql, *batch_sqls = [
        _build_write_select_sql(stored_table, write, schema) for write in writes
    ]
    if not stored_table.keys or not batch_sqls:
        return " UNION ALL ".join([base_sql, *batch_sqls])
    columns, keys = (
        ", ".join(map(quoted, names)) for names in (schema.names, stored_table.keys)
    )
    changes_sql = " UNION ALL ".join(
        f"SELECT *, {index} AS _batch FROM ({sql})"
        for index, sql in enumerate(batch_sqls)
    )
    ranked_sql = f"""SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY _batch DESC) AS _age
        FROM changes WHERE NOT {any_null_sql(stored_table.keys)}"""
    return f"""WITH changes AS ({changes_sql})
        SELECT {columns} FROM ({base_sql}) base ANTI JOIN changes USING ({keys})
        UNION ALL SELECT {columns} FROM ({ranked_sql}) WHERE _age = 1
        UNION ALL SELECT {columns} FROM changes WHERE {any_null_sql(stored_table.keys)}"""


def _build_write_select_sql(
    stored_table: StoredTable, write: TableWrite, schema: StructType
) -> str:
    written_columns = {name.lower() for name in StructType.fromJson(write.schema).names}
    values = [
        quoted(name) if name.lower() in written_columns else "NULL"
        for name in schema.names
    ]
    columns = [
        f"CAST({value} AS {f.dataType.simpleString()}) {quoted(f.name)}"
        for value, f in zip(values, schema)
    ]
    predicates = [
        "true",
        *[f"({condition}) IS NOT TRUE" for condition in write.dropped],
    ]
    if write.partitions:
        predicates.append(
            f"string({stored_table.partition_by}) IN ({', '.join(map(sql_string, write.partitions))})"
        )
    source_sql = f"parquet.{quoted(stored_table.folder.uri(write.name))}"
    return f"SELECT {', '.join(columns)} FROM {source_sql} WHERE {' AND '.join(predicates)}"
