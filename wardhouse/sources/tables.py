"""Versioned tables with atomic writes on plain files.

Overwriting a Parquet directory destroys the table if the write fails, or if the new rows are
derived from the old. Each write therefore goes to a new directory and is committed by a small, numbered
version file that lists the table's current directories. Reads, writes and label lookups access only a
few version files, regardless of how many writes there have been. Concurrent writers are not supported.

Nothing is deleted: `superseded` lists the directories that a retention job may remove.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wardhouse.operators.keyed import any_null_sql, get_latest_per_key, filter_not_null
from wardhouse.sources.files import HadoopDirectory
from wardhouse.sources.literals import empty_table

# Compaction threshold: at this many directories, the latest ones are merged to keep reads cheap.
MAX_FOLDERS = 16

LABEL = re.compile(r"[\w-]+")

# Takes the written rows and returns metadata to store in the same commit.
MetadataFn = Callable[[DataFrame], dict[str, Any]]


class TableWrite(NamedTuple):
    """One data directory. Reads use only its `partitions`, if any, and skip rows matching a `dropped` predicate."""

    name: str
    label: str
    schema: dict
    partitions: list[str]
    dropped: list[str]


class TableVersion(NamedTuple):
    """Table state as of the `newest` write. If `is_whole`, the `current` directories contain all of its rows."""

    number: int
    newest: TableWrite | None
    current: list[TableWrite]
    is_whole: bool
    notes: dict[str, Any]


class StoredTable:
    """A table made up of its latest full overwrite plus the incremental batches written after it.

    A write may have a label, such as a run time or a micro-batch ID. Appending or
    updating with an already committed label is a no-op, so retries are idempotent.

    `schema` lets a table that was never written be read as empty. `initial` supplies pre-existing
    rows stored elsewhere; they are read in place. `keys` enables upserts with `update`. With
    `partition_by`, a batch overwrites the partitions that it contains (dynamic partition overwrite).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        *,
        keys: Sequence[str] = (),
        initial: DataFrame | None = None,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)
        self.schema = schema
        self.keys = list(keys)
        self.initial = initial
        self.file_format = file_format
        self.partition_by = partition_by
        self._known = TableVersion(0, None, [], False, {})

    def version(self) -> TableVersion:
        """Return the latest version, found by exponential search from the cached version."""
        number = self._known.number
        step = 1
        is_expanding = True
        while step:
            found = self.folder.exists(f"_versions/{number + step}")
            number = number + step * found
            is_expanding = is_expanding and found
            step = 2 * step if is_expanding else step // 2
        self._known = self._version(number)
        return self._known

    def exists(self) -> bool:
        return self.version().number > 0

    def has(self, label: str | None) -> bool:
        return label is not None and self._labelled(label) is not None

    def partitions(self) -> set[str]:
        """Return the current values of the `partition_by` column as strings."""
        return {value for write in self.version().current for value in write.partitions}

    def read(self) -> DataFrame:
        """Return a snapshot of the current table. Later writes don't change the returned DataFrame."""
        version = self.version()
        base_df = None if version.is_whole else self.initial
        batches = version.current
        if base_df is None and batches and self.keys:
            base_df = self._load(batches[:1])
            batches = batches[1:]
        if not batches:
            return self._load([]) if base_df is None else base_df
        if not self.keys:
            return _union_by_name(
                [self._load(batches), *([] if base_df is None else [base_df])]
            )
        unchanged_df = base_df.join(
            self._load(batches).select(self.keys), self.keys, "left_anti"
        )
        return _union_by_name([self._newest_rows(batches), unchanged_df])

    def read_partitions(self, values: Collection[object]) -> DataFrame:
        requested = set(map(str, values))
        writes = [
            w._replace(partitions=sorted(requested.intersection(w.partitions)))
            for w in self.version().current
        ]
        return self._load([write for write in writes if write.partitions])

    def batch(self, label: str) -> DataFrame:
        """Return the rows of the latest write with this label."""
        if not (write := self._labelled(label)):
            raise FileNotFoundError(f"{self.folder.path} has no batch {label!r}")
        return self._load([write])

    def replace(self, rows: DataFrame, label: str = "all") -> None:
        """Overwrite the table with `rows`."""
        write = self._write(rows, label)
        self._commit(
            self.version()._replace(newest=write, current=[write], is_whole=True)
        )

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append a batch of rows, creating the table if it does not exist."""
        self._add(rows, label, None, None)

    def update(
        self,
        rows: DataFrame,
        label: str | None = None,
        *,
        drop: str | None = None,
        notes: MetadataFn | None = None,
    ) -> DataFrame | None:
        """Upsert `rows`, which must contain at most one row per key.

        Only these rows are written, so the cost scales with the change, not the table. Existing rows with a
        null key are removed if they match the SQL predicate `drop`. Returns the written rows, or None if skipped.
        """
        if not self.keys:
            raise ValueError(f"{self.folder.path} has no keys to update by")
        return self._add(
            rows, label, drop and f"{any_null_sql(self.keys)} AND ({drop})", notes
        )

    def superseded(self) -> list[str]:
        """Return the directories that are no longer referenced. Removing them preserves the label history."""
        version = self.version()
        referenced = {write.name for write in version.current}
        data_dirs = [
            name
            for name in self.folder.names()
            if name[:9].isdigit() and int(name[:9]) <= version.number
        ]
        return [self.folder.child(name) for name in data_dirs if name not in referenced]

    def _add(
        self,
        rows: DataFrame,
        label: str | None,
        drop: str | None,
        notes: MetadataFn | None,
    ) -> DataFrame | None:
        if self.has(label):
            return None
        if len(self.version().current) >= MAX_FOLDERS and not self.partition_by:
            self._compact()
        version = self.version()
        write = self._write(rows, label or "rows")
        prior_writes = [
            w._replace(dropped=[*w.dropped, drop]) if drop else w
            for w in version.current
        ]
        if self.partition_by:
            prior_writes = [
                w._replace(partitions=sorted(set(w.partitions) - set(write.partitions)))
                for w in prior_writes
            ]
            prior_writes = [w for w in prior_writes if w.partitions]
        path = self.folder.child(write.name)
        written_df = (
            self.spark.read.load(path, self.file_format, rows.schema)
            if self.keys
            else None
        )
        metadata = {**version.notes, **(notes(written_df) if notes else {})}
        self._commit(
            version._replace(
                newest=write, current=[*prior_writes, write], notes=metadata
            )
        )
        return written_df

    def _compact(self) -> None:
        """Compact from the first directory no larger than all later ones combined, to limit write amplification."""
        version = self.version()
        sizes = [self.folder.size(write.name) for write in version.current]
        start_index = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        merge_fn = self._newest_rows if self.keys else self._load
        write = self._write(merge_fn(version.current[start_index:]), "compacted")
        self._commit(version._replace(current=[*version.current[:start_index], write]))

    def _newest_rows(self, writes: list[TableWrite]) -> DataFrame:
        if len(writes) == 1:
            return self._load(writes)
        df = _union_by_name(
            [
                self._load([write]).withColumn("_batch", lit(i))
                for i, write in enumerate(writes)
            ]
        )
        latest_df = get_latest_per_key(
            filter_not_null(df, self.keys), self.keys, ["_batch"]
        )
        return latest_df.unionByName(df.filter(any_null_sql(self.keys))).drop("_batch")

    def _load(self, writes: Sequence[TableWrite]) -> DataFrame:
        """Read `writes`. Consecutive unpartitioned writes with the same schema and drop predicates share a scan."""
        if not writes and self.schema is None:
            raise FileNotFoundError(f"Table not found: {self.folder.path}")
        scans = []
        for _, (first, *others) in groupby(
            writes, lambda w: w.name if self.partition_by else (w.schema, w.dropped)
        ):
            reader = self.spark.read.schema(
                self.schema or StructType.fromJson(first.schema)
            )
            paths = [self.folder.child(write.name) for write in (first, *others)]
            if first.partitions:
                reader = reader.option("basePath", paths[0])
                paths = [
                    f"{paths[0]}/{self.partition_by}={value}"
                    for value in first.partitions
                ]
            df = reader.load(paths, self.file_format)
            scans.append(
                reduce(
                    DataFrame.where,
                    [f"({condition}) IS NOT TRUE" for condition in first.dropped],
                    df,
                )
            )
        return _union_by_name(scans) if scans else empty_table(self.spark, self.schema)

    def _write(self, rows: DataFrame, label: str) -> TableWrite:
        if not LABEL.fullmatch(label):
            raise ValueError(
                f"A label may hold only letters, digits, '-' and '_': {label!r}"
            )
        name = f"{self.version().number + 1:09d}-{label}-{uuid.uuid4().hex[:8]}"
        rows.write.save(
            self.folder.child(name), self.file_format, partitionBy=self.partition_by
        )
        entries = self.folder.names(name) if self.partition_by else []
        return TableWrite(
            name,
            label,
            rows.schema.jsonValue(),
            [e.partition("=")[2] for e in entries if "=" in e],
            [],
        )

    def _commit(self, pending_version: TableVersion) -> None:
        version = pending_version._replace(number=pending_version.number + 1)
        self.folder.create(f"_labels/{version.newest.label}/{version.number}")
        self.folder.add_text(f"_versions/{version.number}", json.dumps(version))
        self._known = version

    def _labelled(self, label: str) -> TableWrite | None:
        """Find the latest write with `label`. Markers are verified because a failed commit's version is reused."""
        latest_number = self.version().number
        marker_numbers = sorted(
            map(int, self.folder.names(f"_labels/{label}")), reverse=True
        )
        writes = (
            self._version(number).newest
            for number in marker_numbers
            if number <= latest_number
        )
        return next((write for write in writes if write.label == label), None)

    def _version(self, number: int) -> TableVersion:
        if number == self._known.number:
            return self._known
        _, newest, current, is_whole, notes = json.loads(
            self.folder.text(f"_versions/{number}")
        )
        return TableVersion(
            number,
            TableWrite(*newest),
            [TableWrite(*write) for write in current],
            is_whole,
            notes,
        )


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
