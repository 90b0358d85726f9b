"""Helpers for running Arrow and NumPy code in Spark tasks and materializing intermediate results."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path
from threading import Lock
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from wardhouse.session import materialize, session_settings

# Kernels allocate several 8-byte values per byte of text, so keep chunks small to bound memory use.
CHUNK_SIZE = 1 << 18

# Each task holds several off-heap copies of a batch, so Spark's 64 MB default is too large for text.
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 8 << 20

_SHIP_PACKAGE_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, and cap the Arrow batch size unless already configured."""
    with _SHIP_PACKAGE_LOCK:
        _add_package(spark.sparkContext)
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, MAX_BATCH_BYTES)


@lru_cache(maxsize=1)
def _add_package(context: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    # Spark serves the archive to executors from its own directory and deletes it on shutdown.
    archive_path = Path(
        tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()),
        f"{package_dir.name}-sources.zip",
    )
    with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
        for source_path in package_dir.rglob("*.py"):
            archive.write(source_path, source_path.relative_to(package_dir.parent))
    context.addPyFile(str(archive_path))


def chunks(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield consecutive row slices of at most `size` bytes or list items. An oversized row gets its own slice."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + size, side="right")),
        )
        yield slice(start, stop)
        start = stop


def make_chunked_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_size: int = CHUNK_SIZE,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to a string or array column in small chunks."""
    ship_package(spark)

    def in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in chunks(values, chunk_size):
                yield func(values[chunk])

    return arrow_udf(in_chunks, return_type)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Apply `func` to `df` with `mapInArrow`, in chunks sized by the `text` column."""
    ship_package(df.sparkSession)

    def in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"], chunk_size):
                yield from func(batch[chunk])

    return df.mapInArrow(in_chunks, schema)


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` and delete its upstream shuffle files immediately rather than at garbage collection."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def compute_num_partitions(
    spark: SparkSession, total_size: int, max_partition_size: int
) -> int:
    """Return enough partitions to stay within `max_partition_size` and keep every core busy."""
    return max(
        -(-total_size // max_partition_size), spark.sparkContext.defaultParallelism
    )
