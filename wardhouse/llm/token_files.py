"""Store a tokenized corpus in Parquet files optimized for selective reads.

`documents/` holds one file per shard, sorted by `doc_id`. Token ids are a dictionary-encoded list column;
the ascending `doc_id` and `offset` columns are delta-encoded. Row groups and pages are kept small and every
page is in the page index, so lookups by document or token position decode only a few pages, and
metadata-only reads skip the token ids. `shards/` holds each shard's start offset and is written last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from wardhouse.llm.tasks import chunks, ship_package
from wardhouse.llm.text import row_key
from wardhouse.llm.tokenizer import ENCODE_CHUNK_BYTES, Codec, broadcast_codec

DOCUMENTS_SCHEMA = (
    "shard int, doc_id bigint, offset bigint, n_tokens bigint, token_ids array<int>"
)
SHARDS_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"
# Readers broadcast the shard offsets; this limit keeps the broadcast to tens of megabytes.
MAX_SHARDS = 1 << 20


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet settings that control read granularity. If `dictionary` is false, token ids are also delta-encoded."""

    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 256
    dictionary: bool = True

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            # The v2 writer delta-encodes integer columns that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.dictionary,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_documents,
        }


class TokenFiles:
    """Reader and writer for a directory of token files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        *,
        end_id: int,
        shards: int | None = None,
        layout: ParquetLayout = ParquetLayout(),
    ) -> TokenFiles:
        """Tokenize each text without truncation, append `end_id`, and write to the directory, which must be new.

        A null or empty text is encoded as just `end_id`. Null ids sort last, rows with the same id are ordered
        by a hash of their text, and duplicate rows are preserved. Empty input produces files with no rows.
        Other columns are not read. `shards` defaults to the number of shuffle partitions.
        """
        shards = shards or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if shards > MAX_SHARDS:
            raise ValueError(f"A folder holds at most {MAX_SHARDS} shards.")
        ship_package(self.spark)
        sort_keys = [asc_nulls_last("doc_id"), "row_key"]
        # Shuffle before tokenizing: texts are smaller than their token ids, and range sampling would tokenize twice.
        sorted_df = (
            documents.select(
                col("doc_id").cast("bigint"), "text", row_key().alias("row_key")
            )
            .repartitionByRange(shards, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select(spark_partition_id().alias("shard"), "doc_id", "text")
        )
        encode = partial(
            _encode_shard_batches,
            codec=broadcast_codec(self.spark, tokenizer_path),
            end_id=end_id,
        )
        sorted_df.mapInArrow(encode, DOCUMENTS_SCHEMA).write.options(
            **layout.writer_options()
        ).parquet(f"{self.path}/documents")
        shard_sizes = (
            self._documents()
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("shard_tokens"))
        )
        shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
            "shard_tokens"
        )
        shard_sizes.select(
            "shard", shard_start.alias("shard_start"), "shard_tokens"
        ).write.parquet(f"{self.path}/shards")
        return self

    def read(self) -> DataFrame:
        """Return `doc_id`, `start` (the document's global token offset), `n_tokens` and `token_ids`.

        Filters on `doc_id` are pushed down to the page index, and `token_ids` is read only if selected.
        """
        return _with_global_offset(self._documents(), self._shards())

    def read_span(self, start: int, stop: int) -> DataFrame:
        """Like `read`, but return only the tokens at global offsets in the range [`start`, `stop`)."""
        shards = self._shards().filter(
            f"shard_start < {stop} AND shard_start + shard_tokens > {start}"
        )
        shard_info = struct("shard", "shard_start")
        first, last = shards.agg(F.min(shard_info), F.max(shard_info)).first()
        if first is None or start >= stop:
            return self.read().limit(0)
        shard, offset = col("shard"), col("offset")
        start_candidates = self._documents().filter(
            (shard == first.shard) & (offset <= max(start - first.shard_start, 0))
        )
        within_lower_bound = (shard > first.shard) | (
            offset >= start_candidates.agg(F.max(offset)).first()[0]
        )
        within_upper_bound = (shard < last.shard) | (offset < stop - last.shard_start)
        in_span = (
            shard.between(first.shard, last.shard)
            & within_lower_bound
            & within_upper_bound
        )
        span_df = _with_global_offset(self._documents().filter(in_span), shards)
        slice_start = greatest("start", lit(start))
        slice_length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        token_ids = F.slice(
            "token_ids",
            (slice_start - col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        return span_df.select(
            "doc_id",
            slice_start.alias("start"),
            slice_length.alias("n_tokens"),
            token_ids.alias("token_ids"),
        )

    def _documents(self) -> DataFrame:
        return self.spark.read.schema(DOCUMENTS_SCHEMA).parquet(
            f"{self.path}/documents"
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(SHARDS_SCHEMA).parquet(f"{self.path}/shards")


def _with_global_offset(documents: DataFrame, shards: DataFrame) -> DataFrame:
    return documents.join(broadcast(shards), "shard").selectExpr(
        "doc_id", "shard_start + offset AS start", "n_tokens", "token_ids"
    )


def _encode_shard_batches(
    batches: Iterator[pa.RecordBatch], codec: Callable[[], Codec], end_id: int
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in batches:
        for chunk in chunks(batch["text"], ENCODE_CHUNK_BYTES):
            rows = batch[chunk]
            token_ids = codec().encode(rows["text"])
            end_offsets = np.cumsum(
                token_ids.value_lengths().to_numpy(), dtype=np.int64
            )
            values = np.insert(token_ids.flatten().to_numpy(), end_offsets, end_id)
            offsets = np.append(0, end_offsets) + np.arange(len(rows) + 1)
            yield pa.record_batch(
                {
                    "shard": rows["shard"],
                    "doc_id": rows["doc_id"],
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": pa.ListArray.from_arrays(
                        pa.array(offsets, pa.int32()), values
                    ),
                }
            )
            tokens_written += len(values)
