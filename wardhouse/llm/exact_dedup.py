"""Incremental exact deduplication of a corpus that arrives in batches.

Each batch is written as an immutable snapshot of three tables:

- `texts`: the batch's distinct texts, bucketed by SHA-256 digest;
- `filters`: binary fuse filters over those digests, in shards of bounded size;
- `groups`: for each text in the batch, the maximum id and the row count across all batches so far.

A new batch is first deduplicated internally. Its digests are then probed against the filters of each earlier
snapshot, and only the candidate matches are joined to that snapshot's buckets for a byte-level comparison.
Earlier texts are never reshuffled, and no filter is broadcast.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    sha2,
    startswith,
    unhex,
    xxhash64,
)

from wardhouse.functions.text import sql_string
from wardhouse.llm.fuse_filter import FuseFilter
from wardhouse.llm.tasks import compute_num_partitions, ship_package
from wardhouse.llm.text import text_or_empty
from wardhouse.operators.keyed import skew_join, union_all
from wardhouse.session import materialize_with_metric
from wardhouse.sources.files import HadoopDirectory
from wardhouse.sources.literals import create_literal_df

TEXTS_SCHEMA = "digest binary, text string, keep_id bigint, group_size bigint"
GROUPS_SCHEMA = "digest binary, keep_id bigint, group_size bigint, seen_before boolean"
FILTERS_SCHEMA = "shard bigint, seed bigint, segment_length bigint, slots binary"
SIZES_SCHEMA = "texts bigint, buckets int, shards int"
KEYS_PER_TASK = 1 << 20


class DedupSnapshot:
    """A snapshot stored in one directory. The `sizes` table is written last, so a partial snapshot can't be used."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(
        self, batch_df: DataFrame, earlier: Sequence[DedupSnapshot] = ()
    ) -> DedupSnapshot:
        """Write a snapshot of `batch_df`, which follows all batches in `earlier`. The directory must be new.

        Texts are compared byte for byte, with null treated as empty. On a SHA-256 collision between
        two different texts in the batch, the job fails rather than dropping one.
        """
        if HadoopDirectory(self.spark, self.path).names():
            raise FileExistsError(f"A snapshot needs a new folder: {self.path}")
        ship_package(self.spark)
        # Use one bucket per shuffle partition, so the aggregation's shuffle also buckets the batch.
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        with _temporary_table_name(self.spark) as table_name:
            writer = (
                _aggregate_distinct_texts(batch_df)
                .write.bucketBy(num_buckets, "digest")
                .sortBy("digest")
            )
            writer.saveAsTable(table_name, format="parquet", path=f"{self.path}/texts")
            texts_df = self.spark.table(table_name)
        num_texts = texts_df.count()
        num_shards = compute_num_partitions(self.spark, num_texts, KEYS_PER_TASK)
        keys_df = texts_df.select(
            _filter_key().alias("key"),
            pmod(_filter_key(), lit(num_shards)).alias("shard"),
        )
        keys_df.groupBy("shard").applyInArrow(
            _build_shard_filter, FILTERS_SCHEMA
        ).write.parquet(f"{self.path}/filters")

        match_dfs = [
            snapshot.same_texts(texts_df, num_texts).withColumn(
                "seen_before", lit(True)
            )
            for snapshot in earlier
        ]
        combined_df = union_all(
            [texts_df.drop("text").withColumn("seen_before", lit(False)), *match_dfs]
        )
        combined_df.groupBy("digest").agg(
            F.max("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            F.max("seen_before").alias("seen_before"),
        ).write.parquet(f"{self.path}/groups")
        sizes = {"texts": num_texts, "buckets": num_buckets, "shards": num_shards}
        create_literal_df(self.spark, [sizes], SIZES_SCHEMA).write.parquet(
            f"{self.path}/sizes"
        )
        return self

    def texts(self) -> DataFrame:
        """Return the batch's distinct texts, each with its maximum id and row count within this batch."""
        with _temporary_table_name(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({TEXTS_SCHEMA}) USING parquet CLUSTERED BY (digest) SORTED BY (digest) "
                f"INTO {self._sizes.buckets} BUCKETS LOCATION {sql_string(f'{self.path}/texts')}"
            )
            return self.spark.table(table_name)

    def groups(self) -> DataFrame:
        """Return `digest`, `keep_id`, `group_size` and `seen_before` for each distinct text in the batch."""
        return self.spark.read.schema(GROUPS_SCHEMA).parquet(f"{self.path}/groups")

    def screen(self, digests_df: DataFrame, count: int) -> DataFrame:
        """Filter `count` distinct digests to those that may be in the snapshot.

        There are no false negatives, and the false positive rate is about 1 in 256.
        """
        num_shards = self._sizes.shards
        # Replicate each filter across several tasks when the batch is much larger than the snapshot.
        num_replicas = -(-count // (num_shards * KEYS_PER_TASK)) or 1
        task_id = pmod(_filter_key(), lit(num_shards * num_replicas))
        keys_df = digests_df.select(
            "digest", _filter_key().alias("key"), task_id.alias("task")
        )
        replica_task_ids = explode(
            sequence("shard", lit(num_shards * num_replicas - 1), lit(num_shards))
        )
        filters_df = (
            self.spark.read.schema(FILTERS_SCHEMA)
            .parquet(f"{self.path}/filters")
            .withColumn("task", replica_task_ids)
        )
        return (
            keys_df.groupBy("task")
            .cogroup(filters_df.groupBy("task"))
            .applyInArrow(_probe_shard_filter, "digest binary")
        )

    def same_texts(self, incoming_df: DataFrame, count: int) -> DataFrame:
        """Return the snapshot rows, without `text`, that exactly match one of `count` distinct incoming texts."""
        positives_df, num_positives = materialize_with_metric(
            self.screen(incoming_df, count), F.count("*")
        )
        if not num_positives:
            return incoming_df.drop("text").limit(0)
        candidates_df = incoming_df.join(
            positives_df, "digest", "left_semi"
        ).selectExpr("digest", "text AS incoming")
        # An equality predicate would become part of the join key and force a shuffle of the bucketed table.
        texts_equal = startswith("text", "incoming") & startswith("incoming", "text")
        return (
            self.texts()
            .join(candidates_df, "digest")
            .filter(texts_equal)
            .drop("text", "incoming")
        )

    @cached_property
    def _sizes(self) -> Row:
        return (
            self.spark.read.schema(SIZES_SCHEMA).parquet(f"{self.path}/sizes").first()
        )


def mark_duplicates(
    documents: DataFrame, snapshots: Sequence[DedupSnapshot]
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` for each row of the snapshots' documents.

    Among identical texts, with null treated as empty, the document with the largest id is kept. Every row
    counts towards `group_size`, and all rows with the retained id are marked as kept. A null id is kept only
    if its group has no non-null id. Empty input returns no rows. Texts are compared in full regardless of
    length, and other columns are ignored.
    """
    # `keep_id` and `group_size` never decrease, so their maxima come from the latest snapshot containing the text.
    by_digest = union_all(snapshot.groups() for snapshot in snapshots).groupBy("digest")
    latest_df = by_digest.agg(
        F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")
    )
    joined_df = skew_join(
        documents.select("doc_id", _digest().alias("digest")),
        latest_df,
        ["digest"],
        "left",
    )
    return joined_df.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def _digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _filter_key() -> Column:
    return xxhash64("digest")


def _aggregate_distinct_texts(batch_df: DataFrame) -> DataFrame:
    """Deduplicate texts by digest, raising an error on a hash collision.

    Partial aggregation merges duplicates before the shuffle.
    """
    groups_df = batch_df.groupBy(_digest().alias("digest")).agg(
        collect_set(text_or_empty()).alias("texts"),
        F.max("doc_id").cast("bigint").alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    single_text_expr = "if(size(texts) = 1, texts[0], raise_error('Different texts share the digest ' || hex(digest)))"
    return groups_df.selectExpr(
        "digest", f"{single_text_expr} AS text", "keep_id", "group_size"
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark stores bucketing metadata only in the catalog. Dropping an external table leaves its files intact.
    """
    table_name = f"snapshot_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _build_shard_filter(keys: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(keys["key"].to_numpy())
    columns = {
        "seed": [fuse_filter.seed],
        "segment_length": [fuse_filter.segment_length],
        "slots": [fuse_filter.slots.tobytes()],
    }
    return pa.table({"shard": keys["shard"][:1], **columns})


def _probe_shard_filter(keys: pa.Table, filters: pa.Table) -> pa.Table:
    is_candidate = np.zeros(len(keys), bool)
    for row in filters.to_pylist():
        fuse_filter = FuseFilter(
            row["seed"], row["segment_length"], np.frombuffer(row["slots"], np.uint8)
        )
        is_candidate |= fuse_filter.may_contain(keys["key"].to_numpy())
    return keys.select(["digest"]).filter(is_candidate)
