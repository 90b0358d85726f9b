"""Approximate nearest neighbour search by inner product, using random projection forests.

Vectors are hash-partitioned by id into shards of bounded size, so that a frequent vector cannot skew a task,
and each shard gets its own forest. Each block of queries searches every shard, taking leaves from the forest's
priority queue and reranking their vectors exactly. The number of leaves needed depends on the data, so it is
calibrated against a brute-force search on a sample of the queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, pmod, size, xxhash64

from wardhouse.llm.forest import RandomProjectionForest
from wardhouse.llm.tasks import (
    compute_num_partitions,
    materialize_and_clean_shuffle,
    ship_package,
)
from wardhouse.operators.keyed import get_latest_per_key, get_top_n_per_key

# Target number of vector components per shard and per query block. A task holds one of each in memory.
VALUES_PER_TASK = 1 << 22
QUERY_BATCH_SIZE = 256
NEIGHBOURS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "leaves": pa.int64(),
    }
)


@dataclass(frozen=True)
class ForestIndex:
    """A sharded vector index, with one row in `forests` per shard and vector dimension.

    Vectors and queries are rows of `vec_id` and `embedding`. A row is ignored if its id is null, or if
    its vector is null, zero, or has a null or non-finite component. Rows are deduplicated by id, keeping
    the vector that sorts highest. Only vectors of the same dimension are compared, and other columns
    are not read.
    """

    forests: DataFrame
    shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, *, trees: int = 32, leaf_size: int = 64, seed: int = 0
    ) -> ForestIndex:
        """Build an index over `vectors`. Empty input gives an index that returns no results."""
        if trees < 1 or leaf_size < 2:
            raise ValueError(
                "A forest needs a tree, and leaves of at least two vectors."
            )
        spark = vectors.sparkSession
        ship_package(spark)
        valid_df, num_values = _filter_valid_vectors(vectors)
        num_shards = compute_num_partitions(spark, num_values, VALUES_PER_TASK)

        def build_forest(shard: pa.Table) -> pa.Table:
            forest = RandomProjectionForest.grow(
                shard["vec_id"].to_numpy(),
                _to_embedding_matrix(shard),
                trees,
                leaf_size,
                seed,
            )
            return pa.table(
                {
                    "width": shard["width"][:1],
                    "shard": shard["shard"][:1],
                    "forest": [forest.to_bytes()],
                }
            )

        by_shard = valid_df.withColumn(
            "shard", pmod(xxhash64("vec_id"), lit(num_shards))
        ).groupBy("width", "shard")
        return cls(
            materialize_and_clean_shuffle(
                by_shard.applyInArrow(
                    build_forest, "width int, shard bigint, forest binary"
                )
            ),
            num_shards,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        recall: float = 0.97,
        sample_queries: int = 100,
    ) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and exact `score` of each query's `k` approximate nearest neighbours.

        A query never matches its own id, and ties go to the smaller id. Each shard is searched to the depth
        that reaches `recall` on a sample of `sample_queries` queries, and further if needed to yield `k` rows.
        """
        valid_df, num_values = _filter_valid_vectors(queries)
        queries_df = materialize_and_clean_shuffle(valid_df)
        sample_df = queries_df.orderBy(xxhash64("vec_id")).limit(sample_queries)
        exact_df = materialize_and_clean_shuffle(
            self._nearest(sample_df, 1, k, _find_exact_neighbours).select("leaves")
        )
        depths = sorted(row.leaves for row in exact_df.collect())
        leaves = depths[math.ceil(recall * len(depths)) - 1] if depths else 0
        neighbours_df = self._nearest(
            queries_df,
            -(-num_values // VALUES_PER_TASK) or 1,
            k,
            partial(_find_approximate_neighbours, leaves=leaves),
        )
        return neighbours_df.select("query_id", "rank", "vec_id", "score")

    def _nearest(
        self, queries: DataFrame, num_blocks: int, k: int, search_fn: Callable
    ) -> DataFrame:
        """Run `search_fn(forest, queries, query_ids, k)` on each shard and return the top `k` results per query."""

        def search_shard(block: pa.Table, forest_table: pa.Table) -> pa.Table:
            if not len(block) or not len(forest_table):
                return NEIGHBOURS_SCHEMA.empty_table()
            forest = RandomProjectionForest.from_bytes(
                forest_table["forest"][0].as_py()
            )
            batches = (
                block[start : start + QUERY_BATCH_SIZE]
                for start in range(0, len(block), QUERY_BATCH_SIZE)
            )
            results = [
                result
                for batch in batches
                for result in search_fn(
                    forest, _to_embedding_matrix(batch), batch["vec_id"].to_numpy(), k
                )
            ]
            query_ids = np.repeat(
                block["vec_id"].to_numpy(), [len(ids) for ids, _, _ in results]
            )
            return pa.table(
                [query_ids, *map(np.concatenate, zip(*results))], NEIGHBOURS_SCHEMA
            )

        queries_df = queries.selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {num_blocks}) AS block",
            f"explode(sequence(0L, {self.shards - 1})) AS shard",
        )
        forests_df = self.forests.selectExpr(
            "*", f"explode(sequence(0L, {num_blocks - 1})) AS block"
        )
        # Each (block, shard) pair is small but CPU-heavy, so assign them round-robin and avoid partition coalescing.
        num_tasks = min(
            self.shards * num_blocks,
            16 * queries.sparkSession.sparkContext.defaultParallelism,
        )
        task_id = expr(f"int((block * {self.shards} + shard) % {num_tasks})")
        left, right = (
            df.withColumn("task", task_id)
            .repartitionById(num_tasks, "task")
            .groupBy("task", "width", "shard", "block")
            for df in (queries_df, forests_df)
        )
        candidates_df = left.cogroup(right).applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double, leaves bigint"
        )
        return get_top_n_per_key(
            candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )


def _filter_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated rows with their dimension (`width`), and an upper bound on total components.

    Single-precision vectors are shuffled as is and upcast to double inside the tasks.
    """
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding_expr = (
        f"cast(embedding AS array<{'float' if is_float32 else 'double'}>) AS embedding"
    )
    valid_df = vectors.selectExpr("cast(vec_id AS bigint)", embedding_expr).filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    deduplicated_df = get_latest_per_key(
        valid_df, ["vec_id"], ["embedding"]
    ).withColumn("width", size("embedding"))
    return deduplicated_df, valid_df.agg(F.sum(size("embedding"))).first()[0] or 0


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _find_approximate_neighbours(
    forest: RandomProjectionForest,
    queries: np.ndarray,
    query_ids: np.ndarray,
    k: int,
    leaves: int,
) -> Iterator[tuple]:
    """Yield each query's top `k` rows from its first `leaves` leaves, visiting more if needed to reach `k`."""
    candidate_masks = np.zeros((len(queries), len(forest.vectors)), bool)
    active_queries = np.arange(len(queries))
    for num_visited, members in enumerate(forest.leaves(queries), 1):
        candidate_masks[active_queries[:, None], members[active_queries]] = True
        if num_visited >= leaves:
            active_queries = active_queries[
                np.count_nonzero(candidate_masks[active_queries], axis=1)
                < min(k + 1, candidate_masks.shape[1])
            ]
        if not len(active_queries):
            break
    for query, query_id, mask in zip(queries, query_ids, candidate_masks):
        ids, scores, _ = forest.rerank(query, query_id, np.flatnonzero(mask), k)
        yield ids, scores, np.full(len(ids), leaves)


def _find_exact_neighbours(
    forest: RandomProjectionForest, queries: np.ndarray, query_ids: np.ndarray, k: int
) -> Iterator[tuple]:
    """Yield each query's top `k` rows by brute force, with the number of leaves needed to find each one."""
    neighbours = [
        forest.rerank(*query, np.arange(len(forest.vectors)), k)
        for query in zip(queries, query_ids)
    ]
    sizes = [len(ids) for ids, _, _ in neighbours]
    rows = np.repeat(np.arange(len(queries)), sizes)
    target_indices = np.concatenate([indices for _, _, indices in neighbours])
    leaves_needed = np.zeros(len(target_indices), np.int64)
    pending = np.arange(len(target_indices))
    for num_visited, members in enumerate(forest.leaves(queries), 1):
        leaves_needed[pending] = num_visited
        pending = pending[
            (members[rows[pending]] != target_indices[pending, None]).all(axis=1)
        ]
        if not len(pending):
            break
    for (ids, scores, _), leaf_counts in zip(
        neighbours, np.split(leaves_needed, np.cumsum(sizes))
    ):
        yield ids, scores, leaf_counts
