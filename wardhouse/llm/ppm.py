"""Score documents with a prediction by partial matching (PPM) model trained on the corpus itself.

The model is a trie of byte contexts. Each byte is predicted from the longest context in which it was
observed. Every longer context contributes an escape probability, estimated from its number of distinct
bytes (method C), and its bytes are excluded from the shorter contexts.

The trie and the vocabulary grow with the corpus, so neither is broadcast. Instead, documents are split
into blocks of bounded size. Each block emits its distinct n-grams and words with their training counts,
Spark aggregates and scores them, and only the terms a block contains are joined back to it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, shiftright, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from wardhouse.llm.tasks import (
    chunks,
    compute_num_partitions,
    materialize_and_clean_shuffle,
    ship_package,
)
from wardhouse.llm.text import pack_byte_ngrams, flatten_to_bytes, text_or_empty
from wardhouse.operators.keyed import skew_join

ALPHABET_SIZE = 256
# This byte never occurs in UTF-8, so it serves as the end-of-text marker and as left padding for contexts.
END = 0xFF
# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""
# The trie is partitioned into subtrees at this depth; the levels above hold at most 256 ** 2 counts.
SUBTREE_DEPTH = 2
NGRAMS_PER_TASK = 1 << 18
TEXT_CHUNK_BYTES = 2 << 20

# Each row is either a document, or an n-gram or word with its count in the block's training texts.
BLOCK_ROWS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "doc_id": pa.int64(),
        "held_out": pa.bool_(),
        "text": pa.string(),
        "gram": pa.int64(),
        "word": pa.string(),
        "count": pa.int64(),
    }
)
SCORES_SCHEMA = """
    doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,
    base_score double, score double, n_bytes bigint"""


def score_documents(
    documents: DataFrame,
    held_out: Column,
    *,
    order: int = 4,
    block_bytes: int = 48 << 20,
) -> DataFrame:
    """Train on the rows where `held_out` is not true, then score every row.

    Texts are normalized by lowercasing A-Z, joining words with single spaces and appending an end marker.
    Returns `doc_id`, `held_out`, `score` (the text's log10 probability, using contexts of up to `order`
    bytes) and `bits_per_byte` for each row. An add-one smoothed unigram baseline provides `base_score`,
    `n_tokens` (words plus the end token), `n_known` (tokens seen in training) and `train_tokens`.

    A null or blank text is scored as just the end marker. Duplicate rows are each counted and scored, and
    ids are passed through. With no training rows, all bytes are equally likely. Empty input returns no rows.
    Texts are never truncated, and other columns are not read.
    """
    if not SUBTREE_DEPTH <= order <= 6:
        raise ValueError(f"order must be between {SUBTREE_DEPTH} and 6.")
    ship_package(documents.sparkSession)
    texts = documents.select(
        col("doc_id").cast("bigint"),
        held_out.eqNullSafe(True).alias("held_out"),
        text_or_empty().alias("text"),
    )
    blocks = materialize_and_clean_shuffle(
        texts.mapInArrow(
            partial(_build_blocks, order=order, size=block_bytes),
            from_arrow_schema(BLOCK_ROWS_SCHEMA),
        )
    )
    term_counts = materialize_and_clean_shuffle(
        blocks.where("count IS NOT NULL")
        .groupBy("gram", "word")
        .agg(F.sum("count").alias("count"))
    )
    word_counts = term_counts.where("word IS NOT NULL AND count > 0").select(
        "word", "count"
    )
    train_tokens, vocab_size = word_counts.agg(
        coalesce(F.sum("count"), lit(0)), F.count("*")
    ).first()
    ngram_log_probs = _score_ngrams(
        term_counts.where("gram IS NOT NULL").select("gram", "count"), order
    )

    # Each term has at most one row per block, regardless of its frequency.
    term_stats = skew_join(
        blocks.select("block", "gram"), ngram_log_probs, ["gram"]
    ).unionByName(
        skew_join(blocks.select("block", "word"), word_counts, ["word"]),
        allowMissingColumns=True,
    )
    log_total = math.log10(train_tokens + vocab_size + 1)
    block_texts = blocks.where("text IS NOT NULL").select("block", *texts.columns)
    # Hash partitioning would give some tasks several blocks, so route each block to its source partition.
    source_partition = shiftright("block", 32).cast("int")
    num_partitions = (blocks.agg(F.max(source_partition)).first()[0] or 0) + 1
    grouped_texts, grouped_stats = (
        df.withColumn("home", source_partition)
        .repartitionById(num_partitions, "home")
        .groupBy("home", "block")
        for df in (block_texts, materialize_and_clean_shuffle(term_stats))
    )
    scores = grouped_texts.cogroup(grouped_stats).applyInArrow(
        lambda block_docs, block_stats: _score_block(
            block_docs, block_stats, order, log_total
        ),
        SCORES_SCHEMA,
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        (col("score") / math.log10(0.5) / col("n_bytes")).alias("bits_per_byte"),
    )


class TrieLevel:
    """Counts for all contexts of one length. N-grams are packed integers: context bytes, then the predicted byte."""

    def __init__(
        self,
        depth: int,
        ngrams: np.ndarray,
        counts: np.ndarray,
        parent: TrieLevel | None,
    ):
        """Aggregate the training `counts` of `ngrams`, truncating longer n-grams to this level's length."""
        self._mask = ALPHABET_SIZE ** (depth + 1) - 1
        self._counts = (
            pd.Series(counts[counts > 0]).groupby(ngrams[counts > 0] & self._mask).sum()
        )
        level_ngrams = self._counts.index.to_numpy(np.int64)
        parent_counts = parent.count(level_ngrams) if parent else 0
        nodes = pd.DataFrame(
            {
                "total": self._counts.to_numpy(),
                "kinds": 1,
                "total_in_parent": parent_counts,
            }
        )
        self._contexts = nodes.groupby(level_ngrams // ALPHABET_SIZE).sum()

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        return self._counts.reindex(ngrams & self._mask, fill_value=0).to_numpy()

    def context(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each context's total count, number of distinct bytes, and those bytes' total in the parent level."""
        return (
            self._contexts.reindex((ngrams & self._mask) // ALPHABET_SIZE, fill_value=0)
            .to_numpy()
            .T
        )


def extend_trie(
    levels: list[TrieLevel], ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[TrieLevel]:
    """Return `levels` extended to contexts of `order` bytes."""
    for depth in range(len(levels), order + 1):
        levels = [
            *levels,
            TrieLevel(depth, ngrams, counts, levels[-1] if levels else None),
        ]
    return levels


def compute_log_probabilities(
    levels: list[TrieLevel], ngrams: np.ndarray
) -> np.ndarray:
    """Return the log10 probability of each n-gram's last byte given the preceding bytes.

    A byte seen in one context was also seen in all shorter ones, so exclusions depend only on the next longer
    context. A context with no remaining bytes is skipped at no cost, and one that has seen every byte never escapes.
    """
    log_probs = np.zeros(len(ngrams))
    pending = np.ones(len(ngrams), bool)
    excluded_total = excluded_distinct = np.zeros(len(ngrams))
    for level in reversed(levels):
        count, (total, num_distinct, total_in_parent) = level.count(
            ngrams
        ), level.context(ngrams)
        escape_count = np.where(
            num_distinct < ALPHABET_SIZE, num_distinct - excluded_distinct, 0
        )
        active = pending & (num_distinct > excluded_distinct)
        log_probs[active] += np.log10(
            np.where(count > 0, count, escape_count)[active]
            / (total - excluded_total + escape_count)[active]
        )
        pending &= count == 0
        excluded_total = total_in_parent
        excluded_distinct = num_distinct
    log_probs[pending] -= np.log10(ALPHABET_SIZE - excluded_distinct[pending])
    return log_probs


def _score_ngrams(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Compute `log_probability` for every `gram`, including unseen ones. Each task builds a few subtrees."""
    spark = ngram_counts.sparkSession
    top_stats = (
        ngram_counts.groupBy(col("gram") % ALPHABET_SIZE**SUBTREE_DEPTH)
        .agg(F.sum("count"), F.count("*"))
        .toArrow()
    )
    top_ngrams, top_counts, group_sizes = (
        column.to_numpy() for column in top_stats.columns
    )
    top_levels_broadcast = spark.sparkContext.broadcast(
        extend_trie([], top_ngrams, top_counts, SUBTREE_DEPTH - 1)
    )

    def score_subtrees(table: pa.Table) -> pa.Table:
        ngrams = table["gram"].to_numpy()
        levels = extend_trie(
            top_levels_broadcast.value, ngrams, table["count"].to_numpy(), order
        )
        return pa.table(
            {
                "gram": ngrams,
                "log_probability": compute_log_probabilities(levels, ngrams),
            }
        )

    subtree_key = shiftright("gram", 8) % ALPHABET_SIZE**SUBTREE_DEPTH
    partition_key = pmod(
        xxhash64(subtree_key),
        lit(compute_num_partitions(spark, int(group_sizes.sum()), NGRAMS_PER_TASK)),
    )
    return (
        ngram_counts.withColumn("part", partition_key)
        .groupBy("part")
        .applyInArrow(score_subtrees, "gram bigint, log_probability double")
    )


def _build_blocks(
    batches: Iterator[pa.RecordBatch], order: int, size: int
) -> Iterator[pa.RecordBatch]:
    for block_id, block_chunks in groupby(
        _assign_block_ids(batches, size), key=lambda pair: pair[0]
    ):
        word_counts, ngram_counts = [], []
        for _, batch in block_chunks:
            tokens = _tokens(pc.ascii_lower(batch["text"]))
            texts = pc.ascii_rtrim_whitespace(pc.binary_join(tokens, " "))
            yield from _to_block_batches(
                block_id,
                pa.table(batch.drop_columns("text").append_column("text", texts)),
            )
            for weight, mask in (
                (0, batch["held_out"]),
                (1, pc.invert(batch["held_out"])),
            ):
                terms, counts = tokens.filter(mask).flatten().value_counts().flatten()
                word_counts.append(
                    pa.table({"word": terms, "count": pc.multiply(counts, weight)})
                )
                terms, counts = np.unique(
                    _extract_ngrams(texts.filter(mask), order)[0], return_counts=True
                )
                ngram_counts.append(pa.table({"gram": terms, "count": counts * weight}))
        for term_col, partial_counts in (("word", word_counts), ("gram", ngram_counts)):
            totals = (
                pa.concat_tables(partial_counts)
                .group_by(term_col, use_threads=False)
                .aggregate([("count", "sum")])
            )
            yield from _to_block_batches(
                block_id, totals.rename_columns({"count_sum": "count"})
            )


def _assign_block_ids(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield `(block_id, chunk)` pairs that split a partition into blocks of about `size` bytes."""
    first_block_id = TaskContext.get().partitionId() << 32
    bytes_read = 0
    for batch in batches:
        for chunk in chunks(batch["text"], TEXT_CHUNK_BYTES):
            yield first_block_id + bytes_read // size, batch[chunk]
            bytes_read += batch[chunk].nbytes


def _to_block_batches(block_id: int, table: pa.Table) -> list[pa.RecordBatch]:
    with_block_id = table.append_column(
        "block", pa.array(np.full(len(table), block_id))
    )
    return pa.concat_tables(
        [BLOCK_ROWS_SCHEMA.empty_table(), with_block_id], promote_options="default"
    ).to_batches(1 << 16)


def _score_block(
    documents: pa.Table, term_stats: pa.Table, order: int, log_total: float
) -> pa.Table:
    ngram_stats = term_stats.select(["gram", "log_probability"]).drop_null()
    ngram_index = pd.Index(ngram_stats["gram"].to_numpy())
    log_probs = ngram_stats["log_probability"].to_numpy()
    word_counts = term_stats.select(["word", "count"]).drop_null()
    scored_chunks = []
    for chunk in chunks(documents["text"], TEXT_CHUNK_BYTES):
        rows = documents[chunk]
        texts = rows["text"].combine_chunks()
        tokens, (ngrams, ngram_offsets) = _tokens(texts), _extract_ngrams(texts, order)
        token_offsets = tokens.offsets.to_numpy().astype(np.int64)
        counts = (
            word_counts["count"]
            .take(pc.index_in(tokens.values, word_counts["word"]))
            .fill_null(0)
            .to_numpy()
        )
        columns = {
            "doc_id": rows["doc_id"],
            "held_out": rows["held_out"],
            "n_tokens": np.diff(token_offsets),
            "n_known": np.add.reduceat(counts > 0, token_offsets[:-1], dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10(counts + 1) - log_total, token_offsets[:-1]
            ),
            "score": np.add.reduceat(
                log_probs[ngram_index.get_indexer(ngrams)], ngram_offsets[:-1]
            ),
            "n_bytes": np.diff(ngram_offsets),
        }
        scored_chunks.append(pa.table(columns))
    return pa.concat_tables(scored_chunks)


def _tokens(texts: pa.Array) -> pa.ListArray:
    """Split each text into words followed by END_TOKEN, the empty token produced by a trailing space."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), END_TOKEN, " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and end marker, and the offsets of each text's n-grams."""
    data, offsets = flatten_to_bytes(texts)
    padded = np.insert(data, np.repeat(offsets, order), END)
    ngram_offsets = offsets + np.arange(len(offsets))
    # The first marker between two texts terminates the earlier one; the rest are only context padding.
    end_positions = offsets[1:] + order * np.arange(len(texts))
    ngrams = pack_byte_ngrams(padded, order + 1)[:-order].view(np.int64)
    return (
        np.delete(ngrams, (end_positions[:, None] + np.arange(1, order)).ravel()),
        ngram_offsets,
    )
