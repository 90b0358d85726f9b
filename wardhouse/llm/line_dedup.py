"""Corpus-wide line deduplication, by exact match or word-level edit distance.

Two lines are within k word edits only if deleting at most k words from each makes them equal. Each line
emits these deletion variants as hashed join keys, and candidate pairs are verified by edit distance.

A line has as many variants as words, and most lines have no near duplicate, so a lossless blocking step
runs first. One edit leaves either the prefix or the suffix of a line intact, so a line that shares
neither with another line cannot match and is skipped. Blocking runs once over all lines, and again
after exact deduplication.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
    trim,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from wardhouse.llm.tasks import map_chunks, materialize_and_clean_shuffle
from wardhouse.llm.text import WORD_PATTERN, to_utf8_bytes, document_order, row_key
from wardhouse.operators.keyed import get_unique_column_name, skew_join

# Base of the polynomial hash over word sequences. It is odd, so it is invertible modulo 2^64.
POLYNOMIAL_HASH_BASE = 0x9E3779B97F4A7C15
VARIANTS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LineMatchRule:
    """Lines match if their words are identical, or if both have at least `min_words` and are within `max_edits`.

    An edit inserts, deletes or replaces one word. Short lines must match exactly, since one word changes
    their meaning. A line of n words has about n ** max_edits variants, and blocking only helps up to one edit.
    """

    max_edits: int = 1
    min_words: int = 8

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_words:
            raise ValueError("max_edits must be at least 0 and less than min_words.")


def remove_repeated_lines(
    documents: DataFrame, rule: LineMatchRule = LineMatchRule()
) -> DataFrame:
    """Remove the lines of `text` that match an earlier line, and add a `lines_removed` count.

    Lines are split on line feeds and ordered by `doc_id` (nulls last), then by position in the document.
    The earlier line may itself be removed. Blank lines are always kept, and null text stays null. Rows with
    the same id and text count as one document and get the same result. Empty input returns no rows.
    Lines are compared in full regardless of length, and all rows and other columns are preserved.
    """
    key_col = get_unique_column_name("document", documents)
    mask_col = get_unique_column_name("flags", documents)
    masks_df = _build_line_masks(
        find_repeated_lines(documents, rule), struct("row_key", "doc_id")
    ).toDF(key_col, mask_col)
    keyed_df = documents.withColumn(
        key_col, struct(row_key().alias("row_key"), "doc_id")
    )
    kept_lines = zip_with(
        split("text", "\n"),
        mask_col,
        lambda line, is_duplicate: when(is_duplicate, None).otherwise(line),
    )
    output_cols = {
        "text": when(isnull(mask_col), col("text")).otherwise(
            array_join(kept_lines, "\n")
        ),
        "lines_removed": coalesce(
            array_size(array_remove(mask_col, False)), lit(0)
        ).cast("bigint"),
    }
    return (
        skew_join(keyed_df, materialize_and_clean_shuffle(masks_df), [key_col], "left")
        .withColumns(output_cols)
        .drop(key_col, mask_col)
    )


def all_words_removed() -> Column:
    """Return a predicate for documents that had words and lost all of them in `remove_repeated_lines`."""
    return (col("lines_removed") > 0) & ~col("text").rlike(WORD_PATTERN)


def find_repeated_lines(
    documents: DataFrame, rule: LineMatchRule = LineMatchRule()
) -> DataFrame:
    """Return `doc_id`, `row_key` and the zero-based `line` of each line that matches an earlier one."""
    candidates_df = _get_candidate_lines(
        documents.select("doc_id", row_key().alias("row_key"), "text"), rule
    )
    first_seen_df = candidates_df.groupBy("text").agg(F.min("place").alias("place"))
    distinct_df = materialize_and_clean_shuffle(
        first_seen_df.orderBy("place").withColumn("rank", monotonically_increasing_id())
    )
    retained_df = distinct_df.join(
        _find_near_duplicate_ranks(distinct_df, rule), "rank", "left_anti"
    )
    duplicates_df = (
        candidates_df.select("place").distinct().join(retained_df, "place", "left_anti")
    )
    return duplicates_df.select("place.doc_id", "place.row_key", "place.line")


def is_within_edit_distance(first: Sequence, second: Sequence, edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `edits`."""
    if edits == 0 or abs(len(first) - len(second)) > edits:
        return first == second
    mismatch = next((i for i, (a, b) in enumerate(zip(first, second)) if a != b), None)
    return mismatch is None or any(
        is_within_edit_distance(
            first[mismatch + skip_first :], second[mismatch + skip_second :], edits - 1
        )
        for skip_first, skip_second in ((1, 1), (1, 0), (0, 1))
    )


def _find_blocking_key_matches(texts_df: DataFrame, rule: LineMatchRule) -> DataFrame:
    """Return `row_key` and `line` of the lines that share a blocking key (`anchor`). May contain duplicates."""
    blocking_keys_df = map_chunks(
        texts_df.select("row_key", "text"),
        partial(_emit_blocking_key_rows, rule=rule),
        "anchor bigint, row_key bigint, line int, shared boolean",
        chunk_size=1 << 24,
    )
    block_size = count("*").over(Window.partitionBy("anchor"))
    return (
        blocking_keys_df.withColumn("holders", block_size)
        .filter("shared OR holders > 1")
        .select("row_key", "line")
    )


def _get_candidate_lines(texts_df: DataFrame, rule: LineMatchRule) -> DataFrame:
    """Return the position (`place`) and whitespace-normalized `text` of every line that may match another."""
    masks_df = materialize_and_clean_shuffle(
        _build_line_masks(
            _find_blocking_key_matches(texts_df, rule), col("row_key")
        ).toDF("row_key", "flags")
    )
    flagged_lines = zip_with(
        split("text", "\n"), "flags", lambda line, flag: when(flag, line)
    )
    lines_df = skew_join(texts_df, masks_df, ["row_key"]).select(
        "doc_id", "row_key", posexplode(flagged_lines).alias("line", "raw")
    )
    normalized = trim(regexp_replace("raw", r"\s\s+|[\x09-\x0D]", " "))
    position = struct(*document_order(), "line")
    return materialize_and_clean_shuffle(
        lines_df.filter(col("raw").rlike(WORD_PATTERN)).select(
            position.alias("place"), normalized.alias("text")
        )
    )


def _find_near_duplicate_ranks(
    distinct_df: DataFrame, rule: LineMatchRule
) -> DataFrame:
    """Return the `rank` of each distinct line that matches a lower-ranked one, using a deletion-neighbourhood join.

    Lines that produce a variant by deleting the same positions are equally close to any other line with
    that variant. Only the earliest of them is a candidate, which avoids an all-pairs join on common variants.
    """
    candidates_df = _find_blocking_key_matches(
        distinct_df.selectExpr("rank AS row_key", "text"), rule
    ).selectExpr("row_key AS rank")
    lines_df = materialize_and_clean_shuffle(
        distinct_df.select("rank", "text").join(candidates_df, "rank", "left_semi")
    )
    variants_df = map_chunks(
        lines_df,
        partial(_emit_variant_rows, rule=rule),
        "variant bigint, deleted bigint, rank bigint",
    )
    earliest_df = (
        variants_df.groupBy("variant", "deleted")
        .agg(F.min("rank").alias("earlier"))
        .drop("deleted")
    )
    pairs_df = (
        skew_join(variants_df, earliest_df, ["variant"])
        .filter("earlier < rank")
        .select("rank", "earlier")
        .distinct()
    )
    pairs_df = skew_join(
        skew_join(pairs_df, lines_df, ["rank"]),
        lines_df.toDF("earlier", "earlier_text"),
        ["earlier"],
    )
    return map_chunks(
        pairs_df, partial(_verify_candidate_pairs, edits=rule.max_edits), "rank bigint"
    )


def _build_line_masks(lines_df: DataFrame, document_key: Column) -> DataFrame:
    """Build a boolean mask per document that is true at each `line` index, so lines can be selected in one pass."""
    line_numbers_df = lines_df.groupBy(document_key.alias("document")).agg(
        sort_array(collect_set("line")).alias("numbers")
    )
    gap_expr = "number - coalesce(get(numbers, at - 1), -1) - 1"
    return line_numbers_df.selectExpr(
        "document",
        f"flatten(transform(numbers, (number, at) -> array_append(array_repeat(false, {gap_expr}), true)))",
    )


def _compute_blocking_keys(words: list[bytes], rule: LineMatchRule) -> list[int]:
    """Return a line's hashed blocking keys. Any two matching lines share at least one."""
    if len(words) < rule.min_words or rule.max_edits == 0:
        return [xxh3_64_intdigest(b" ".join(words))] if words else []
    if rule.max_edits > 1:
        return [0]
    # The prefix and suffix cover at most half of the shorter line, which may be this one or its match.
    # Rounding down to a power of two usually gives the same width in both cases.
    widths = {
        1 << (length // 2).bit_length() - 1
        for length in (len(words), max(len(words) - 1, rule.min_words))
    }
    return [
        xxh3_64_intdigest(b" ".join(affix), seed)
        for width in widths
        for seed, affix in enumerate((words[:width], words[-width:]), 1)
    ]


def _emit_blocking_key_rows(
    batch: pa.RecordBatch, rule: LineMatchRule
) -> Iterator[pa.RecordBatch]:
    """Yield one row per line and blocking key. Within a batch, only a key's first occurrence keeps the key.

    The others are already known to be shared, so they are salted to keep a hot key from skewing one task.
    """
    records = (
        (blocking_key, row_index, line_number)
        for row_index, text in enumerate(to_utf8_bytes(batch["text"]))
        for line_number, line in enumerate(text.split(b"\n"))
        for blocking_key in _compute_blocking_keys(line.split(), rule)
    )
    table = np.fromiter(
        records, [("anchor", np.uint64), ("row", np.int32), ("line", np.int32)]
    )
    blocking_keys = table["anchor"].astype(np.int64)
    row_keys = batch["row_key"].to_numpy()[table["row"]]
    _, first_indices, inverse, counts = np.unique(
        blocking_keys, return_index=True, return_inverse=True, return_counts=True
    )
    salted_keys = row_keys + np.arange(len(row_keys))
    salted_keys[first_indices] = blocking_keys[first_indices]
    yield pa.record_batch(
        {
            "anchor": salted_keys,
            "row_key": row_keys,
            "line": table["line"],
            "shared": counts[inverse] > 1,
        }
    )


def _emit_variant_rows(
    batch: pa.RecordBatch, rule: LineMatchRule
) -> Iterator[pa.RecordBatch]:
    lines_by_length = defaultdict(list)
    for rank, text in zip(batch["rank"].to_pylist(), to_utf8_bytes(batch["text"])):
        if len(words := text.split()) >= rule.min_words:
            lines_by_length[len(words)].append(
                (rank, np.fromiter(map(xxh3_64_intdigest, words), np.uint64))
            )
    for lines in lines_by_length.values():
        ranks, word_hashes = map(np.array, zip(*lines))
        for variants, deletion_ids in _hash_deletion_variants(
            word_hashes, rule.max_edits
        ):
            columns = (
                variants.ravel(),
                np.tile(deletion_ids, len(ranks)),
                np.repeat(ranks, len(deletion_ids)),
            )
            yield pa.record_batch(list(columns), ["variant", "deleted", "rank"])


def _hash_deletion_variants(
    word_hashes: np.ndarray, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the variant hashes of equal-length lines, along with an id for each set of deleted positions.

    Prefix sums of the polynomial hash give each variant in constant time, regardless of line length.
    """
    num_lines, length = word_hashes.shape
    prefix_sums = np.zeros((num_lines, length + 1), np.uint64)
    np.cumsum(
        word_hashes * np.cumprod(np.full(length, POLYNOMIAL_HASH_BASE, np.uint64)),
        axis=1,
        out=prefix_sums[:, 1:],
    )
    for edits in range(max_edits + 1):
        deletions = combinations(range(length), edits)
        offset = 0
        while chunk := list(islice(deletions, max(VARIANTS_PER_BATCH // num_lines, 1))):
            bounds = np.array([(-1, *positions, length) for positions in chunk])
            variants = np.zeros((num_lines, len(chunk)), np.uint64)
            for num_deleted in range(edits + 1):
                segment_hash = (
                    prefix_sums[:, bounds[:, num_deleted + 1]]
                    - prefix_sums[:, bounds[:, num_deleted] + 1]
                )
                variants += segment_hash * np.uint64(
                    pow(POLYNOMIAL_HASH_BASE, -num_deleted, 2**64)
                )
            yield variants.view(np.int64), (offset + np.arange(len(chunk))) * (
                max_edits + 1
            ) + edits
            offset += len(chunk)


def _verify_candidate_pairs(
    batch: pa.RecordBatch, edits: int
) -> Iterator[pa.RecordBatch]:
    pairs = zip(to_utf8_bytes(batch["text"]), to_utf8_bytes(batch["earlier_text"]))
    yield batch.select(["rank"]).filter(
        [is_within_edit_distance(a.split(), b.split(), edits) for a, b in pairs]
    )
