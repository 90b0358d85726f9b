"""Byte-pair encoding and decoding, with long texts encoded by tree concatenation.

A long text is recursively split in half, ignoring word boundaries, and Spark encodes the resulting leaves
in parallel. Adjacent segments are then merged bottom-up. Tokens near a split point may be wrong, so a window
around each boundary is re-encoded, doubling in size until it matches the tokens on both sides.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2

from wardhouse.llm.tasks import make_chunked_udf, map_chunks
from wardhouse.llm.text import text_or_empty
from wardhouse.llm.tokenizer import (
    ENCODE_CHUNK_BYTES,
    TOKEN_IDS_TYPE,
    Codec,
    broadcast_codec,
)
from wardhouse.operators.keyed import get_unique_column_name, skew_join

# The initial radius, in characters, exceeds the length of any special token.
INITIAL_WINDOW_RADIUS = 128
MIN_MATCHING_TOKENS = 8


class EncodedSegment(NamedTuple):
    """A text segment and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    leaf_chars: int = 32768,
    decode: bool = False,
) -> DataFrame:
    """Add `token_ids` for the full text and, if `decode` is set, the round-tripped text as `decoded`.

    Null or empty text has no token ids and decodes to an empty string. All rows are preserved, including
    duplicates, and `doc_id` is not read. A text of up to `leaf_chars` characters is a single leaf and is
    never shuffled. Duplicates of a longer text are encoded once. Other columns are preserved, and empty
    input returns no rows.
    """
    spark = documents.sparkSession
    codec = broadcast_codec(spark, tokenizer_path)
    encode_udf = make_chunked_udf(
        spark, lambda texts: codec().encode(texts), "array<int>", ENCODE_CHUNK_BYTES
    )
    is_long = (octet_length(text_or_empty()) > leaf_chars) & (
        F.length("text") > leaf_chars
    )
    temp_col = get_unique_column_name("encoding", documents)

    long_df = (
        documents.filter(is_long)
        .drop("token_ids")
        .withColumn(temp_col, sha2("text", 256))
    )
    split_batch = partial(_split_batch_into_leaves, leaf_chars=leaf_chars)
    texts_df = long_df.select(col(temp_col).alias("digest"), "text")
    leaves_df = map_chunks(
        texts_df, split_batch, "digest string, leaf bigint, text string"
    )
    encoded_df = leaves_df.distinct().withColumn("token_ids", encode_udf("text"))
    merged_df = encoded_df.groupBy("digest").applyInArrow(
        lambda leaves: _merge_leaf_rows(leaves, codec()),
        "digest string, token_ids array<int>",
    )
    long_df = skew_join(
        long_df, merged_df.toDF(temp_col, "token_ids"), [temp_col]
    ).drop(temp_col)

    short_df = documents.filter(~is_long)
    if not decode:
        return short_df.withColumn("token_ids", encode_udf("text")).unionByName(long_df)
    # Encode and decode in one UDF to avoid serializing the token ids back to Python.
    round_trip_udf = make_chunked_udf(
        spark,
        lambda texts: _encode_and_decode(texts, codec()),
        "token_ids array<int>, decoded string",
        ENCODE_CHUNK_BYTES,
    )
    output_cols = {name: col(temp_col)[name] for name in ("token_ids", "decoded")}
    short_df = (
        short_df.withColumn(temp_col, round_trip_udf("text"))
        .withColumns(output_cols)
        .drop(temp_col)
    )
    return short_df.unionByName(decode_documents(long_df, tokenizer_path))


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `token_ids` into `decoded`, keeping special tokens. Null ids decode to an empty string."""
    codec = broadcast_codec(encoded_df.sparkSession, tokenizer_path)
    decode_udf = make_chunked_udf(
        encoded_df.sparkSession, lambda ids: codec().decode(ids), "string"
    )
    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    middle = _find_safe_split(text, len(text) // 2, 1)
    if len(text) <= leaf_chars or middle == len(text):
        return [text]
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def merge_segments(
    segments: Sequence[EncodedSegment], encode: Callable[[str], np.ndarray]
) -> EncodedSegment:
    if len(segments) == 1:
        return segments[0]
    middle = len(segments) // 2
    return _merge_segment_pair(
        merge_segments(segments[:middle], encode),
        merge_segments(segments[middle:], encode),
        encode,
    )


def _merge_segment_pair(
    left: EncodedSegment, right: EncodedSegment, encode: Callable[[str], np.ndarray]
) -> EncodedSegment:
    """Merge two adjacent segments by re-encoding a window around their boundary and splicing in its ids.

    The window's left half, encoded in isolation, starts where the window starts and ends where `left` ends.
    Any tokens it shares with both are therefore identical and at the same offset. The right side is symmetric.
    """
    radius = INITIAL_WINDOW_RADIUS
    while True:
        tail = left.text[_find_safe_split(left.text, len(left.text) - radius, -1) :]
        head = right.text[: _find_safe_split(right.text, radius, 1)]
        tail_ids = encode(tail)
        head_ids = encode(head)
        window_ids = encode(tail + head)
        prefix_len = _common_prefix_length(tail_ids, window_ids)
        suffix_len = _common_prefix_length(
            head_ids[::-1], window_ids[prefix_len:][::-1]
        )
        left_overlap = (
            prefix_len
            + _common_prefix_length(tail_ids[::-1], left.ids[::-1])
            - len(tail_ids)
        )
        right_overlap = (
            suffix_len + _common_prefix_length(head_ids, right.ids) - len(head_ids)
        )
        left_matches = (
            len(tail) == len(left.text) or left_overlap >= MIN_MATCHING_TOKENS
        )
        right_matches = (
            len(head) == len(right.text) or right_overlap >= MIN_MATCHING_TOKENS
        )
        if left_matches and right_matches:
            left_ids = left.ids[: len(left.ids) - len(tail_ids) + prefix_len]
            id_parts = [
                left_ids,
                window_ids[prefix_len : len(window_ids) - suffix_len],
                right.ids[len(head_ids) - suffix_len :],
            ]
            return EncodedSegment(left.text + right.text, np.concatenate(id_parts))
        radius *= 2


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.append(first[:length] != second[:length], True).argmax())


def _find_safe_split(text: str, index: int, step: int) -> int:
    """Return the next split index that keeps a base character with its combining marks.

    Unicode normalization may reorder combining marks over any distance.
    """
    index = min(max(index, 0), len(text))
    while 0 < index < len(text) and unicodedata.category(text[index]).startswith("M"):
        index += step
    return index


def _split_batch_into_leaves(
    batch: pa.RecordBatch, leaf_chars: int
) -> Iterator[pa.RecordBatch]:
    for row in batch.to_pylist():
        leaves = split_into_leaves(row["text"], leaf_chars)
        yield pa.record_batch(
            {
                "digest": [row["digest"]] * len(leaves),
                "leaf": np.arange(len(leaves)),
                "text": leaves,
            }
        )


def _merge_leaf_rows(leaves: pa.Table, codec: Codec) -> pa.Table:
    leaves = leaves.sort_by("leaf")
    segments = [
        EncodedSegment(text.as_py(), ids.values.to_numpy())
        for text, ids in zip(leaves["text"], leaves["token_ids"])
    ]
    ids = merge_segments(segments, codec.encode_one).ids
    return pa.table(
        {"digest": leaves["digest"][:1], "token_ids": pa.array([ids], TOKEN_IDS_TYPE)}
    )


def _encode_and_decode(texts: pa.Array, codec: Codec) -> pa.StructArray:
    ids = codec.encode(texts)
    return pa.StructArray.from_arrays(
        [ids, codec.decode(ids)], ["token_ids", "decoded"]
    )
