"""Shared helpers for document keys, ordering, word counts and byte-level text access."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit, regexp_count, xxhash64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def row_key() -> Column:
    """Return a non-null hash that, together with `doc_id`, distinguishes documents with duplicate or null ids."""
    return xxhash64("doc_id", "text")


def document_order() -> list[Column]:
    """Return the sort keys for documents: `doc_id` with nulls last, then `row_key`."""
    return [isnull("doc_id").alias("has_no_id"), col("doc_id"), col("row_key")]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating null as empty. On bytes, `split` and `lower` are ASCII-only."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the final end offset."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_byte_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Pack the `length` bytes starting at each position into a big-endian integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
    windows >>= np.uint64(64 - 8 * length)
    return windows
