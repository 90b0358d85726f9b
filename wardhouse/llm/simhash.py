"""Near-duplicate detection using SimHash fingerprints and bit-sliced Hamming distance.

Two fingerprints within `max_distance` match on at least two of `max_distance + 2` bit blocks, so
assigning each distinct fingerprint to one bucket per pair of blocks misses no matches. Within a bucket,
fingerprints are stored as bit planes, so each word operation compares one fingerprint with 64 others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wardhouse.functions.text import quoted
from wardhouse.llm.components import (
    find_connected_components,
    find_local_component_roots,
)
from wardhouse.llm.tasks import make_chunked_udf, ship_package
from wardhouse.llm.text import to_utf8_bytes, document_order, row_key
from wardhouse.operators.keyed import (
    get_unique_column_name,
    skew_join,
    get_top_n_per_key,
)
from wardhouse.session import materialize

FINGERPRINT_BITS = 64
NUM_LANES = 64
SHINGLE_SEED = 42
ALL_LANES_MASK = np.uint64(2**NUM_LANES - 1)
# LOW_LANE_MASKS[n] has the lowest n lanes set.
LOW_LANE_MASKS = np.array([2**count - 1 for count in range(NUM_LANES + 1)], np.uint64)
EARLY_EXIT_CHECK_INTERVAL = 8


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    slice_rows: int = 2048,
) -> DataFrame:
    """Return `doc_id`, `row_key`, `fingerprint`, `component_id` and `is_first` for each input row.

    The fingerprint (bigint) is the bitwise strict majority of the XXH64 hashes of the text's word shingles,
    with A-Z lowercased. Fingerprints are connected if their Hamming distance is at most `max_distance`.
    `component_id` is the smallest id in the connected component, and `is_first` flags that document.

    A text shorter than `shingle_words` forms a single shingle. A null or blank text has fingerprint zero
    and is matched like any other. Null ids sort last, so `component_id` is null only if every id in the
    group is null. Duplicate rows get the same result, and empty input returns no rows. Texts are never
    truncated, and other columns are not read.
    """
    fingerprint_udf = make_chunked_udf(
        documents.sparkSession,
        partial(fingerprints_of, shingle_words=shingle_words),
        "bigint",
    )
    fingerprints = materialize(
        documents.select(
            "doc_id",
            row_key().alias("row_key"),
            fingerprint_udf("text").alias("fingerprint"),
        )
    )
    edges = build_fingerprint_edges(
        fingerprints.select("fingerprint").distinct(), max_distance, slice_rows
    )
    roots = find_connected_components(edges).toDF("fingerprint", "root")
    members = skew_join(fingerprints, roots, ["fingerprint"], "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives = members.groupBy("root").agg(
        F.min(struct(*document_order())).alias("first")
    )
    return skew_join(members, representatives, ["root"]).select(
        *fingerprints.columns,
        col("first.doc_id").alias("component_id"),
        (struct(*document_order()) == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per group from `find_near_duplicate_groups`.

    Ties between rows with the same id and text are broken deterministically by the remaining columns.
    """
    groups = find_near_duplicate_groups(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )
    key_col = get_unique_column_name("document", documents)
    rank_col = get_unique_column_name("position", documents)
    representative_keys = (
        groups.filter("is_first")
        .select(struct("row_key", "doc_id").alias(key_col))
        .distinct()
    )
    keyed_df = documents.withColumn(
        key_col, struct(row_key().alias("row_key"), "doc_id")
    )
    tiebreaker = to_json(
        struct(*[quoted(name) for name in documents.columns if name != "text"])
    )
    # The ranking and the join partition by the same key, so the texts are shuffled only once.
    deduplicated_df = get_top_n_per_key(keyed_df, [key_col], [tiebreaker], 1, rank_col)
    return deduplicated_df.join(representative_keys, key_col, "left_semi").drop(
        key_col, rank_col
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, slice_rows: int
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all distinct pairs within `max_distance`.

    Buckets larger than `slice_rows` are split into slices, and each pair of slices forms a tile that is
    compared in one task. Tasks emit a spanning forest of their matches rather than every matching pair.
    """
    if not 0 <= max_distance <= FINGERPRINT_BITS - 2:
        raise ValueError(f"max_distance must be between 0 and {FINGERPRINT_BITS - 2}.")
    ship_package(fingerprints.sparkSession)
    num_blocks = max_distance + 2
    block_masks = [
        sum(1 << bit for bit in range(start_bit, FINGERPRINT_BITS, num_blocks))
        for start_bit in range(num_blocks)
    ]
    pair_masks = (
        np.array([a | b for a, b in combinations(block_masks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in pair_masks
    ]
    bucket_members = fingerprints.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    candidate_buckets = bucket_members.groupBy("bucket").count().filter("count > 1")
    tiles = (
        skew_join(
            bucket_members,
            candidate_buckets.selectExpr(
                "bucket", f"ceil(count / {slice_rows}) AS slices"
            ),
            ["bucket"],
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), slices) AS own",
            "explode(sequence(0, slices - 1)) AS other",
        )
        .filter("own != other OR slices = 1")
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "fingerprint",
        )
    )
    emit_edges = partial(_emit_tile_edges, max_distance=max_distance)
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
        .mapInArrow(emit_edges, "a bigint, b bigint")
    )


def fingerprints_of(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprints = np.zeros(len(texts), np.int64)
    for i, text in enumerate(to_utf8_bytes(texts)):
        if words := text.lower().split():
            width = min(shingle_words, len(words))
            shingles = map(b" ".join, zip(*[words[offset:] for offset in range(width)]))
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
            )
            bit_counts = (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.int32)
            )
            fingerprints[i] = np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[
                0
            ]
    return pa.array(fingerprints)


def find_close_pairs(
    fingerprints: np.ndarray, tile_ends: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs i < j < `tile_ends[i]` whose Hamming distance is at most `max_distance`.

    Each probe is compared with blocks of 64 fingerprints, one per lane of a word. Per-lane distances are
    kept in vertical counters, biased to overflow when the distance exceeds `max_distance`. A carry-save
    adder consumes two bit planes at a time, and a block is pruned once all its lanes have overflowed.
    """
    planes = _to_bit_planes(fingerprints)
    probes, blocks, active_lanes = _pair_probes_with_blocks(tile_ends)
    counter_bits = max(max_distance.bit_length(), 1)
    bias = 2**counter_bits - 1 - max_distance
    counters = np.array(
        [
            np.full_like(active_lanes, ALL_LANES_MASK if bias >> digit & 1 else 0)
            for digit in range(counter_bits)
        ]
    )
    for start_bit in range(0, FINGERPRINT_BITS, EARLY_EXIT_CHECK_INTERVAL):
        probe_values = fingerprints[probes]
        for bit in range(start_bit, start_bit + EARLY_EXIT_CHECK_INTERVAL, 2):
            x, y = (
                planes[plane][blocks] ^ (-(probe_values >> plane & 1)).view(np.uint64)
                for plane in (bit, bit + 1)
            )
            carry = x & y | counters[0] & (x ^ y)
            counters[0] ^= x ^ y
            for digit in range(1, counter_bits):
                counters[digit], carry = (
                    counters[digit] ^ carry,
                    counters[digit] & carry,
                )
            active_lanes &= ~carry
        remaining = np.flatnonzero(active_lanes)
        probes, blocks, active_lanes, counters = (
            probes[remaining],
            blocks[remaining],
            active_lanes[remaining],
            counters[:, remaining],
        )
    matches, lanes = np.nonzero(_unpack_bits(active_lanes))
    return probes[matches], blocks[matches] * NUM_LANES + lanes


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: lane l of `planes[bit][block]` holds that bit of fingerprint 64 * block + l."""
    by_block = _unpack_bits(
        np.pad(fingerprints, (0, -len(fingerprints) % NUM_LANES))
    ).reshape(-1, NUM_LANES, FINGERPRINT_BITS)
    by_plane = np.ascontiguousarray(by_block.transpose(2, 0, 1))
    return np.packbits(by_plane, axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def _pair_probes_with_blocks(
    tile_ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each position with the blocks holding later members of its tile, plus a lane mask of those members."""
    positions = np.arange(len(tile_ends))
    block_counts = (tile_ends - 1) // NUM_LANES - positions // NUM_LANES + 1
    probes = np.repeat(positions, block_counts)
    blocks = (
        probes // NUM_LANES
        + np.arange(len(probes))
        - np.repeat(np.cumsum(block_counts) - block_counts, block_counts)
    )
    low, high = (
        np.clip(bound - blocks * NUM_LANES, 0, NUM_LANES)
        for bound in (probes + 1, tile_ends[probes])
    )
    return probes, blocks, LOW_LANE_MASKS[high] & ~LOW_LANE_MASKS[low]


def _emit_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for tiles, fingerprints in _rebatch_by_tile(batches):
        pairs = find_close_pairs(
            fingerprints, np.searchsorted(tiles, tiles, side="right"), max_distance
        )
        roots = fingerprints[find_local_component_roots(len(fingerprints), *pairs)]
        is_non_root = roots != fingerprints
        yield pa.record_batch({"a": fingerprints[is_non_root], "b": roots[is_non_root]})


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted tile ids and fingerprints so that no tile spans two batches."""
    remainder = np.empty((2, 0), np.int64)
    for batch in batches:
        buffered = np.hstack(
            [remainder, [column.to_numpy() for column in batch.columns]]
        )
        complete_tiles, remainder = np.hsplit(
            buffered, [np.searchsorted(buffered[0], buffered[0, -1])]
        )
        yield complete_tiles
    yield remainder
