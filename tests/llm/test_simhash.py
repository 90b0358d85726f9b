import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows, table
from wardhouse.llm import simhash
from wardhouse.llm.components import find_connected_components


def plain_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, has_edge):
    components = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return {node: component for component in components for node in component}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def generate_clustered_fingerprints(count, seed):
    """Generate fingerprints by random walks of bit flips, so many Hamming distances fall near any small radius."""
    rng, fingerprints = random.Random(seed), [0]
    for _ in range(count):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 4, 30]))
        )
        fingerprints.append(rng.choice(fingerprints[-8:]) ^ flip_mask)
    return np.array(sorted(set(fingerprints)), np.uint64).view(np.int64)


def test_fingerprints_match_reference_implementation():
    texts = [*EDGE_CASE_TEXTS, "a b c d", "x x x x x y", generate_text(1, 3000)]
    fingerprints = simhash.fingerprints_of(pa.array(texts), 3).to_pylist()
    assert [value % 2**64 for value in fingerprints] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("radius", range(8))
def test_bit_sliced_comparison_matches_brute_force_within_each_tile(radius):
    fingerprints = generate_clustered_fingerprints(400, radius)
    tiles = np.searchsorted(
        [1, 3, 64, 65, 300], np.arange(len(fingerprints)), side="right"
    )
    actual = simhash.find_close_pairs(
        fingerprints, np.searchsorted(tiles, tiles, side="right"), radius
    )
    values = fingerprints.tolist()
    pairs = [
        (i, j)
        for i in range(len(values))
        for j in range(i + 1, len(values))
        if tiles[i] == tiles[j]
    ]
    assert list(zip(*actual)) == [
        (i, j) for i, j in pairs if hamming_distance(values[i], values[j]) <= radius
    ]


@pytest.mark.parametrize("radius, slice_rows", [(2, 2048), (3, 3)])
def test_edges_yield_same_components_as_all_pairs_for_any_slice_size(
    spark, radius, slice_rows
):
    fingerprints = generate_clustered_fingerprints(300, 7).tolist()
    edges = set(
        collect_sorted_rows(
            simhash.build_fingerprint_edges(
                table(spark, "fingerprint bigint", zip(fingerprints)),
                radius,
                slice_rows,
            )
        )
    )
    components = reference_components(
        fingerprints, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert components == reference_components(
        fingerprints, lambda a, b: hamming_distance(a, b) <= radius
    )


def test_connected_components_handle_shuffled_chain_star_and_duplicate_edges(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(100, 200)],
        (30, 31),
        (31, 30),
        (40, 40),
    ]
    expected = (
        [(node, -20) for node in range(-19, 20)]
        + [(31, 30)]
        + [(node, 100) for node in [*range(101, 200), 500]]
    )
    assert (
        collect_sorted_rows(
            find_connected_components(table(spark, "a bigint, b bigint", edges))
        )
        == expected
    )


@pytest.fixture(scope="module")
def corpus():
    originals = [generate_text(seed, 600).split() for seed in range(4)]
    edited = [
        " ".join([*words[:i], "CHANGED", *words[i + 1 :]])
        for words in originals
        for i in range(0, 600, 50)
    ]
    texts = [*edited, *EDGE_CASE_TEXTS, "ONE", generate_text(9, 40_000)]
    return [
        *enumerate(texts),
        (0, texts[0]),
        (1, "the same id again"),
        (None, "one"),
        (None, "has no id"),
    ]


def test_near_duplicate_groups_match_brute_force_on_edge_case_rows(spark, corpus):
    fingerprints = [plain_fingerprint(text) for _, text in corpus]
    groups = reference_components(
        range(len(corpus)),
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 2,
    )
    min_doc_ids = [
        min({corpus[other][0] for other in groups[row]} - {None}, default=None)
        for row in range(len(corpus))
    ]
    result_df = simhash.find_near_duplicate_groups(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, corpus))
    )
    unsigned_rows = [
        (doc_id, value % 2**64, component_id)
        for doc_id, value, component_id in collect_sorted_rows(
            result_df, "doc_id", "fingerprint", "component_id"
        )
    ]
    assert sort_rows(unsigned_rows) == sort_rows(
        zip([doc_id for doc_id, _ in corpus], fingerprints, min_doc_ids)
    )
    assert any(
        len({fingerprints[row] for row in group}) > 1 for group in groups.values()
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b", "en", "y"),
        (5, "a b", "en", "x"),
        (7, "A  B"),
        (None, "a b"),
        (None, "c"),
        (None, "c"),
        (9, None),
        (8, ""),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    ).cache()
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "source") == [
        (None, "c", None),
        (5, "a b", "x"),
        (8, "", None),
    ]
    assert_preserves_conflicting_columns(deduplicated_df)


def test_dense_bucket_yields_spanning_forest_instead_of_all_pairs(spark):
    fingerprints_df = spark.range(1024).select(col("id").alias("fingerprint"))
    assert simhash.build_fingerprint_edges(fingerprints_df, 2, 2048).count() < 6 * 1024
