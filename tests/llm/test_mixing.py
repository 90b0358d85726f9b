from collections import Counter

import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows, table
from wardhouse.llm.mixing import mix_sources, compute_sampling_rates
from wardhouse.llm.text import word_count

SIZES_SCHEMA = "source string, size bigint"


def test_word_count_splits_only_on_ascii_whitespace(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 200_000]
    word_counts_df = table(spark, DOCUMENTS_SCHEMA, enumerate(texts)).select(
        "doc_id", word_count()
    )
    assert collect_sorted_rows(word_counts_df) == [
        (doc_id, len(split_words(text))) for doc_id, text in enumerate(texts)
    ]


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    # With sources in code-point order, the weights are 1, 2, 3, 1, 2. "a" hits its cap immediately;
    # "b" only does so after the excess is redistributed.
    sizes_df = table(
        spark,
        SIZES_SCHEMA,
        [
            ("Z", 500),
            ("Z", 300),
            ("a", 10),
            ("b", 150),
            ("é", 0),
            (None, 240),
            (None, None),
        ],
    )
    assert_same_rows(
        collect_sorted_rows(compute_sampling_rates(sizes_df, (1, 2, 3))),
        [
            ("Z", 800, 240.0, 0.3),
            ("a", 10, 30.0, 3.0),
            ("b", 150, 450.0, 3.0),
            ("é", 0, 0.0, 0.0),
            (None, 240, 480.0, 2.0),
        ],
    )


def test_sampling_rates_with_named_weights_and_unreachable_budget(spark):
    sizes_df = table(spark, SIZES_SCHEMA, [("web", 90), (None, 10), ("unnamed", 100)])
    rates_df = compute_sampling_rates(
        sizes_df, {"web": 1, None: 1}, budget=5, max_repeats=2
    )
    assert collect_sorted_rows(rates_df, "source", "rate") == [
        (None, 2.0),
        ("unnamed", 0.0),
        ("web", 2.0),
    ]
    with pytest.raises(ValueError, match="Weights"):
        compute_sampling_rates(sizes_df, [0])


def test_copy_counts_are_floor_or_ceil_of_rate_and_sources_are_near_target(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "'one two' AS text", "if(id < 4000, 'big', NULL) AS source"
    )
    mixed_rows = collect_sorted_rows(
        mix_sources(docs_df, {"big": 1, None: 3}), "source", "doc_id"
    )
    copy_counts = Counter(mixed_rows)
    assert {count for (source, _), count in copy_counts.items() if source} == {1}
    assert {copy_counts[None, doc_id] for doc_id in range(4000, 6000)} == {2, 3}
    assert Counter(source for source, _ in mixed_rows) == {
        "big": pytest.approx(1500, abs=100),
        None: pytest.approx(4500, abs=70),
    }
    assert mixed_rows == collect_sorted_rows(
        mix_sources(docs_df.repartition(5), {"big": 1, None: 3}), "source", "doc_id"
    )
    assert mixed_rows != collect_sorted_rows(
        mix_sources(docs_df, {"big": 1, None: 3}, seed=1), "source", "doc_id"
    )


def test_edge_case_and_duplicate_rows_are_copied_unchanged(spark):
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [(1, "a"), (1, "a"), (None, None), (2, "")])
    )
    mixed_df = mix_sources(docs_df, [1], budget=2)
    assert mixed_df.columns == docs_df.columns and collect_sorted_rows(
        mixed_df
    ) == collect_sorted_rows(docs_df.union(docs_df))
    assert_preserves_conflicting_columns(mixed_df)
