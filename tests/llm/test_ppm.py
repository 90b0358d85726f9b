import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows, table
from wardhouse.llm import ppm

COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
)


def to_padded_bytes(text, order):
    return b"\xff" * order + " ".join(split_words(ascii_lower(text))).encode() + b"\xff"


def reference_score(context_counts, text, order):
    """Score `text` with textbook PPMC, backing off from the longest context with an explicit exclusion set."""
    data, log_prob = to_padded_bytes(text, order), 0.0
    for pos in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            counts = {
                byte: count
                for byte, count in context_counts[data[pos - length : pos]].items()
                if byte not in excluded
            }
            if counts:
                log_prob += math.log10(
                    counts.get(data[pos], len(counts))
                    / (sum(counts.values()) + len(counts))
                )
            if data[pos] in counts:
                break
            excluded |= counts.keys()
        else:
            log_prob -= math.log10(256 - len(excluded))
    return log_prob


def reference_document_scores(rows, is_held_out, order):
    context_counts = defaultdict(Counter)
    word_counts = Counter()
    for text in (text for doc_id, text in rows if not is_held_out(doc_id)):
        word_counts.update([*split_words(ascii_lower(text)), None])
        data = to_padded_bytes(text, order)
        for pos in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[pos - length : pos]][data[pos]] += 1
    train_tokens = word_counts.total()
    for doc_id, text in rows:
        counts = [word_counts[word] for word in [*split_words(ascii_lower(text)), None]]
        base_score = sum(
            math.log10((count + 1) / (train_tokens + len(word_counts) + 1))
            for count in counts
        )
        yield doc_id, is_held_out(doc_id), len(counts), sum(
            map(bool, counts)
        ), train_tokens, base_score, reference_score(context_counts, text, order)


@pytest.mark.parametrize("order", [2, 4, 6])
def test_scores_match_reference_model_on_edge_case_rows(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " padded  text ",
        *[generate_text(n, 40, "ab"[n % 2] * 2) for n in range(20)],
        generate_text(1, 30, "dd"),
    ]
    rows = [
        *enumerate(texts),
        (4, texts[4]),
        (None, "has no id"),
        (300, "Never seen: ☃"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows)
    ).repartition(3)
    scored_df = ppm.score_documents(docs_df, col("doc_id") % 3 == 0, order=order)
    expected = reference_document_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0, order
    )
    assert_same_rows(collect_sorted_rows(scored_df, *COLUMNS), list(expected))


def test_long_text_scores_are_independent_of_block_size(spark):
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, (generate_text(n, 2000) + " ") * 90) for n in range(3)],
    ).coalesce(1)
    single_block_df, multi_block_df = (
        ppm.score_documents(docs_df, col("doc_id") == 0, block_bytes=size)
        for size in (1 << 30, 1)
    )
    assert_same_rows(
        collect_sorted_rows(single_block_df), collect_sorted_rows(multi_block_df)
    )
    assert (
        collect_sorted_rows(single_block_df, "n_tokens", "train_tokens")
        == [(180_001, 360_002)] * 3
    )


@pytest.mark.parametrize("alphabet", [3, 256])
def test_next_byte_probabilities_sum_to_one_for_any_context(alphabet):
    rng = np.random.default_rng(0)
    ngrams = rng.integers(alphabet, size=(5000, 4)) @ 256 ** np.arange(4)
    levels = ppm.extend_trie([], ngrams, rng.integers(3, size=5000), 3)
    for context in [*ngrams[:5] // 256, 0xABCDEF]:
        assert (
            10 ** ppm.compute_log_probabilities(levels, context * 256 + np.arange(256))
        ).sum() == pytest.approx(1)


def test_held_out_text_has_fewer_bits_per_byte_than_reversed_or_foreign_text(spark):
    held_out_text = generate_text(99, 200)
    rows = [
        *[(n, generate_text(n, 200)) for n in range(20)],
        (-1, held_out_text),
        (-2, held_out_text[::-1]),
        (-3, generate_text(99, 200, "cc")),
    ]
    scored_df = ppm.score_documents(
        table(spark, DOCUMENTS_SCHEMA, rows), col("doc_id") < 0
    )
    bits_per_byte = dict(collect_sorted_rows(scored_df, "doc_id", "bits_per_byte"))
    assert bits_per_byte[-1] < 2 and min(bits_per_byte[-2], bits_per_byte[-3]) > 4


def test_byte_distribution_is_uniform_without_training_rows(spark):
    scored_df = ppm.score_documents(
        table(spark, DOCUMENTS_SCHEMA, [(1, "ab c")]), lit(True)
    )
    assert_same_rows(
        collect_sorted_rows(scored_df),
        [(1, True, 3, 0, 0, 0.0, -5 * math.log10(256), 8.0)],
    )
