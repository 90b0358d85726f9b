"""Tests for the named queries and the pipeline on sample tables, edge-case rows and empty tables."""

import struct
import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from itertools import accumulate, groupby

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    reference_token_ids,
    library_tokenizer,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_simhash import plain_fingerprint
from tests.support import (
    arrow_table,
    assert_matches_sql,
    data_dir,
    connect_duckdb,
    collect_sorted_rows,
    table,
)
from wardhouse.llm import queries, queries_sql
from wardhouse.llm.chat import format_sections
from wardhouse.llm.tokenizer import resolve_tokenizer_path
from wardhouse.session import materialize


def chat_digests(spark, folder):
    turns = queries.read_table(spark, folder, "conversations")
    return queries.compute_conversation_digests(
        format_sections(turns, resolve_tokenizer_path(queries.CHAT_TOKENIZER))
    )


QUERIES = [
    corpus_pipeline.run,
    queries.simhash_groups,
    queries.language_id,
    queries.deduplicated_lines,
    queries.source_mix,
    queries.token_file_index,
    queries.nearest_neighbours,
    queries.bpe_round_trip,
    queries.ppm_scores,
    queries.exact_duplicates,
    chat_digests,
]


def run_all_queries(spark, folder):
    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(
            zip(
                QUERIES,
                pool.map(
                    lambda query: query(spark.newSession(), str(folder)).toArrow(),
                    QUERIES,
                ),
            )
        )


def digest(text):
    return sha256(text.encode()).hexdigest()


def read_sample_table(name):
    return pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet")


def values(result, *columns):
    return sorted(zip(*[result[name].to_pylist() for name in columns]))


@pytest.fixture(scope="module")
def results(spark):
    return run_all_queries(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def texts():
    return dict(values(read_sample_table("documents"), "doc_id", "text"))


def test_fingerprints_are_sixteen_hex_digits(results, texts):
    expected = [
        (doc_id, f"{plain_fingerprint(text):016x}") for doc_id, text in texts.items()
    ]
    assert values(results[queries.simhash_groups], "doc_id", "fingerprint") == expected


def test_language_id_accuracy_on_held_out_documents(results):
    labels = dict(values(read_sample_table("documents"), "doc_id", "lang"))
    actual = values(results[queries.language_id], "doc_id", "held_out", "lang_pred")
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels
    ]
    assert (
        np.mean(
            [
                labels[doc_id] == predicted
                for doc_id, held_out, predicted in actual
                if held_out
            ]
        )
        >= 0.95
    )


def test_line_dedup_removes_duplicate_lines(results, texts):
    cleaned = values(results[queries.deduplicated_lines], "doc_id", "text")
    lines = [
        line for _, text in cleaned for line in text.split("\n") if split_words(line)
    ]
    assert len(cleaned) == len(texts) and len(lines) == len(set(lines))
    assert len(lines) > 0.9 * len(
        {line for text in texts.values() for line in text.split("\n")}
    )


def test_source_mix_targets_sum_to_word_count_and_upsampling_is_capped_at_three(
    results, texts
):
    mixed = results[queries.source_mix]
    assert values(mixed, "doc_id", "size") == [
        (doc_id, len(split_words(text))) for doc_id, text in texts.items()
    ]
    assert sum(dict(values(mixed, "source", "target")).values()) == pytest.approx(
        sum(mixed["size"].to_pylist())
    )
    assert all(
        sampled in (0, size, 2 * size, 3 * size)
        for size, sampled in values(mixed, "size", "taken")
    )


def test_token_digests_and_file_index_match_reference_tokenizer(results, texts):
    ids_per_doc = [
        reference_token_ids(queries.CORPUS_TOKENIZER, text) for text in texts.values()
    ]
    decoded = library_tokenizer(queries.CORPUS_TOKENIZER).decode_batch(
        ids_per_doc, skip_special_tokens=False
    )
    digests = zip(
        texts,
        map(len, ids_per_doc),
        [digest(" ".join(map(str, ids))) for ids in ids_per_doc],
        map(digest, decoded),
    )
    assert values(
        results[queries.bpe_round_trip],
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == list(digests)
    sizes = [len(ids) + 1 for ids in ids_per_doc]
    checksums = [
        zlib.crc32(struct.pack(f"<{len(ids) + 1}I", *ids, 2)) for ids in ids_per_doc
    ]
    index = zip(texts, accumulate(sizes, initial=0), sizes, checksums)
    assert values(
        results[queries.token_file_index], "doc_id", "start", "n_tokens", "ids_crc32"
    ) == list(index)


def test_nearest_neighbours_meet_recall_target(results):
    ids, vectors = map(
        np.array, zip(*values(read_sample_table("embeddings"), "vec_id", "embedding"))
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (ids[row], other)
        for row in np.flatnonzero(ids % 20 == 0)
        for other in ids[np.argsort(-scores[row])[:20]]
    }
    actual = values(results[queries.nearest_neighbours], "query_id", "vec_id")
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_ppm_model_trains_on_six_sevenths_of_documents(results, texts):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    train_tokens = sum(
        len(split_words(text)) + 1
        for doc_id, text in texts.items()
        if not held_out[doc_id]
    )
    actual = values(results[queries.ppm_scores], "doc_id", "held_out", "train_tokens")
    assert actual == [(doc_id, held_out[doc_id], train_tokens) for doc_id in texts]


def test_exact_duplicates_match_reference_sql(results):
    connection = connect_duckdb(data_dir("sf0.001"))
    assert (
        assert_matches_sql(
            results[queries.exact_duplicates], connection, queries_sql.EXACT_DUPLICATES
        )
        == []
    )


def test_conversations_round_trip_through_windows(results):
    expected = []
    for conv_id, rows in groupby(
        values(read_sample_table("conversations"), "conv_id", "turn", "role", "text"),
        lambda row: row[0],
    ):
        turns = [row[2:] for row in rows]
        targets = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                digest("".join(f"{r}\n{t}\n" for r, t in turns)),
                len(targets),
                digest(targets),
            )
        )
    assert (
        values(
            results[chat_digests],
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
        )
        == expected
    )


def test_empty_tables_return_no_rows_with_same_columns(spark, tmp_path, results):
    for name in ("documents", "embeddings", "conversations"):
        pq.write_table(
            read_sample_table(name).slice(0, 0), tmp_path / f"{name}.parquet"
        )
    for query, result in run_all_queries(spark, tmp_path).items():
        assert (len(result), result.schema.names) == (0, results[query].schema.names)


def test_each_pipeline_stage_takes_effect_and_preserves_clean_documents(
    spark, tmp_path
):
    clean = [
        (
            n,
            f"{generate_text(n, 700)}\n{generate_text(50 + n, 9)}",
            "aa",
            "small" if n == 0 else "large",
        )
        for n in range(8)
    ]
    with_footer = (
        10,
        f"{generate_text(10, 60)}\n{generate_text(50, 9)} edited",
        None,
        "large",
    )
    rewrapped = (11, clean[1][1].replace("\n", " ").upper(), "aa", "large")
    edge_cases = [
        (20 + n, text, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS[:3], "12 345", "xqj vvx jjq"])
    ]
    rows = [
        *clean,
        clean[2],
        with_footer,
        rewrapped,
        (12, *clean[3][1:]),
        (None, generate_text(13, 80), "aa", "large"),
        *edge_cases,
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)).selectExpr(
        "*", "'own' AS lines_removed"
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(collect_sorted_rows(docs, "doc_id", "text", "n_chars"))
    after_language_id, after_line_dedup, after_near_dedup, after_mix = (
        [row[0] for row in output] for output in stage_outputs
    )
    assert after_language_id == [None, 0, 1, 2, 2, 3, 4, 5, 6, 7, 10, 11, 12]
    assert after_line_dedup == after_language_id[:-1] and after_near_dedup == [
        None,
        *range(8),
        10,
    ]
    assert stage_outputs[2][1:] == [
        (doc_id, text, len(text))
        for doc_id, text, *_ in [*clean, (10, generate_text(10, 60))]
    ]
    assert after_mix.count(0) == 3 and len(set(after_mix)) < len(after_near_dedup)

    pq.write_table(arrow_table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet")
    expected = [
        (doc_id, reference_token_ids(queries.CORPUS_TOKENIZER, text))
        for doc_id, text, _ in stage_outputs[-1]
    ]
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "token_ids"
        )
        == expected
    )


@pytest.mark.parametrize(
    "stage, expected",
    [
        ("language_id", [None, 3, 3, 4]),
        ("line_dedup", [1, 2, 3, 3, 4]),
        ("simhash_near_dedup", [1, 3, 4]),
        ("source_mix", [None, 1, 2, 3, 3, 4]),
        ("bpe_encoding", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, stage, expected):
    rows = [
        (1, None),
        (2, ""),
        *[(3, generate_text(3, 9), "aa")] * 2,
        (None, generate_text(3, 9)),
        (4, generate_text(4, 20_000), "aa"),
    ]
    result = dict(corpus_pipeline.STAGES)[stage](
        spark, with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)), ""
    )
    assert [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")] == expected
