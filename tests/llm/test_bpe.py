from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    reference_token_ids,
    library_tokenizer,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows, table
from wardhouse.llm.bpe import (
    EncodedSegment,
    decode_documents,
    encode_documents,
    merge_segments,
    split_into_leaves,
)
from wardhouse.llm.tokenizer import Codec, resolve_tokenizer_path

WORD_BPE, BYTE_BPE = TOKENIZERS = ("word_bpe_49k.json", "byte_bpe_50k.json")

# Synthetic fragments whose tokenization depends on the adjacent text.
FRAGMENTS = [
    "a",
    "ab",
    "the",
    " ",
    "\n",
    "\v",
    " ",
    "'s",
    "'",
    "!",
    "<|endoftext|>",
    "<|",
    "7",
    "é",
    "̣",
]
FRAGMENTS += ["́", "İ", "Σ", "ᄀ", "ᅡ", "数", "📦", "=", "\x1c", "\0"]
REPEATED_FRAGMENTS = st.builds(
    str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 41, 301])
)
TEXTS = st.lists(REPEATED_FRAGMENTS, max_size=25).map("".join)
HYPOTHESIS_SETTINGS = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)


@lru_cache
def codec_of(name):
    return Codec(Path(resolve_tokenizer_path(name)).read_bytes())


def encode_with_merge_tree(text, leaf_chars, encode):
    return merge_segments(
        [
            EncodedSegment(leaf, encode(leaf))
            for leaf in split_into_leaves(text, leaf_chars)
        ],
        encode,
    )


@pytest.mark.parametrize("name", TOKENIZERS)
@HYPOTHESIS_SETTINGS
@given(TEXTS, st.sampled_from([40, 150, 400]))
def test_merged_leaves_match_full_text_encoding(name, text, leaf_chars):
    merged = encode_with_merge_tree(text, leaf_chars, codec_of(name).encode_one)
    assert (merged.text, merged.ids.tolist()) == (text, reference_token_ids(name, text))


@pytest.mark.parametrize("name", TOKENIZERS)
@pytest.mark.parametrize(
    "text",
    [
        "a" * 5001,
        "ab" * 2501,
        "x" + " " * 3000 + "y",
        generate_text(1, 900).replace(" ", ""),
    ],
    ids=len,
)
def test_merge_is_exact_without_word_boundaries(name, text):
    assert encode_with_merge_tree(
        text, 500, codec_of(name).encode_one
    ).ids.tolist() == reference_token_ids(name, text)


def test_merge_reencodes_only_small_windows_for_typical_text():
    text = generate_text(1, 20_000)
    encoded_lengths = []

    def encode_and_record(segment):
        encoded_lengths.append(len(segment))
        return codec_of(WORD_BPE).encode_one(segment)

    encode_with_merge_tree(text, 20_000, encode_and_record)
    assert max(encoded_lengths) <= 20_000 and sum(encoded_lengths) < 1.05 * len(text)


@pytest.mark.parametrize("name", TOKENIZERS)
@HYPOTHESIS_SETTINGS
@given(st.lists(st.none() | TEXTS | st.text(), min_size=2, max_size=4))
def test_array_encode_and_decode_match_library_tokenizer(name, texts):
    ids = codec_of(name).encode(pa.array(texts, pa.string())[1:])
    assert ids.to_pylist() == [reference_token_ids(name, text) for text in texts[1:]]
    decoded = library_tokenizer(name).decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )
    assert codec_of(name).decode(ids[1:]).to_pylist() == decoded[1:]


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr("wardhouse.llm.tokenizer.MEMO_BYTES", 2000)
    codec = Codec(Path(resolve_tokenizer_path(WORD_BPE)).read_bytes())
    for text in (generate_text(seed, 300) for seed in range(5)):
        assert codec.encode(pa.array([text])).to_pylist() == [
            reference_token_ids(WORD_BPE, text)
        ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_edge_case_long_and_duplicate_documents_match_library_tokenizer(spark, name):
    long_text = generate_text(1, 8000, "bb")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "é" * 999, "z" * 2500]),
        (None, long_text),
        (20, long_text),
        (20, long_text),
    ]
    docs_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)).selectExpr(
        "*", "0 AS token_ids", "0 AS decoded"
    )
    encoded_df = encode_documents(
        docs_df, resolve_tokenizer_path(name), leaf_chars=1000, decode=True
    )
    ids = [reference_token_ids(name, text) for _, text in rows]
    decoded = library_tokenizer(name).decode_batch(ids, skip_special_tokens=False)
    assert collect_sorted_rows(
        encoded_df, "doc_id", "token_ids", "decoded"
    ) == sort_rows(zip([row[0] for row in rows], ids, decoded))
    assert_preserves_conflicting_columns(encoded_df)


def test_byte_level_encoding_round_trips(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 500, "dd")]
    encoded_df = encode_documents(
        table(spark, DOCUMENTS_SCHEMA, enumerate(texts)),
        resolve_tokenizer_path(BYTE_BPE),
        leaf_chars=300,
    )
    token_ids_df = encoded_df.select("doc_id", "token_ids").unionByName(
        table(spark, "doc_id bigint, token_ids array<int>", [(99, None)])
    )
    decoded = collect_sorted_rows(
        decode_documents(token_ids_df, resolve_tokenizer_path(BYTE_BPE)),
        "doc_id",
        "decoded",
    )
    assert decoded == [*enumerate(text or "" for text in texts), (99, "")]
