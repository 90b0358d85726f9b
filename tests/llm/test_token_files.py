from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import plan_of, collect_sorted_rows, table
from wardhouse.llm.token_files import ParquetLayout, TokenFiles
from wardhouse.llm.tokenizer import resolve_tokenizer_path

TOKENIZER = "word_bpe_49k.json"
ROWS = [
    (-5, "first"),
    *enumerate(EDGE_CASE_TEXTS),
    (9, "twice"),
    (9, "twice"),
    (10, generate_text(0, 30_000)),
]
ROWS += [(20 + 3 * n, generate_text(n, 60)) for n in range(600)] + [(None, "has no id")]


def write(spark, output_dir, rows, **options):
    documents = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows[::-1])
    ).repartition(3)
    return TokenFiles(spark, str(output_dir)).write(
        documents, resolve_tokenizer_path(TOKENIZER), end_id=2, **options
    )


def iter_column_chunks(files):
    for path in sorted(Path(files.path).glob("documents/*.parquet")):
        metadata = pq.read_metadata(path)
        for group in map(metadata.row_group, range(metadata.num_row_groups)):
            yield {
                column.path_in_schema.split(".")[0]: column
                for column in map(group.column, range(group.num_columns))
            }


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    layout = ParquetLayout(row_group_bytes=10_000, page_bytes=8192, page_documents=16)
    return write(
        spark, tmp_path_factory.mktemp("tokens"), ROWS, shards=3, layout=layout
    )


@pytest.fixture(scope="module")
def stream():
    return [
        token
        for _, text in ROWS
        for token in [*reference_token_ids(TOKENIZER, text), 2]
    ]


def test_files_contain_all_token_ids_in_document_order(spark, files, stream):
    documents = collect_sorted_rows(
        TokenFiles(spark, files.path).read(), "start", "doc_id", "n_tokens", "token_ids"
    )
    assert [doc_id for _, doc_id, _, _ in documents] == [doc_id for doc_id, _ in ROWS]
    assert all(
        stream[start : start + count] == ids for start, _, count, ids in documents
    )
    shards = [
        pq.read_table(path)["token_ids"].to_pylist()
        for path in sorted(Path(files.path).glob("documents/*.parquet"))
    ]
    assert (
        len(shards) == 3
        and [token for shard in shards for ids in shard for token in ids] == stream
    )


def test_encodings_row_groups_and_page_indexes_match_layout(files):
    row_groups = list(iter_column_chunks(files))
    assert len(row_groups) > 6
    assert all(
        "RLE_DICTIONARY" in group["token_ids"].encodings
        for group in row_groups
        if group["token_ids"].num_values > 1000
    )
    assert all(
        "DELTA_BINARY_PACKED" in group[name].encodings
        for group in row_groups
        for name in ("doc_id", "offset")
    )
    assert all(
        column.has_column_index and column.has_offset_index
        for group in row_groups
        for column in group.values()
    )


def test_write_supports_delta_encoding_and_rejects_existing_path(spark, tmp_path):
    files = write(
        spark, tmp_path, ROWS[-20:], shards=1, layout=ParquetLayout(dictionary=False)
    )
    assert all(
        "DELTA_BINARY_PACKED" in group["token_ids"].encodings
        for group in iter_column_chunks(files)
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write(spark, tmp_path, ROWS[:1])


def test_read_supports_column_pruning_and_predicate_pushdown(files):
    [scan] = [
        line
        for line in plan_of(
            files.read().filter("doc_id = 23").drop("token_ids")
        ).splitlines()
        if "offset#" in line and "Scan" in line
    ]
    assert "EqualTo(doc_id,23)" in scan and "token_ids" not in scan


@pytest.mark.parametrize(
    "start, stop",
    [(0, 1), (-4, 30), (1000, 1010), (50_000, 140_000), (7, 7), (150_000, 10**9)],
)
def test_read_span_crosses_document_and_shard_boundaries(files, stream, start, stop):
    segments = collect_sorted_rows(files.read_span(start, stop), "start", "token_ids")
    assert [token for _, ids in segments for token in ids] == stream[
        max(start, 0) : stop
    ]
    assert all(ids for _, ids in segments)
