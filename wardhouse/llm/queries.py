"""Named queries that take `(spark, data_dir)` and run an operator on a full table with production settings."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    percentile_approx,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardhouse.llm import bpe, chat, language, line_dedup, mixing, ppm, simhash
from wardhouse.llm.exact_dedup import DedupSnapshot, mark_duplicates
from wardhouse.llm.neighbours import ForestIndex
from wardhouse.llm.tasks import chunks, make_chunked_udf, ship_package
from wardhouse.llm.text import word_count
from wardhouse.llm.token_files import TokenFiles
from wardhouse.llm.tokenizer import resolve_tokenizer_path
from wardhouse.session import materialize, create_scratch_path

CORPUS_TOKENIZER = "word_bpe_49k.json"
# Chat formatting needs a tokenizer that preserves case and whitespace.
CHAT_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)
WINDOWS_PER_CHUNK = 256

CONVERSATION_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(4)
    )
    model = language.train_language_model(documents.where("NOT held_out"))
    return language.identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, allowing for one edited word."""
    cleaned = line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        "lines_removed",
        line_dedup.all_words_removed().alias("emptied"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    documents = read_table(spark, data_dir, "documents")
    sizes = materialize(
        documents.select(
            "doc_id", "source", word_count().alias("size"), mixing.draw().alias("draw")
        )
    )
    mixed = mixing.with_copy_counts(
        sizes,
        mixing.compute_sampling_rates(sizes, SOURCE_WEIGHTS, budget=1.0, max_repeats=3),
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    token_files = TokenFiles(spark, create_scratch_path(spark, "tokens"))
    token_files.write(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(CORPUS_TOKENIZER),
        end_id=EOS_TOKEN_ID,
    )
    checksum_udf = make_chunked_udf(spark, _compute_checksums, "bigint")
    return token_files.read().select(
        "doc_id", "start", "n_tokens", checksum_udf("token_ids").alias("ids_crc32")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return ForestIndex.build(vectors).search(vectors.where("vec_id % 20 = 0"), 20)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_documents(
        documents, resolve_tokenizer_path(CORPUS_TOKENIZER), decode=True
    )
    return encoded.select("doc_id", *token_digest_columns())


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under byte and word models, holding out a seventh from training."""
    return ppm.score_documents(
        read_table(spark, data_dir, "documents"), _is_held_out(7)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the latest document with identical text and the size of the duplicate group.

    Simulates incremental ingestion with two batches: the older half of the ids, then the remaining rows.
    """
    documents = read_table(spark, data_dir, "documents")
    median_id = documents.agg(percentile_approx("doc_id", 0.5)).first()[0]
    is_older = col("doc_id").isNotNull() & (col("doc_id") <= (median_id or 0))
    snapshots: list[DedupSnapshot] = []
    for batch in (documents.where(is_older), documents.where(~is_older)):
        snapshots.append(
            DedupSnapshot(spark, create_scratch_path(spark, "snapshot")).write(
                batch, snapshots
            )
        )
    return (
        mark_duplicates(documents, snapshots)
        .withColumn("text_sha256", lower(F.hex("digest")))
        .drop("digest")
    )


def token_digest_columns() -> list[Column]:
    """Return columns for the token count and the SHA-256 of `token_ids` (space-separated decimals) and `decoded`."""
    return [
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def compute_conversation_digests(sections: chat.FormattedSections) -> DataFrame:
    """Parse chat windows and return counts and SHA-256 digests of each conversation's turns and loss targets.

    Single-section conversations are processed without a shuffle. Multi-section conversations are
    repartitioned and sorted, because the digest requires one task to stream their sections in order.
    """
    ship_package(sections.whole.sparkSession)
    pruned_windows = transform(
        "windows", lambda window: window.dropFields("token_ids", "loss_mask")
    )
    single_section_df, multi_section_df = (
        df.withColumn("windows", pruned_windows) for df in sections
    )
    sorted_df = multi_section_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section"
    )
    schema = from_arrow_schema(CONVERSATION_DIGESTS_SCHEMA)
    return sorted_df.mapInArrow(_compute_digest_batches, schema).unionByName(
        single_section_df.mapInArrow(_compute_digest_batches, schema)
    )


def _is_held_out(num_folds: int) -> Column:
    """Flag the rows whose id hashes to the held-out fold. Rows with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def _compute_checksums(ids: pa.ListArray) -> pa.Array:
    ids_per_document = np.split(
        ids.flatten().to_numpy().astype("<u4"), np.cumsum(ids.value_lengths())[:-1]
    )
    return pa.array(map(zlib.crc32, ids_per_document), pa.int64())


def _compute_digest_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sub_batches = (
        batch[chunk]
        for batch in batches
        for chunk in chunks(batch["windows"], WINDOWS_PER_CHUNK)
    )
    sections = (
        section for sub_batch in sub_batches for section in sub_batch.to_pylist()
    )
    digests = (
        _digest(*conversation)
        for conversation in groupby(sections, key=lambda section: section["conv_id"])
    )
    while rows := list(islice(digests, 4096)):
        yield pa.RecordBatch.from_pylist(rows, CONVERSATION_DIGESTS_SCHEMA)


def _digest(conv_id: int | None, sections: Iterator[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in chain.from_iterable(section["windows"] for section in sections):
        counts["n_windows"] += 1
        counts["formatted_chars"] += len(window["text"])
        for role, text in islice(
            chat.parse_window(window["text"]), window["repeated_turns"], None
        ):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in window["loss_spans"]:
            target = chat.unescape(window["text"][span["start"] : span["stop"]])
            counts["loss_chars"] += len(target)
            loss_hash.update(target.encode())
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
