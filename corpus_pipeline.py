"""Five-stage pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve their input columns, regardless of column names. Texts are never truncated, and every stage returns
an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from wardhouse.functions.text import quoted
from wardhouse.llm import bpe, language, line_dedup, mixing, simhash
from wardhouse.llm.queries import (
    CORPUS_TOKENIZER,
    SOURCE_WEIGHTS,
    read_table,
    token_digest_columns,
)
from wardhouse.llm.tasks import materialize_and_clean_shuffle
from wardhouse.llm.tokenizer import resolve_tokenizer_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents whose text matches none of the languages labelled in the corpus.

    Null texts and texts without letters are dropped. Individual documents do not need a label, but if
    no document has one, the result is empty.
    """
    return language.filter_by_language(docs, language.train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across the corpus, drop documents left empty as a result, and update `n_chars`.

    The first occurrence of each line is kept. Null and blank texts are unchanged. Null ids sort last, and
    duplicate rows are treated as one document.
    """
    deduped_df = line_dedup.remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
    )
    updated_columns = {"text": col("text"), "n_chars": length("text")}
    columns = [
        updated_columns.get(field.name, col(f"row.{quoted(field.name)}"))
        .cast(field.dataType)
        .alias(field.name)
        for field in docs.schema
    ]
    return deduped_df.filter(~line_dedup.all_words_removed()).select(columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of documents with similar SimHash fingerprints.

    Null texts and texts without words form one group, null ids sort last, and duplicate rows collapse to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of the word count.

    Copies keep the original id. A null source is treated as a separate source, a null text has zero words,
    and duplicate rows are counted individually.
    """
    return mixing.mix_sources(docs, SOURCE_WEIGHTS, budget=1.0, max_repeats=3)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its token ids, token count, and digests of the ids and the decoded text.

    A null or empty text produces no token ids. Duplicate rows each produce an output row.
    """
    encoded_df = bpe.encode_documents(
        docs.select("doc_id", "source", "text"),
        resolve_tokenizer_path(CORPUS_TOKENIZER),
        decode=True,
    )
    return encoded_df.select("doc_id", *token_digest_columns(), "source", "token_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs
