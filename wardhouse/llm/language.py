"""Language identification using bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters share their hash functions and are
interleaved, one bit per language, so a single lookup returns a bitmask of all languages that contain
an n-gram. The prediction is the language with the most hits after correcting for false positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    desc,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from wardhouse.llm.tasks import make_chunked_udf, map_chunks
from wardhouse.llm.text import pack_byte_ngrams, flatten_to_bytes
from wardhouse.operators.keyed import get_unique_column_name
from wardhouse.session import materialize

UNDETERMINED_LANGUAGE = "und"
SLOT_BITS = 21
NUM_PROBES = 3
# Minimum frequency of an n-gram within a language, which bounds the fill ratio of its filter.
MIN_FREQUENCY = 2.0**-18
# Filters take 256 KB per language, so this caps the model, which is collected and broadcast, at 64 MB.
MAX_LANGUAGES = 256

SPACE_BYTE = ord(" ")
# Non-letter ASCII bytes are treated as word separators.
LETTER_LOOKUP_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else SPACE_BYTE for byte in range(256)],
    np.uint8,
)
MASK_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageModel:
    """Bit-sliced Bloom filters for `languages`, which are ordered from most to least common.

    Bit b of `filters[plane][slot]` belongs to `languages[8 * plane + b]`.
    """

    languages: tuple[str, ...]
    gram_lengths: tuple[int, ...]
    filters: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def from_words(
        cls,
        words: np.ndarray,
        languages: tuple[str, ...],
        gram_lengths: tuple[int, ...],
    ) -> LanguageModel:
        """Build a bit-sliced model from standard Bloom filters, given as one row of 64-bit words per language."""
        filters = np.zeros((-(-len(words) // 8), 2**SLOT_BITS), np.uint8)
        fill_ratios = np.zeros(len(words))
        for lang_index, lang_words in enumerate(words):
            bits = np.unpackbits(lang_words.view(np.uint8), bitorder="little")
            filters[lang_index // 8] |= bits << lang_index % 8
            fill_ratios[lang_index] = bits.mean()
        return cls(languages, gram_lengths, filters, fill_ratios**NUM_PROBES)

    def predict(self, texts: pa.Array, together: Sequence[str] = ()) -> pa.StructArray:
        """Return `lang_pred` and `score`. A prediction in `together` is scored on those languages' pooled n-grams."""
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        labels = np.array([*self.languages, UNDETERMINED_LANGUAGE])
        is_pooled = np.array(
            [language in together for language in self.languages], bool
        )
        lang_hit_rates, pooled_hit_rates = self._contained_shares(texts, is_pooled)
        hit_rates = np.column_stack([lang_hit_rates, np.zeros(len(texts))])
        best = np.where(has_letter, hit_rates.argmax(axis=1), len(self.languages))
        scores = np.where(
            np.append(is_pooled, False)[best],
            pooled_hit_rates,
            hit_rates[np.arange(len(texts)), best],
        )
        return pa.StructArray.from_arrays(
            [pa.array(labels[best]), pa.array(scores)], ["lang_pred", "score"]
        )

    def _contained_shares(
        self, texts: pa.Array, is_pooled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the fraction of each text's n-grams found in each language, and in any pooled language."""
        pooled_masks = np.packbits(is_pooled, bitorder="little")
        hits = np.zeros((len(texts), len(self.filters), 8))
        totals, pooled_hits = np.zeros((2, len(texts)))
        for rows, ngrams in _extract_ngrams(texts, self.gram_lengths):
            totals += np.bincount(rows, minlength=len(texts))
            slots, in_pool = _bloom_filter_slots(ngrams), np.zeros(
                len(ngrams), np.uint8
            )
            for plane, table in enumerate(self.filters):
                masks = np.bitwise_and.reduce([table[probe] for probe in slots])
                mask_counts = np.bincount(
                    rows * 256 + masks, minlength=256 * len(texts)
                )
                hits[:, plane] += mask_counts.reshape(-1, 256) @ MASK_BITS
                in_pool |= masks & pooled_masks[plane]
            pooled_hits += np.bincount(rows[in_pool != 0], minlength=len(texts))
        counts = np.column_stack(
            [hits.reshape(len(texts), -1)[:, : len(self.languages)], pooled_hits]
        )
        fp_rates = np.append(
            self.false_positive_rates,
            1 - np.prod(1 - self.false_positive_rates[is_pooled]),
        )
        hit_rates = np.clip(
            (counts / np.maximum(totals, 1)[:, None] - fp_rates) / (1 - fp_rates), 0, 1
        )
        return hit_rates[:, :-1], hit_rates[:, -1]


def train_language_model(
    labelled_df: DataFrame,
    *,
    sample_documents: int = 4000,
    gram_lengths: Sequence[int] = (3, 4, 5),
    min_relative_frequency: float = 0.2,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, ignoring rows with a null in either.

    Each language is fitted on up to roughly `sample_documents` distinct texts, sampled by hash.
    A language keeps an n-gram only if its frequency is at least `min_relative_frequency` times the
    highest frequency in any language, so that label noise and shared boilerplate don't pollute the filters.
    """
    lang_counts = (
        labelled_df.groupBy("lang")
        .count()
        .dropna()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
    labels = lit([language for language, _ in lang_counts]).cast("array<string>")
    counts = lit([count for _, count in lang_counts]).cast("array<bigint>")
    indexed_df = labelled_df.select(
        "text", (array_position(labels, col("lang")) - 1).alias("language")
    ).dropna()
    sample_df = indexed_df.filter(
        pmod(xxhash64("text"), counts[col("language")]) < sample_documents
    ).distinct()
    set_bits = _build_bloom_filter_words(
        _select_frequent_ngrams(sample_df, gram_lengths, min_relative_frequency)
    ).toArrow()
    lang_indices, row_indices = np.unique(
        set_bits["language"].to_numpy(), return_inverse=True
    )
    words = np.zeros((len(lang_indices), 2**SLOT_BITS // 64), "<i8")
    words[row_indices, set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy()
    return LanguageModel.from_words(
        words, tuple(lang_counts[i].lang for i in lang_indices), tuple(gram_lengths)
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, *, together: Sequence[str] = ()
) -> DataFrame:
    """Add `lang_pred` and `score`, the fraction of the full text's n-grams found in the predicted language.

    The languages in `together` pool their n-grams for the score, but not for the prediction.

    Reads only `text` and requires no shuffle. Null texts, texts without letters, and all texts under an
    empty model get `und` and score 0. Ties go to the more common language.
    All rows and other columns are preserved, including duplicates. Empty input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_chunked_udf(
        documents.sparkSession,
        lambda texts: broadcast_model.value.predict(texts, together),
        "lang_pred string, score double",
    )
    prediction_col = get_unique_column_name("language", documents)
    output_cols = {name: col(prediction_col)[name] for name in ("lang_pred", "score")}
    return (
        documents.withColumn(prediction_col, predict_udf("text"))
        .withColumns(output_cols)
        .drop(prediction_col)
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    *,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return, unchanged, the rows predicted to be in one of `languages` (default: all model languages).

    `min_score` applies to the pooled n-grams of these languages, so a text that switches between them
    is kept.
    """
    allowed_langs = list(model.languages if languages is None else languages)
    predictions_df = identify_language(
        documents.select("text", struct("*").alias("row")),
        model,
        together=allowed_langs,
    )
    return predictions_df.filter(
        col("lang_pred").isin(allowed_langs) & (col("score") >= min_score)
    ).select("row.*")


def _select_frequent_ngrams(
    sample_df: DataFrame, gram_lengths: Sequence[int], min_relative_frequency: float
) -> DataFrame:
    count_fn = partial(_count_ngrams, gram_lengths=gram_lengths)
    partial_counts_df = map_chunks(
        sample_df,
        count_fn,
        "language int, gram bigint, count bigint",
        chunk_size=1 << 21,
    )
    counts_df = materialize(
        partial_counts_df.groupBy("language", "gram").agg(F.sum("count").alias("count"))
    )
    totals_df = counts_df.groupBy("language").agg(F.sum("count").alias("total"))
    frequency = col("count") / col("total")
    return (
        counts_df.join(broadcast(totals_df), "language")
        .filter(frequency >= MIN_FREQUENCY)
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
        .filter(frequency >= min_relative_frequency * col("highest"))
        .select("language", "gram")
    )


def _count_ngrams(
    batch: pa.RecordBatch, gram_lengths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for language in pc.unique(batch["language"]).to_pylist():
        for _, ngrams in _extract_ngrams(
            batch["text"].filter(pc.equal(batch["language"], language)), gram_lengths
        ):
            unique_ngrams, counts = np.unique(ngrams.view(np.int64), return_counts=True)
            yield pa.record_batch(
                {
                    "language": np.full(len(counts), language, np.int32),
                    "gram": unique_ngrams,
                    "count": counts,
                }
            )


def _build_bloom_filter_words(ngrams_df: DataFrame) -> DataFrame:
    """Return the `bits` of each non-zero 64-bit `word` in each language's Bloom filter."""

    def emit_slot_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slots in _bloom_filter_slots(batch["gram"].to_numpy().view(np.uint64)):
                yield pa.record_batch({"language": batch["language"], "slot": slots})

    by_word = ngrams_df.mapInArrow(emit_slot_rows, "language int, slot bigint").groupBy(
        "language", expr("slot div 64 AS word")
    )
    return by_word.agg(expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits"))


def _extract_ngrams(
    texts: pa.Array, lengths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and n-grams for each length, after lowercasing and delimiting words with single spaces."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise("", lowercased, "", " ")
    )
    data = LETTER_LOOKUP_TABLE[data]
    keep_mask = (data != SPACE_BYTE) | np.roll(data != SPACE_BYTE, 1)
    keep_mask[offsets[:-1]] = True
    data = data[keep_mask]
    rows = np.repeat(
        np.arange(len(texts)), np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )
    for length in lengths:
        end_rows = rows[length - 1 :]
        is_same_row = rows[: len(end_rows)] == end_rows
        yield end_rows[is_same_row], pack_byte_ngrams(data, length)[: len(end_rows)][
            is_same_row
        ]


def _bloom_filter_slots(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return the probe slots of each n-gram, taken from disjoint bit fields of one multiplicative hash."""
    golden_ratio = np.uint64(0x9E3779B97F4A7C15)
    hashes = ngrams * golden_ratio
    hashes ^= hashes >> np.uint64(32)
    hashes *= golden_ratio
    return [
        hashes.view(np.int64) >> (64 - SLOT_BITS * (probe + 1)) & (2**SLOT_BITS - 1)
        for probe in range(NUM_PROBES)
    ]
