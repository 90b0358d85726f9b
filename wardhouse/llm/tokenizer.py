"""Wrapper for using a Hugging Face `tokenizers` tokenizer file in Spark tasks."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

TOKEN_IDS_TYPE = pa.list_(pa.int32())
MAX_FILE_BYTES = 64 << 20
# Larger chunks contain more duplicate words, and each distinct word is looked up only once.
ENCODE_CHUNK_BYTES = 4 << 20
MEMO_BYTES = 48 << 20

BEFORE_SPACE_PATTERN = re.compile(r"(?= )(?<=\S)")
LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
LETTER_PREFIX_PATTERN = re.compile(
    rf"([{LATIN_LETTERS}]+(?=[{re.escape(string.punctuation)}]|\Z)|)(.*)", re.DOTALL
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_codec(spark: SparkSession, path: str) -> Callable[[], Codec]:
    """Broadcast the tokenizer at `path` and return a function that loads it inside a task.

    The file does not need to exist on the executors.
    """
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to send to every executor.")
    definition = spark.sparkContext.broadcast(Path(path).read_bytes())
    return lambda: _get_worker_codec(definition.value)


@lru_cache(maxsize=1)
def _get_worker_codec(definition: bytes) -> Codec:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Codec(definition)


class Codec:
    """Encodes and decodes Arrow arrays of text without truncation, padding or added special tokens.

    When a word's token IDs are independent of its context, each distinct word is tokenized only once.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], TOKEN_IDS_TYPE)}
        )

    def encode_one(self, text: str) -> np.ndarray:
        return np.array(self._library_ids(text), np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. A null text yields an empty list."""
        texts = texts.cast(pa.string()).fill_null("")
        if self._drops_white_space:
            words = pc.ascii_split_whitespace(texts)
        elif self._splits_before_spaces:
            words = pa.array(
                map(BEFORE_SPACE_PATTERN.split, texts.to_pylist()),
                pa.list_(pa.string()),
            )
        else:
            return self._encode_each(texts.to_pylist())
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs, including special tokens. A null list yields an empty string."""
        ids = ids.fill_null([])
        if self._tokenizer.decoder is not None:
            return pa.array(
                self._tokenizer.decode_batch(
                    ids.to_pylist(), skip_special_tokens=False
                ),
                pa.string(),
            )
        # Without a decoder, `tokenizers` joins the tokens with spaces.
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._tokens.take(ids.flatten())), " "
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(
                self._tokenizer.id_to_token,
                range(max(self._tokenizer.get_vocab().values()) + 1),
            )
        )

    @cached_property
    def _drops_white_space(self) -> bool:
        """Whether the tokenizer has an end-of-word suffix, drops whitespace and keeps letter runs as one pre-token."""
        if not getattr(self._tokenizer.model, "end_of_word_suffix", None):
            return False
        words = [
            LATIN_LETTERS,
            *[f"Word{punct}s{punct}" for punct in string.punctuation],
        ]
        per_word_ids = self._encode_words(words).flatten().to_pylist()
        return all(
            self._library_ids(sep.join(["", *words, sep])) == per_word_ids
            for sep in string.whitespace
        )

    @cached_property
    def _splits_before_spaces(self) -> bool:
        """Whether this is a plain byte-level tokenizer, where a space after a word always starts a new pre-token."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        is_byte_level = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        spans_spaces = any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
        return is_byte_level and self._tokenizer.normalizer is None and not spans_spaces

    @cached_property
    def _letter_symbols(self) -> dict[int, str]:
        """Translation table from each Latin letter to its normalized, pre-tokenized form."""
        suffix = self._tokenizer.model.end_of_word_suffix
        encodings = self._tokenizer.encode_batch(
            list(LATIN_LETTERS), add_special_tokens=False
        )
        return {
            ord(letter): "".join(enc.tokens).removesuffix(suffix)
            for letter, enc in zip(LATIN_LETTERS, encodings)
        }

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        return pa.array(map(self._library_ids, texts), TOKEN_IDS_TYPE)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words, passing their leading letters directly to the model, which is four times as fast."""
        tokenize = self._tokenizer.model.tokenize
        encode_remainder = lru_cache(maxsize=None)(self._library_ids)
        parts = (LETTER_PREFIX_PATTERN.match(word).groups() for word in words)
        ids = (
            [token.id for token in tokenize(prefix.translate(self._letter_symbols))]
            + encode_remainder(remainder)
            for prefix, remainder in parts
        )
        return pa.array(ids, TOKEN_IDS_TYPE)

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of distinct words, using a size-bounded cache to avoid re-encoding them."""
        positions = pc.index_in(self._memo["word"], words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        encode = self._encode_words if self._drops_white_space else self._encode_each
        new_entries = pa.table(
            {
                "word": words.take(miss_indices),
                "ids": encode(words.take(miss_indices).to_pylist()),
            }
        )
        ids = pa.concat_arrays(
            [
                *self._memo["ids"].filter(positions.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        self._memo = (
            pa.concat_tables([self._memo, new_entries])
            if len(new_entries)
            else self._memo
        )
        while self._memo.nbytes > MEMO_BYTES:
            # Evict the newest entries, since the words seen first are the most frequent.
            self._memo = self._memo.slice(0, len(self._memo) * 3 // 4)
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))
