"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from wardhouse.llm.tokenizer import resolve_tokenizer_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ka ti mo ru ne sha ki ta".split(),
    "bb": "ble ond ève qué lois ço ère".split(),
    "cc": "schw ung pf üch zig ßt erz".split(),
    "dd": "да но ри ко сле жу".split(),
}

# Column names that the operators use internally, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_key _document _flags _position _key_hash _language _source _encoding key count rank line place "
    "draw size rate target copies digest fingerprint root block gram word shard offset width section a.b"
).split() + ["with `ticks`"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  WORDS",
    "é É İ\x1c\x85z",
    "📦 \0 数据\v\f\r\n!",
    "12 345",
]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `CONFLICTING_COLUMN_NAMES`, with the name as its value."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])


def assert_preserves_conflicting_columns(result_df: DataFrame) -> None:
    row = result_df.first().asDict()
    assert [row[name] for name in CONFLICTING_COLUMN_NAMES] == CONFLICTING_COLUMN_NAMES


@lru_cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
