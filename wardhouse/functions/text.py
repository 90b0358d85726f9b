"""String helpers for names, identifiers and SQL quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    lit,
    sha2,
    substring,
    substring_index,
    upper,
)

# Unicode has no whitespace characters beyond U+3000, the ideographic space.
WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def quoted(column_name: str) -> str:
    """Quote a column name for use in SQL, even if it contains dots, spaces or backticks."""
    return "`" + column_name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Return `text` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace; Spark's `trim` removes only spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def extract_model_name(node_id: Column | str) -> Column:
    """Return a lineage node's model name: the last segment of its dotted ID, uppercased."""
    return upper(substring_index(node_id, ".", -1))


def deterministic_id(prefix: str, num_digits: int, *parts: Column | str) -> Column:
    """Build an ID from `prefix` and a truncated uppercase hex hash of `parts`, so it is stable across retries."""
    digest = sha2(concat_ws("\x1f", *parts), 256)
    return concat(lit(prefix), upper(substring(digest, 1, num_digits)))
