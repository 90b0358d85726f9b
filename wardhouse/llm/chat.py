r"""Format conversations as training windows that fit a token budget.

A turn is rendered as `### role: text</turn>` followed by a newline. Anything in the text that resembles
these delimiters or a special token such as `<|endoftext|>` is backslash-escaped. This prevents turn
injection and lets the original text be recovered exactly.

Window boundaries are chosen from prefix sums of the token counts, so turns are never split. Every window
includes the leading system turn and repeats a limited amount of history. Only assistant text contributes
to the loss, and only in the window where it first appears.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardhouse.llm.tasks import chunks, ship_package
from wardhouse.llm.text import text_or_empty
from wardhouse.llm.tokenizer import TOKEN_IDS_TYPE, Codec, broadcast_codec
from wardhouse.operators.keyed import skew_join, union_all
from wardhouse.operators.series import add_row_numbers
from wardhouse.session import materialize_with_metric

SYSTEM, ASSISTANT = "system", "assistant"
TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
NEEDS_ESCAPE_PATTERN = re.compile(r"\\|(?<=#)#|(?<=<)/(?=turn>)|(?<=<)\|")
ESCAPE_SEQUENCE_PATTERN = re.compile(r"\\(.)")
ESCAPED_ROLE_PATTERN = re.compile(r"(?:[^\\:]|\\.)*")

TURN_ORDER = ["has_no_turn", "turn", "role", "text"]
TURNS_PER_CHUNK = 2048
WINDOW_TYPE = pa.struct(
    {
        "first_turn": pa.int64(),
        "repeated_turns": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        "token_ids": TOKEN_IDS_TYPE,
        "loss_mask": pa.list_(pa.bool_()),
        "over_budget": pa.bool_(),
    }
)
SECTIONS_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "section": pa.int64(), "windows": pa.list_(WINDOW_TYPE)}
)


class FormattedSections(NamedTuple):
    """`SECTIONS_SCHEMA` rows for single-section (`whole`) and multi-section (`split`) conversations."""

    whole: DataFrame
    split: DataFrame


@dataclass(frozen=True)
class WindowBudget:
    """Limits on the tokens in a window and on the history it may repeat.

    A window also ends every `section_turns` turns, so a very long conversation can be split across tasks.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    section_turns: int = 1024

    def __post_init__(self) -> None:
        if self.tokens < 1 or not 0 <= self.history_turns < self.section_turns:
            raise ValueError(
                "A window needs tokens, and a section more turns than the history."
            )


def format_conversations(
    conversations: DataFrame, tokenizer_path: str, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into one row per training window.

    `text` and `token_ids` hold the window's content; `loss_spans` (code points) and `loss_mask` (tokens) mark
    its training targets. A window starts with `repeated_turns` turns from earlier windows, and `first_turn` is
    the zero-based position of its first new turn in the conversation. Turns are never truncated: one that
    doesn't fit alongside the system turn gets its own window, flagged `over_budget`.

    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation. Null turn
    numbers sort last, ties are broken by role and text, and duplicate rows are kept as separate turns. Empty
    input returns no rows. Other columns are ignored.
    """
    return union_all(format_sections(conversations, tokenizer_path, budget)).select(
        "conv_id", inline("windows")
    )


def format_sections(
    conversations: DataFrame, tokenizer_path: str, budget: WindowBudget = WindowBudget()
) -> FormattedSections:
    """Return the windows of `format_conversations` as one ordered array per conversation section.

    Most conversations have a single section, so they can be processed downstream without a shuffle.
    """
    ship_package(conversations.sparkSession)
    turns_df = conversations.select(
        # Wrap the id in a struct for a null-safe join key: null struct fields compare as equal.
        struct(col("conv_id").cast("bigint").alias("id")).alias("conversation"),
        isnull("turn").alias("has_no_turn"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    make_windows = partial(
        _format_section_batches,
        codec=broadcast_codec(conversations.sparkSession, tokenizer_path),
        budget=budget,
    )

    def format_turns(df: DataFrame) -> DataFrame:
        by_section = df.groupBy(col("conversation.id").alias("conv_id"), "section")
        sections_df = by_section.agg(
            sort_array(collect_list(struct("is_new", *TURN_ORDER))).alias("turns")
        )
        return sections_df.mapInArrow(make_windows, from_arrow_schema(SECTIONS_SCHEMA))

    return FormattedSections(*map(format_turns, _assign_sections(turns_df, budget)))


def escape(text: str) -> str:
    return NEEDS_ESCAPE_PATTERN.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return ESCAPE_SEQUENCE_PATTERN.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's prefix, text and suffix. They are encoded separately so no token crosses a loss mask boundary."""
    return (
        TURN_START + escape(role).replace(":", r"\:") + ROLE_END,
        escape(text),
        TURN_END,
    )


def parse_window(window: str) -> Iterator[tuple[str, str]]:
    """Yield the role and original text of each turn in a window."""
    for turn in window.split(TURN_END)[:-1]:
        role_match = ESCAPED_ROLE_PATTERN.match(turn, len(TURN_START))
        yield unescape(role_match[0]), unescape(
            turn[role_match.end() + len(ROLE_END) :]
        )


def plan_windows(
    token_counts: Sequence[int],
    first_new_turn: int,
    has_system: bool,
    budget: WindowBudget,
) -> Iterator[tuple[list[int], range]]:
    """Yield the indices of each window's repeated and new turns, given the token count of each turn."""
    prefix_sums = [0, *accumulate(token_counts)]
    start = first_new_turn
    while start < len(token_counts):
        system_turns = [0] if has_system and start else []
        available_tokens = budget.tokens - sum(
            token_counts[turn] for turn in system_turns
        )
        history_budget = min(
            budget.history_tokens, available_tokens - token_counts[start]
        )
        min_history_start = max(start - budget.history_turns, len(system_turns))
        history_start = bisect_left(
            prefix_sums, prefix_sums[start] - history_budget, min_history_start, start
        )
        # Include at least one new turn, and avoid a window with only the system turn.
        min_stop = min(max(start, has_system) + 1, len(token_counts))
        stop = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
            min_stop,
        )
        yield [*system_turns, *range(history_start, start)], range(start, stop)
        start = stop


def _assign_sections(
    turns_df: DataFrame, budget: WindowBudget
) -> tuple[DataFrame, DataFrame]:
    """Add `section` and `is_new`, returning the turns of short and long conversations separately.

    The system turn and preceding history turns are replicated into later sections as context.
    """
    section_size = budget.section_turns
    counts_df = (
        turns_df.groupBy("conversation").count().where(f"count > {section_size}")
    )
    long_counts_df, num_long = materialize_with_metric(counts_df, count("*"))
    single_section_cols = {"section": lit(0).cast("bigint"), "is_new": lit(True)}
    if not num_long:
        return turns_df.withColumns(single_section_cols), turns_df.withColumns(
            single_section_cols
        ).limit(0)
    short_df = skew_join(
        turns_df, long_counts_df, ["conversation"], "left_anti"
    ).withColumns(single_section_cols)
    long_df = add_row_numbers(
        skew_join(turns_df, long_counts_df, ["conversation"]),
        ["conversation"],
        TURN_ORDER,
        "position",
    )
    first_section = f"(position - 1) div {section_size}"
    last_context_position = f"if(position = 1 AND role = '{SYSTEM}', count, position + {budget.history_turns})"
    last_section = f"(least({last_context_position}, count) - 1) div {section_size}"
    exploded_df = long_df.selectExpr(
        "*", f"explode(sequence({first_section}, {last_section})) AS section"
    )
    return short_df, exploded_df.selectExpr(
        *turns_df.columns, "section", f"section = {first_section} AS is_new"
    )


def _format_section_batches(
    batches: Iterator[pa.RecordBatch], codec: Callable[[], Codec], budget: WindowBudget
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["turns"], TURNS_PER_CHUNK):
            conv_ids, section_indices, sections = (
                column.to_pylist() for column in batch[chunk].columns
            )
            texts = [
                [render_turn(turn["role"], turn["text"]) for turn in turns]
                for turns in sections
            ]
            parts = pa.array(
                [
                    part
                    for section_texts in texts
                    for turn in section_texts
                    for part in turn
                ]
            )
            encoded_parts = (ids.values.to_numpy() for ids in codec().encode(parts))
            ids = [
                [[next(encoded_parts) for _ in turn] for turn in section_texts]
                for section_texts in texts
            ]
            windows = [
                list(_build_windows(*section, budget))
                for section in zip(section_indices, sections, texts, ids)
            ]
            yield pa.record_batch(
                [conv_ids, section_indices, windows], schema=SECTIONS_SCHEMA
            )


def _build_windows(
    section_index: int,
    turns: list[dict],
    texts: list[tuple],
    ids: list[list[np.ndarray]],
    budget: WindowBudget,
) -> Iterator[dict]:
    """Yield a section's windows, given the text and token ids of each turn's prefix, body and suffix."""
    num_context_turns = sum(not turn["is_new"] for turn in turns)
    has_system = (
        num_context_turns > budget.history_turns
        if section_index
        else turns[0]["role"] == SYSTEM
    )
    for repeated_turns, new_turns in plan_windows(
        [sum(map(len, parts)) for parts in ids], num_context_turns, has_system, budget
    ):
        parts = [
            (turn, part) for turn in (*repeated_turns, *new_turns) for part in range(3)
        ]
        is_target = [
            part == 1 and turn in new_turns and turns[turn]["role"] == ASSISTANT
            for turn, part in parts
        ]
        part_texts, part_ids = (
            [source[turn][part] for turn, part in parts] for source in (texts, ids)
        )
        offsets = [0, *accumulate(map(len, part_texts))]
        yield {
            "first_turn": section_index * budget.section_turns
            + new_turns.start
            - num_context_turns,
            "repeated_turns": len(repeated_turns),
            "text": "".join(part_texts),
            "loss_spans": [
                (offsets[i], offsets[i + 1]) for i in np.flatnonzero(is_target)
            ],
            "token_ids": np.concatenate(part_ids),
            "loss_mask": np.repeat(is_target, list(map(len, part_ids))),
            "over_budget": sum(map(len, part_ids)) > budget.tokens,
        }
