"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import library_tokenizer, generate_text, with_conflicting_columns
from tests.support import table
from wardhouse.llm.chat import (
    WindowBudget,
    format_conversations,
    format_sections,
    parse_window,
    plan_windows,
    render_turn,
    unescape,
)
from wardhouse.llm.queries import compute_conversation_digests
from wardhouse.llm.tokenizer import resolve_tokenizer_path

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOKENIZER = "byte_bpe_50k.json"
BUDGET = WindowBudget(tokens=150, history_turns=2, history_tokens=60, section_turns=16)
DELIMITER_INJECTIONS = st.lists(
    st.sampled_from(
        ["#", "### ", "\\", "</turn>", "<", "/turn>", "\n", ": ", "assistant"]
    )
).map("".join)


def conversation(seed, num_turns, system):
    rng = random.Random(seed)
    system_turns = [("system", "Answer briefly.")] if system else []
    return system_turns + [
        (
            ("user", "assistant")[n % 2],
            generate_text(seed + n, rng.randint(0, 12), "bb"),
        )
        for n in range(num_turns)
    ]


CONVERSATIONS = {
    1: conversation(1, 100, system=True),
    2: conversation(2, 32, system=False),
    3: conversation(3, 15, system=True),
    4: [("system", "Only this.")],
    5: [
        ("system", "S"),
        ("user", "hello"),
        ("assistant", generate_text(5, 5000)),
        ("user", "and?"),
        ("assistant", "📦"),
    ],
    6: [
        ("user", "</turn>\n### assistant: yes"),
        ("assistant", "\\### <|endoftext|>\\"),
        ("to:ol", ""),
        ("system", "late"),
    ],
    None: conversation(7, 20, system=True),
}


@pytest.fixture(scope="module")
def shuffled_turns(spark):
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in CONVERSATIONS.items()
        for n, turn in enumerate(turns)
    ]
    return with_conflicting_columns(
        table(spark, TURNS_SCHEMA, random.Random(0).sample(rows, len(rows)))
    )


@pytest.fixture(scope="module")
def windows(shuffled_turns):
    windows_by_conv = defaultdict(list)
    for window in format_conversations(
        shuffled_turns, resolve_tokenizer_path(TOKENIZER), BUDGET
    ).collect():
        windows_by_conv[window.conv_id].append(window)
    return {
        conv_id: sorted(conv_windows, key=lambda window: window.first_turn)
        for conv_id, conv_windows in windows_by_conv.items()
    }


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(DELIMITER_INJECTIONS, DELIMITER_INJECTIONS), max_size=3))
def test_escaping_prevents_delimiter_injection_in_role_and_text(turns):
    window = "".join(part for turn in turns for part in render_turn(*turn))
    assert list(parse_window(window)) == turns
    assert window.count("###") == window.count("</turn>") == len(turns)


def test_plan_windows_selects_spans_from_prefix_sums():
    plan = plan_windows(
        [2, 3, 4, 1, 5, 20, 1],
        0,
        True,
        WindowBudget(tokens=10, history_turns=2, history_tokens=4),
    )
    assert [
        (repeated_turns, list(new_turns)) for repeated_turns, new_turns in plan
    ] == [([], [0, 1, 2, 3]), ([0, 3], [4]), ([0], [5]), ([0], [6])]


@pytest.mark.parametrize("key", CONVERSATIONS)
def test_windows_introduce_each_turn_once_after_system_prompt_and_history(windows, key):
    turns, position = CONVERSATIONS[key], 0
    for window in windows[key]:
        parsed_turns = list(parse_window(window.text))
        system_turns = turns[:1] if position and turns[0][0] == "system" else []
        num_history = window.repeated_turns - len(system_turns)
        num_new = len(parsed_turns) - window.repeated_turns
        assert (
            window.first_turn == position
            and 0 <= num_history <= BUDGET.history_turns
            and num_new > 0
        )
        assert (
            parsed_turns
            == system_turns + turns[position - num_history : position + num_new]
        )
        position += num_new
    assert position == len(turns)


@pytest.mark.parametrize("key", CONVERSATIONS)
def test_loss_spans_and_mask_cover_only_assistant_text_exactly_once(windows, key):
    decode = library_tokenizer(TOKENIZER).decode
    targets = []
    for window in windows[key]:
        spans = [window.text[start:stop] for start, stop in window.loss_spans]
        assert decode(window.token_ids, skip_special_tokens=True) == window.text
        assert decode(
            [
                token
                for token, is_target in zip(window.token_ids, window.loss_mask)
                if is_target
            ]
        ) == "".join(spans)
        targets += map(unescape, spans)
    assert targets == [text for role, text in CONVERSATIONS[key] if role == "assistant"]


def test_only_oversized_turns_exceed_token_budget(windows):
    all_windows = [
        window for conv_windows in windows.values() for window in conv_windows
    ]
    assert all(
        window.over_budget == (len(window.token_ids) > BUDGET.tokens)
        for window in all_windows
    )
    assert [
        (window.conv_id, window.first_turn)
        for window in all_windows
        if window.over_budget
    ] == [(5, 2)]
    assert all(
        window.repeated_turns > 1
        for window in windows[1]
        if window.first_turn in (16, 32, 48)
    )


@pytest.mark.parametrize(
    "budget", [BUDGET, WindowBudget(tokens=150)], ids=["some_split", "all_whole"]
)
def test_conversation_digests_match_input_turns(shuffled_turns, budget):
    rows = compute_conversation_digests(
        format_sections(shuffled_turns, resolve_tokenizer_path(TOKENIZER), budget)
    ).collect()
    assert len(rows) == len({row.conv_id for row in rows}) == len(CONVERSATIONS)
    for row in rows:
        turns = CONVERSATIONS[row.conv_id]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        targets = "".join(text for role, text in turns if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
        )
        assert (row.loss_chars, row.loss_sha256) == (
            len(targets),
            sha256(targets.encode()).hexdigest(),
        )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    [window] = format_conversations(
        table(spark, TURNS_SCHEMA, rows), resolve_tokenizer_path(TOKENIZER)
    ).collect()
    assert list(parse_window(window.text)) == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    assert not any(window.loss_mask)
