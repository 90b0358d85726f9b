import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows, table
from wardhouse.llm.line_dedup import (
    LineMatchRule,
    all_words_removed,
    remove_repeated_lines,
    is_within_edit_distance,
)

SEQUENCES = st.lists(st.integers(0, 2), max_size=7)


def levenshtein(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def reference_dedup(texts, rule):
    def is_match(a, b):
        return (
            a == b
            or min(len(a), len(b)) >= rule.min_words
            and levenshtein(a, b) <= rule.max_edits
        )

    seen_lines = []
    for doc_id, text in enumerate(texts):
        kept_lines = []
        for line in text.split("\n"):
            words = split_words(line)
            if not words or not any(
                is_match(words, seen_words) for seen_words in seen_lines
            ):
                kept_lines.append(line)
            seen_lines.append(words)
        yield doc_id, "\n".join(kept_lines), text.count("\n") + 1 - len(kept_lines)


def generate_near_duplicate_corpus(seed):
    """Generate documents with lines of 1 to 18 words, mostly derived from another line by a few random edits."""
    rng = random.Random(seed)
    lines = [
        generate_text(length, length).split()
        for length in (1, 3, 4, 5, 7, 8, 9, 15, 16, 17)
    ]
    for _ in range(200):
        words = list(rng.choice(lines))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choice(
                [[], ["new"], ["Ünder"], words[pos - 1 : pos]]
            )
        lines.append(words)
    rng.shuffle(lines)
    rendered_lines = [
        rng.choice([" ", "\t", " \v "]).join(words) + rng.choice(["", " ", "\r"])
        for words in lines
    ]
    return [
        "\n".join(rendered_lines[start : start + 6])
        for start in range(0, len(rendered_lines), 6)
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(SEQUENCES, SEQUENCES, st.integers(0, 3))
def test_bounded_edit_distance_matches_levenshtein(first, second, max_edits):
    assert is_within_edit_distance(first, second, max_edits) == (
        levenshtein(first, second) <= max_edits
    )


@pytest.mark.parametrize(
    "rule",
    [LineMatchRule(), LineMatchRule(1, 2), LineMatchRule(2, 4), LineMatchRule(0)],
    ids=str,
)
def test_line_dedup_matches_brute_force_reference(spark, rule):
    texts = generate_near_duplicate_corpus(rule.min_words)
    deduped_df = remove_repeated_lines(
        table(spark, DOCUMENTS_SCHEMA, enumerate(texts)).repartition(3), rule
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "lines_removed") == list(
        reference_dedup(texts, rule)
    )


def test_handles_edge_case_rows_long_lines_and_templated_boilerplate(spark):
    long_line = generate_text(1, 30_000)
    rows = [
        (1, "a\n\nb\na\n \n"),
        (1, "a\n\nb\na\n \n"),
        (2, None),
        (3, ""),
        (4, "b\n\n a"),
        (None, "b\nc"),
        (5, "c\nA"),
    ]
    rows += [(6, long_line), (7, f"{long_line} more\nend")]
    rows += [
        (100 + n, f"This made-up page was last edited by user{n} on a Monday")
        for n in range(300)
    ]
    deduped_df = remove_repeated_lines(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    ).withColumn("emptied", all_words_removed())
    actual = collect_sorted_rows(
        deduped_df, "doc_id", "text", "lines_removed", "emptied"
    )
    assert actual[:10] == [
        (None, "", 2, True),
        *[(1, "a\n\nb\n \n", 1, False)] * 2,
        (2, None, 0, False),
        (3, "", 0, False),
        (4, "", 2, True),
        (5, "c\nA", 0, False),
        (6, long_line, 0, False),
        (7, "end", 1, False),
        (100, rows[9][1], 0, False),
    ]
    assert actual[10:] == [(doc_id, "", 1, True) for doc_id in range(101, 400)]
    assert_preserves_conflicting_columns(deduped_df)


def test_rule_requires_max_edits_below_min_words():
    with pytest.raises(ValueError, match="max_edits"):
        LineMatchRule(max_edits=2, min_words=2)
