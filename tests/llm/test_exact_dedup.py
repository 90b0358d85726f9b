from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, plan_of, collect_sorted_rows, table
from wardhouse.llm import exact_dedup
from wardhouse.llm.exact_dedup import DedupSnapshot, mark_duplicates
from wardhouse.llm.fuse_filter import FuseFilter
from wardhouse.session import session_settings

LONG_TEXT = generate_text(1, 100_000)
BATCHES = [
    [
        *enumerate(EDGE_CASE_TEXTS),
        (900, "kept early"),
        (10, LONG_TEXT),
        *[(1000 + n, f"text {n % 150}") for n in range(450)],
    ],
    [],
    [
        (20, "one"),
        (20, "one"),
        (21, "One"),
        (22, "one "),
        (23, "kept early"),
        (24, LONG_TEXT + "."),
        (None, "no id"),
    ],
    [
        (30, "one"),
        (None, "one"),
        (31, None),
        (32, LONG_TEXT),
        (32, "another text under that id"),
    ],
]


@pytest.fixture(scope="module")
def snapshots(spark, tmp_path_factory):
    written_snapshots = []
    for rows in BATCHES:
        path = str(tmp_path_factory.mktemp("snapshot"))
        DedupSnapshot(spark, path).write(
            with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)),
            written_snapshots,
        )
        written_snapshots.append(DedupSnapshot(spark, path))
    return written_snapshots


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63, size + 100_000)
    fuse_filter = FuseFilter.of(np.tile(keys[:size], 2))
    assert fuse_filter.may_contain(keys[:size]).all()
    assert fuse_filter.may_contain(keys[size:]).mean() == pytest.approx(
        1 / 256, rel=0.3
    )
    assert size < 200_000 or 8 * len(fuse_filter.slots) / size < 9.5


def test_incremental_dedup_matches_full_corpus_dedup(spark, snapshots):
    rows = [row for batch in BATCHES for row in batch]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = [
        (doc_id, keep_id, len(ids), doc_id == keep_id)
        for ids in ids_by_text.values()
        for keep_id in [max(set(ids) - {None}, default=None)]
        for doc_id in ids
    ]
    marked_df = mark_duplicates(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)), snapshots
    )
    assert collect_sorted_rows(marked_df.drop("digest")) == sort_rows(expected)
    assert collect_sorted_rows(
        snapshots[2].groups().filter("seen_before"), "keep_id", "group_size"
    ) == [(20, 3), (900, 2)]


def test_prefilter_keeps_all_matches_with_few_false_positives_on_large_batch(
    spark, snapshots, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "KEYS_PER_TASK", 200)
    digests_df = spark.range(5150).selectExpr(
        "id", "unhex(sha2('text ' || id, 256)) AS digest"
    )
    candidate_ids = [
        row_id
        for (row_id,) in collect_sorted_rows(
            digests_df.join(snapshots[0].screen(digests_df, 5150), "digest"), "id"
        )
    ]
    assert candidate_ids[:150] == list(range(150)) and len(candidate_ids) < 200


def test_bucketed_join_avoids_shuffling_stored_texts(spark, snapshots):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = plan_of(snapshots[0].same_texts(snapshots[2].texts(), 6))
    assert plan.count("Bucketed: true") == 2 and plan.count("Exchange") == 1


def test_snapshot_cannot_be_overwritten(spark, snapshots):
    files_before = set(Path(snapshots[0].path).rglob("*"))
    with pytest.raises(FileExistsError):
        snapshots[0].write(table(spark, DOCUMENTS_SCHEMA, BATCHES[2]))
    assert set(Path(snapshots[0].path).rglob("*")) == files_before


def test_hash_collisions_are_not_treated_as_duplicates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda: lit(b"every text collides"))
    first = DedupSnapshot(spark, f"{tmp_path}/1").write(
        table(spark, DOCUMENTS_SCHEMA, [(1, "a")])
    )
    second = DedupSnapshot(spark, f"{tmp_path}/2").write(
        table(spark, DOCUMENTS_SCHEMA, [(2, "b")]), [first]
    )
    assert collect_sorted_rows(second.groups().drop("digest")) == [(2, 1, False)]
    with pytest.raises(Exception, match="share the digest"):
        DedupSnapshot(spark, f"{tmp_path}/3").write(
            table(spark, DOCUMENTS_SCHEMA, [(1, "a"), (2, "b")])
        )
