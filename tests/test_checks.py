import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, to_date

from tests.support import collect_sorted_rows, table
from wardhouse.jobs.source_validation import get_reports_table, validate_sources
from wardhouse.operators import checks
from wardhouse.operators.validation import ValidationRules

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
RULES = ValidationRules(
    keys={"parent": ["id"], "child": ["id"]},
    row_checks={
        "child": [
            checks.not_null("x"),
            checks.RowCheck("small", "x", lambda df: expr("x = 100")),
        ]
    },
    foreign_keys=[checks.ForeignKey("child", "parent_id", "parent", "id")],
)


@pytest.fixture
def family(spark):
    child_rows = [
        (1, 9, float("nan")),
        (1, 9, None),
        (1, None, 100.0),
        (None, 1, 0.0),
        (None, 1, 0.0),
    ]
    return {
        "parent": table(
            spark, "extract_date date, id int", [(MONDAY, 1), (TUESDAY, 9)]
        ),
        "child": table(
            spark,
            "extract_date date, id int, parent_id int, x double",
            [(MONDAY, *c) for c in child_rows],
        ),
    }


def test_row_level_checks_return_violations(family):
    child = family["child"]
    parent = family["parent"].filter("id = 1")
    assert collect_sorted_rows(checks.find_duplicate_values(child, ["id"])) == [(1, 3)]
    assert collect_sorted_rows(
        checks.find_orphan_rows(child, "parent_id", parent, "id"), "parent_id"
    ) == [(9,), (9,)]
    assert collect_sorted_rows(
        checks.find_unaccepted_values(child, "parent_id", [1])
    ) == [(9, 2)]


def test_validation_runs_every_check_and_writes_a_report_per_extract(store, family):
    result = validate_sources(store, family, rules=RULES)
    assert result.failed and result.checks.count() == 10
    report_paths = sorted(
        Path(store.root).glob("reports/source_validation/*/extract_date=*/*.json")
    )
    monday_report, tuesday_report = (
        json.loads(path.read_text()) for path in report_paths
    )
    assert monday_report == {
        "status": "FAILED",
        "row_counts": {"child": 5, "parent": 1},
        "error_count": 4,
        "errors": [
            "child.id: 3 rows repeat a key",
            "child.parent_id: 1 distinct values have no parent row, such as 9",
            "child.x: 1 rows fail small",
            "child.x: 2 values are missing",
        ],
    }
    assert tuesday_report == {
        "status": "PASSED",
        "row_counts": {"child": 0, "parent": 1},
        "error_count": 0,
        "errors": [],
    }


def test_revalidation_overwrites_only_matching_report_partition(store, family):
    def validate(extract_date, condition="true"):
        validate_sources(
            store,
            {
                name: df.filter(df.extract_date == extract_date).filter(condition)
                for name, df in family.items()
            },
            rules=RULES,
        )
        return collect_sorted_rows(
            get_reports_table(store).read(), "extract_date", "error_count"
        )

    validate(TUESDAY)
    assert validate(MONDAY) == [(MONDAY, 4), (TUESDAY, 0)]
    assert validate(MONDAY, "id IS NULL") == [(MONDAY, 2), (TUESDAY, 0)]


def test_missing_table_raises_error(store, family):
    with pytest.raises(ValueError, match="child"):
        validate_sources(store, {"parent": family["parent"]}, rules=RULES)


def test_date_order_supports_string_and_date_columns(spark):
    rows = [
        (1, "2025-03-02", "2025-03-01"),
        (2, "2025-03-02", "2025-02-30"),
        (3, "2025-03-02", "2025-03-02"),
    ]
    string_dates_df = table(spark, "id int, shipped string, received string", rows)
    for df in (
        string_dates_df,
        string_dates_df.withColumn("shipped", to_date("shipped")),
    ):
        violations_df = checks.find_row_violations(
            df, [checks.date_order("shipped", "received")], ["id"]
        )
        assert collect_sorted_rows(violations_df) == [(1, "date_order", "received")]
