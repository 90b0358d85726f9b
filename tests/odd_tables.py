"""Small input tables of edge cases: nulls, ties, duplicates, hot keys, cycles and special characters.

All data is synthetic, including the deliberately malformed JSON.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import arrow_table
from wardhouse.plans.inputs import DECLARED_SCHEMAS, RUN_AT
from wardhouse.warehouse.tables import SOURCE_TABLES, SourceTable

TEXTS = [
    "BUILDING",
    "building",
    " x ",
    "",
    "NULL",
    'a,"b"\\',
    "two\r\nrows\n",
    "é📦",
    "～",
    None,
]
DATES = [
    "2025-01-05",
    "2025-02-28",
    "2024-02-29",
    "2025-02-29",
    "2025-1-5",
    "2025-01-05\n",
    "",
    None,
]
DATES += ["0000-01-01", "２０２５-01-05", "2025-01-05T00", "1500-01-01", " 2025-01-05"]
AMOUNTS = [
    Decimal(text) for text in ("0.00", "-0.01", "0.05", "1.00", "999999999.99")
] + [None]
MODELS = ["dim_customer", "stg_part", "fact_orders", "hub", "é"] + [
    f"m{n}" for n in range(9)
]
COLUMNS = ["ID", "id", "A", "A.B", "A:B", "Ä", "～", "📦"]
TYPES = ["schema_drift", "volume_anomaly", "sla_breach", "null_surge"]
DETAILS = [
    None,
    "{}",
    "[1]",
    '"text"',
    '{"a": 1',
    '{"a": 1} trailing',
    "{'a': 1}",
    '{"a": "1", "A": null, "a.b": [1, {"c": "]"}]}',
    '{"a": 1, "a": {"x": 1, "x": 2}, "": true}',
    '{"\\u0061": "q\\"\\\\\\n", "é": -1.5e3, "n": "null"}',
]


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def model(self) -> str:
        name = self.pick("hub", *self.random.choices(MODELS, k=2))
        return self.pick(name, name, name.upper())

    def time(self, days_back: int) -> datetime:
        """Return a random timestamp at coarse granularity, so that ties occur."""
        hours = 6 * self.random.randrange(-1, 4 * days_back)
        return RUN_AT - timedelta(
            hours=hours + 7, microseconds=self.pick(0, 0, 900, 1100)
        )

    def incident_id(self) -> str:
        return f"INC-{self.pick(0, 70, *self.random.choices(range(90), k=4)):012X}"

    def extracts(self, table: SourceTable) -> list[dict]:
        keys = [1, 1, 1, None, *range(2, 12)]
        values_by_type = {
            "bigint": keys,
            "int": [1, 2, 3, None],
            "string": TEXTS,
            "date": DATES,
        }
        days = self.random.sample(range(24, 31), 4)
        rows = []
        for row_id in self.random.sample(
            range(1000), 20 if len(table.key) == 1 else 150
        ):
            new_record = {
                f.source_name: self.pick(*values_by_type.get(f.data_type, AMOUNTS))
                for f in table.fields
            }
            record = self.pick(new_record, new_record, new_record, *rows[-1:])
            rows.append(
                {
                    **record,
                    "row_id": row_id,
                    "extract_date": date(2025, 3, self.pick(*days)),
                }
            )
        return rows

    def manifests(self) -> list[tuple]:
        projects = ["core", "p1", "p2", "p3"]
        model_ids = [
            f"model.{project}.{name}" for project in projects[:3] for name in MODELS
        ]

        def make_node(name: str) -> dict | None:
            parents = [*model_ids, *["model.core.hub"] * 12, "source.core.raw.A", None]
            fields = {
                "name": name,
                "resource_type": self.pick(
                    "model", "model", "model", "snapshot", "test", "Model"
                ),
                "schema": self.pick("S", None),
                "columns": self.pick(None, {}, {"b": {}, "a": {"name": "a"}}),
                "depends_on": {
                    "nodes": self.random.choices(parents, k=self.pick(0, 1, 2, 3, 3))
                },
                "config": {"nodes": [1]},
            }
            return self.pick(
                None,
                *[{k: v for k, v in fields.items() if self.random.random() < 0.95}]
                * 20,
            )

        rows = [
            (100, "empty", RUN_AT, '{"nodes": {}}'),
            (101, "broken", RUN_AT, '{"nodes": []}'),
        ]
        for i in range(20):
            project = projects[i % 4]
            text = json.dumps(
                {
                    "nodes": {
                        f"model.{project}.{name}": make_node(name) for name in MODELS
                    }
                }
            )
            variants = [text] * 7 + [None, text[:-1], f"[{text}]", text + "x"]
            rows.append((i, project, self.time(1), self.pick(*variants)))
        return rows

    def columns(self, min_count: int) -> list[dict]:
        return [
            {
                "column_name": name,
                "data_type": self.pick(
                    "NUMBER", "NUMBER", "NUMBER", "number", "TEXT", "varchar"
                ),
                "max_length": self.pick(None, 9),
                "numeric_precision": self.pick(None, 38),
                "numeric_scale": self.pick(None, 0),
                "is_nullable": self.pick(True, False),
            }
            for name in self.random.sample(COLUMNS, self.pick(min_count, 7, 8, 8))
        ]

    def model_catalog(self) -> list[tuple]:
        return [
            (
                name.upper(),
                self.pick("ID", None),
                self.pick(0, 7, 31),
                self.pick(
                    None,
                    RUN_AT + timedelta(hours=1),
                    self.time(3),
                    self.time(3),
                    self.time(3),
                ),
                self.pick(None, *[self.columns(0)] * 8),
            )
            for name in [*MODELS[:-1], "unlisted"]
        ]

    def schema_registry(self) -> list[tuple]:
        snapshot_keys = sorted({(self.model(), self.time(20)) for _ in range(90)})
        rows = [
            (*key, self.columns(1), self.pick(True, False, False))
            for key in snapshot_keys
        ]
        return rows + self.random.choices(rows, k=20) + rows[:1] * 10

    def quality_history(self) -> list[tuple]:
        rows = []
        for i in range(600):
            row_count = self.pick(*[1_000_000] * 12, 1_000_003, 999_983, 0, 2_000_000)
            null_counts = [
                {"column_name": c, "null_count": self.pick(*[0] * 9, row_count // 7)}
                for c in COLUMNS[:3]
            ]
            rates = self.pick(0.0, 0.01, 0.1), self.pick(*[0.1] * 14, 0.0, 0.37)
            null_details = self.pick("A", None), self.pick(None, [], *[null_counts] * 8)
            rows.append(
                (
                    f"run-{i}",
                    self.model(),
                    self.time(30),
                    row_count,
                    0,
                    *rates,
                    *null_details,
                )
            )
        return rows

    def freshness_overrides(self) -> list[tuple]:
        return [
            (
                i,
                self.model(),
                self.time(3),
                self.pick(7, 13),
                self.pick(True, False),
                self.pick(None, "", self.incident_id()),
                self.pick(None, self.time(1)),
                self.pick(None, self.time(1)),
            )
            for i in range(24)
        ]

    def incidents(self) -> list[tuple]:
        return [
            (
                f"INC-{i:012X}",
                self.pick(*TYPES, "Other"),
                self.model(),
                self.time(45),
                self.pick(None, self.time(45)),
                self.pick(None, None, self.time(45)),
                self.pick("INJECTED", "DETECTED", "RESOLVED", "ALL"),
                self.pick(None, "LOW", "high", "UNKNOWN"),
                self.pick(None, -3.5, float("inf")),
                self.pick(None, 1, 2, -(2**31)),
                self.pick(None, 1, 3),
                self.pick(*DETAILS),
                RUN_AT,
            )
            for i in range(60)
        ]

    def incident_requests(self) -> list[tuple]:
        rows = [
            (
                request_id,
                self.pick(
                    *["create", "detect", "resolve", "set_rank"] * 4, "create", "Create"
                ),
                self.time(2),
                self.pick(None, *[self.incident_id()] * 15),
                self.pick(*TYPES * 2, " Null_Surge\t", "other", None),
                self.pick(None, *[self.model()] * 8),
                self.pick("HIGH", "HIGH", "HIGH", " low\n", " low\n", "", None),
                self.pick(None, 1.5),
                self.pick(None, 0, 2, 5),
                self.pick(*DETAILS),
            )
            for request_id in self.random.sample(range(10_000), 500)
        ]
        return rows + self.random.choices(rows, k=80)

    def events(self) -> list[tuple]:
        # The timestamps span the daylight saving gap in the test session's time zone.
        start = datetime(2025, 3, 8)
        timestamps = [
            start + timedelta(minutes=self.random.randrange(4000)) for _ in range(300)
        ]
        return [
            (1, self.pick(None, *[ts] * 9), self.pick(*["view"] * 20, "View", "", None))
            for ts in timestamps
        ]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    generator = EdgeCaseTables(seed)
    source_tables = {
        f"src_{table.name}": generator.extracts(table) for table in SOURCE_TABLES
    }
    for name, schema in DECLARED_SCHEMAS.items():
        rows = (
            source_tables[name] if name in source_tables else getattr(generator, name)()
        )
        pq.write_table(arrow_table(schema, rows), output_dir / f"{name}.parquet")
    lineitem_schema = """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string,
        l_linestatus string, l_shipdate timestamp_ntz"""
    extra_tables = {
        "events": (
            "event_id bigint, ts timestamp_ntz, event_type string",
            generator.events(),
        ),
        "documents": (
            "`doc.id` bigint, `it's {a} ``name``` string",
            [(None, ""), (None, None)],
        ),
        "embeddings": (
            "vec_id bigint, a double, b array<double>",
            [(1, float("nan"), [None])],
        ),
        "part": ("p_partkey bigint", [(1,)]),
        "supplier": ("s_suppkey bigint", [(1,)]),
        "lineitem": (
            lineitem_schema,
            [(1, 1, 1, 1), (1, 1, 1, 1), (1, 1, None, 2), (1, 2, 1, None)],
        ),
    }
    for name, (schema, rows) in extra_tables.items():
        pq.write_table(arrow_table(schema, rows), output_dir / f"{name}.parquet")
