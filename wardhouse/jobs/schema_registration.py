"""Record the columns of every monitored table in the schema registry."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from wardhouse.jobs.store import Store, make_run_label
from wardhouse.operators.drift import new_snapshots


@dataclass(frozen=True)
class RegistrationResult:
    """The snapshots that the run appended, and the models skipped for having no columns."""

    snapshots: DataFrame
    skipped: DataFrame


def register_schemas(
    store: Store, catalog: DataFrame, run_at: datetime
) -> RegistrationResult:
    """Append a schema snapshot per catalog model. A model's first snapshot is its permanent baseline.

    Use `wardhouse.sources.catalog.describe_tables` to build a catalog from live tables.
    """
    label = make_run_label("schemas", run_at)
    registry = store.schema_registry
    registry.append(new_snapshots(catalog, registry.read(), run_at), label)
    skipped = catalog.filter("column_list IS NULL OR size(column_list) = 0").select(
        "model_name"
    )
    return RegistrationResult(registry.batch(label), skipped)
