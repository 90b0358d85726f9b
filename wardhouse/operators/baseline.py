"""Z-score anomaly rule that compares each value with the rolling mean and standard deviation of prior values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import collect_list, expr

from wardhouse.operators.layout import add_column_without_pushdown

# A baseline with a standard deviation at or below this is treated as constant and has no z-score.
MIN_STDDEV = 1e-12

# On a constant baseline, differences within these tolerances are treated as floating-point error.
RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class AnomalyRule:
    """Flags a value whose z-score exceeds `threshold`, or that deviates from a constant baseline.

    The baseline is the previous `window_runs` values, including anomalous ones, so a sustained
    level shift eventually stops being flagged. Nothing is flagged with fewer than `min_runs`
    previous values. Only increases are flagged unless `two_sided` is set.

    The scoring methods take the name of the column added by `with_baseline`.
    """

    threshold: float
    two_sided: bool
    window_runs: int = 30
    min_runs: int = 10

    def with_baseline(
        self, df: DataFrame, window_spec: WindowSpec, value: str, name: str
    ) -> DataFrame:
        """Add a struct column `name` with rolling statistics for the `value` column.

        It holds the `size`, `mean` and sample `stddev` of the previous values, and `excess`, the
        current value minus that mean.
        """
        previous_values = collect_list(value).over(
            window_spec.rowsBetween(-self.window_runs, -1)
        )
        # Shift values by the first one for numerical stability. Naive sums would lose precision
        # on a nearly constant series and make its z-scores unreliable.
        size, first = "size(_earlier)", "get(_earlier, 0)"
        mean_offset = f"try_divide(aggregate(_earlier, 0D, (sum, x) -> sum + (x - _first)), {size})"
        sum_of_squares = (
            "aggregate(_earlier, 0D, (sum, x) -> sum + pow(x - _first - _offset, 2))"
        )
        baseline = expr(f"""struct(
            {size} AS size,
            _first + _offset AS mean,
            if({size} > 1, sqrt({sum_of_squares} / ({size} - 1)), NULL) AS stddev,
            {value} - _first - _offset AS excess)""")
        with_offsets = (
            df.withColumn("_earlier", previous_values)
            .selectExpr("*", f"{first} AS _first")
            .selectExpr("*", f"{mean_offset} AS _offset")
        )
        return add_column_without_pushdown(with_offsets, name, baseline).drop(
            "_earlier", "_first", "_offset"
        )

    def z_score(self, baseline: str) -> Column:
        """Return the z-score, or null if the baseline is constant or has too few samples."""
        is_scorable = (
            f"{baseline}.size >= {self.min_runs} AND {baseline}.stddev > {MIN_STDDEV}"
        )
        return expr(f"if({is_scorable}, {baseline}.excess / {baseline}.stddev, NULL)")

    def is_anomaly(self, baseline: str) -> Column:
        """Return the anomaly flag as a boolean column that is never null."""
        deviation = f"{baseline}.excess"
        tolerance = f"{ABSOLUTE_TOLERANCE}"
        if self.two_sided:
            scale = (
                f"greatest(abs({baseline}.mean + {deviation}), abs({baseline}.mean))"
            )
            deviation = f"abs({deviation})"
            tolerance = f"greatest({RELATIVE_TOLERANCE} * {scale}, {tolerance})"
        return expr(f"""CASE
            WHEN {baseline}.size < {self.min_runs} THEN false
            WHEN {baseline}.stddev <= {MIN_STDDEV} THEN {deviation} > {tolerance}
            ELSE {deviation} / {baseline}.stddev > {self.threshold}D
        END IS TRUE""")

    def expected_range(self, baseline: str) -> tuple[Column, Column]:
        """Return the mean minus and plus `threshold` standard deviations. Null with fewer than two samples."""
        margin = f"{self.threshold}D * {baseline}.stddev"
        return expr(f"{baseline}.mean - {margin}"), expr(f"{baseline}.mean + {margin}")


VOLUME_RULE = AnomalyRule(threshold=2.5, two_sided=True)
NULL_RULE = AnomalyRule(threshold=2.0, two_sided=False)
