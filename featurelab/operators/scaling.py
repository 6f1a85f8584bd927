"""Min-max scaling and standardization, fitted once and applied to any batch or stream."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# A column's (min, max); both None if it has no values.
Range = tuple[float | None, float | None]


class ColumnStats(NamedTuple):
    """A column's min, max, mean and population standard deviation; all None if it has no values."""

    min_value: float | None
    max_value: float | None
    mean_value: float | None
    sd_value: float | None


def compute_column_stats(value: Column) -> Column:
    """Aggregate into a struct of `ColumnStats` fields. A constant column's stddev is exactly 0."""
    value = value.cast("double")
    stddev = F.when(F.min(value) == F.max(value), 0.0).otherwise(F.stddev_pop(value))
    stats = (F.min(value), F.max(value), F.avg(value), stddev)
    return F.struct(
        *[stat.alias(name) for stat, name in zip(stats, ColumnStats._fields)]
    )


@dataclass(frozen=True)
class Scaler:
    """A feature scaler holding fitted per-column statistics.

    A column that was constant during fitting scales to 0, and one that had no values scales to
    null. New values are not clipped to the fitted range.
    """

    spreads: Mapping[str, ColumnStats]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit a scaler on `columns` in one pass."""
        return cls.fit_subsets(df, columns, [F.lit(True)])[0]

    @classmethod
    def fit_subsets(
        cls, df: DataFrame, columns: Sequence[str], conditions: Sequence[Column]
    ) -> list["Scaler"]:
        """Fit one scaler per filter condition, all in one pass."""
        subset_stats: Row = df.agg(
            *[
                F.array(
                    *[
                        compute_column_stats(F.when(condition, F.col(name)))
                        for name in columns
                    ]
                )
                for condition in conditions
            ]
        ).first()
        return [
            cls(dict(zip(columns, map(ColumnStats._make, stats))))
            for stats in subset_stats
        ]

    @classmethod
    def from_json(cls, document: Mapping[str, Any]) -> "Scaler":
        """Deserialize a scaler from the output of `to_json`."""
        return cls({name: ColumnStats(**stats) for name, stats in document.items()})

    def to_json(self) -> dict[str, Any]:
        """Return the fitted statistics as a JSON-serializable dict."""
        return {name: stats._asdict() for name, stats in self.spreads.items()}

    def minmax_scale(self, df: DataFrame) -> DataFrame:
        """Add `<column>_norm`, min-max scaled using the fitted ranges."""
        return minmax_scale(
            df, {name: stats[:2] for name, stats in self.spreads.items()}
        )

    def standardize(self, df: DataFrame) -> DataFrame:
        """Replace each column with its z-score, `(x - mean) / population standard deviation`."""
        scaled = {
            name: _rescale(name, stats.mean_value, stats.sd_value)
            for name, stats in self.spreads.items()
        }
        return df.withColumns(scaled)


def minmax_scale(df: DataFrame, ranges: Mapping[str, Range]) -> DataFrame:
    """Add `<column>_norm`, which is `(x - min) / (max - min)`, or 0 for a constant column."""
    scaled = {
        f"{name}_norm": _rescale(name, low, None if low is None else high - low)
        for name, (low, high) in ranges.items()
    }
    return df.withColumns(scaled)


def _rescale(name: str, offset: float | None, scale: float | None) -> Column:
    if scale is None:
        return F.lit(None).cast("double")
    return (F.col(name) - float(offset)) / float(scale) if scale else F.lit(0.0)
