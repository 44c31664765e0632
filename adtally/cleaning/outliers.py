"""Z-score outlier flags for ad spend and cost per click, relative to the whole feed."""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from adtally.functions.arithmetic import exceeds_threshold, z_score
from adtally.sources.scratch import stage

OUTLIER_FLAGS = {"is_unusual_spend": "spend_inr", "is_unusual_cpc": "cpc_inr"}
EITHER_FLAG = "(is_unusual_spend = 1 OR is_unusual_cpc = 1)"
OUTLIER_Z_THRESHOLD = 2.0


class Moments(NamedTuple):
    """Summary statistics for a column's z-scores. They can be merged across batches without rereading the rows."""

    rows: int = 0
    mean: float = 0.0
    squares: float = 0.0
    lowest: float = 0.0
    highest: float = 0.0

    def merge(self, other: "Moments") -> "Moments":
        if not self.rows or not other.rows:
            return self if self.rows else other
        total_rows = self.rows + other.rows
        delta = other.mean - self.mean
        return Moments(
            total_rows,
            self.mean + delta * other.rows / total_rows,
            self.squares
            + other.squares
            + delta * delta * self.rows * other.rows / total_rows,
            min(self.lowest, other.lowest),
            max(self.highest, other.highest),
        )

    @property
    def deviation(self) -> float:
        """The population standard deviation."""
        return (
            math.sqrt(self.squares / self.rows) if self.lowest < self.highest else 0.0
        )

    def score(self, expr: str) -> str:
        return z_score(
            expr, f"double('{self.mean!r}')", f"double('{self.deviation!r}')"
        )


class Baseline(NamedTuple):
    """The moments of the two columns checked for outliers."""

    spend_inr: Moments = Moments()
    cpc_inr: Moments = Moments()

    @classmethod
    def aggregates(cls, **overrides: str) -> list[str]:
        """Build the aggregate expressions for ``from_values``. ``overrides`` maps columns to replacement SQL."""
        moments_template = "struct(count({0}), avg({0}), var_pop({0}) * count({0}), min({0}), max({0}))"
        return [
            f"{moments_template.format(overrides.get(name, name))} AS {name}"
            for name in cls._fields
        ]

    @classmethod
    def from_values(cls, values: Mapping) -> "Baseline":
        return cls(
            *(
                Moments(*values[name]) if values[name][0] else Moments()
                for name in cls._fields
            )
        )

    @classmethod
    def of(cls, ads: DataFrame) -> "Baseline":
        return cls.from_values(ads.selectExpr(*cls.aggregates()).first())

    @property
    def rows(self) -> int:
        return self.spend_inr.rows

    def merge(self, other: "Baseline") -> "Baseline":
        return Baseline(*map(Moments.merge, self, other))

    def flag(self, name: str, z_threshold: float = OUTLIER_Z_THRESHOLD) -> str:
        column = OUTLIER_FLAGS[name]
        return f"int({exceeds_threshold(getattr(self, column).score(column), z_threshold)})"

    def add_flags(
        self, ads: DataFrame, z_threshold: float = OUTLIER_Z_THRESHOLD
    ) -> DataFrame:
        return ads.selectExpr(
            "*",
            *(f"{self.flag(name, z_threshold)} AS {name}" for name in OUTLIER_FLAGS),
        )


def flag_outliers(
    ads: DataFrame, z_threshold: float = OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """Add both outlier flags: 1 if strictly more than ``z_threshold`` standard deviations from the overall mean.

    This takes two passes, so the rows are staged first to avoid cleaning them twice.
    """
    staged = stage(ads)
    return Baseline.of(staged).add_flags(staged, z_threshold)
