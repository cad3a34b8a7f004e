"""Z-score standardisation using the population standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.literals import quoted

# A standard deviation this small relative to the mean is rounding error in a constant feature.
_NOISE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and standard deviation (0 for constant features), ignoring nulls."""

    features: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaling:
        columns = [quoted(name) for name in features]
        means = (f"coalesce(avg({x}), 0D)" for x in columns)
        stddevs = (
            f"IF(stddev_pop({x}) > {_NOISE_TOLERANCE}D * abs(avg({x})), stddev_pop({x}), 0D)"
            for x in columns
        )
        stats = df.selectExpr(
            f"array({', '.join(means)})", f"array({', '.join(stddevs)})"
        )
        return cls(list(features), *stats.first())

    def only(self, features: Sequence[str]) -> Scaling:
        indices = [self.features.index(name) for name in features]
        means, stddevs = (
            [values[i] for i in indices] for values in (self.means, self.deviations)
        )
        return Scaling(list(features), means, stddevs)

    def formulas(self) -> list[str]:
        """Return each feature's z-score as SQL. Nulls stay null, and constant features map to 0."""
        stats = zip(
            map(quoted, self.features), self.means, self.deviations, strict=True
        )
        return [
            f"({x} - {mean!r}D) * {1 / stddev!r}D" if stddev else f"nvl2({x}, 0D, NULL)"
            for x, mean, stddev in stats
        ]

    def z_scores(self) -> list[Column]:
        """Return one z-score column per feature, aliased to the feature name."""
        named_formulas = zip(self.formulas(), self.features, strict=True)
        return [F.expr(formula).alias(name) for formula, name in named_formulas]

    def restore(self, point: Sequence[float]) -> list[float]:
        """Convert z-scores back to the original feature scale."""
        terms = zip(point, self.means, self.deviations, strict=True)
        return [mean + z * stddev for z, mean, stddev in terms]
