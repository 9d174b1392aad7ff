"""Sufficient statistics (sums of cross products) for least squares and principal component analysis.

A single aggregation reduces any number of rows to a matrix with one row and one column per score.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

# Values are shifted by a typical score before multiplying, to limit floating-point cancellation when centring.
ORIGIN = 80.0


def cross_products(terms: Sequence[str], weight: str = "1D") -> Column:
    """Build an aggregate for the weighted cross-product matrix of the SQL terms, as a flattened upper triangle."""
    sums = (
        f"sum({weight} * ({a}) * ({b}))"
        for a, b in combinations_with_replacement(terms, 2)
    )
    return expr(f"array({', '.join(sums)})")


def to_symmetric_matrix(triangle: Sequence[float | None], size: int) -> np.ndarray:
    """Expand the flattened upper triangle from ``cross_products`` into a symmetric matrix."""
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = [value or 0.0 for value in triangle]
    return upper + np.triu(upper, 1).T


def design_terms(columns: Sequence[str]) -> list[str]:
    """Return SQL expressions for the design matrix: a constant term and each column minus ``ORIGIN``."""
    return ["1D", *(f"`{name}` - {ORIGIN}D" for name in columns)]


def linear_combination(
    columns: Sequence[str], weights: Iterable[float], constant: float = 0.0
) -> Column:
    """Return the weighted sum of the columns plus ``constant``."""
    products = (
        f"`{name}` * {float(weight)!r}D"
        for name, weight in zip(columns, weights, strict=True)
    )
    return expr(" + ".join([f"{float(constant)!r}D", *products]))


def moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build the aggregate expressions read by ``Moments.from_row``. The columns must have no missing values."""
    return [
        cross_products(design_terms(columns)).alias("products"),
        array(*map(F.min, columns)).alias("lows"),
        array(*map(F.max, columns)).alias("highs"),
    ]


@dataclass(frozen=True, eq=False)
class Moments:
    """Cross-product sums and min/max values for a set of columns. Merge the moments of two datasets with ``+``."""

    columns: tuple[str, ...]
    products: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments of the rows with no missing values in ``columns``."""
        return cls.from_row(
            df.dropna(subset=list(columns)).agg(*moment_aggregates(columns)).first(),
            columns,
        )

    @classmethod
    def from_row(cls, row: Row, columns: Sequence[str]) -> "Moments":
        products = to_symmetric_matrix(row["products"], len(columns) + 1)
        return cls(
            tuple(columns),
            products,
            np.array(row["lows"], float),
            np.array(row["highs"], float),
        )

    def __add__(self, other: "Moments") -> "Moments":
        mins = np.fmin(self.lows, other.lows)
        maxes = np.fmax(self.highs, other.highs)
        return Moments(self.columns, self.products + other.products, mins, maxes)

    @property
    def count(self) -> int:
        return int(self.products[0, 0])

    @property
    def means(self) -> np.ndarray:
        return ORIGIN + self.products[0, 1:] / max(self.count, 1)

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the non-constant columns."""
        return self.lows < self.highs

    @property
    def scatter(self) -> np.ndarray:
        """Scatter matrix (sums of mean-centred cross products). Entries for constant columns are exactly 0."""
        sums = self.products[0, 1:]
        centred = self.products[1:, 1:] - np.outer(sums, sums) / max(self.count, 1)
        return centred * np.outer(self.varies, self.varies)
