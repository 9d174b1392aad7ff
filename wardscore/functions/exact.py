"""Fixed-point means that round deterministically regardless of partitioning.

Floating-point sums are order-dependent, so a mean of exactly 84.165 can land on either side of the rounding
boundary. Published figures are therefore summed as scaled integers and rounded only once.
"""

from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    least,
    lit,
    nanvl,
    nullif,
    pmod,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DecimalType, DoubleType, LongType

# A scale of 17 preserves every significant digit of any double >= 0.1.
_DECIMAL_PLACES = 17
_COARSE_STEP = 10_000


class Sums(NamedTuple):
    """Additive components of a weighted mean.

    ``fine`` is value times weight in units of 1e-17. Whole multiples of 10,000, which occur only in invalid values,
    are accumulated separately in ``coarse`` to avoid decimal overflow.
    """

    fine: Column
    coarse: Column
    weight: Column

    @classmethod
    def of(cls, value: Column, weight: Column | int = 1) -> "Sums":
        """Build one row's components from a double's decimal representation and an integer weight."""
        weight = when(value.isNotNull(), lit(weight).cast("long"))
        decimal_value = value.try_cast(DecimalType(38, _DECIMAL_PLACES))
        remainder = when(F.abs(value) < _COARSE_STEP, decimal_value).otherwise(
            zeroifnull(decimal_value % _COARSE_STEP)
        )
        scaled_value = (remainder * lit(Decimal(10**_DECIMAL_PLACES))).cast(
            DecimalType(21, 0)
        )
        return cls(
            scaled_value * weight,
            nanvl(value - value % _COARSE_STEP, value) * weight,
            weight,
        )

    @classmethod
    def types(cls, prefix: str) -> dict[str, DataType]:
        """Return the column names and data types used to store the components."""
        return dict(
            zip(
                (f"{prefix}_{field}" for field in cls._fields),
                (DecimalType(38, 0), DoubleType(), LongType()),
            )
        )

    @classmethod
    def read(cls, prefix: str) -> "Sums":
        return cls(*map(col, cls.types(prefix)))

    def named(self, prefix: str) -> dict[str, Column]:
        return dict(zip(self.types(prefix), self))

    def map(self, func: Callable[[Column], Column]) -> "Sums":
        return Sums(*map(func, self))

    def mean(self) -> Column:
        return try_divide(
            self.coarse + self.fine.cast("double") / 10.0**_DECIMAL_PLACES, self.weight
        )

    def rounded_mean(self) -> Column:
        """Return the mean rounded half away from zero to two decimal places.

        Means too large for a double to represent two decimal places are returned unrounded.
        """
        # Truncating the total towards zero at three decimal places does not change the rounded result.
        remainder = pmod(self.fine, lit(10 ** (_DECIMAL_PLACES - 3)))
        floored = self.coarse.try_cast(DecimalType(30, 0)) + (
            self.fine - remainder
        ) * lit(Decimal(1).scaleb(-_DECIMAL_PLACES))
        total = floored + when(
            (floored < 0) & (remainder > 0), lit(Decimal("0.001"))
        ).otherwise(0)
        exceeds_precision = F.abs(self.coarse) > least(
            lit(5e29), F.abs(self.weight) * 1e13
        )
        return when(exceeds_precision, self.mean()).otherwise(
            rounded_ratio(total, self.weight)
        )


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Divide decimals or integers, returning a double rounded half away from zero, or null on division by zero."""
    # Truncating the quotient at one extra decimal place does not change the rounded result.
    places = scale + 1
    divisor = nullif(denominator, lit(0)) * lit(Decimal(1).scaleb(-places))
    return F.round(call_function("div", numerator, divisor), -1) / 10.0**places


def rounded_mean(value: Column) -> Column:
    """Aggregate the non-null values into a mean rounded to two decimal places."""
    return Sums.of(value).map(F.sum).rounded_mean()


def rounded_weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate rows with a non-null value and weight into a weighted mean rounded to two decimal places."""
    return Sums.of(value, weight).map(F.sum).rounded_mean()
