"""Monetary sums, ratios, quantiles and moments. All except the quantiles are exact regardless of partitioning."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    lit,
    nullif,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from tillwatch.schemas import MONEY_TOTAL

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def amount_total(condition: Column | None = None) -> Column:
    """Sum ``amount``, optionally filtered by ``condition``. Return 0 if no rows match."""
    amount = col("amount") if condition is None else when(condition, col("amount"))
    return sum_money(amount)


def sum_money(column: Column | str) -> Column:
    """Sum monetary amounts or subtotals as decimal(22,2). Return 0 if there are no values."""
    return coalesce(F.sum(column), lit(0)).cast(MONEY_TOTAL)


def rounded_ratio(
    numerator: Column, denominator: Column, decimal_places: int
) -> Column:
    """Return the ratio of two counts, rounded half up using integer arithmetic, or null if ``denominator`` is 0."""
    scale = 10**decimal_places
    return (
        call_function(
            "div",
            numerator * (2 * scale) + denominator,
            nullif(denominator * 2, lit(0)),
        )
        / scale
    )


def percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to 2 decimal places, or null if ``total`` is 0."""
    return rounded_ratio(count * 100, total, 2)


def approx_quantiles(column: str, **probabilities: float) -> list[Column]:
    """Return approximate quantile aggregates, aliased by keyword name and computed from a single sketch."""
    estimates = percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def amount_cents() -> Column:
    """Return ``amount`` in cents, as a decimal to avoid overflow in sums and sums of squares."""
    return (col("amount") * 100).cast("decimal(12,0)")


def squared_cents() -> Column:
    """Return the square of :func:`amount_cents`."""
    cents = amount_cents()
    return cents * cents


@dataclass(frozen=True)
class Moments:
    """Amount statistics derived from a count, a sum of cents and a sum of squared cents.

    All three are additive across groups and batches. The sums are centred on the mean, rounded to
    whole cents, before being cast to double. This avoids catastrophic cancellation, so the standard
    deviation is accurate for large, nearly equal amounts and exactly 0 for identical amounts.
    """

    count: Column
    cents: Column
    squares: Column

    @cached_property
    def _centre(self) -> Column:
        return floor(try_divide(self.cents.cast("double"), self.count) + 0.5).cast(
            "decimal(13,0)"
        )

    @cached_property
    def _excess(self) -> Column:
        return self.cents - self._centre * self.count

    @property
    def mean(self) -> Column:
        return try_divide(self.cents.cast("double"), self.count * 100)

    @property
    def deviation(self) -> Column:
        """The sample standard deviation, or null for fewer than two amounts."""
        shifted_sum_squares = (
            self.squares - self._centre * (self.cents + self._excess)
        ).cast("double")
        sum_squared_deviations = shifted_sum_squares - try_divide(
            F.pow(self._excess, 2), self.count
        )
        return sqrt(try_divide(sum_squared_deviations, self.count - 1)) / 100

    def above_mean(self, cents: Column) -> Column:
        """Return ``cents`` minus the mean, converted to currency units."""
        return (
            (cents - self._centre).cast("double")
            - try_divide(self._excess.cast("double"), self.count)
        ) / 100
