"""Decimal arithmetic that rounds once, half away from zero, and returns null on division by zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide, try_mod

from tallyloom.functions.columns import Expression, as_column


def to_money(amount: Expression) -> Column:
    """Cast an amount to the decimal type that all reports use for money."""
    return as_column(amount).cast("decimal(24,2)")


def from_cents(cents: Expression) -> Column:
    """Convert integer cents to a monetary amount."""
    return to_money(as_column(cents) * Decimal("0.01"))


def ratio(
    numerator: Expression, denominator: Expression, scale: int = 2, precision: int = 18
) -> Column:
    """Divide counts or monetary sums of any precision, rounding correctly to at most three decimal places.

    Spark rounds a quotient of high-precision decimals to six places, so double rounding would turn 0.1249996
    into 0.125 and then 0.13. Subtracting the remainder first truncates the quotient to `scale + 1` places,
    which leaves the final cast as the only rounding step.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    remainder = try_mod(numerator, denominator * Decimal(1).scaleb(-scale - 1))
    return try_divide(numerator - remainder, denominator).cast(
        f"decimal({precision},{scale})"
    )


def row_ratio(numerator: Expression, denominator: Expression, scale: int = 2) -> Column:
    """Divide a decimal of up to 27 digits by an int. Cheaper than `ratio`, as Spark retains enough scale here."""
    return try_divide(as_column(numerator), as_column(denominator)).cast(
        f"decimal(18,{scale})"
    )


def percentage(part: Expression, total: Expression, scale: int = 2) -> Column:
    """Return `part` as a percentage of `total`."""
    return ratio(as_column(part) * Decimal(100), total, scale)


def mean(value: Expression, scale: int = 2) -> Column:
    """Aggregate function: return the exact mean of the non-null integers or decimals."""
    value = as_column(value)
    return ratio(F.sum(value), count(value), scale)


def mean_of_ratios(
    numerator: Expression, denominator: Expression, scale: int = 2
) -> Column:
    """Aggregate function: return the unweighted mean of per-row ratios, skipping rows with a zero denominator.

    The quotients have scale 20 and their sum has scale 12, so repeating decimals add up correctly
    (e.g. 1/3 + 1/3 + 1/3 = 1) before the mean is rounded.
    """
    quotient = try_divide(
        as_column(numerator).cast("decimal(20,2)"),
        as_column(denominator).cast("bigint"),
    )
    return ratio(F.sum(quotient).cast("decimal(30,12)"), count(quotient), scale)
