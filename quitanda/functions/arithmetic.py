"""Deterministic arithmetic that does not depend on summation order.

Every function takes column names or SQL expressions, including aggregates.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def cents_to_decimal(cents: str, digits: int = 18) -> Column:
    """Convert integer cents to a decimal with scale 2."""
    return expr(f"CAST(({cents}) * 0.01BD AS DECIMAL({digits}, 2))")


def _divide_half_up_sql(numerator: str, denominator: str) -> str:
    n, d = f"({numerator})", f"({denominator})"
    return (
        f"CASE WHEN {d} > 0 THEN (2 * {n} + if({n} < 0, -{d}, {d})) div (2 * {d}) END"
    )


def divide_half_up(numerator: str, denominator: str) -> Column:
    """Divide and round to the nearest integer, ties away from zero. Return null unless the denominator is positive."""
    return expr(_divide_half_up_sql(numerator, denominator))


def ratio(numerator: str, denominator: str, places: int) -> Column:
    """Divide two exact numbers and round half up to a double. Return null unless the denominator is positive.

    The division is exact, so ties always round the same way. Both operands may be very large, as long
    as the result has at most 18 digits.
    """
    scale_factor = 10**places
    scaled_quotient = _divide_half_up_sql(
        f"({numerator}) * {scale_factor}BD", f"({denominator}) * 1BD"
    )
    return expr(f"{scaled_quotient} / {scale_factor}D")


def mean_of_hundredths(total: str, count: str) -> Column:
    """Compute the mean, to two decimal places, of values summed in hundredths, such as cents."""
    return ratio(total, f"100 * ({count})", 2)


def percentage(part: str, total: str, places: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up."""
    return ratio(f"100 * ({part})", total, places)


def round_stable(value: str) -> Column:
    """Round to four decimal places. Rounding to ten places first removes floating-point summation noise."""
    return expr(f"round(round({value}, 10), 4)")
