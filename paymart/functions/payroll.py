"""Payroll-specific expressions: success flag, currency label, pay rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.schemas import COUNTRY_CURRENCY, DEFAULT_CURRENCY, MONEY, SUCCESS_STATUS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_successful(status: Column | str = "status") -> Column:
    """True exactly when the status equals PROCESSED; never null."""
    return F.coalesce(_col(status) == F.lit(SUCCESS_STATUS), F.lit(False))


def currency_of(country: Column | str = "country_code") -> Column:
    """Currency label of a country code; unknown or null codes give USD."""
    pairs = []
    for code, currency in COUNTRY_CURRENCY.items():
        pairs += [F.lit(code), F.lit(currency)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, _col(country)), F.lit(DEFAULT_CURRENCY))


def round_cents_half_even(c: Column | str) -> Column:
    """Round a decimal amount to cents, ties to even, as decimal(12,2)."""
    return F.bround(_col(c), 2).cast(MONEY)


def sum_totals(c: str) -> Column:
    """Sum of partial money totals, in the type that summing the amounts themselves gives."""
    return F.sum(c).cast(T.DecimalType(MONEY.precision + 10, MONEY.scale))


def mean_half_up(total: Column | str, count: Column | str, scale: int = 6) -> Column:
    """Exact mean of decimal amounts from their sum and count.

    The sum is taken in whole cents, so the quotient is rounded half up to
    ``scale`` decimals exactly once, matching ``avg`` over the rows. Used
    where the mean must be rebuilt from partial sums (streaming state,
    incremental maintenance). Null when the count is zero.
    """
    cents = (_col(total) * 100).cast(T.DecimalType(38, 0))
    n = _col(count).cast(T.DecimalType(20, 0))
    factor = F.lit(10 ** (scale - 2)).cast(T.DecimalType(20, 0))
    scaled = F.abs(cents) * factor * 2 + n
    units = F.floor(scaled / (n * 2)).cast(T.DecimalType(38, 0))
    signed = F.when(cents < 0, -units).otherwise(units)
    value = (signed / F.lit(10**scale).cast(T.DecimalType(20, 0))).cast(
        T.DecimalType(10 + scale, scale)
    )
    return F.when(n > 0, value)
