"""Rounding and averaging of money columns.

Two rounding rules meet in this domain:

* SQL rounding of exact decimals, half away from zero (Spark's ``round`` on a
  decimal column does this);
* rounding of a binary double to cents by its exact binary value, ties to
  even, as Python's ``round(x, 2)`` does: 2.675 is stored as 2.67499999...
  and becomes 2.67.  Java's ``DecimalFormat`` (behind ``format_number`` with
  a pattern) rounds the same way, so the conversion stays on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decimal import Decimal

from pricelake.schemas import MONEY

CENT = Decimal("0.01")


def double_to_cents(x: Column) -> Column:
    """A double of any size rounded to 2 places by its exact binary value, ties to even."""
    return F.call_function("format_number", x.cast("double"), F.lit("0.00")).try_cast("double")


def cents_from_double(x: Column, dtype: T.DecimalType = MONEY) -> Column:
    """Round a double to 2 places by its exact binary value, ties to even.

    A value too large for ``dtype`` gives null rather than failing the job
    (a converted rouble price can exceed what the column holds).
    """
    return F.call_function("format_number", x.cast("double"), F.lit("0.00")).try_cast(dtype)


def money_avg(total: Column, count: Column) -> Column:
    """Average of a cent-valued decimal sum over a row count, rounded to cents
    half away from zero on the exact quotient; null when the count is 0.

    Works in whole cents: ``(2 * |cents| + n) div (2 * n)`` is the exact
    half-away rounding of ``|cents| / n``.  A plain ``avg`` would round to
    6 places first, and a decimal quotient of large sums loses scale, so both
    could round twice on very large groups.
    """
    cents = (total * F.lit(100)).cast(T.DecimalType(38, 0))
    n = count.cast(T.DecimalType(20, 0))
    q = F.call_function("div", F.abs(cents) * F.lit(2) + n, n * F.lit(2))
    signed = F.when(cents < 0, -q).otherwise(q)
    return F.when(count > 0, signed.cast(T.DecimalType(20, 0)) * F.lit(CENT)).cast(MONEY)


def pct_change(latest: Column, previous: Column) -> Column:
    """100 * (latest - previous) / previous as decimal(20,2), half away from zero.

    The quotient of two cent amounts keeps 15 places before the final
    rounding, enough to make that rounding exact.  Null for a zero previous.
    """
    delta = latest - previous
    return F.when(
        previous != 0, F.round(F.lit(100) * delta / previous, 2)
    ).cast(T.DecimalType(20, 2))


def python_float_text(amount: Column) -> Column:
    """Text of a decimal(12,2) amount as Python prints the equivalent float.

    Such an amount has at most 12 significant digits, so its shortest float
    form is the decimal without trailing zeros, always keeping one fraction
    digit: 130.00 -> '130.0', 1299.50 -> '1299.5', 99.99 -> '99.99'.
    """
    return F.regexp_replace(amount.cast(MONEY).cast("string"), r"(\.\d)0$", "$1")


def one_decimal_text(x: Column) -> Column:
    """A double printed with one decimal by its exact binary value (15.25 -> '15.2')."""
    return F.call_function("format_number", x.cast("double"), F.lit("0.0"))
