"""Conversion of offer prices to roubles.

Two formulas exist and both are kept.  ``convert_to_rub`` is the loader's:
rates quoted in a base, result ``(x / rate[c]) * (rate[RUB] / rate[base])``.
``convert_cross_rate`` goes through a third quote currency as
``x / rate[c] * rate[RUB]``.  Each adds ``fx_applied`` so that a passed
through price is visible.  Rates arrive as a DataFrame of one rate set
(bounded by the number of currencies) and are broadcast to the offers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.money import double_to_cents

ROUBLE = "RUB"


def _rate_table(rates: DataFrame, base: str) -> DataFrame:
    """``currency, rate`` plus the set-wide RUB and base rates on every row."""
    whole = Window.partitionBy()
    # One rate per currency, so that a repeated currency cannot duplicate offers in the join.
    one_each = rates.groupBy(F.upper("currency").alias("fx_currency")).agg(
        F.max(F.col("rate").cast("double")).alias("fx_rate")
    )
    return one_each.select(
        "fx_currency", "fx_rate",
        F.max(F.when(F.col("fx_currency") == ROUBLE, F.col("fx_rate"))).over(whole).alias("fx_rub"),
        F.max(F.when(F.col("fx_currency") == F.lit(base), F.col("fx_rate"))).over(whole).alias("fx_base"),
    )


def _round_cents(x: Column) -> Column:
    return double_to_cents(x)


def convert_to_rub(offers: DataFrame, rates: DataFrame, base: str = ROUBLE,
                   price: str = "price", currency: str = "currency") -> DataFrame:
    """Adds ``price_converted`` and ``fx_applied`` by the loader's rules.

    First matching rule: currency RUB -> unchanged; currency or base without a
    rate -> unchanged; otherwise ``y * rate[RUB] / rate[base]`` rounded to
    cents like Python's ``round``, with ``y`` the price itself when the
    currency is the base or its rate is 0, else ``price / rate[c]``.  A
    missing RUB rate counts as 1.
    """
    table = F.broadcast(_rate_table(rates, base))
    c = F.upper(F.col(currency))
    x = F.col(price).cast("double")
    joined = offers.join(table, c == F.col("fx_currency"), "left")
    has_base = F.col("fx_base").isNotNull()
    y = F.when((c == F.lit(base)) | (F.col("fx_rate") == 0), x).otherwise(x / F.col("fx_rate"))
    factor = F.coalesce(F.col("fx_rub"), F.lit(1.0)) / F.col("fx_base")
    applies = (c != ROUBLE) & F.col("fx_rate").isNotNull() & has_base & x.isNotNull()
    return joined.select(
        *offers.columns,
        F.when(applies, _round_cents(y * factor)).otherwise(x).alias("price_converted"),
        F.coalesce(applies, F.lit(False)).alias("fx_applied"),
    )


def convert_cross_rate(offers: DataFrame, rates: DataFrame, base: str,
                       price: str = "price", currency: str = "currency") -> DataFrame:
    """Adds ``price_converted`` and ``fx_applied`` as ``x / rate[c] * rate[RUB]``.

    Pass-through (``fx_applied`` false) for roubles, currencies or a base
    without a rate, the base itself and a zero rate.  A missing RUB rate is
    replaced by the base's rate.
    """
    table = F.broadcast(_rate_table(rates, base))
    c = F.upper(F.col(currency))
    x = F.col(price).cast("double")
    joined = offers.join(table, c == F.col("fx_currency"), "left")
    r = F.coalesce(F.col("fx_rub"), F.col("fx_base"))
    applies = (
        (c != ROUBLE) & F.col("fx_rate").isNotNull() & F.col("fx_base").isNotNull()
        & (c != F.lit(base)) & (F.col("fx_rate") != 0) & x.isNotNull()
    )
    return joined.select(
        *offers.columns,
        F.when(applies, _round_cents(x / F.col("fx_rate") * r)).otherwise(x).alias("price_converted"),
        F.coalesce(applies, F.lit(False)).alias("fx_applied"),
    )


def rouble_rates(rates: DataFrame) -> DataFrame:
    """One response's rates re-expressed per rouble: each divided by its RUB rate."""
    whole = Window.partitionBy()
    rub = F.max(F.when(F.upper("currency") == ROUBLE, F.col("rate"))).over(whole)
    return rates.select(F.upper("currency").alias("currency"), (F.col("rate") / rub).alias("rate"))
