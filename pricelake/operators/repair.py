"""Mending stored observations: missing rouble prices, and rows that should not be there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.money import cents_from_double
from pricelake.operators.currency import ROUBLE
from pricelake.operators.history import utc_day
from pricelake.operators.quality import duplicate_observations

# A price this many times above or below the product's median was misread.
MISREAD_FACTOR = 10


def rouble_repairs(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """``price_id, price_rub_old, price_rub_new, rate_date`` of each faulty observation.

    Faulty: no rouble price, or a foreign price stored as if it were roubles.
    The new price uses the newest rouble-based rate up to the observation's
    day; it is null if there is none or the result does not fit the column.
    Rates are looked up once per currency and day, not per observation.
    """
    code = F.upper("currency")
    unconverted = (code != ROUBLE) & (F.col("price") != 0) & (F.col("price_rub") == F.col("price"))
    faulty = prices.filter(F.col("price_rub").isNull() | unconverted).select(
        "price_id", "price", "price_rub", code.alias("code"), utc_day().alias("day"))
    usable = rates.filter((F.col("base_currency") == ROUBLE) & (F.col("rate") > 0)).select(
        F.col("target_currency").alias("code"), "rate_date", F.col("rate").cast("double").alias("rate"))
    of_day = (
        faulty.filter(F.col("code") != ROUBLE).select("code", "day").distinct().join(usable, "code").filter("rate_date <= day")
        .groupBy("code", "day").agg(F.max(F.struct("rate_date", "rate")).alias("latest"))
    )
    is_rouble = F.col("code") == ROUBLE
    converted = cents_from_double(F.col("price").cast("double") / F.col("latest.rate"))
    new = F.when(is_rouble, F.col("price")).otherwise(converted)
    return faulty.join(of_day, ["code", "day"], "left").select(
        "price_id", F.col("price_rub").alias("price_rub_old"), new.alias("price_rub_new"),
        F.when(~is_rouble & converted.isNotNull(), F.col("latest.rate_date")).alias("rate_date"))


def _median_sums(prices: DataFrame) -> DataFrame:
    """``product_id, twice_median`` over positive rouble prices.

    Equal prices are counted first, so a heavily observed product reaches the
    ordered window as its distinct prices only.
    """
    counted = prices.filter("price_rub > 0").groupBy("product_id", "price_rub").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("product_id")
    placed = counted.select(
        "product_id", "price_rub", F.sum("n").over(whole).alias("all"),
        F.sum("n").over(whole.orderBy("price_rub").rowsBetween(Window.unboundedPreceding, 0)).alias("upto"))
    lower = F.min(F.when(2 * F.col("upto") >= F.col("all"), F.col("price_rub")))
    upper = F.min(F.when(2 * F.col("upto") > F.col("all"), F.col("price_rub")))
    return placed.groupBy("product_id").agg((lower + upper).alias("twice_median"))


def unwanted_observations(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Rows of ``prices`` to take out, with the first ``reason`` that applies.

    ``orphan``: the product is not stored; ``copy``: a reloaded copy of an
    earlier row; ``misread``: not positive, or over ten times above or below
    the median of the product's other readings.
    """
    copies = duplicate_observations(prices).select(F.explode("extra_price_ids").alias("price_id")).distinct().withColumn("is_copy", F.lit(True))
    known = products.select("product_id").distinct().withColumn("is_known", F.lit(True))
    marked = prices.join(copies, "price_id", "left")
    medians = _median_sums(marked.filter("is_copy is null"))
    price, twice = F.col("price_rub"), F.col("twice_median")
    misread = (price <= 0) | (2 * price > MISREAD_FACTOR * twice) | (2 * MISREAD_FACTOR * price < twice)
    reason = F.when(F.col("is_known").isNull(), "orphan").when(F.col("is_copy"), "copy").when(misread, "misread")
    return (
        marked.join(known, "product_id", "left").join(medians, "product_id", "left")
        .select(*prices.columns, reason.alias("reason")).filter("reason is not null")
    )
