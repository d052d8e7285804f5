"""Category price statistics: the 30-day leaderboard and the daily category mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.money import money_avg
from pricelake.operators.dimension import clean_label
from pricelake.operators.history import utc_day

# Sketch size for approximate distinct counts: 2^14 buckets, about 0.8%
# relative error, and exact counting while a group holds a few hundred ids.
SKETCH_LG_K = 14


def window_start(as_of: dt.datetime, days: int):
    return F.lit(as_of - dt.timedelta(days=days)).cast("timestamp")


def category_avg_prices(
    prices: DataFrame, products: DataFrame, as_of: dt.datetime, days: int = 30
) -> DataFrame:
    """Average rouble price and distinct products per stored (category, source).

    Observations from ``as_of - days`` on (inclusive, no upper bound).  Rows
    are first summed per product, so the join carries one row per product
    and the distinct count becomes a plain count after it.
    """
    recent = prices.filter(F.col("collected_at") >= window_start(as_of, days))
    per_product = recent.groupBy("product_id").agg(
        F.sum("price_rub").alias("s"), F.count("price_rub").alias("c")
    )
    joined = per_product.join(products.select("product_id", "category", "source"), "product_id")
    return (
        joined.groupBy("category", "source")
        .agg(
            money_avg(F.sum("s"), F.sum("c")).alias("avg_price_rub"),
            F.count(F.lit(1)).alias("products_count"),
        )
        .orderBy(F.col("avg_price_rub").desc_nulls_first())
    )


def approx_category_product_counts(
    prices: DataFrame, products: DataFrame, as_of: dt.datetime, days: int = 30
) -> DataFrame:
    """The 30-day category averages with a sketch-based distinct product count.

    Observations are summed per product before the join; the (category, source)
    groups carry a mergeable HLL sketch each.
    """
    recent = prices.filter(F.col("collected_at") >= window_start(as_of, days))
    per_product = recent.groupBy("product_id").agg(F.sum("price_rub").alias("s"), F.count("price_rub").alias("c"))
    joined = per_product.join(products.select("product_id", "category", "source"), "product_id")
    return (
        joined.groupBy("category", "source")
        .agg(
            money_avg(F.sum("s"), F.sum("c")).alias("avg_price_rub"),
            F.hll_sketch_estimate(F.hll_sketch_agg("product_id", SKETCH_LG_K)).alias(
                "approx_products_count"
            ),
        )
        .orderBy(F.col("avg_price_rub").desc_nulls_first())
    )


def approx_daily_active_products(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Rows and approximate distinct products per UTC day and product source, counted per product and day first."""
    per_day = prices.groupBy("product_id", utc_day().alias("collected_date")).agg(F.count(F.lit(1)).alias("n"))
    joined = per_day.join(products.select("product_id", "source"), "product_id")
    return joined.groupBy("collected_date", "source").agg(
        F.sum("n").alias("observations"),
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", SKETCH_LG_K)).alias("approx_products"),
    )


def daily_category_prices(stg_prices: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Daily rouble statistics per cleaned (category, source).

    Takes the cleaned views.  Observations are first reduced per product and
    day, so a product's many rows reach the join as one row per day.
    """
    per_product_day = stg_prices.groupBy("product_id", "collected_date").agg(
        F.sum("price_rub").alias("s"),
        F.count(F.lit(1)).alias("n"),
        F.min("price_rub").alias("lo"),
        F.max("price_rub").alias("hi"),
    )
    joined = per_product_day.join(stg_products.select("product_id", "category", "source"), "product_id")
    return joined.groupBy("collected_date", "category", "source").agg(
        money_avg(F.sum("s"), F.sum("n")).alias("avg_price_rub"),
        F.min("lo").alias("min_price_rub"),
        F.max("hi").alias("max_price_rub"),
        F.sum("n").alias("observations"),
    )


def category_price_index(history: DataFrame, products: DataFrame, window_days: int = 30,
                         accuracy: int = 10_000) -> DataFrame:
    """Daily price index per cleaned category: 100 x the median, over the
    category's products observed that day, of each product's daily average
    price relative to its own median over the trailing ``window_days`` days.

    A value near 100 means prices in the category sit at their recent level;
    because each product is compared with itself, a category-wide move shows
    while one product's jump barely moves the median.

    The per-product base is an exact median over a range window of the
    product's own days (at most ``window_days`` rows per frame, so the work
    per row is bounded however long the history); no self-join is needed.
    The category median uses a bounded sketch (``percentile_approx``), since
    one category-day can hold any number of products.
    """
    points = history.filter(F.col("avg_price") > 0).select(
        "product_id", F.col("history_date").alias("d"), F.col("avg_price").cast("double").alias("p")
    )
    trailing = Window.partitionBy("product_id").orderBy(F.unix_date(F.col("d"))).rangeBetween(
        -(window_days - 1), 0
    )
    vals = F.array_sort(F.collect_list("p").over(trailing))
    n = F.size(vals)
    base = F.when(n % 2 == 1, F.element_at(vals, ((n + 1) / 2).cast("int"))).otherwise(
        (F.element_at(vals, (n / 2).cast("int")) + F.element_at(vals, (n / 2 + 1).cast("int"))) / 2
    )
    rel = points.select("product_id", "d", (F.col("p") / base).alias("ratio"))
    labelled = rel.join(products.select("product_id", clean_label(F.col("category")).alias("category")),
                        "product_id")
    # Of an even count the sketch gives the lower middle value, and the upper one on the negated ratios.
    middles = F.percentile_approx("ratio", 0.5, accuracy) - F.percentile_approx(-F.col("ratio"), 0.5, accuracy)
    return labelled.groupBy("category", F.col("d").alias("index_date")).agg(
        F.round(F.lit(50.0) * middles, 2).alias("price_index"),
        F.count(F.lit(1)).alias("products"),
    )


__all__ = [
    "approx_category_product_counts",
    "category_price_index",
    "approx_daily_active_products",
    "category_avg_prices",
    "clean_label",
    "daily_category_prices",
]
