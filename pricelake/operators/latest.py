"""Newest observations per product.

"Newest" always means the greatest ``collected_at``, ties broken by the
greater ``price_id``.  Ranking runs on the narrow fact table before any join;
filtering on the rank lets Spark cut every product to its top rows inside each
map task (``WindowGroupLimit``), so even a product holding a third of all rows
sends only a few rows per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_first() -> Window:
    """Window over one product's rows, newest first."""
    return Window.partitionBy("product_id").orderBy(
        F.col("collected_at").desc(), F.col("price_id").desc()
    )


def newest_rows(prices: DataFrame, n: int, columns: list[str]) -> DataFrame:
    """The ``n`` newest observations of each product, with their rank ``rn`` (1 = newest)."""
    keep = list(dict.fromkeys(["product_id", "price_id", "collected_at", *columns]))
    return (
        prices.select(*keep)
        .withColumn("rn", F.row_number().over(newest_first()))
        .filter(F.col("rn") <= n)
    )


def latest_observation(prices: DataFrame) -> DataFrame:
    """One row per product id: its newest observation (orphan ids included)."""
    cols = ["price", "price_rub", "currency", "availability"]
    return newest_rows(prices, 1, cols).drop("rn")


def latest_prices(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Newest observation of every product that has one, with its attributes."""
    latest = latest_observation(prices)
    return latest.join(products, "product_id").select(
        "product_id", "name", "category", "brand", "source",
        "price", "price_rub", "currency", "collected_at", "availability",
    )


def current_prices(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Dashboard panel of current prices for the (already filtered) products, newest first."""
    latest = newest_rows(prices, 1, ["price_rub", "availability"]).drop("rn")
    return (
        products.select("product_id", "name", "brand", "category", "source")
        .join(latest, "product_id")
        .select(
            "product_id", "name", "brand", "category", "source",
            "price_rub", "availability", "collected_at",
        )
        # Many products share a collector run time: the id lets the sort split it.
        .orderBy(F.col("collected_at").desc(), F.col("product_id").asc())
    )
