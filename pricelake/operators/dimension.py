"""Product dimension views: cleaned staging views, filter-bar facets and filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.operators.history import utc_day

# The dashboard's "all" choice in a filter ("Все" is Russian for "all").
ALL_CHOICE = "Все"

PRODUCT_COLUMNS = [
    "product_id", "external_id", "name", "category", "brand", "source", "created_at", "updated_at",
]


def clean_label(c: Column) -> Column:
    """Label as the cleaned views store it: outer spaces trimmed, lower-cased."""
    return F.lower(F.trim(c))


def stg_products(products: DataFrame) -> DataFrame:
    """Cleaned products: name trimmed; category, brand and source trimmed and lower-cased."""
    return products.select(
        "product_id", "external_id",
        F.trim("name").alias("name"),
        clean_label(F.col("category")).alias("category"),
        clean_label(F.col("brand")).alias("brand"),
        clean_label(F.col("source")).alias("source"),
        "created_at", "updated_at",
    )


def stg_prices(prices: DataFrame) -> DataFrame:
    """Cleaned observations: rouble price filled from the raw price, currency
    upper-cased, UTC collection date added, payload dropped."""
    return prices.select(
        "price_id", "product_id", "price",
        F.coalesce("price_rub", "price").alias("price_rub"),
        F.upper("currency").alias("currency"),
        "collected_at",
        utc_day().alias("collected_date"),
        "availability",
    )


def filter_products(
    products: DataFrame,
    source: str | None = None,
    brand: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Exact-match filters joined by AND; ``None`` or the "all" choice turns one off.

    Equality on literals is pushed into the Parquet scan.
    """
    for column, value in (("source", source), ("brand", brand), ("category", category)):
        if value is not None and value != ALL_CHOICE:
            products = products.filter(F.col(column) == F.lit(value))
    return products


def product_facets(products: DataFrame) -> DataFrame:
    """Distinct non-null stored values of source, brand and category, as filter choices."""
    long = products.select("source", "brand", "category").unpivot(
        [], ["source", "brand", "category"], "facet", "value"
    )
    return long.filter(F.col("value").isNotNull()).distinct().orderBy("facet", "value")
