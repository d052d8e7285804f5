"""Analytical jobs over the stored product and observation tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import session
from pricelake.operators import categories, dimension, forecast, history, latest, monitoring, quality, runs, shops
from pricelake.sources.tables import prices, products, read_table

# Default as-of time of the windowed reports: the day after the stored sample ends.
DEFAULT_AS_OF = dt.datetime(2024, 5, 30, 0, 0, 0)


def daily_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily min, max and average rouble price, stock status and row count per product."""
    session.prepare(spark)
    return history.daily_rollup(prices(spark, data_dir)).select(*history.HISTORY_COLUMNS)


def price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily history with the change of the average since the previous history row."""
    session.prepare(spark)
    return history.price_trends(history.daily_rollup(prices(spark, data_dir)))


def category_avg_prices(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """30-day average rouble price and distinct products per stored category and source."""
    session.prepare(spark)
    return categories.category_avg_prices(prices(spark, data_dir), products(spark, data_dir), as_of)


def approx_category_product_counts(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The 30-day category averages with a sketch-estimated product count."""
    session.prepare(spark)
    return categories.approx_category_product_counts(
        prices(spark, data_dir), products(spark, data_dir), as_of
    )


def approx_daily_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations and estimated distinct products per day and source."""
    session.prepare(spark)
    return categories.approx_daily_active_products(prices(spark, data_dir), products(spark, data_dir))


def stg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned observation view."""
    session.prepare(spark)
    return dimension.stg_prices(prices(spark, data_dir))


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned product view."""
    session.prepare(spark)
    return dimension.stg_products(products(spark, data_dir))


def daily_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily category mart over the cleaned views."""
    session.prepare(spark)
    return categories.daily_category_prices(
        dimension.stg_prices(prices(spark, data_dir)), dimension.stg_products(products(spark, data_dir))
    )


def product_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter choices: every stored source, brand and category."""
    session.prepare(spark)
    return dimension.product_facets(products(spark, data_dir))


def filter_products(
    spark: SparkSession,
    data_dir: str,
    source: str | None = "polka",
    brand: str | None = None,
    category: str | None = "Смартфоны",
) -> DataFrame:
    """Products matching the filter bar (default: smartphones at polka)."""
    session.prepare(spark)
    return dimension.filter_products(products(spark, data_dir), source, brand, category).select(
        *dimension.PRODUCT_COLUMNS
    )


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest observation of every product, with its attributes."""
    session.prepare(spark)
    return latest.latest_prices(prices(spark, data_dir), products(spark, data_dir))


def current_prices(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    brand: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Dashboard panel: current price of each product matching the filters, newest first."""
    session.prepare(spark)
    chosen = dimension.filter_products(products(spark, data_dir), source, brand, category)
    rows = prices(spark, data_dir)
    if source or brand or category:
        rows = _observations_of(rows, chosen)
    return latest.current_prices(rows, chosen)


def price_history_series(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    brand: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Dashboard panel: daily history of the products matching the filters."""
    session.prepare(spark)
    chosen = dimension.filter_products(products(spark, data_dir), source, brand, category)
    rows = prices(spark, data_dir)
    if source or brand or category:
        rows = _observations_of(rows, chosen)
    return history.history_series(history.daily_rollup(rows), chosen)


def _observations_of(prices_df: DataFrame, chosen: DataFrame) -> DataFrame:
    """Observations of the chosen products only, selected before any ranking or rollup."""
    return prices_df.join(chosen.select("product_id"), "product_id", "left_semi")


def price_forecast(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    """Linear forecast of every product's daily average price, ``horizon`` days ahead."""
    session.prepare(spark)
    return forecast.linear_forecast(history.daily_rollup(prices(spark, data_dir)), horizon)


def most_observed_product(prices_df: DataFrame, products_df: DataFrame) -> int | None:
    """Id of the catalogue product with the most observations (smallest id on ties)."""
    counts = prices_df.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    top = (
        counts.join(products_df.select("product_id"), "product_id", "left_semi")
        .orderBy(F.col("n").desc(), F.col("product_id").asc())
        .select("product_id")
        .first()
    )
    return None if top is None else int(top[0])


def forecast_selected_product(
    spark: SparkSession, data_dir: str, product_id: int | None = None, horizon: int = 7
) -> DataFrame:
    """Dashboard forecast for one product; by default the most observed one.

    The chosen id is a literal filter, so only that product's rows leave the scan.
    """
    session.prepare(spark)
    obs = prices(spark, data_dir)
    if product_id is None:
        product_id = most_observed_product(obs, products(spark, data_dir))
    if product_id is None:
        return forecast.linear_forecast(history.daily_rollup(obs.limit(0)), horizon)
    one = obs.filter(F.col("product_id") == F.lit(product_id))
    return forecast.linear_forecast(history.daily_rollup(one), horizon)


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations stored more than once by repeated loads."""
    session.prepare(spark)
    return quality.duplicate_observations(prices(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows breaking not-null, uniqueness, reference and length rules."""
    session.prepare(spark)
    return quality.constraint_violations(products(spark, data_dir), prices(spark, data_dir))


def stale_products(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   max_age_days: int = 3) -> DataFrame:
    """Products whose newest observation is older than ``max_age_days`` (or that were never observed)."""
    session.prepare(spark)
    return monitoring.stale_products(prices(spark, data_dir), products(spark, data_dir), as_of, max_age_days)


def collector_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop and day: collector runs, observations, products and data-quality shares."""
    session.prepare(spark)
    return monitoring.collector_daily_health(prices(spark, data_dir), products(spark, data_dir))


def category_price_index(spark: SparkSession, data_dir: str, window_days: int = 30) -> DataFrame:
    """Daily price index per cleaned category (100 = products at their own recent median)."""
    session.prepare(spark)
    return categories.category_price_index(
        history.daily_rollup(prices(spark, data_dir)), products(spark, data_dir), window_days
    )


def source_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which shop sells each linked item cheapest, and how far do the shops' prices lie apart?"""
    session.prepare(spark)
    return shops.source_price_gaps(read_table(spark, data_dir, "item_links"), products(spark, data_dir), prices(spark, data_dir))


def suggest_item_links(spark: SparkSession, data_dir: str, min_similarity: float = 0.5) -> DataFrame:
    """Which item is each product without a link most likely to be?"""
    session.prepare(spark)
    return shops.suggest_item_links(products(spark, data_dir), read_table(spark, data_dir, "item_links"), min_similarity)


def forecast_backtest(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    """How far does the linear forecast miss, per day ahead, beside keeping the last price?"""
    session.prepare(spark)
    return forecast.backtest(history.daily_rollup(prices(spark, data_dir)), horizon)


def price_move_followers(spark: SparkSession, data_dir: str, window: int = 14) -> DataFrame:
    """Which shops follow a sharp price move of the same item, and how soon?"""
    session.prepare(spark)
    return shops.price_move_followers(
        read_table(spark, data_dir, "item_links"), products(spark, data_dir), prices(spark, data_dir), window=window)


def stock_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When was each product out of stock, and did its price change over that time?"""
    session.prepare(spark)
    return runs.stock_outages(prices(spark, data_dir))
