"""One dashboard request: every panel for one filter choice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import session
from pricelake.operators import categories, changes, dimension, forecast, history, latest
from pricelake.plans.analytics import DEFAULT_AS_OF, most_observed_product
from pricelake.sources.tables import prices, products


def panels(
    prices_df: DataFrame,
    products_df: DataFrame,
    source: str | None = None,
    brand: str | None = None,
    category: str | None = None,
    product_id: int | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
    movers: int = 10,
    horizon: int = 7,
) -> dict[str, DataFrame]:
    """The panels of one request as lazy DataFrames.

    Facets, movers and category averages cover every product, as the filter
    bar does not apply to them; current prices, history and the forecast's
    product list follow the filters.  Observations of the chosen products
    are selected once (a semi join) and shared by the filtered panels.
    """
    chosen = dimension.filter_products(products_df, source, brand, category)
    chosen_obs = prices_df.join(chosen.select("product_id"), "product_id", "left_semi")
    if product_id is None:
        product_id = most_observed_product(chosen_obs, chosen)
    one = prices_df.filter(F.col("product_id") == F.lit(product_id)) if product_id is not None \
        else prices_df.limit(0)
    all_changes = changes.price_changes(prices_df, products_df)
    return {
        "facets": dimension.product_facets(products_df),
        "current_prices": latest.current_prices(chosen_obs, chosen),
        "price_history": history.history_series(history.daily_rollup(chosen_obs), chosen),
        "movers": changes.change_leaders(all_changes, movers, "up").select(*changes.CHANGE_COLUMNS),
        "category_averages": categories.category_avg_prices(prices_df, products_df, as_of),
        "forecast": forecast.linear_forecast(history.daily_rollup(one), horizon),
    }


def dashboard_panels(
    spark: SparkSession,
    data_dir: str,
    source: str | None = "polka",
    brand: str | None = None,
    category: str | None = "Смартфоны",
) -> DataFrame:
    """All panels of one request as rows of (panel, row as JSON text)."""
    session.prepare(spark)
    parts = panels(prices(spark, data_dir), products(spark, data_dir), source, brand, category)
    out = None
    for name, df in parts.items():
        rows = df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out
