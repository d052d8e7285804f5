"""Bringing stored results up to date after a load, from the days that it touched alone.

In both jobs the observations up to ``cutoff`` (a ``price_id``, by default the
median) count as loaded before, and the later ones as new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import session
from pricelake.operators import categories, dimension, forecast, history
from pricelake.plans.history_jobs import median_price_id
from pricelake.plans.maintenance import name_mart
from pricelake.schemas import PRICE_HISTORY, PRICES
from pricelake.sources.warehouse import Warehouse, bucketed

MART, TRENDS = "mart_daily_category_prices", "mart_price_trends"
MART_KEY = ["collected_date", "category", "source"]


def _split(wh: Warehouse, cutoff: int | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All observations, those loaded before, and the new ones."""
    prices = wh.read("prices", PRICES)
    if cutoff is None:
        cutoff = 0 if prices.isEmpty() else median_price_id(prices)
    return prices, prices.filter(F.col("price_id") <= cutoff), prices.filter(F.col("price_id") > cutoff)


def _days(rows: DataFrame) -> list:
    return [r[0] for r in rows.select(history.utc_day()).distinct().collect()]


def category_mart(prices: DataFrame, products: DataFrame) -> DataFrame:
    return categories.daily_category_prices(dimension.stg_prices(prices), dimension.stg_products(products))


def restate_mart(wh: Warehouse, prices: DataFrame, days: list) -> DataFrame:
    """Recompute some days of the category mart; returns the figures that are new or have changed.

    They are also added to ``mart_restatements``, the log of published changes.
    """
    published = wh.read(MART)
    in_days = F.coalesce(F.col("collected_date").isin(days), F.lit(False)) if days else F.lit(False)
    refreshed = category_mart(prices.filter(history.on_days(days)), wh.read("products"))
    wh.write_version("refreshed_mart_days", refreshed)
    refreshed = wh.read("refreshed_mart_days")
    figures = [c for c in refreshed.columns if c not in MART_KEY]
    old = published.filter(in_days).select(*MART_KEY, F.struct(*figures).alias("old"))
    same_key = [refreshed[c].eqNullSafe(old[c]) for c in MART_KEY]
    changed = refreshed.withColumn("new", F.struct(*figures)).join(old, same_key, "left").filter(~F.col("new").eqNullSafe(F.col("old")))
    log = wh.append("mart_restatements", changed.select(
        *[refreshed[c] for c in MART_KEY], F.when(F.col("old").isNull(), "added").otherwise("restated").alias("change"),
        F.col("old.avg_price_rub").alias("old_avg_price_rub"), F.col("new.avg_price_rub").alias("new_avg_price_rub"),
        F.col("old.observations").alias("old_observations"), F.col("new.observations").alias("new_observations")))
    wh.write_version(MART, published.filter(~in_days).unionByName(refreshed))
    name_mart(wh, MART)
    return log


def restate_trends(wh: Warehouse, prices: DataFrame, new: DataFrame, days: list) -> None:
    """Recompute the history of the touched days, and the trends of the products with new observations."""
    wh.replace_days(history.daily_rollup(prices.filter(history.on_days(days))).select(*history.HISTORY_COLUMNS), days)
    products = new.select("product_id").distinct()
    trends = history.price_trends(wh.read_history().join(products, "product_id", "left_semi"))
    wh.write_version(TRENDS, wh.read(TRENDS).join(products, "product_id", "left_anti").unionByName(trends))
    name_mart(wh, TRENDS)


def mart_restatements(spark: SparkSession, data_dir: str, cutoff: int | None = None, warehouse: str | None = None) -> DataFrame:
    """Which published category figures are new or have changed since the last load?

    Both marts are brought up to date under ``warehouse`` and can be read by name.
    """
    session.prepare(spark)
    wh = Warehouse(spark, warehouse or session.new_run_dir(spark, "restatements"), seed_dir=data_dir)
    prices, before, new = _split(wh, cutoff)
    if not wh.table(MART).version():
        wh.write_version(MART, category_mart(before, wh.read("products")))
        wh.replace_days(history.daily_rollup(before).select(*history.HISTORY_COLUMNS))
        past = wh.read_history()
        wh.write_version(TRENDS, history.price_trends(history.daily_rollup(before) if past is None else past))
    days = _days(new)
    log = restate_mart(wh, prices, days)
    if days:
        restate_trends(wh, prices, new, days)
    return log


def forecast_revisions(spark: SparkSession, data_dir: str, cutoff: int | None = None, horizon: int = 7,
                       warehouse: str | None = None) -> DataFrame:
    """How did the forecast of every product with new observations change?

    A product's line is stored as sums over its daily points, under
    ``warehouse``.  The points of the touched days are taken off and added anew,
    so a load reads no other observations, and rewrites only the key buckets of
    the products that it touched.  The lines name the state of the daily history
    that they rest on; if it has moved on without them, by another job or a run
    that was cut off, they are summed up from it again.
    """
    session.prepare(spark)
    wh = Warehouse(spark, warehouse or session.new_run_dir(spark, "forecasts"), seed_dir=data_dir)
    lines, days_table = bucketed(spark, f"{wh.root}/forecast_lines", ["product_id"]), wh.table("price_history")
    prices, before, new = _split(wh, cutoff)
    if not days_table.version():
        wh.replace_days(history.daily_rollup(before).select(*history.HISTORY_COLUMNS))
    if lines.notes.get("history") != days_table.version():
        lines.overwrite(forecast.line_sums(wh.read_history(PRICE_HISTORY)), history=days_table.version())
    days, products = _days(new), new.select("product_id").distinct()
    wh.write_version("refreshed_history_days", history.daily_rollup(prices.filter(history.on_days(days))).select(*history.HISTORY_COLUMNS))
    fresh, past = wh.read("refreshed_history_days"), days_table.read(days)
    parts = lines.parts_of(products)
    known = lines.read(parts)
    known = forecast.line_sums(fresh.limit(0)) if known is None else known
    changes = [forecast.line_sums(fresh.join(products, "product_id", "left_semi"))]
    if past is not None:
        changes.append(forecast.line_sums(past.join(products, "product_id", "left_semi"), sign=-1))
    updated = forecast.add_sums(known, *changes)
    sums = lambda name: F.struct(*forecast.LINE_SUMS).alias(name)
    date = F.date_add("last_date", horizon)
    wh.write_version("forecast_revisions", (
        updated.select("product_id", "last_date", sums("new")).join(products, "product_id", "left_semi")
        .join(known.select("product_id", sums("old")), "product_id", "left")
        .select("product_id", date.alias("forecast_date"), forecast.line_value("old", date).alias("old_prediction"),
                forecast.line_value("new", date).alias("new_prediction")).filter("new_prediction is not null")))
    if parts:
        wh.replace_days(fresh, days)
        lines.replace(updated, parts, history=days_table.version())
    return wh.read("forecast_revisions")
