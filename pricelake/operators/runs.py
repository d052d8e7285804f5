"""Runs: successive readings of a product that agree in some state, as one row each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.text import normalize_name
from pricelake.operators.dimension import clean_label
from pricelake.operators.offers import OFFER_KEY, parse_iso_time


def _merged(rows: DataFrame, key: list[str], state: list[str], figures: list[Column]) -> DataFrame:
    order = Window.partitionBy(*key).orderBy("start")
    now = F.struct(*state)
    changed = (~now.eqNullSafe(F.lag(now).over(order))).cast("int")
    run = F.sum("_changed").over(order.rowsBetween(Window.unboundedPreceding, 0))
    numbered = rows.withColumn("_changed", changed).withColumn("_run", run)
    return numbered.groupBy(*key, "_run", *state).agg(F.min("start").alias("start"), *figures).drop("_run")


def runs(readings: DataFrame, key: list[str], state: list[str], figures: list[Column]) -> DataFrame:
    """Merge the readings of a key, in order of ``start``, as long as the ``state`` columns stay the same.

    ``figures`` are aggregates that may be taken again of their own results.
    Runs are formed within each day first, so that a product read all the time
    is spread over many tasks and brings a few rows a day to the last step.
    """
    by_day = _merged(readings.withColumn("_day", F.to_date("start")), [*key, "_day"], state, figures)
    return _merged(by_day.drop("_day"), key, state, figures)


def stock_outages(prices: DataFrame) -> DataFrame:
    """Every period without stock: its first reading, the reading that ended it, and the prices around it.

    A product is in stock at a time if any of its rows then says so; the row
    with the greatest ``price_id`` gives the price.
    """
    readings = prices.groupBy("product_id", F.col("collected_at").alias("start")).agg(
        F.coalesce(F.bool_or("availability"), F.lit(False)).alias("in_stock"),
        F.max(F.struct("price_id", "price_rub"))["price_rub"].alias("first_price"),
    ).withColumn("last_price", F.col("first_price")).withColumn("readings", F.lit(1).cast("long"))
    periods = runs(readings, ["product_id"], ["in_stock"], [
        F.min_by("first_price", "start").alias("first_price"), F.max_by("last_price", "start").alias("last_price"),
        F.sum("readings").alias("readings")])
    order = Window.partitionBy("product_id").orderBy("start")
    return periods.select(
        "product_id", "in_stock", F.col("start").alias("outage_start"), F.lead("start").over(order).alias("back_at"), "readings",
        F.lag("last_price").over(order).alias("price_before"), F.lead("first_price").over(order).alias("price_after"),
    ).filter(~F.col("in_stock")).drop("in_stock")


def attribute_readings(records: DataFrame) -> DataFrame:
    """Name, category and brand of each offer record that has a key, a name and a collection time."""
    at = parse_iso_time(F.col("_collected_at"))
    return records.select(*OFFER_KEY, at.alias("start"), "_raw_file", "_pos", "name", "category", "brand").dropna(
        subset=[*OFFER_KEY, "name", "start"])


def product_versions(readings: DataFrame) -> DataFrame:
    """One version per change of a product's name, category or brand.

    Case and outer spaces are no change, and null is the same as an empty text.
    Of several records of one collection time that of the greatest file, then
    position, counts.
    """
    attributes = ["name", "category", "brand"]
    last = F.max(F.struct("_raw_file", "_pos", F.struct(*attributes).alias("first")))["first"]
    compared = {f"same_{c}": F.coalesce((normalize_name if c == "name" else clean_label)(F.col(f"first.{c}")), F.lit("")) for c in attributes}
    once = readings.groupBy(*OFFER_KEY, "start").agg(last.alias("first")).withColumns(compared)
    versions = runs(once, OFFER_KEY, list(compared), [F.min_by("first", "start").alias("first")])
    order = Window.partitionBy(*OFFER_KEY).orderBy("start")
    return versions.select(*OFFER_KEY, F.col("start").alias("valid_from"), F.lead("start").over(order).alias("valid_to"), "first.*")
