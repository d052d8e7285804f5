"""Daily price history: the per-product, per-day rollup and what is built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.money import money_avg

HISTORY_COLUMNS = [
    "product_id", "history_date", "min_price", "max_price", "avg_price",
    "availability_status", "observations_count",
]


def utc_day(ts: str = "collected_at") -> Column:
    """UTC calendar day of a timestamp (the session time zone is UTC)."""
    return F.to_date(F.col(ts))


def on_days(days: list) -> Column:
    """Rows collected on one of ``days`` (dates).  The bounds around them reach the scan."""
    if not days:
        return F.lit(False)
    at = F.col("collected_at")
    first, last = F.lit(min(days)).cast("timestamp"), F.date_add(F.lit(max(days)), 1).cast("timestamp")
    return (at >= first) & (at < last) & utc_day().isin(list(days))


def daily_rollup(prices: DataFrame) -> DataFrame:
    """Per product and UTC day: min, max and average rouble price, stock status, row count.

    Every row counts once in ``observations_count``, null prices included;
    the price statistics ignore null prices.  Map-side partial aggregation
    shrinks a heavily observed product to one row per day and task before
    the shuffle.
    """
    return prices.groupBy("product_id", utc_day().alias("history_date")).agg(
        F.min("price_rub").alias("min_price"),
        F.max("price_rub").alias("max_price"),
        money_avg(F.sum("price_rub"), F.count("price_rub")).alias("avg_price"),
        F.when(F.bool_or("availability"), F.lit("in_stock"))
        .otherwise(F.lit("out_of_stock"))
        .alias("availability_status"),
        F.count(F.lit(1)).alias("observations_count"),
    )


def rollup_days(prices: DataFrame, first_day, last_day) -> DataFrame:
    """The rollup restricted to days in ``[first_day, last_day]``.

    The filter on the raw timestamp reaches the Parquet scan; on a table laid
    out by day (a ``collected_date`` partition column) the same bounds on the
    partition column prune whole folders.
    """
    start = F.to_timestamp(F.lit(str(first_day)))
    stop = F.to_timestamp(F.date_add(F.lit(str(last_day)).cast("date"), 1))
    window = prices.filter((F.col("collected_at") >= start) & (F.col("collected_at") < stop))
    if "collected_date" in prices.columns:
        window = window.filter(
            F.col("collected_date").between(F.lit(str(first_day)).cast("date"), F.lit(str(last_day)).cast("date"))
        )
    return daily_rollup(window)


def price_trends(history: DataFrame) -> DataFrame:
    """History rows plus the change of ``avg_price`` since the product's previous row."""
    w = Window.partitionBy("product_id").orderBy("history_date")
    return history.select(
        *HISTORY_COLUMNS,
        (F.col("avg_price") - F.lag("avg_price").over(w)).alias("avg_price_day_over_day"),
    )


def history_series(history: DataFrame, products: DataFrame) -> DataFrame:
    """Dashboard history panel: rows of the (filtered) products in date order.

    The product id is a second sort key so that the range partitioning of
    the sort can split one busy day over many tasks.
    """
    return (
        history.join(products.select("product_id", "name", "source", "brand", "category"), "product_id")
        .orderBy("history_date", "product_id")
        .select(
            "history_date", "name", "source", "brand", "category",
            "avg_price", "min_price", "max_price",
        )
    )
