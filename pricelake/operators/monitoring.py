"""Collector monitoring: products that stopped being observed and daily collector health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.history import utc_day


def stale_products(prices: DataFrame, products: DataFrame, as_of: dt.datetime, max_age_days: int = 3) -> DataFrame:
    """Catalogue products whose newest observation is older than ``max_age_days`` at ``as_of``.

    Products never observed are included with a null last time.  The newest
    time per product is a plain max, partially aggregated before the shuffle.
    """
    ts = F.lit(as_of).cast("timestamp")
    newest = prices.groupBy("product_id").agg(F.max("collected_at").alias("last_collected_at"))
    joined = products.select("product_id", "external_id", "name", "source").join(newest, "product_id", "left")
    age = (F.unix_micros(ts) - F.unix_micros(F.col("last_collected_at"))) / F.lit(86_400_000_000.0)
    return joined.withColumn("age_days", F.round(age, 3)).filter(
        F.col("last_collected_at").isNull() | (F.col("last_collected_at") < ts - F.make_dt_interval(F.lit(max_age_days)))
    ).select("product_id", "external_id", "name", "source", "last_collected_at", "age_days")


def collector_daily_health(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Per shop and UTC day: collector runs, observations, products seen, and the
    shares of out-of-stock readings and of readings without a rouble price.

    Observations are first reduced to one row per product and day, which also
    holds the times of its runs, then joined to the dimension.  So only the run
    times are counted as distinct values.
    """
    per_day = prices.groupBy("product_id", utc_day().alias("collected_date")).agg(
        F.collect_set("collected_at").alias("times"),
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(~F.col("availability"), 1)).alias("out"),
        F.count(F.when(F.col("price_rub").isNull(), 1)).alias("no_rub"),
    )
    joined = per_day.join(products.select("product_id", "source"), "product_id")
    counts = [F.when(F.col("place") == 0, F.col(c)).alias(c) for c in ("n", "out", "no_rub")]
    runs = joined.select("*", F.posexplode("times").alias("place", "time")).select("source", "collected_date", "time", *counts)
    return runs.groupBy("source", "collected_date").agg(
        F.count_distinct("time").alias("runs"),
        F.sum("n").alias("observations"),
        F.count("n").alias("products"),
        F.round(F.sum("out") / F.sum("n"), 4).alias("out_of_stock_share"),
        F.round(F.sum("no_rub") / F.sum("n"), 4).alias("missing_rouble_share"),
    )
