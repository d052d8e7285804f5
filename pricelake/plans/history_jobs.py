"""Jobs that keep the partitioned daily price history up to date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import session
from pricelake.operators import history, order_stats
from pricelake.schemas import PRICE_HISTORY
from pricelake.sources.tables import prices
from pricelake.sources.warehouse import Warehouse

def refresh_days(wh: Warehouse, prices_df: DataFrame, days: list) -> None:
    """Recompute the history of the given days over all observations and replace
    exactly those day partitions.  ``days`` is a list of dates (bounded by the
    calendar), used as a literal filter."""
    if not days:
        return
    touched = prices_df.filter(history.on_days(days))
    wh.replace_days(history.daily_rollup(touched).select(*history.HISTORY_COLUMNS))


def read_history(wh: Warehouse) -> DataFrame:
    return wh.read_history(schema=PRICE_HISTORY).select(*history.HISTORY_COLUMNS)


def refresh_price_history(
    spark: SparkSession, data_dir: str, target_date: dt.date = dt.date(2024, 5, 29)
) -> DataFrame:
    """Recompute one day of the history and upsert it; returns that day's rows."""
    session.prepare(spark)
    wh = Warehouse(spark, session.new_run_dir(spark, "history"), seed_dir=data_dir)
    run_refresh(wh, prices(spark, data_dir), target_date)
    return read_history(wh).filter(F.col("history_date") == F.lit(target_date))


def run_refresh(wh: Warehouse, prices_df: DataFrame, target_date: dt.date) -> int:
    """Upsert the rollup of ``target_date``; an empty day writes nothing. Returns rows written."""
    rows = history.rollup_days(prices_df, target_date, target_date).select(*history.HISTORY_COLUMNS)
    rows = rows.persist()
    try:
        n = rows.count()
        if n:
            wh.replace_days(rows)
        return n
    finally:
        rows.unpersist()


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2024, 3, 1),
    end: dt.date = dt.date(2024, 5, 29),
) -> DataFrame:
    """Rebuild the history of every day in ``[start, end]``; other days are not touched."""
    session.prepare(spark)
    wh = Warehouse(spark, session.new_run_dir(spark, "backfill"), seed_dir=data_dir)
    wh.replace_days(history.rollup_days(prices(spark, data_dir), start, end).select(*history.HISTORY_COLUMNS))
    return read_history(wh).filter(F.col("history_date").between(F.lit(start), F.lit(end)))


def median_price_id(prices_df: DataFrame) -> int:
    """Exact median observation id (ids are distinct), found without sorting the table."""
    return order_stats.lower_median(prices_df, "price_id")


def late_day_refresh(spark: SparkSession, data_dir: str, cutoff: int | None = None) -> DataFrame:
    """Bring the history up to date after new and late rows arrive.

    Rows with ``price_id`` up to ``cutoff`` (default: the median id) form the
    existing history; every UTC day holding a later row is recomputed over all
    rows and its partition replaced.  ``refreshed`` marks the recomputed days.
    """
    session.prepare(spark)
    obs = prices(spark, data_dir)
    if cutoff is None:
        cutoff = median_price_id(obs)
    wh = Warehouse(spark, session.new_run_dir(spark, "late-days"), seed_dir=data_dir)
    old = obs.filter(F.col("price_id") <= cutoff)
    new = obs.filter(F.col("price_id") > cutoff)
    wh.replace_days(history.daily_rollup(old).select(*history.HISTORY_COLUMNS))
    touched = [r[0] for r in new.select(history.utc_day().alias("d")).distinct().collect()]
    refresh_days(wh, obs, touched)
    refreshed = F.col("history_date").isin(*touched) if touched else F.lit(False)
    return read_history(wh).select(*history.HISTORY_COLUMNS, refreshed.alias("refreshed"))
