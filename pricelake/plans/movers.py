"""Price movers and alerts over the stored observation and product tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake import session
from pricelake.operators import changes as ch
from pricelake.sources.tables import prices, products


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change between every product's two newest observations."""
    session.prepare(spark)
    return ch.price_changes(prices(spark, data_dir), products(spark, data_dir)).drop("external_id")


def price_change_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` products by signed percentage change (biggest rises first)."""
    session.prepare(spark)
    changes = ch.price_changes(prices(spark, data_dir), products(spark, data_dir))
    return ch.change_leaders(changes, k, "up").select(*ch.CHANGE_COLUMNS)


def price_drop_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` products by largest percentage fall."""
    session.prepare(spark)
    changes = ch.price_changes(prices(spark, data_dir), products(spark, data_dir))
    return ch.change_leaders(changes, k, "down").select(*ch.CHANGE_COLUMNS)


def price_alerts(spark: SparkSession, data_dir: str, threshold: float = 15) -> DataFrame:
    """Every product whose latest move reached ``threshold`` percent, rises and falls."""
    session.prepare(spark)
    changes = ch.price_changes(prices(spark, data_dir), products(spark, data_dir))
    return ch.price_alerts(changes, threshold).select(*ch.CHANGE_COLUMNS, "direction")


def price_alerts_top50(spark: SparkSession, data_dir: str, threshold: float = 15) -> DataFrame:
    """Alerts as the scheduled check finds them: threshold crossings among the 50 leading rises."""
    session.prepare(spark)
    changes = ch.price_changes(prices(spark, data_dir), products(spark, data_dir))
    return ch.price_alerts(changes, threshold, candidate_limit=50).select(
        *ch.CHANGE_COLUMNS, "direction"
    )
