"""Alert jobs: notification texts, the scheduled check and the outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake import session
from pricelake.operators import changes as ch
from pricelake.operators import outbox
from pricelake.sources.tables import prices, products
from pricelake.sources.warehouse import Warehouse

ALERT_THRESHOLD = 15
SCHEDULED_CANDIDATES = 50


def _alerts(prices_df: DataFrame, products_df: DataFrame, candidate_limit: int | None) -> DataFrame:
    changes = ch.price_changes(prices_df, products_df, keep_time=True)
    return outbox.with_messages(ch.price_alerts(changes, ALERT_THRESHOLD, candidate_limit))


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notification text for every product whose latest move reached the threshold."""
    session.prepare(spark)
    return _alerts(prices(spark, data_dir), products(spark, data_dir), None).select("product_id", "message")


def run_alert_check(warehouse: Warehouse, prices_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """The scheduled check: alerts among the leading rises, delivered to the outbox.

    Returns the alerts as raised, which are stored as the newest check; a failed
    delivery is logged, not raised.
    """
    warehouse.write_version("raised_alerts", _alerts(prices_df, products_df, SCHEDULED_CANDIDATES))
    found = warehouse.read("raised_alerts")
    outbox.deliver_logged(warehouse, found)
    return found.select("product_id", "change_pct", "message")


def check_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled alert job over the stored tables, delivering into a fresh outbox."""
    session.prepare(spark)
    wh = Warehouse(spark, session.new_run_dir(spark, "alerts"), seed_dir=data_dir)
    return run_alert_check(wh, wh.read("prices"), wh.read("products"))


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert appended once to an outbox; a second run over the same data adds nothing."""
    session.prepare(spark)
    wh = Warehouse(spark, session.new_run_dir(spark, "outbox"), seed_dir=data_dir)
    for _ in range(2):
        outbox.deliver(wh, _alerts(wh.read("prices"), wh.read("products"), None))
    return wh.read(outbox.OUTBOX, outbox.OUTBOX_SCHEMA).select(*outbox.OUTBOX_COLUMNS)
