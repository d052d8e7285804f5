"""Alert outbox: alerts appended once each to a table any sender can read."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.functions.alerts import alert_message
from pricelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

OUTBOX = "alert_outbox"
OUTBOX_KEY = ["product_id", "latest_collected_at"]
OUTBOX_COLUMNS = ["product_id", "latest_collected_at", "change_pct", "message"]
OUTBOX_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("latest_collected_at", T.TimestampType()),
    T.StructField("change_pct", T.DecimalType(20, 2)),
    T.StructField("message", T.StringType()),
])


def with_messages(alerts: DataFrame) -> DataFrame:
    """Adds the notification text to alert rows."""
    return alerts.withColumn(
        "message",
        alert_message(F.col("change_pct"), F.col("name"), F.col("source"),
                      F.col("price_prev"), F.col("price_latest")),
    )


def deliver(warehouse: Warehouse, alerts: DataFrame) -> int:
    """Append the alerts not yet in the outbox; returns how many were new.

    An alert is identified by the product and the time of the observation
    that raised it, so rerunning a job over the same data appends nothing.
    """
    rows = alerts.select(*OUTBOX_COLUMNS)
    existing = warehouse.read(OUTBOX, OUTBOX_SCHEMA)
    rows = rows.join(existing.select(*OUTBOX_KEY), OUTBOX_KEY, "left_anti")
    rows = rows.persist()
    try:
        n = rows.count()
        if n:
            warehouse.append(OUTBOX, rows)
        return n
    finally:
        rows.unpersist()


def deliver_logged(warehouse: Warehouse, alerts: DataFrame) -> int:
    """``deliver``, but a failed delivery is logged instead of stopping the caller."""
    try:
        return deliver(warehouse, alerts)
    except Exception as exc:  # delivery problems must not stop the alert job
        log.warning("alert delivery failed: %s", exc)
        return 0
