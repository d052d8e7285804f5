"""Price moves between each product's two newest observations, movers and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.money import pct_change
from pricelake.operators.latest import newest_rows

CHANGE_COLUMNS = [
    "product_id", "name", "brand", "category", "source",
    "price_latest", "price_prev", "price_delta", "change_pct",
]


def latest_pairs(prices: DataFrame) -> DataFrame:
    """Per product id: price_rub of the newest and second-newest rows.

    Products with fewer than two rows or a null value in either are dropped.
    The aggregation reuses the window's partitioning on ``product_id``.
    """
    top2 = newest_rows(prices, 2, ["price_rub"])
    pairs = top2.groupBy("product_id").agg(
        F.max(F.when(F.col("rn") == 1, F.col("price_rub"))).alias("price_latest"),
        F.max(F.when(F.col("rn") == 2, F.col("price_rub"))).alias("price_prev"),
        F.max(F.when(F.col("rn") == 1, F.col("collected_at"))).alias("latest_collected_at"),
    )
    return pairs.filter(F.col("price_latest").isNotNull() & F.col("price_prev").isNotNull())


def price_changes(prices: DataFrame, products: DataFrame, keep_time: bool = False) -> DataFrame:
    """Change of every product between its two newest observations, in roubles and percent."""
    pairs = latest_pairs(prices).select(
        "product_id",
        "latest_collected_at",
        "price_latest",
        "price_prev",
        (F.col("price_latest") - F.col("price_prev")).alias("price_delta"),
        pct_change(F.col("price_latest"), F.col("price_prev")).alias("change_pct"),
    )
    joined = pairs.join(
        products.select("product_id", "external_id", "name", "brand", "category", "source"),
        "product_id",
    )
    extra = ["external_id"] + (["latest_collected_at"] if keep_time else [])
    return joined.select(*CHANGE_COLUMNS, *extra)


def ranked_moves(changes: DataFrame, direction: str = "up") -> list:
    """Sort keys of the movers list: rises first for 'up', falls first for 'down'.

    Nulls go last either way; equal percentages are ordered by source and the
    shop's id so that the list is repeatable.
    """
    if direction == "up":
        pct = F.col("change_pct").desc_nulls_last()
    elif direction == "down":
        pct = F.col("change_pct").asc_nulls_last()
    else:
        raise ValueError(f"direction must be 'up' or 'down', not {direction!r}")
    return [pct, F.col("source").asc(), F.col("external_id").asc()]


def change_leaders(changes: DataFrame, k: int = 10, direction: str = "up") -> DataFrame:
    """First ``k`` products by percentage change (a global top-k, no full sort)."""
    return changes.orderBy(*ranked_moves(changes, direction)).limit(k)


def with_direction(changes: DataFrame) -> DataFrame:
    return changes.withColumn(
        "direction", F.when(F.col("change_pct") > 0, "up").otherwise("down")
    )


def price_alerts(
    changes: DataFrame, threshold: float = 15, candidate_limit: int | None = None
) -> DataFrame:
    """Products whose latest move is at least ``threshold`` percent either way.

    ``candidate_limit=None`` checks every product.  A number is the
    scheduled check's mode: only that many leading rises are checked, so
    falls show up only when few products rose.
    """
    candidates = changes
    if candidate_limit is not None:
        candidates = change_leaders(changes, candidate_limit, "up")
    hit = F.abs(F.col("change_pct")) >= F.lit(threshold)
    return with_direction(candidates.filter(hit))
