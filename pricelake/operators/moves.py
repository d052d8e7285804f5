"""Price moves raised by arriving observations, in arrival (price_id) order.

An arriving row is compared with the product's current row: the newest
(``collected_at``, then ``price_id``) among rows that arrived before it.  If
the arriving row is newer it becomes current and may raise an alert.

"Newest among earlier rows" is a running maximum in ``price_id`` order.  It
is computed in two levels so that no product, however many rows it has, is
scanned by a single task: rows are cut into blocks of ``price_id`` values,
each (product, block) gets a running maximum of its own, and a second, tiny
running maximum over the blocks of a product carries the earlier blocks in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.money import pct_change

# Rows per block at most (price ids are unique, so a block of this many ids
# holds at most this many rows of one product).
BLOCK_IDS = 1 << 16
MOVE_COLUMNS = ["price_id", "product_id", "prev_price_id", "price_prev", "price_latest", "change_pct"]


def _order_key(prefix: str = "") -> F.Column:
    return F.struct(
        F.col(f"{prefix}collected_at").alias("collected_at"),
        F.col(f"{prefix}price_id").alias("price_id"),
        F.col(f"{prefix}price_rub").alias("price_rub"),
    )


def previous_current(rows: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Each row with ``prev``: the newest row of its product among rows with a
    smaller price_id (including ``current``, the state carried from earlier
    data), as a struct (collected_at, price_id, price_rub); null if none."""
    keyed = rows.select("product_id", "price_id", "collected_at", "price_rub").withColumn(
        "block", F.floor(F.col("price_id") / F.lit(BLOCK_IDS))
    ).withColumn("key", _order_key())
    in_block = Window.partitionBy("product_id", "block").orderBy("price_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    keyed = keyed.withColumn("prev_in_block", F.max("key").over(in_block))
    blocks = keyed.groupBy("product_id", "block").agg(F.max("key").alias("block_max"))
    before = Window.partitionBy("product_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("prev_blocks", F.max("block_max").over(before)).drop("block_max")
    out = keyed.join(blocks, ["product_id", "block"])
    candidates = [F.col("prev_in_block"), F.col("prev_blocks")]
    if current is not None:
        state = current.select("product_id", _order_key().alias("state_key"))
        out = out.join(state, "product_id", "left")
        candidates.append(F.col("state_key"))
    return out.select(
        "product_id", "price_id", "collected_at", "price_rub", "key",
        F.greatest(*candidates).alias("prev"),
    )


def price_moves(rows: DataFrame, current: DataFrame | None = None, threshold: float = 15) -> DataFrame:
    """Alerts raised by ``rows`` arriving after the state ``current``.

    A row raises one when it is newer than the product's previous current
    row, both rouble prices are known, the previous one is not 0 and the
    move is at least ``threshold`` percent either way.
    """
    prev = previous_current(rows, current)
    newer = F.col("prev").isNull() | (F.col("key") > F.col("prev"))
    moved = prev.filter(newer & F.col("prev").isNotNull()).select(
        "price_id", "product_id",
        F.col("prev.price_id").alias("prev_price_id"),
        F.col("prev.price_rub").alias("price_prev"),
        F.col("price_rub").alias("price_latest"),
    ).withColumn("change_pct", pct_change(F.col("price_latest"), F.col("price_prev")))
    return moved.filter(F.abs(F.col("change_pct")) >= F.lit(threshold)).select(*MOVE_COLUMNS)


def merge_latest(current: DataFrame | None, rows: DataFrame, columns: list[str]) -> DataFrame:
    """Newest row per product over the stored state and new rows (max is idempotent,
    so merging a batch twice changes nothing)."""
    fields = ["collected_at", "price_id", *[c for c in columns if c not in ("collected_at", "price_id")]]
    both = rows.select("product_id", *fields)
    if current is not None:
        both = current.select("product_id", *fields).unionByName(both)
    best = both.groupBy("product_id").agg(F.max(F.struct(*fields)).alias("row"))
    return best.select("product_id", *[F.col(f"row.{c}").alias(c) for c in fields])
