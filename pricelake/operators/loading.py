"""Loading staged offers: product upserts and observation appends.

Both are pure functions of (stored table, incoming rows), so a job can write
their result as a new table version and a rerun computes the same thing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.money import cents_from_double
from pricelake.operators.offers import OFFER_KEY, parse_iso_time, price_out_of_range
from pricelake.schemas import PRICE_LIMIT

PRODUCT_COLUMNS = [
    "product_id", "external_id", "name", "category", "brand", "source", "created_at", "updated_at",
]
PRICE_COLUMNS = [
    "price_id", "product_id", "price", "price_rub", "currency", "collected_at", "availability", "raw_payload",
]
_ID_MASK = 0x7FFFFFFFFFFFFFFF


def stable_id(*cols: Column) -> Column:
    """A non-negative 63-bit id hashed from key columns: the same key always gets
    the same id, so reruns and retried tasks agree without any coordination."""
    return F.xxhash64(*cols).bitwiseAND(F.lit(_ID_MASK))


def _key_match(left: DataFrame, right: DataFrame) -> list[Column]:
    return [left[k].eqNullSafe(right[k]) for k in OFFER_KEY]


def product_rows(staged: DataFrame) -> DataFrame:
    """Staged rows the dimension accepts (name and source present), as attributes."""
    return staged.filter(F.col("name").isNotNull() & F.col("source").isNotNull()).select(
        "external_id", "source", "name",
        F.coalesce("category", F.lit("")).alias("category"),
        F.coalesce("brand", F.lit("")).alias("brand"),
    )


def upsert_products(existing: DataFrame, incoming: DataFrame, load_time: dt.datetime) -> DataFrame:
    """The dimension after upserting ``incoming`` on (external_id, source).

    A matched key keeps its id and creation time and takes the new name,
    category and brand; a new key gets a hashed id and ``load_time`` for both
    times; keys not incoming are unchanged.  One shuffle (a full outer join).
    ``_change`` tells each row's fate: inserted, updated or kept.
    """
    ts = F.lit(load_time).cast("timestamp")
    e = existing.alias("e")
    i = incoming.alias("i")
    joined = e.join(i, [F.col(f"e.{k}").eqNullSafe(F.col(f"i.{k}")) for k in OFFER_KEY], "full_outer")
    matched_or_new = F.col("i.source").isNotNull()
    is_new = F.col("e.product_id").isNull()
    return joined.select(
        F.when(is_new, F.lit("inserted")).when(matched_or_new, F.lit("updated"))
        .otherwise(F.lit("kept")).alias("_change"),
        F.when(is_new, stable_id(F.lit("product"), F.col("i.source"), F.col("i.external_id")))
        .otherwise(F.col("e.product_id")).alias("product_id"),
        F.when(is_new, F.col("i.external_id")).otherwise(F.col("e.external_id")).alias("external_id"),
        F.when(matched_or_new, F.col("i.name")).otherwise(F.col("e.name")).alias("name"),
        F.when(matched_or_new, F.col("i.category")).otherwise(F.col("e.category")).alias("category"),
        F.when(matched_or_new, F.col("i.brand")).otherwise(F.col("e.brand")).alias("brand"),
        F.when(is_new, F.col("i.source")).otherwise(F.col("e.source")).alias("source"),
        F.when(is_new, ts).otherwise(F.col("e.created_at")).alias("created_at"),
        F.when(matched_or_new, ts).otherwise(F.col("e.updated_at")).alias("updated_at"),
    )


def price_loadable(staged: DataFrame) -> Column:
    """Rows that become observations: name, source and price present, and the
    price, as offered and in roubles, below 10^10 in absolute value once
    rounded to cents, so that both fit DECIMAL(12,2)."""
    return (
        F.col("name").isNotNull() & F.col("source").isNotNull() & F.col("price").isNotNull()
        & (F.abs(F.col("price")) < F.lit(float(PRICE_LIMIT)))
        & ~price_out_of_range(F.col("price")) & ~price_out_of_range(F.coalesce("price_rub", "price"))
    )


def observations(staged: DataFrame, products: DataFrame, load_time: dt.datetime) -> DataFrame:
    """One observation, still without a ``price_id``, per loadable staged row, resolved to its product id.

    Prices are rounded to cents like Python's ``round``; the collection time
    is the file's time parsed as UTC, or ``load_time``; the payload keeps the
    landing file and the normalised name as JSON.
    """
    rows = staged.filter(price_loadable(staged))
    ids = products.groupBy(*OFFER_KEY).agg(F.min("product_id").alias("product_id"))  # a repeated key's first product gets them
    resolved = rows.join(ids, _key_match(rows, ids), "inner").select(
        rows["external_id"], rows["source"], ids["product_id"],
        *[rows[c] for c in ("price", "price_rub", "currency", "availability", "_raw_file",
                            "_collected_at", "name_normalized")],
    )
    collected = F.coalesce(parse_iso_time(F.col("_collected_at")), F.lit(load_time).cast("timestamp"))
    return resolved.select(
        "external_id", "source",
        "product_id",
        cents_from_double(F.col("price")).alias("price"),
        cents_from_double(F.coalesce(F.col("price_rub"), F.col("price"))).alias("price_rub"),
        "currency",
        collected.alias("collected_at"),
        "availability",
        F.to_json(F.struct(F.col("_raw_file").alias("raw_file"), "name_normalized"),
                  {"ignoreNullFields": "false"}).alias("raw_payload"),
    )


def number_observations(new_obs: DataFrame, top: int) -> DataFrame:
    """Adds ``price_id``: unique, above ``top``, and close together for rows of one task."""
    return new_obs.withColumn("price_id", F.lit(top).cast("long") + 1 + F.monotonically_increasing_id())


def mark_stored(new_obs: DataFrame, stored: DataFrame) -> DataFrame:
    """Adds ``_stored``: whether the observation's (product_id, collected_at) is already stored.

    The stored side is limited to the batch's days (a short list collected
    first): their span reaches the Parquet scan, and only rows of those days
    are shuffled.
    """
    days = new_obs.groupBy(F.to_date("collected_at").alias("day")).agg(
        F.min("collected_at").alias("lo"), F.max("collected_at").alias("hi")).filter("day is not null").collect()
    if not days:
        return new_obs.withColumn("_stored", F.lit(False))
    recent = (
        stored.filter(F.col("collected_at").between(F.lit(min(d.lo for d in days)), F.lit(max(d.hi for d in days))))
        .filter(F.to_date("collected_at").isin([d.day for d in days]))
        .select("product_id", "collected_at").distinct().withColumn("_stored", F.lit(True))
    )
    return new_obs.join(recent, ["product_id", "collected_at"], "left").withColumn(
        "_stored", F.coalesce(F.col("_stored"), F.lit(False))
    )


def not_yet_stored(new_obs: DataFrame, stored: DataFrame) -> DataFrame:
    """Drops observations whose (product_id, collected_at) is already stored."""
    return mark_stored(new_obs, stored).filter(~F.col("_stored")).drop("_stored")
