"""Offer records on their way from raw files to the staging table."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.text import normalize_name
from pricelake.schemas import CURRENCY_MAX, NAME_MAX, OFFER_FIELDS, SOURCE_MAX, TEXT_MAX

DEFAULT_CURRENCY = "RUB"
OFFER_KEY = ["external_id", "source"]
# Largest absolute price that still rounds to cents below 10^10.
PRICE_CEILING = Decimal("9999999999.995")


def conform(records: DataFrame) -> DataFrame:
    """The nine-field offer shape with record defaults: currency RUB, available, no url.

    Nothing else is cleaned; other columns pass through unchanged.
    """
    return records.withColumn(
        "currency", F.coalesce(F.col("currency"), F.lit(DEFAULT_CURRENCY))
    ).withColumn("availability", F.coalesce(F.col("availability"), F.lit(True)))


def parse_iso_time(text: Column) -> Column:
    """ISO-8601 text (with or without fraction and offset) as a UTC timestamp; null if unparseable.

    A time without a date is none: it would read as today's.
    """
    return F.when(text.rlike(r"^\s*\d{4}"), text.try_cast("timestamp"))


def latest_per_key(records: DataFrame) -> DataFrame:
    """Newest record of each (external_id, source), keys compared exactly (null is a key).

    Newest: greatest parsed collection time (null or unparseable last), then
    greatest file name, then greatest position.  Filtering on the rank lets
    Spark keep one row per key inside each task before the shuffle, so a key
    present in every file costs one row per task.
    """
    w = Window.partitionBy(*OFFER_KEY).orderBy(
        parse_iso_time(F.col("_collected_at")).desc_nulls_last(),
        F.col("_raw_file").desc_nulls_last(),
        F.col("_pos").desc_nulls_last(),
    )
    return records.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def price_out_of_range(price: Column) -> Column:
    """True when the price, rounded to cents, does not fit DECIMAL(12,2)."""
    fits = F.abs(price).try_cast("decimal(38,6)") < F.lit(PRICE_CEILING)
    return price.isNotNull() & ~F.coalesce(fits, F.lit(False))


def _longer(c: str, limit: int) -> Column:
    return F.length(F.col(c)) > limit


def violations(records: DataFrame) -> DataFrame:
    """One row per record and warehouse rule it breaks, identified by file and position."""
    rules = [
        ("name_null", F.col("name").isNull()),
        ("source_null", F.col("source").isNull()),
        ("price_null", F.col("price").isNull()),
        ("name_length", _longer("name", NAME_MAX)),
        ("source_length", _longer("source", SOURCE_MAX)),
        ("external_id_length", _longer("external_id", TEXT_MAX)),
        ("category_length", _longer("category", TEXT_MAX)),
        ("brand_length", _longer("brand", TEXT_MAX)),
        ("currency_length", _longer("currency", CURRENCY_MAX)),
        ("price_range", price_out_of_range(F.col("price"))),
    ]
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return records.select(
        "_raw_file", "_pos", F.explode(broken).alias("rule"), "external_id", "source"
    )


def loadable(records: DataFrame) -> Column:
    """Rows the warehouse accepts: name, source and price present, price in range."""
    return (
        F.col("name").isNotNull() & F.col("source").isNotNull() & F.col("price").isNotNull()
        & ~price_out_of_range(F.col("price"))
    )


def with_normalized_name(df: DataFrame) -> DataFrame:
    return df.withColumn("name_normalized", normalize_name(F.col("name")))


def union_offers(*parts: DataFrame) -> DataFrame:
    """All collectors' offers as one multiset, fields matched by name; ``origin`` names the extraction of each."""
    fields = [*OFFER_FIELDS, "origin"]
    same = [part.select(*[c for c in fields if c in part.columns]) for part in parts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), same).select(*fields)
