"""The offline CSV feed: reading the file and turning its lines into offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.text import is_blank, strip_unicode

CSV_COLUMNS = ["external_id", "name", "category", "brand", "source", "price", "currency", "availability"]
DEFAULT_SOURCE = "offline_csv"
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]


def read_csv_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header as text columns, matched by header name.

    Doubled quotes inside quoted cells need ``escape='"'``; absent columns
    are added as null so that the defaults apply.
    """
    raw = spark.read.option("header", True).option("escape", '"').option("inferSchema", False).csv(path)
    return raw.select(*[(F.col(c) if c in raw.columns else F.lit(None).cast("string")).alias(c)
                        for c in CSV_COLUMNS])


def rejection_reason(rows: DataFrame):
    price_text = strip_unicode(F.col("price"))
    return (
        F.when(is_blank(F.col("external_id")), F.lit("missing external_id"))
        .when(is_blank(F.col("name")), F.lit("missing name"))
        .when(F.col("price").isNull(), F.lit("missing price"))
        .when(~price_text.rlike(PLAIN_NUMBER), F.lit("price is not a plain number"))
    )


def availability_flag(text):
    t = F.lower(strip_unicode(text))
    return F.when(t.isin(*FALSE_WORDS), F.lit(False)).otherwise(F.lit(True))


def split_lines(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted offers, rejected lines with a reason) of CSV lines read as text."""
    tagged = rows.withColumn("_reason", rejection_reason(rows))
    accepted = tagged.filter(F.col("_reason").isNull()).select(
        F.col("external_id"),
        strip_unicode(F.col("name")).alias("name"),
        F.coalesce(F.col("category"), F.lit("")).alias("category"),
        F.coalesce(F.col("brand"), F.lit("")).alias("brand"),
        F.coalesce(F.col("source"), F.lit(DEFAULT_SOURCE)).alias("source"),
        strip_unicode(F.col("price")).cast("double").alias("price"),
        F.coalesce(F.col("currency"), F.lit("RUB")).alias("currency"),
        availability_flag(F.col("availability")).alias("availability"),
        F.lit(None).cast("string").alias("url"),
    )
    rejected = tagged.filter(F.col("_reason").isNotNull()).select(
        *CSV_COLUMNS, F.col("_reason").alias("reason")
    )
    return accepted, rejected
