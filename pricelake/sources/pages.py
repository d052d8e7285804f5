"""Offers extracted from stored search pages, per shop markup profile.

Pages are parsed inside the tasks that read them (``mapInPandas``): each
page yields at most a handful of offers, so the work is spread evenly over
the page table's partitions and nothing is gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.functions import html as H

PAGE_OFFER = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("external_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("availability", T.BooleanType()),
    T.StructField("url", T.StringType()),
])
OFFER_COLUMNS = [f.name for f in PAGE_OFFER.fields]

PROFILES = {
    "cards": H.PRODUCT_CARDS,
    "tiles": H.RESULT_TILES,
    "articles": H.ARTICLES,
    "links": H.PRODUCT_LINKS,
}


def profile_of(source: Column, fetch_mode: Column) -> Column:
    """The markup profile of a page, from its shop and fetch mode (null: no profile)."""
    return (
        F.when(source == "polka", F.lit("cards"))
        .when((source == "vitrina") & (fetch_mode == "browser"), F.lit("links"))
        .when(source == "vitrina", F.lit("tiles"))
        .when(source == "rynok", F.lit("articles"))
    )


def _ship_by_value() -> None:
    """Send the page parser to executors inside each task, by value.

    Executors then need no installed copy of this package: the parsing code
    travels with the task like any closure.
    """
    cloudpickle.register_pickle_by_value(H)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _extract_batches(limits: dict[str, int]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for page_id, source, profile, html in zip(pdf["page_id"], pdf["source"], pdf["profile"], pdf["html"]):
                for idx, ext_id, name, price in H.extract(html, PROFILES[profile], limits[profile]):
                    rows.append((page_id, idx, ext_id, name, "unknown", "unknown", source, price,
                                 "RUB", True, None, profile))
            yield pd.DataFrame(rows, columns=[*OFFER_COLUMNS, "profile"])
    return run


def extract_with_profile(pages: DataFrame, profiles: list[str] | None = None, link_limit: int = 5,
                         limit: int = 5) -> DataFrame:
    """Offers of every page whose profile is in ``profiles`` (default: all four).

    Columns: page_id, idx, the nine offer fields, ids as the shop shows them
    (positional ids repeat across pages), and the profile that found the offer.
    """
    chosen = pages.select(
        "page_id", "source", profile_of(F.col("source"), F.col("fetch_mode")).alias("profile"), "html"
    ).filter(F.col("profile").isNotNull())
    if profiles is not None:
        chosen = chosen.filter(F.col("profile").isin(*profiles))
    limits = {name: limit for name in PROFILES}
    limits["links"] = link_limit
    _ship_by_value()
    return chosen.mapInPandas(_extract_batches(limits), T.StructType([*PAGE_OFFER.fields, T.StructField("profile", T.StringType())]))


def extract_offers(pages: DataFrame, profiles: list[str] | None = None, link_limit: int = 5,
                   limit: int = 5) -> DataFrame:
    """The offers of ``extract_with_profile`` without the profile."""
    return extract_with_profile(pages, profiles, link_limit, limit).drop("profile")


def page_scoped_ids(offers: DataFrame) -> DataFrame:
    """Positional ids made unique by prefixing the page id; card ids (the shop's own) stay."""
    positional = F.col("source") != F.lit("polka")
    return offers.withColumn(
        "external_id",
        F.when(positional, F.concat(F.lit("p"), F.col("page_id").cast("string"), F.lit("-"), F.col("external_id")))
        .otherwise(F.col("external_id")),
    )


def pages_without_offers(pages: DataFrame, offers: DataFrame) -> DataFrame:
    """Ingestion-log rows (status 'error') for pages that gave no offer."""
    empty = pages.join(offers.select("page_id").distinct(), "page_id", "left_anti")
    return empty.select(
        "source",
        F.col("url").alias("file_path"),
        F.lit("error").alias("status"),
        F.lit(0).cast("long").alias("records_count"),
        F.lit("page has no offers").alias("error_message"),
        F.col("fetched_at").alias("ingested_at"),
        F.to_json(F.struct("page_id", "fetch_mode")).alias("metadata"),
    )
