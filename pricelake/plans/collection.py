"""Collection jobs: offers from stored pages and the CSV feed, landed and logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import session
from pricelake.operators import names, offers
from pricelake.plans.raw_layer import upsert_stored_rates
from pricelake.sources import csv_feed, pages, rates, snapshots
from pricelake.sources.tables import read_table
from pricelake.sources.warehouse import Warehouse

DEFAULT_COLLECTED_AT = "2024-05-30T00:00:00+00:00"


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_pages")


def _profile_job(spark: SparkSession, data_dir: str, profile: str, source: str,
                 fetch_mode: str | None, limit: int = 5) -> DataFrame:
    session.prepare(spark)
    page_rows = _pages(spark, data_dir).filter(F.col("source") == F.lit(source))
    if fetch_mode is not None:
        page_rows = page_rows.filter(F.col("fetch_mode") == F.lit(fetch_mode))
    wh = Warehouse(spark, session.new_run_dir(spark, f"pages-{profile}"))
    # Pages are parsed once: the offers are written, and both the log and the
    # result read the stored offers.
    wh.write_version("page_offers", pages.extract_offers(page_rows, [profile], link_limit=limit))
    found = wh.read("page_offers")
    wh.append("raw_ingestion_log", pages.pages_without_offers(page_rows, found))
    return found


def html_product_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five product cards of every polka search page."""
    return _profile_job(spark, data_dir, "cards", "polka", "http")


def html_result_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five result tiles of every vitrina search page fetched over http."""
    return _profile_job(spark, data_dir, "tiles", "vitrina", "http")


def html_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five article snippets of every rynok search page."""
    return _profile_job(spark, data_dir, "articles", "rynok", None)


def html_product_links(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Product links of browser-rendered vitrina pages."""
    return _profile_job(spark, data_dir, "links", "vitrina", "browser", limit)


def page_offer_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers of every stored page through its shop's profile, positional ids scoped to the page."""
    session.prepare(spark)
    page_rows = _pages(spark, data_dir)
    wh = Warehouse(spark, session.new_run_dir(spark, "pages"))
    wh.write_version("page_offers", pages.page_scoped_ids(pages.extract_offers(page_rows)))
    found = wh.read("page_offers")
    wh.append("raw_ingestion_log", pages.pages_without_offers(page_rows, found))
    return found


def resolve_page_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored product is behind each offer scraped from a page?"""
    found = page_offer_extraction(spark, data_dir).select("page_id", "idx", "source", "external_id", "name")
    return names.resolve_offers(found, read_table(spark, data_dir, "products")).drop("external_id")


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All collectors' offers as one multiset, tagged with the extraction that produced them."""
    session.prepare(spark)
    accepted, _ = csv_feed.split_lines(read_table(spark, data_dir, "offer_csv_rows"))
    page_rows = _pages(spark, data_dir).filter(
        (F.col("source") != "polka") | (F.col("fetch_mode") == "http")
    )
    names = {"cards": "html_product_cards", "tiles": "html_result_tiles", "articles": "html_articles", "links": "html_product_links"}
    origin = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[F.col("profile")]
    found = pages.extract_with_profile(page_rows).withColumn("origin", origin)  # one pass over the pages for all profiles
    return offers.union_offers(accepted.withColumn("origin", F.lit("csv_offers")), found)


def collect(wh: Warehouse, data_dir: str, collected_at: str = DEFAULT_COLLECTED_AT) -> tuple[str, DataFrame]:
    """One collection run into ``wh``: land every collector's offers as envelope files, log
    each batch, quarantine refused CSV lines and upsert the exchange rates.

    Returns the landing folder and the per-collector report (offers, inputs
    that gave none, refused lines).  No collector ever substitutes made-up offers.
    """
    spark = wh.spark
    landing = f"{wh.root}/raw"
    accepted, rejected = csv_feed.split_lines(read_table(spark, data_dir, "offer_csv_rows"))
    wh.write_version("rejected_csv_lines", rejected)
    page_rows = _pages(spark, data_dir).filter(F.col("source").isin("polka", "vitrina", "rynok"))
    wh.write_version("page_offers", pages.page_scoped_ids(pages.extract_offers(page_rows)))
    found = wh.read("page_offers")
    # CSV offers land under their own sources, page offers under their shop.
    snapshots.write_snapshots(accepted, landing, collected_at)
    snapshots.write_snapshots(found.drop("page_id", "idx"), landing, collected_at)
    landed = snapshots.read_snapshot_files(spark, landing)
    empty_pages = pages.pages_without_offers(page_rows, found)
    wh.append("raw_ingestion_log", snapshots.ingestion_log(landed).unionByName(empty_pages))
    upsert_stored_rates(wh, rates.parse_rate_responses(read_table(spark, data_dir, "rate_responses")))

    csv_offers_n = accepted.count()
    rejected_n = wh.read("rejected_csv_lines").count()
    page_counts = found.groupBy("source").agg(F.count(F.lit(1)).alias("offers"))
    empty_counts = empty_pages.groupBy("source").agg(F.count(F.lit(1)).alias("error_batches"))
    shops = spark.createDataFrame([("polka",), ("vitrina",), ("rynok",)], "source string")
    page_report = (
        shops.join(page_counts, "source", "left").join(empty_counts, "source", "left")
        .select("source", F.coalesce("offers", F.lit(0)).cast("long").alias("offers"),
                F.coalesce("error_batches", F.lit(0)).cast("long").alias("error_batches"),
                F.lit(0).cast("long").alias("rejected_lines"))
    )
    csv_report = spark.createDataFrame(
        [("offline_csv", csv_offers_n, 1 if csv_offers_n == 0 else 0, rejected_n)],
        "source string, offers bigint, error_batches bigint, rejected_lines bigint",
    )
    return landing, csv_report.unionByName(page_report)


def ingest_all_sources(spark: SparkSession, data_dir: str, collected_at: str = DEFAULT_COLLECTED_AT) -> DataFrame:
    """One collection run: every collector's offers landed per source and logged, rates loaded.

    Reports per collector the offers emitted, the inputs that gave none and
    the CSV lines refused.
    """
    session.prepare(spark)
    wh = Warehouse(spark, session.new_run_dir(spark, "ingest"), seed_dir=data_dir)
    _, report = collect(wh, data_dir, collected_at)
    return report
