"""Jobs over the raw landing layer: snapshot records, audit log, rates, CSV feed, staging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import session
from pricelake.functions.text import normalize_name, price_from_label
from pricelake.operators import currency, offers
from pricelake.schemas import OFFER_FIELDS
from pricelake.sources import csv_feed, rates, snapshots
from pricelake.sources.tables import read_table
from pricelake.sources.warehouse import Warehouse

STAGING_COLUMNS = [*OFFER_FIELDS, "_raw_file", "_collected_at", "price_rub", "name_normalized"]


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offer_snapshots")


def raw_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per offer record of every landed file, with file, collection time and position."""
    session.prepare(spark)
    return snapshots.scan_records(_snapshots(spark, data_dir))


def conform_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record in the nine-field offer shape with the record defaults."""
    session.prepare(spark)
    recs = offers.conform(snapshots.scan_records(_snapshots(spark, data_dir)))
    return recs.select(*OFFER_FIELDS, "_raw_file", "_pos")


def deduplicate_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest raw record of each (external_id, source)."""
    session.prepare(spark)
    recs = offers.conform(snapshots.scan_records(_snapshots(spark, data_dir)))
    return offers.latest_per_key(recs).select(*OFFER_FIELDS, "_raw_file", "_collected_at", "_pos")


def validate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records checked against the warehouse rules, one row per broken rule.

    The failing records are also written apart (a quarantine table) so the
    load can proceed without them.
    """
    session.prepare(spark)
    recs = offers.conform(snapshots.scan_records(_snapshots(spark, data_dir)))
    found = offers.violations(recs)
    wh = Warehouse(spark, session.new_run_dir(spark, "validate"))
    bad = recs.join(found.select("_raw_file", "_pos").distinct(), ["_raw_file", "_pos"], "left_semi")
    wh.write_version("quarantined_records", bad)
    return found


def ingestion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit log, one row per landed file, appended to the log table and read back."""
    session.prepare(spark)
    wh = Warehouse(spark, session.new_run_dir(spark, "ingestion-log"))
    wh.append("raw_ingestion_log", snapshots.ingestion_log(_snapshots(spark, data_dir)))
    return wh.read("raw_ingestion_log").select(*snapshots.LOG_COLUMNS)


def ingestion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector source: files, records, failed files, first and last arrival."""
    session.prepare(spark)
    return snapshots.ingestion_summary(snapshots.ingestion_log(_snapshots(spark, data_dir)))


def fx_rates_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored exchange-rate responses as one rate row per currency."""
    session.prepare(spark)
    return rates.parse_rate_responses(read_table(spark, data_dir, "rate_responses"))


def upsert_stored_rates(wh: Warehouse, parsed: DataFrame) -> DataFrame:
    """Write the rate table's next version with the parsed rates upserted; returns it."""
    existing = wh.read("currency_rates")
    wh.write_version("currency_rates", rates.upsert_rates(existing, rates.rate_rows_for_upsert(parsed)))
    return wh.read("currency_rates")


def upsert_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rate table after upserting every parsed response."""
    session.prepare(spark)
    wh = Warehouse(spark, session.new_run_dir(spark, "rates"), seed_dir=data_dir)
    parsed = rates.parse_rate_responses(read_table(spark, data_dir, "rate_responses"))
    return upsert_stored_rates(wh, parsed)


def currency_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate job: parse and upsert every response, reporting what each one yielded."""
    session.prepare(spark)
    wh = Warehouse(spark, session.new_run_dir(spark, "rates"), seed_dir=data_dir)
    responses = read_table(spark, data_dir, "rate_responses")
    parsed = rates.parse_rate_responses(responses)
    upsert_stored_rates(wh, parsed)
    per_response = parsed.groupBy("response_id").agg(
        F.first("base").alias("base"),
        F.count(F.when(F.col("currency") != F.col("base"), 1)).alias("rates_count"),
    )
    return responses.select("response_id", F.to_date("fetched_at").alias("rate_date")).join(
        per_response, "response_id", "left"
    ).select(
        "response_id", "base", F.coalesce("rates_count", F.lit(0)).cast("long").alias("rates_count"), "rate_date"
    )


def convert_currency(
    spark: SparkSession, data_dir: str, rate_date: dt.date = dt.date(2024, 4, 29), base: str = "RUB"
) -> DataFrame:
    """Rouble value of every stored observation from one day's stored rates."""
    session.prepare(spark)
    stored = read_table(spark, data_dir, "currency_rates").filter(
        (F.col("rate_date") == F.lit(rate_date)) & (F.col("base_currency") == F.lit(base))
        & (F.col("target_currency") != F.lit(base))
    )
    day_rates = stored.select(F.col("target_currency").alias("currency"), "rate").unionByName(
        spark.range(1).select(F.lit(base).alias("currency"), F.lit(1).cast("decimal(18,8)").alias("rate"))
    )
    obs = read_table(spark, data_dir, "prices").select("price_id", "price", "currency")
    return currency.convert_to_rub(obs, day_rates, base).select("price_id", "price_converted", "fx_applied")


def convert_cross_rate(spark: SparkSession, data_dir: str, base: str = "EUR") -> DataFrame:
    """Rouble value of every stored observation through the newest ``base``-quoted rates."""
    session.prepare(spark)
    parsed = rates.parse_rate_responses(read_table(spark, data_dir, "rate_responses"))
    quote = rates.newest_response_rates(parsed, base=base).select("currency", "rate")
    obs = read_table(spark, data_dir, "prices").select("price_id", "price", "currency")
    return currency.convert_cross_rate(obs, quote, base).select("price_id", "price_converted", "fx_applied")


def csv_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline CSV lines as offers; rejected lines are quarantined with their reason."""
    session.prepare(spark)
    accepted, rejected = csv_feed.split_lines(read_table(spark, data_dir, "offer_csv_rows"))
    wh = Warehouse(spark, session.new_run_dir(spark, "csv"))
    wh.write_version("rejected_csv_lines", rejected)
    return accepted


def parse_price_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct price label of the CSV feed with the number its digits form."""
    session.prepare(spark)
    texts = read_table(spark, data_dir, "offer_csv_rows").select(F.col("price").alias("price_text"))
    return texts.filter(F.col("price_text").isNotNull()).distinct().select(
        "price_text", price_from_label(F.col("price_text")).alias("price_value")
    )


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised name of every product."""
    session.prepare(spark)
    return read_table(spark, data_dir, "products").select(
        "product_id", normalize_name(F.col("name")).alias("name_normalized")
    )


def staging_rates(responses: DataFrame) -> DataFrame:
    """Rates of the newest response that quotes roubles, expressed per rouble."""
    parsed = rates.parse_rate_responses(responses)
    return currency.rouble_rates(rates.newest_response_rates(parsed, require_currency="RUB"))


def build_staging(snapshot_files: DataFrame, responses: DataFrame) -> DataFrame:
    """Newest record per offer key with its rouble price and normalised name."""
    recs = offers.conform(snapshots.scan_records(snapshot_files))
    latest = offers.latest_per_key(recs)
    priced = currency.convert_to_rub(latest, staging_rates(responses), "RUB")
    return offers.with_normalized_name(priced.withColumnRenamed("price_converted", "price_rub")).select(
        *STAGING_COLUMNS
    )


def write_staging(wh: Warehouse, snapshot_files: DataFrame, responses: DataFrame) -> DataFrame:
    """Overwrite the staging table (a new version) and return it; no raw records is an error."""
    if offers.conform(snapshots.scan_records(snapshot_files)).isEmpty():
        raise FileNotFoundError("no raw offer records to stage")
    wh.write_version("staging_prices", build_staging(snapshot_files, responses))
    return wh.read("staging_prices")


def staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform all raw collector files into the staging table the loader reads."""
    session.prepare(spark)
    wh = Warehouse(spark, session.new_run_dir(spark, "staging"), seed_dir=data_dir)
    return write_staging(wh, _snapshots(spark, data_dir), read_table(spark, data_dir, "rate_responses"))


def raw_snapshot_write(
    spark: SparkSession, data_dir: str, collected_at: str = "2024-05-30T00:00:00+00:00"
) -> DataFrame:
    """Land the accepted CSV offers as envelope files per source and read them back."""
    session.prepare(spark)
    accepted, _ = csv_feed.split_lines(read_table(spark, data_dir, "offer_csv_rows"))
    root = session.new_run_dir(spark, "landing")
    snapshots.write_snapshots(accepted, root, collected_at)
    files = snapshots.read_snapshot_files(spark, root)
    recs = files.select(
        F.col("source").alias("envelope_source"), "collected_at", "records_count",
        F.col("raw_file").alias("_raw_file"), F.explode("records").alias("rec"),
    )
    return recs.select(
        *[F.col(f"rec.{f}").alias(f) for f in OFFER_FIELDS],
        "envelope_source", "collected_at", "records_count", "_raw_file",
    )
