"""Warehouse load jobs: upsert products, append observations, the scheduled run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import session
from pricelake.operators import loading, offers
from pricelake.plans import alerts as alert_jobs
from pricelake.plans import collection
from pricelake.plans.history_jobs import run_refresh
from pricelake.plans.raw_layer import write_staging
from pricelake.schemas import PRICES, PRODUCTS
from pricelake.sources import snapshots
from pricelake.sources.tables import read_table
from pricelake.sources.warehouse import Warehouse

DEFAULT_LOAD_TIME = dt.datetime(2024, 5, 30, 0, 0, 0)
MISSED_RUNS = (dt.datetime(2024, 5, 20), dt.datetime(2024, 5, 27), dt.datetime(2024, 6, 10))


def _warehouse(spark: SparkSession, data_dir: str, label: str, warehouse: str | None) -> Warehouse:
    """The tables at ``warehouse``, which later runs continue, or a fresh copy for one run; both start from ``data_dir``."""
    return Warehouse(spark, warehouse or session.new_run_dir(spark, label), seed_dir=data_dir)


def _landed(spark: SparkSession, data_dir: str, before: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Collector files and rate responses, all or those that had arrived before a time."""
    files, responses = read_table(spark, data_dir, "offer_snapshots"), read_table(spark, data_dir, "rate_responses")
    if before is None:
        return files, responses
    return files.filter(F.col("landed_at") < F.lit(before)), responses.filter(F.col("fetched_at") < F.lit(before))


def _stage(wh: Warehouse, data_dir: str) -> DataFrame:
    return write_staging(wh, *_landed(wh.spark, data_dir))


def load_products(wh: Warehouse, staged: DataFrame, load_time: dt.datetime) -> dict[str, int]:
    """Upsert staged products into the dimension; returns insert/update counts.

    Only the buckets of incoming keys are read and rewritten.  New ids alone
    are checked for collisions; one fails the load before anything is written.
    """
    table, incoming = wh.table("products"), loading.product_rows(staged)  # one row per key
    touched, every = table.parts_of(incoming), wh.read("products", PRODUCTS)
    existing = table.read(touched)
    upserted = loading.upsert_products(every.limit(0) if existing is None else existing, incoming, load_time).persist()
    try:
        new = F.col("_change") == "inserted"
        stats = upserted.agg(F.count(F.when(new, 1)).alias("inserted"), F.count_distinct(F.when(new, F.col("product_id"))).alias("ids")).first()
        taken = upserted.filter(new).select("product_id").join(every.select("product_id"), "product_id", "left_semi")
        if stats["inserted"] != stats["ids"] or not taken.isEmpty():
            raise RuntimeError("product id collision: a new key hashed onto an existing id")
        table.replace(upserted.select(*loading.PRODUCT_COLUMNS))
        return {"products_inserted": int(stats["inserted"]), "products_updated": incoming.count() - int(stats["inserted"])}
    finally:
        upserted.unpersist()


def _top_id(prices: DataFrame) -> int:
    return prices.agg(F.max("price_id")).first()[0] or 0


def add_observations(wh: Warehouse, rows: DataFrame, **notes) -> DataFrame:
    """Number observations above all stored ones and add them; returns them as stored.

    The highest id is kept with the table: only the first load looks for it.
    ``notes`` are kept with the table by the same write.
    """
    table = wh.table("prices")
    top = table.notes.get("top_id")
    if top is None:
        top = _top_id(wh.read("prices", PRICES))
    numbered = loading.number_observations(rows, top).select(*loading.PRICE_COLUMNS)
    return table.add(numbered, lambda batch: {"top_id": max(top, _top_id(batch)), **notes})


def append_observations(wh: Warehouse, staged: DataFrame, load_time: dt.datetime) -> tuple[DataFrame, int, int]:
    """Append one observation per loadable staged row not yet stored.

    Returns the appended rows (read back from the stored batch and labelled
    with their product's external_id and source), their number and the
    number skipped.
    """
    products, table = wh.read("products", PRODUCTS), wh.table("prices")
    found = loading.observations(staged, products, load_time)
    stored = table.read(table.parts_of(found))
    flagged = (found.withColumn("_stored", F.lit(False)) if stored is None else loading.mark_stored(found, stored)).persist()
    try:
        stats = flagged.agg(
            F.count(F.when(~F.col("_stored"), 1)).alias("fresh"),
            F.count(F.when(F.col("_stored"), 1)).alias("skipped"),
        ).first()
        if not stats["fresh"]:
            return loading.number_observations(flagged.limit(0).drop("_stored"), 0), 0, int(stats["skipped"])
        batch = add_observations(wh, flagged.filter(~F.col("_stored")))
        keys = products.select("product_id", *offers.OFFER_KEY)
        appended = batch.join(keys, "product_id").select(*offers.OFFER_KEY, *loading.PRICE_COLUMNS)
        return appended, int(stats["fresh"]), int(stats["skipped"])
    finally:
        flagged.unpersist()


def upsert_products(spark: SparkSession, data_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME,
    warehouse: str | None = None) -> DataFrame:
    """The product dimension after upserting the staged offers."""
    session.prepare(spark)
    wh = _warehouse(spark, data_dir, "upsert-products", warehouse)
    load_products(wh, _stage(wh, data_dir), load_time)
    return wh.read("products").select(*loading.PRODUCT_COLUMNS)


def append_prices(spark: SparkSession, data_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME,
    warehouse: str | None = None) -> DataFrame:
    """The observations a load appends for the staged offers (already stored ones skipped)."""
    session.prepare(spark)
    wh = _warehouse(spark, data_dir, "append-prices", warehouse)
    staged = _stage(wh, data_dir)
    load_products(wh, staged, load_time)
    appended, _, _ = append_observations(wh, staged, load_time)
    return appended.select("external_id", "source", *loading.PRICE_COLUMNS)


def run_load(wh: Warehouse, staged: DataFrame, load_time: dt.datetime) -> tuple[dict[str, int], DataFrame]:
    """Products first, then observations; every step is safe to repeat."""
    counts = load_products(wh, staged, load_time)
    sizes = staged.agg(
        F.count(F.lit(1)).alias("staged"),
        F.count(F.when(~loading.price_loadable(staged), 1)).alias("rejected"),
    ).first()
    appended, fresh, skipped = append_observations(wh, staged, load_time)
    counts.update(
        staged=int(sizes["staged"]), rows_rejected=int(sizes["rejected"]),
        prices_appended=fresh, prices_skipped=skipped,
    )
    return counts, appended


def load_staging(spark: SparkSession, data_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME,
    warehouse: str | None = None) -> DataFrame:
    """Load job over the staged raw files: one row of counts."""
    session.prepare(spark)
    wh = _warehouse(spark, data_dir, "load", warehouse)
    counts, _ = run_load(wh, _stage(wh, data_dir), load_time)
    cols = ["products_inserted", "products_updated", "prices_appended", "rows_rejected", "prices_skipped"]
    return spark.createDataFrame([tuple(int(counts[c]) for c in cols)], ", ".join(f"{c} bigint" for c in cols))


def load_and_refresh(wh: Warehouse, staged: DataFrame, as_of: dt.datetime) -> list[tuple[str, int]]:
    """Load staged offers, refresh the newest loaded day's history and raise alerts.

    Returns each stage with its row count.  Stages run in order and an
    exception stops the later ones.
    """
    counts, appended = run_load(wh, staged, as_of)
    newest = appended.agg(F.max("collected_at")).first()[0] if counts["prices_appended"] else None
    prices = wh.read("prices", PRICES)
    history_rows = run_refresh(wh, prices, newest.date()) if newest is not None else 0
    found = alert_jobs.run_alert_check(wh, prices, wh.read("products", PRODUCTS))
    return [("staged", counts["staged"]), ("loaded", counts["prices_appended"]), ("history", history_rows), ("alerts", found.count())]


def batch_refresh_run(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_LOAD_TIME,
    warehouse: str | None = None) -> DataFrame:
    """The scheduled end-to-end run, one row per stage with its row count."""
    session.prepare(spark)
    wh = _warehouse(spark, data_dir, "batch-run", warehouse)
    return spark.createDataFrame(load_and_refresh(wh, _stage(wh, data_dir), as_of), "stage string, rows bigint")


def catch_up_runs(spark: SparkSession, data_dir: str, run_times: Sequence[dt.datetime] = MISSED_RUNS,
    warehouse: str | None = None) -> DataFrame:
    """Make up for missed scheduled runs, oldest first, one row per run and stage with its row count.

    Each run sees only what had arrived by its own time and continues from the
    tables that the one before left under ``warehouse``.  A run that is repeated
    there adds nothing.  Before any record has arrived a run changes nothing.
    """
    session.prepare(spark)
    wh, report = _warehouse(spark, data_dir, "catch-up", warehouse), []
    for at in sorted(run_times):
        files, responses = _landed(spark, data_dir, at)
        if snapshots.scan_records(files).isEmpty():
            stages = [(stage, 0) for stage in ("staged", "loaded", "history", "alerts")]
        else:
            stages = load_and_refresh(wh, write_staging(wh, files, responses), at)
        report += [(at, *stage) for stage in stages]
    return spark.createDataFrame(report, "run_time timestamp, stage string, rows bigint")


def collect_and_refresh(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_LOAD_TIME,
    warehouse: str | None = None) -> DataFrame:
    """The whole scheduled cycle from collection on: collect and land every source,
    stage the landed files, load, refresh the newest loaded day and raise alerts.

    One row per stage: 'collected' (offers landed), 'staged', 'loaded',
    'history' and 'alerts'.
    """
    session.prepare(spark)
    wh = _warehouse(spark, data_dir, "cycle", warehouse)
    landing, report = collection.collect(wh, data_dir, as_of.strftime("%Y-%m-%dT%H:%M:%S+00:00"))
    collected = report.agg(F.sum("offers")).first()[0] or 0
    files = snapshots.read_snapshot_files(spark, landing)
    staged = write_staging(wh, files, read_table(spark, data_dir, "rate_responses"))
    stages = [("collected", int(collected)), *load_and_refresh(wh, staged, as_of)]
    return spark.createDataFrame(stages, "stage string, rows bigint")
