"""Loading landed collector files into the warehouse as a stream.

Each batch of files brings the whole warehouse up to date: products,
observations, daily history, the latest price move of every product and the
alerts.  Every step reads and rewrites only the days and key buckets that the
batch touches, and gives the same tables when it is repeated, so a batch that
was cut off is simply run again.  How files are split into batches, and how
late they land, makes no difference in the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake import session
from pricelake.functions.money import pct_change
from pricelake.operators import history, latest, loading, offers, outbox
from pricelake.plans.alerts import ALERT_THRESHOLD
from pricelake.plans.loading import add_observations
from pricelake.schemas import PRICES, PRODUCTS
from pricelake.sources import snapshots
from pricelake.sources.warehouse import StoredTable, Warehouse, bucketed
from pricelake.streaming.ledger import BatchLedger, write_batch
from pricelake.streaming.snapshot_stream import SnapshotLoadState, counted_records

READING = ["product_id", "collected_at"]
VALUES = ["price", "price_rub", "currency", "availability"]
PAIR_COLUMNS = ["product_id", "price_id", "collected_at", "price_rub"]
MOVE_SCHEMA = """external_id string, source string, observations_added long, latest_collected_at timestamp,
    price_latest decimal(12,2), price_prev decimal(12,2), change_pct decimal(20,2), alert boolean"""


def _streamed() -> Column:
    """Observations that this stream added carry a mark in their payload."""
    return F.coalesce(F.get_json_object("raw_payload", "$.loaded_by") == "stream", F.lit(False))


class WarehouseLoad:
    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None, rouble_rates: DataFrame | None = None):
        self.spark, self.wh = spark, Warehouse(spark, root, seed_dir)
        # Every reading seen so far, with the file that supplied it: a greater file name wins, also when it lands first.
        self.seen = SnapshotLoadState(spark, f"{self.wh.root}/landed", None, rouble_rates)
        self.newest = bucketed(spark, f"{self.wh.root}/newest_prices", ["product_id"])
        self.counts = StoredTable(spark, f"{self.wh.root}/streamed_counts", "day")

    def start(self) -> None:
        """Note the two newest observations of every stored product, once for the life of the warehouse."""
        if not self.newest.version():
            stored = latest.newest_rows(self.wh.read("prices", PRICES), 2, ["price_rub"])
            self.newest.overwrite(stored.select(*PAIR_COLUMNS))

    def upsert_products(self, records: DataFrame) -> None:
        """Take over the attributes of the newest record per key, unless the product was updated after it was collected."""
        table, newest = self.wh.table("products"), offers.latest_per_key(records)
        every, key = self.wh.read("products", PRODUCTS), offers.OFFER_KEY
        stored = table.read(table.parts_of(newest))
        stored = every.limit(0) if stored is None else stored
        updated = stored.groupBy(*key).agg(F.max("updated_at").alias("last_update"))
        fresh = newest.join(updated, key, "left").filter("last_update is null or last_update <= collected_at")
        times = fresh.select(*key, F.col("collected_at").alias("at"))
        changed = loading.upsert_products(stored, loading.product_rows(fresh), None).join(times, key, "left")
        inserted = F.col("_change") == "inserted"
        table.replace(changed.withColumn("created_at", F.when(inserted, F.col("at")).otherwise(F.col("created_at"))).withColumn(
            "updated_at", F.when(F.col("_change") != "kept", F.col("at")).otherwise(F.col("updated_at"))).select(*loading.PRODUCT_COLUMNS))

    def _readings(self, days: list) -> DataFrame:
        """What the landed files say about the given days, with product ids; a price that does not fit the column is null."""
        seen, products = self.seen.observations(days), self.wh.table("products")
        ids = products.read(products.parts_of(seen)).groupBy(*offers.OFFER_KEY).agg(F.min("product_id").alias("product_id"))
        payload = F.to_json(F.struct(F.col("_raw_file").alias("raw_file"), F.lit("stream").alias("loaded_by")))
        return seen.join(ids, offers.OFFER_KEY).withColumn("raw_payload", payload)

    def load_days(self, days: list, batch_id: int) -> DataFrame:
        """Bring the observations of the given days in line with the landed files.

        Readings stored before the stream stay as they are.  Usually rows are
        only added; if a later file corrects or takes back a reading, its days
        are rewritten.  Returns the ids of the products whose readings changed
        so (``product_id``); new readings alone are not among them.
        """
        table, wanted = self.wh.table("prices"), self._readings(days)
        unfit = F.col("price").isNull() | F.col("price_rub").isNull()
        write_batch(wanted.filter(unfit), f"{self.wh.root}/quarantined_observations", batch_id)
        there = table.read(days)
        there = self.spark.createDataFrame([], PRICES) if there is None else there
        given = there.filter(~_streamed()).select(*READING).distinct()
        ours = there.filter(_streamed()).select(*READING, "price_id", F.struct(*VALUES).alias("stored"))
        merged = wanted.filter(~unfit).join(given, READING, "left_anti").join(ours, READING, "full").persist()
        try:
            # Written before anything changes, so that a batch run again still knows them.
            changed = merged.filter(F.col("price_id").isNotNull() & ~F.col("stored").eqNullSafe(F.struct(*VALUES)))
            write_batch(changed.select("product_id").distinct(), f"{self.wh.root}/corrected_products", batch_id)
            changed = self.spark.read.schema("product_id long").parquet(f"{self.wh.root}/corrected_products/batch_id={batch_id}")
            new = merged.filter("price_id is null")
            if not new.isEmpty():
                add_observations(self.wh, new)
            if not changed.isEmpty():
                fixed = merged.filter("price_id is not null and raw_payload is not null").select(*loading.PRICE_COLUMNS)
                kept = table.read(days).join(ours.select("price_id"), "price_id", "left_anti").select(*loading.PRICE_COLUMNS)
                table.replace(kept.unionByName(fixed), days)
            return changed
        finally:
            merged.unpersist()

    def refresh(self, days: list, corrected: DataFrame) -> DataFrame:
        """Recompute history and counts of the given days and the latest moves of their products; returns those moves."""
        prices = self.wh.table("prices").read(days)
        if prices is None:
            return self.moves(self.spark.createDataFrame([], "product_id long"))
        self.wh.replace_days(history.daily_rollup(prices).select(*history.HISTORY_COLUMNS), days)
        streamed = prices.filter(_streamed())
        self.counts.replace(streamed.groupBy("product_id", history.utc_day().alias("day")).agg(F.count("*").alias("n")), days)

        # A product whose readings were corrected is looked up in all observations, the others only need the new rows.
        again = self.wh.read("prices").join(corrected, "product_id", "left_semi")
        touched = streamed.select("product_id").union(corrected).distinct()
        parts = self.newest.parts_of(touched)
        known = self.newest.read(parts)
        rows = streamed.select(*PAIR_COLUMNS).union(again.select(*PAIR_COLUMNS))
        if known is not None:
            rows = rows.union(known.join(corrected, "product_id", "left_anti").select(*PAIR_COLUMNS))
        pairs = latest.newest_rows(rows.dropDuplicates(["product_id", "price_id"]), 2, ["price_rub"])
        if parts:
            self.newest.replace(pairs.select(*PAIR_COLUMNS), parts)
        return self.moves(touched)

    def moves(self, products: DataFrame | None = None) -> DataFrame:
        """Latest price and last move of every product that the stream added to, or of some (``product_id``)."""
        counts, newest = self.counts.read(), self.newest.read()
        if counts is None or newest is None:
            return self.spark.createDataFrame([], f"product_id long, name string, {MOVE_SCHEMA}")
        if products is not None:
            counts = counts.join(products, "product_id", "left_semi")
        place = lambda n, c: F.max(F.when(F.col("rn") == n, F.col(c)))
        pairs = latest.newest_rows(newest, 2, ["price_rub"]).groupBy("product_id").agg(
            place(1, "collected_at").alias("latest_collected_at"), place(1, "price_rub").alias("price_latest"), place(2, "price_rub").alias("price_prev"))
        change = pct_change(F.col("price_latest"), F.col("price_prev"))
        return (
            counts.groupBy("product_id").agg(F.sum("n").alias("observations_added")).join(pairs, "product_id")
            .join(self.wh.read("products").select("product_id", "external_id", "source", "name"), "product_id")
            .withColumn("change_pct", change).withColumn("alert", F.coalesce(F.abs("change_pct") >= ALERT_THRESHOLD, F.lit(False))))


def start_warehouse_load(spark: SparkSession, source: DataFrame, root: str, rouble_rates: DataFrame,
                         seed_dir: str | None = None) -> StreamingQuery:
    """Load a stream of landed files (the ``offer_snapshots`` shape) into the warehouse at ``root``.

    Runs until the available files are loaded; started again with the same
    ``root`` it goes on where it stopped.  ``seed_dir`` holds the products and
    prices that a new warehouse starts from.
    """
    session.checkpoint_root(spark)
    load = WarehouseLoad(spark, root, seed_dir, F.broadcast(rouble_rates))
    ledger = BatchLedger(spark, f"{load.wh.root}/landed/_ledger")
    load.start()

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.persist()
        try:
            write_batch(snapshots.ingestion_log(files), f"{load.wh.root}/landed/raw_ingestion_log", batch_id)
            records = counted_records(files)
            if not records.isEmpty():
                load.upsert_products(records)
                days = load.seen.merge_observations(records)
                moved = load.refresh(days, load.load_days(days, batch_id))
                outbox.deliver(load.wh, outbox.with_messages(moved.filter("alert")))
        finally:
            files.unpersist()

    return (
        source.writeStream.foreachBatch(ledger.once(handle))
        .option("checkpointLocation", f"{load.wh.root}/landed/_checkpoint").trigger(availableNow=True).start()
    )


def read_latest_moves(spark: SparkSession, root: str) -> DataFrame:
    """One row per product that the stream added observations to: its latest price, last move and alert state."""
    return WarehouseLoad(spark, root).moves().select(
        "external_id", "source", "observations_added", "latest_collected_at", "price_latest", "price_prev", "change_pct", "alert")
