"""Incremental loading of landed collector files, and their audit log, as streams.

The incremental load keeps every distinct observation, keyed by
(external_id, source, collected_at); when the same key arrives again in a
later file, the record of the greatest file name and position supplies the
values, so the result does not depend on how files are split into batches,
where a restart happens or how late a file lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricelake import session
from pricelake.functions.money import cents_from_double
from pricelake.operators import currency, history, loading, offers
from pricelake.schemas import INGESTION_LOG, PRICE_LIMIT, PRODUCTS, SNAPSHOT_ENVELOPE
from pricelake.sources import snapshots
from pricelake.sources.warehouse import StoredTable, Warehouse, bucketed
from pricelake.streaming.ledger import BatchLedger, read_batches, write_batch

OBS_KEY = ["external_id", "source", "collected_at"]
OBS_COLUMNS = ["external_id", "source", "collected_at", "price", "price_rub", "currency", "availability"]


def read_snapshot_file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 10) -> DataFrame:
    """Landed JSON envelopes as a stream in the ``offer_snapshots`` shape."""
    stream = (
        spark.readStream.schema(SNAPSHOT_ENVELOPE)
        .option("multiLine", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", "*.json")
        .json(landing_dir)
    )
    return stream.select(
        F.col("_metadata.file_path").alias("raw_file"), "source", "collected_at", "status",
        "records_count", "records", F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def start_ingestion_log_stream(spark: SparkSession, source: DataFrame, root: str) -> StreamingQuery:
    """Log each landed file exactly once, across restarts."""
    root = root.rstrip("/")
    ledger = BatchLedger(spark, f"{root}/_ledger")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(snapshots.ingestion_log(batch), f"{root}/raw_ingestion_log", batch_id)

    return (
        source.writeStream.foreachBatch(ledger.once(handle))
        .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()
    )


def read_ingestion_log(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root.rstrip('/')}/raw_ingestion_log", INGESTION_LOG).select(
        *snapshots.LOG_COLUMNS)


def counted_records(snapshot_rows: DataFrame) -> DataFrame:
    """Records that make an observation: key, name and price present, price in
    range, and a collection time that parses."""
    recs = offers.conform(snapshots.scan_records(snapshot_rows)).withColumn(
        "collected_at", offers.parse_iso_time(F.col("_collected_at"))
    )
    ok = (
        F.col("external_id").isNotNull() & F.col("source").isNotNull() & F.col("name").isNotNull()
        & F.col("price").isNotNull() & (F.abs(F.col("price")) < F.lit(float(PRICE_LIMIT)))
        & F.col("collected_at").isNotNull()
    )
    return recs.filter(ok)


def keep_greatest_file(rows: DataFrame) -> DataFrame:
    """One row per observation key: the record of the greatest file, then position."""
    w = Window.partitionBy(*OBS_KEY).orderBy(F.col("_raw_file").desc(), F.col("_pos").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


class SnapshotLoadState:
    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None, rouble_rates: DataFrame | None,
                 buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.wh = Warehouse(spark, self.root, seed_dir=seed_dir)
        self.rates = rouble_rates
        self.stored = StoredTable(spark, f"{self.root}/observations", "collected_date")
        self.products = bucketed(spark, f"{self.root}/stream_products", offers.OFFER_KEY, buckets)

    def seed_products(self) -> None:
        """Start the bucketed dimension from the stored products (once)."""
        seed = self.wh.read("products", PRODUCTS).select(*loading.PRODUCT_COLUMNS, F.lit(None).cast("timestamp").alias("seen_at"))
        if not self.products.exists() and not seed.isEmpty():
            self.products.replace(seed)

    def observations(self, days: list | None = None) -> DataFrame | None:
        return self.stored.read(days)

    def merge_observations(self, recs: DataFrame) -> list:
        """Upsert a batch's observations into the day partitions they fall in;
        returns the touched days."""
        priced = currency.convert_to_rub(recs, self.rates, "RUB").select(
            *OBS_KEY,
            cents_from_double(F.col("price")).alias("price"),
            cents_from_double(F.col("price_converted")).alias("price_rub"),
            "currency", "availability", "_raw_file", "_pos",
            history.utc_day().alias("collected_date"),
        )
        priced = priced.persist()
        days = [r[0] for r in priced.select("collected_date").distinct().collect()]
        stored = self.observations(days)
        self.stored.replace(keep_greatest_file(priced if stored is None else stored.unionByName(priced)))
        priced.unpersist()
        return days

    def upsert_products(self, recs: DataFrame, load_time) -> None:
        """Upsert the batch's newest record per key into the buckets its keys fall in.

        A record older than the one a product was last updated from is ignored,
        so a file that arrives late never replaces newer data.
        """
        key, newest = offers.OFFER_KEY, offers.latest_per_key(recs)
        existing = self.products.read(self.products.parts_of(newest))
        if existing is None:
            existing = self.spark.createDataFrame([], PRODUCTS).withColumn("seen_at", F.lit(None).cast("timestamp"))
        seen = existing.filter("seen_at is not null").select(*key, "seen_at")
        fresh = newest.join(seen, key, "left").filter("seen_at is null or seen_at <= collected_at").drop("seen_at")
        upserted = loading.upsert_products(existing, loading.product_rows(fresh), load_time)
        times = seen.unionByName(fresh.select(*key, F.col("collected_at").alias("seen_at"))).groupBy(*key).agg(F.max("seen_at").alias("seen_at"))
        self.products.replace(upserted.select(*loading.PRODUCT_COLUMNS).join(times, key, "left"))

    def refresh_history(self, days: list) -> None:
        if not days:
            return
        obs = self.observations(days)
        stored = self.products.read()
        if stored is None:
            return
        ids = stored.select("product_id", "external_id", "source")
        rows = obs.join(ids, ["external_id", "source"]).select(
            "product_id", "collected_at", "price_rub", "availability")
        self.wh.replace_days(history.daily_rollup(rows).select(*history.HISTORY_COLUMNS))


def start_snapshot_load_stream(
    spark: SparkSession, source: DataFrame, root: str, rouble_rates: DataFrame,
    seed_dir: str | None = None,
) -> StreamingQuery:
    """Incremental load over a stream of landed files (the ``offer_snapshots`` shape).

    Per batch: log every file, upsert the products it mentions, upsert its
    observations, and recompute the history of every day it touches.
    """
    session.checkpoint_root(spark)
    state = SnapshotLoadState(spark, root, seed_dir, F.broadcast(rouble_rates))
    ledger = BatchLedger(spark, f"{state.root}/_ledger")

    state.seed_products()

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.persist()
        try:
            write_batch(snapshots.ingestion_log(files), f"{state.root}/raw_ingestion_log", batch_id)
            recs = counted_records(files).persist()
            if not recs.isEmpty():
                load_time = files.agg(F.max("landed_at")).first()[0]
                state.upsert_products(recs, load_time)
                state.refresh_history(state.merge_observations(recs))
            recs.unpersist()
        finally:
            files.unpersist()

    return (
        source.writeStream.foreachBatch(ledger.once(handle))
        .option("checkpointLocation", f"{state.root}/_checkpoint").trigger(availableNow=True).start()
    )


OBS_SCHEMA = T.StructType([
    T.StructField("external_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("price_rub", T.DecimalType(12, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("availability", T.BooleanType()),
])


def read_observations(spark: SparkSession, root: str) -> DataFrame:
    state = SnapshotLoadState(spark, root, None, None)
    stored = state.observations()
    if stored is None:
        return spark.createDataFrame([], OBS_SCHEMA)
    return stored.select(*OBS_COLUMNS)
