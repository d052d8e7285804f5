"""Streams of price observations: newest row per product, daily history and moves.

State lives in tables under one folder:

* ``latest/``   newest row per product, partitioned by a hash bucket of the
  product id; a batch rewrites only the buckets it touches;
* ``observations/``  the rows seen so far, partitioned by UTC day and batch;
* ``price_history/`` the daily rollup, partitioned by day; a batch recomputes
  exactly the days it touches, however late its rows are;
* ``moves/``    alerts raised, one partition per batch.

No watermark is needed and no row is ever dropped for being late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricelake import session
from pricelake.operators import history, moves
from pricelake.schemas import PRICE_HISTORY, PRICES
from pricelake.sources.warehouse import Warehouse, bucketed
from pricelake.streaming.ledger import BatchLedger, read_batches, write_batch

LATEST_COLUMNS = ["product_id", "price_id", "collected_at", "price", "price_rub", "availability"]
LATEST_SCHEMA = T.StructType([f for f in PRICES.fields if f.name in LATEST_COLUMNS])
MOVES_SCHEMA = T.StructType([
    T.StructField("price_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("prev_price_id", T.LongType()),
    T.StructField("price_prev", T.DecimalType(12, 2)),
    T.StructField("price_latest", T.DecimalType(12, 2)),
    T.StructField("change_pct", T.DecimalType(20, 2)),
])


class PriceStreamState:
    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.wh = Warehouse(spark, self.root)
        self.latest_table = bucketed(spark, f"{self.root}/latest", ["product_id"], buckets)

    def latest(self) -> DataFrame:
        stored = self.latest_table.read()
        if stored is None:
            return self.spark.createDataFrame([], LATEST_SCHEMA).select(*LATEST_COLUMNS)
        return stored

    def update_latest(self, rows: DataFrame) -> None:
        """Merge a batch into the newest-row state, rewriting only the touched buckets."""
        current = self.latest_table.read(self.latest_table.parts_of(rows))
        self.latest_table.replace(moves.merge_latest(current, rows, LATEST_COLUMNS[1:]).select(*LATEST_COLUMNS))

    def current_of(self, rows: DataFrame) -> DataFrame | None:
        """Stored newest rows of the products present in ``rows`` (touched buckets only)."""
        current = self.latest_table.read(self.latest_table.parts_of(rows))
        if current is None:
            return None
        return current.join(rows.select("product_id").distinct(), "product_id", "left_semi")

    def store_observations(self, rows: DataFrame, batch_id: int) -> list:
        """Keep the batch's rows by day and batch; returns the days it touches."""
        dated = rows.withColumn("collected_date", history.utc_day())
        dated.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "collected_date").write.mode(
            "overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("collected_date", "batch_id").parquet(f"{self.root}/observations")
        return [r[0] for r in dated.select("collected_date").distinct().collect()]

    def refresh_history(self, days: list) -> None:
        """Recompute the rollup of the given days over every stored row of those days."""
        if not days:
            return
        stored = self.spark.read.parquet(f"{self.root}/observations")
        touched = stored.filter(F.col("collected_date").isin(*days))
        self.wh.replace_days(history.daily_rollup(touched).select(*history.HISTORY_COLUMNS))

    def history(self) -> DataFrame:
        return self.wh.read_history(schema=PRICE_HISTORY).select(*history.HISTORY_COLUMNS)

    def moves(self) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/moves", MOVES_SCHEMA).select(*moves.MOVE_COLUMNS)


def read_price_files(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Observation files landing in a folder (Parquet, the ``prices`` shape) as a stream."""
    return spark.readStream.schema(PRICES).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def start_price_stream(
    spark: SparkSession,
    source: DataFrame,
    root: str,
    keep_latest: bool = True,
    keep_history: bool = False,
    raise_moves: bool = False,
    buckets: int = 64,
    threshold: float = 15,
) -> StreamingQuery:
    """Start a stream over ``source`` (a streaming DataFrame of observations).

    Runs until the available input is processed (``availableNow``); started
    again with the same ``root`` it resumes from its checkpoint.
    """
    session.checkpoint_root(spark)
    state = PriceStreamState(spark, root, buckets)
    ledger = BatchLedger(spark, f"{state.root}/_ledger")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            if rows.isEmpty():
                return
            if raise_moves:
                found = moves.price_moves(rows, state.current_of(rows), threshold)
                write_batch(found, f"{state.root}/moves", batch_id)
            if keep_history:
                state.refresh_history(state.store_observations(rows, batch_id))
            if keep_latest or raise_moves:
                state.update_latest(rows)
        finally:
            rows.unpersist()

    return (
        source.writeStream.foreachBatch(ledger.once(handle))
        .option("checkpointLocation", f"{state.root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
