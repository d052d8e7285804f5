"""Exactly-once bookkeeping for ``foreachBatch`` handlers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class BatchLedger:
    """Marks finished micro-batches with an empty file per batch id.

    Spark replays a batch under the same id after a restart; a handler
    wrapped by ``once`` skips ids already marked, and everything it writes
    before the mark is scoped to the id, so a replay of an unfinished batch
    overwrites its partial output.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _marker(self, batch_id: int):
        return self._Path(f"{self.folder}/batch-{batch_id:012d}")

    def done(self, batch_id: int) -> bool:
        return bool(self._fs.exists(self._marker(batch_id)))

    def mark(self, batch_id: int) -> None:
        self._fs.create(self._marker(batch_id), True).close()

    def once(self, handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
        def run(batch: DataFrame, batch_id: int) -> None:
            if self.done(batch_id):
                return
            handler(batch, batch_id)
            self.mark(batch_id)
        return run


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the ``batch_id=N`` partition of a table.

    What an unfinished attempt of the batch left there is replaced; a finished
    one stays, since the state it was computed from may have moved on.
    """
    spark, folder = df.sparkSession, f"{table_dir.rstrip('/')}/batch_id={batch_id}"
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    if not done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
        df.write.mode("overwrite").parquet(folder)


def read_batches(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """All micro-batch partitions of a table, without the batch id column."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        if schema is None:
            raise FileNotFoundError(table_dir)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table_dir).drop("batch_id")
