"""Raw collector snapshots: landing offers as files, scanning them back, auditing them.

A landed file holds one envelope (``source, collected_at, status,
records_count, records[]``).  The stored ``offer_snapshots`` table has the
same shape plus ``raw_file`` and ``landed_at``; JSON files written by
``write_snapshots`` are read back into that shape by ``read_snapshot_files``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.schemas import OFFER_FIELDS, SNAPSHOT_ENVELOPE

LOG_COLUMNS = ["source", "file_path", "status", "records_count", "error_message", "ingested_at", "metadata"]


def scan_records(snapshots: DataFrame) -> DataFrame:
    """One row per offer record of every file, with its file, collection time and position.

    A null or empty ``records`` array gives no rows.
    """
    exploded = snapshots.select(
        F.col("raw_file").alias("_raw_file"),
        F.col("collected_at").alias("_collected_at"),
        F.posexplode("records").alias("_pos", "rec"),
    )
    return exploded.select(
        *[F.col(f"rec.{f}").alias(f) for f in OFFER_FIELDS],
        "_raw_file", "_collected_at", F.col("_pos").cast("int").alias("_pos"),
    )


def ingestion_log(snapshots: DataFrame) -> DataFrame:
    """Audit rows, one per landed file; a file without records is an error."""
    n = F.coalesce(F.size("records"), F.lit(0)).cast("long")
    failed = (F.col("status") == "error") | (n == 0)
    status = F.when(failed, F.lit("error")).otherwise(F.col("status"))
    reason = (
        F.when(F.col("status") == "error", F.lit("collector reported an error"))
        .when(F.col("records").isNull(), F.lit("file has no records array"))
        .when(n == 0, F.lit("file has no records"))
    )
    return snapshots.select(
        "source",
        F.col("raw_file").alias("file_path"),
        status.alias("status"),
        n.alias("records_count"),
        F.when(failed, reason).alias("error_message"),
        F.col("landed_at").alias("ingested_at"),
        F.to_json(F.struct(
            F.col("collected_at").alias("collected_at"),
            F.col("status").alias("reported_status"),
            F.col("records_count").alias("reported_records"),
        ), {"ignoreNullFields": "false"}).alias("metadata"),
    )


def ingestion_summary(log: DataFrame) -> DataFrame:
    """Per source: files, records, failed files, first and last arrival."""
    return log.groupBy("source").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("records_count").alias("records"),
        F.count(F.when(F.col("status") == "error", 1)).alias("error_files"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def write_snapshots(offers: DataFrame, root: str, collected_at: str,
                    max_records: int = 1000, status: str = "success") -> str:
    """Land offers as envelope files, one folder per source, one envelope per file.

    Offers are grouped by source and cut into chunks of at most
    ``max_records`` (by position within a hash bucket, so no group is ever
    gathered into one task); each chunk becomes one envelope.  Each call
    writes under a fresh batch folder, so files never overwrite earlier ones.
    Returns the batch folder.
    """
    batch = f"{root.rstrip('/')}/batch-{dt.datetime.now(dt.timezone.utc):%Y%m%d_%H%M%S}-{uuid.uuid4().hex[:8]}"
    record = F.struct(*[F.col(f) for f in OFFER_FIELDS])
    # Envelopes are cut inside each input partition: a source's rows in one
    # task are chunked by row position, so no envelope exceeds ``max_records``
    # and no source is ever gathered into a single task, whatever the skew.
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    keyed = offers.select(
        "source", record.alias("rec"),
        F.spark_partition_id().alias("_task"),
        F.floor(row_in_task / F.lit(max_records)).alias("_chunk"),
    )
    envelopes = keyed.groupBy("source", "_task", "_chunk").agg(F.collect_list("rec").alias("records"))
    out = envelopes.select(
        F.coalesce(F.col("source"), F.lit("unknown")).alias("folder"),
        F.col("source"),
        F.lit(collected_at).alias("collected_at"),
        F.lit(status).alias("status"),
        F.size("records").cast("long").alias("records_count"),
        "records",
    )
    (
        out.write.mode("errorifexists")
        .option("maxRecordsPerFile", 1)
        .partitionBy("folder")
        .json(batch)
    )
    return batch


def read_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Read every landed ``*.json`` envelope under ``root`` into the snapshot table shape.

    Files may be one indented document or one JSON line; ``multiLine`` reads both.
    """
    df = (
        spark.read.schema(SNAPSHOT_ENVELOPE)
        .option("multiLine", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json")
        .json(root)
    )
    return df.select(
        F.col("_metadata.file_path").alias("raw_file"),
        "source", "collected_at", "status", "records_count", "records",
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
