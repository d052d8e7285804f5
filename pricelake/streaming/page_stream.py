"""Offer extraction from stored pages as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricelake.sources import pages
from pricelake.streaming.ledger import BatchLedger, read_batches, write_batch


def start_page_stream(spark: SparkSession, source: DataFrame, root: str) -> StreamingQuery:
    """Extract offers from each arriving page once; log pages without offers as errors."""
    root = root.rstrip("/")
    ledger = BatchLedger(spark, f"{root}/_ledger")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            found = pages.page_scoped_ids(pages.extract_offers(rows)).persist()
            write_batch(found, f"{root}/page_offers", batch_id)
            write_batch(pages.pages_without_offers(rows, found), f"{root}/raw_ingestion_log", batch_id)
            found.unpersist()
        finally:
            rows.unpersist()

    return (
        source.writeStream.foreachBatch(ledger.once(handle))
        .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()
    )


def read_page_offers(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root.rstrip('/')}/page_offers", pages.PAGE_OFFER).select(*pages.OFFER_COLUMNS)
