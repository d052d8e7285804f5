"""Publishing the warehouse: stored tables, staging views and marts, with a catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import session
from pricelake.plans.maintenance import publish_marts
from pricelake.sources.tables import read_table
from pricelake.sources.warehouse import Warehouse


def publish_warehouse(wh: Warehouse, data_dir: str) -> list[tuple[str, str, int, str]]:
    """Copy the stored tables into the warehouse layout and publish views and marts.

    ``prices`` is laid out by UTC collection day, so that one day can be read or
    changed alone.  Every object is registered under its name for SQL.  Returns the
    catalogue: (name, kind, rows, location).
    """
    spark = wh.spark
    catalogue = []
    for name in ("products", "currency_rates", "prices"):
        wh.write_version(name, read_table(spark, data_dir, name))
        table = wh.read(name)
        table.createOrReplaceTempView(name)
        catalogue.append((name, "table", table.count(), f"{wh.root}/{name}"))
    for name, kind, rows in publish_marts(wh, wh.read("prices"), wh.read("products")):
        catalogue.append((name, kind, rows, f"{wh.root}/{name}" if kind == "table" else ""))
    return catalogue


def warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse from the stored tables; one catalogue row per object."""
    session.prepare(spark)
    wh = Warehouse(spark, session.new_run_dir(spark, "warehouse"))
    catalogue = publish_warehouse(wh, data_dir)
    return spark.createDataFrame(catalogue, "name string, kind string, rows bigint, location string").select(
        "name", "kind", "rows", F.col("location")
    )
