"""Jobs that follow landed collector files: what of them was stored, and how products changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake import session
from pricelake.operators import reconciliation, runs
from pricelake.operators.offers import OFFER_KEY
from pricelake.schemas import PRICES, PRODUCTS
from pricelake.sources.snapshots import scan_records
from pricelake.sources.tables import read_table
from pricelake.sources.warehouse import Warehouse, bucketed


def load_reconciliation(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Did every offer of every landed file reach the warehouse?

    The missing ones are written to its table ``missing_offers`` in the shape of
    scanned records, so they can be staged and loaded again.
    """
    session.prepare(spark)
    wh = Warehouse(spark, warehouse or session.new_run_dir(spark, "reconciliation"), seed_dir=data_dir)
    files = read_table(spark, data_dir, "offer_snapshots")
    wh.write_version("offer_fates", reconciliation.offer_fates(scan_records(files), wh.read("products", PRODUCTS), wh.read("prices", PRICES)))
    fates = wh.read("offer_fates")
    wh.write_version("missing_offers", fates.filter("fate = 'missing'").drop("fate"))
    return reconciliation.reconciled_files(files, fates)


def add_versions(spark: SparkSession, files: DataFrame, warehouse: str) -> DataFrame:
    """Bring the stored product versions up to date with newly landed files, late ones included; returns them all.

    A late file can split a version, which takes the times of the readings in
    it, so these are kept as well.  Only key buckets with new readings are
    read and rewritten.  Adding a file again changes nothing.
    """
    readings, versions = (bucketed(spark, f"{warehouse.rstrip('/')}/{name}", OFFER_KEY) for name in ("attribute_readings", "product_versions"))
    new = readings.add(runs.attribute_readings(scan_records(files)))
    if parts := readings.parts_of(new):
        versions.replace(runs.product_versions(readings.read(parts)), parts)
    found = versions.read()
    return runs.product_versions(new) if found is None else found


def product_versions(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """What were a product's name, category and brand at any time?  The loader keeps the newest ones only."""
    session.prepare(spark)
    return add_versions(spark, read_table(spark, data_dir, "offer_snapshots"), warehouse or session.new_run_dir(spark, "versions"))
