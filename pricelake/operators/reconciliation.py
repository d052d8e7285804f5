"""What became of the offers in landed collector files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.money import cents_from_double
from pricelake.operators.offers import loadable, parse_iso_time

FATES = ["stored", "differing", "missing", "unusable"]


def offer_fates(records: DataFrame, products: DataFrame, prices: DataFrame) -> DataFrame:
    """Adds ``fate`` to scanned offer records.

    ``unusable`` ones lack a name, source, price or collection time, or their
    price does not fit.  Of the others, ``missing`` ones have no observation of
    their product at the file's time, ``stored`` ones have one with their price,
    and ``differing`` ones have only others.  Observations outside the time span
    of the files are not read.
    """
    offers = records.withColumn("_at", parse_iso_time(F.col("_collected_at"))).withColumn("_cents", cents_from_double(F.col("price")))
    span = offers.agg(F.min("_at").alias("first"), F.max("_at").alias("last")).first()
    observed = (
        prices.filter(F.col("collected_at").between(F.lit(span["first"]).cast("timestamp"), F.lit(span["last"]).cast("timestamp")))
        .select("product_id", "collected_at", F.col("price").alias("seen_price")).distinct()
        .join(products.select("product_id", F.col("external_id").alias("seen_id"), F.col("source").alias("seen_source")), "product_id")
        .select("seen_id", "seen_source", "collected_at", "seen_price").distinct()
    )
    here = F.col("external_id").eqNullSafe(F.col("seen_id")) & (F.col("source") == F.col("seen_source")) & (F.col("_at") == F.col("collected_at"))
    times = observed.select("seen_id", "seen_source", "collected_at").distinct().withColumn("_seen", F.lit(True))
    same = observed.withColumn("_same", F.lit(True))
    timed = offers.join(times, here, "left").drop("seen_id", "seen_source", "collected_at")
    found = timed.join(same, here & (F.col("_cents") == F.col("seen_price")), "left")
    fate = (
        F.when(~loadable(records) | F.col("_at").isNull(), "unusable").when(F.col("_seen").isNull(), "missing")
        .when(F.col("_same").isNotNull(), "stored").otherwise("differing")
    )
    return found.select(*records.columns, fate.alias("fate"))


def reconciled_files(snapshots: DataFrame, fates: DataFrame) -> DataFrame:
    """Per landed file, how many of its records met each fate; files without records are included."""
    counts = fates.groupBy(F.col("_raw_file").alias("raw_file")).agg(*[F.count(F.when(F.col("fate") == f, 1)).alias(f) for f in FATES])
    size = F.coalesce(F.when(F.col("records").isNotNull(), F.size("records")), F.lit(0)).cast("long")
    return snapshots.select("raw_file", "source", size.alias("records"), (F.col("records_count") - size).alias("count_gap")).join(
        counts, "raw_file", "left").select(
        "raw_file", "source", "records", *[F.coalesce(f, F.lit(0)).alias(f) for f in FATES], "count_gap")
