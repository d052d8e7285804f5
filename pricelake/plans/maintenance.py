"""Warehouse upkeep: cascading deletes and the mart build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import session
from pricelake.operators import categories, dimension, history, names, repair
from pricelake.schemas import PRODUCTS
from pricelake.sources.tables import read_table
from pricelake.sources.warehouse import Warehouse

DEFAULT_DELETED_SOURCE = "lavka"
MARTS = ["mart_daily_category_prices", "mart_price_trends"]


def delete_products(wh: Warehouse, deleted_ids: DataFrame) -> list[tuple[str, int, int, int]]:
    """Remove products, their observations and their history rows.

    Only the parts of a table (days, key buckets) that hold one of the ids are
    written afresh without them.  Returns ``(table, before, deleted, after)``.
    """
    session.checkpoint_root(wh.spark)
    ids = deleted_ids.select("product_id").distinct()
    report = []
    for name in ("products", "prices"):
        table, current = wh.table(name), wh.read(name)
        before = current.count()
        if touched := table.parts_of(current.join(ids, "product_id", "left_semi")):
            table.replace(table.read(touched).join(ids, "product_id", "left_anti"), touched)
        after = wh.read(name).count()
        report.append((name, before, before - after, after))
    hist = wh.read_history()
    if hist is not None:
        days = [r[0] for r in hist.join(ids, "product_id", "left_semi").select("history_date").distinct().collect()]
        kept = hist.filter(F.col("history_date").isin(days)).join(ids, "product_id", "left_anti")
        wh.replace_days(kept.select(*history.HISTORY_COLUMNS), days=days)
    return report


def delete_products_cascade(spark: SparkSession, data_dir: str, product_ids: list[int] | None = None) -> DataFrame:
    """Delete chosen products (default: every product of one shop) with their observations."""
    session.prepare(spark)
    wh = Warehouse(spark, session.new_run_dir(spark, "cascade"), seed_dir=data_dir)
    products_df = wh.read("products")
    if product_ids is None:
        ids = products_df.filter(F.col("source") == F.lit(DEFAULT_DELETED_SOURCE)).select("product_id")
    else:
        ids = spark.createDataFrame([(int(i),) for i in product_ids], "product_id bigint")
    if wh.read_history() is None:
        wh.replace_days(history.daily_rollup(wh.read("prices")).select(*history.HISTORY_COLUMNS))
    report = delete_products(wh, ids)
    return spark.createDataFrame(
        report, "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint"
    )


def publish_marts(wh: Warehouse, prices_df: DataFrame, products_df: DataFrame) -> list[tuple[str, str, int]]:
    """Publish the cleaned views and rebuild both marts in full.

    Views belong to the session; marts are tables of the catalogue, so other
    sessions read them by name too.  Returns ``(name, kind, rows)``.
    """
    spark = wh.spark
    name_views(prices_df, products_df)
    marts = {
        "mart_daily_category_prices": categories.daily_category_prices(
            spark.table("stg_prices"), spark.table("stg_products")
        ),
        "mart_price_trends": history.price_trends(history.daily_rollup(prices_df)),
    }
    out = [
        ("stg_prices", "view", spark.table("stg_prices").count()),
        ("stg_products", "view", spark.table("stg_products").count()),
    ]
    for name, df in marts.items():
        wh.write_version(name, df)
        name_mart(wh, name)
        out.append((name, "table", spark.table(name).count()))
    return out


def name_views(prices_df: DataFrame, products_df: DataFrame) -> None:
    """Publish the cleaned observations and products as ``stg_prices`` and ``stg_products``."""
    dimension.stg_prices(prices_df).createOrReplaceTempView("stg_prices")
    dimension.stg_products(products_df).createOrReplaceTempView("stg_products")


def name_mart(wh: Warehouse, name: str) -> None:
    """Make the catalogue's table ``name`` show the newest content of a stored mart."""
    spark, folder = wh.spark, wh.table(name).folder()
    spark.catalog.dropTempView(name)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=folder, source="parquet")


def open_warehouse(spark: SparkSession, warehouse: str, seed_dir: str | None = None) -> list[str]:
    """Name the views and marts stored under ``warehouse`` in a session whose catalogue does not know them; returns the names."""
    wh = Warehouse(session.prepare(spark), warehouse, seed_dir)
    names = [name for name in MARTS if wh.table(name).exists()]
    for name in names:
        name_mart(wh, name)
    if (prices_df := wh.read("prices")) is not None and (products_df := wh.read("products")) is not None:
        name_views(prices_df, products_df)
        names += ["stg_prices", "stg_products"]
    return names


def build_marts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mart build over the stored tables; one row per published object."""
    session.prepare(spark)
    wh = Warehouse(spark, warehouse or session.new_run_dir(spark, "marts"), seed_dir=data_dir)
    report = publish_marts(wh, wh.read("prices"), wh.read("products"))
    return spark.createDataFrame(report, "name string, kind string, rows bigint")


def _days_of(rows: DataFrame) -> list:
    """UTC days with a row: as many as the calendar has."""
    return [r[0] for r in rows.select(history.utc_day().alias("day")).filter("day is not null").distinct().collect()]


def _refresh_history(wh: Warehouse, days: list) -> None:
    """Recompute the given days from the stored observations; days without any lose their rows."""
    touched = wh.table("prices").read(days)
    if touched is not None:
        wh.replace_days(history.daily_rollup(touched.filter(history.on_days(days))).select(*history.HISTORY_COLUMNS), days=days)


def repair_rouble_prices(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Fill in missing and unconverted rouble prices at the rate of their own day.

    Rewrites the days with a repair under ``warehouse`` (default: a new folder),
    observations and history alike.  Returns
    one row per faulty observation.
    """
    session.prepare(spark)
    wh = Warehouse(spark, warehouse or session.new_run_dir(spark, "repair"), seed_dir=data_dir)
    before = wh.read("prices")
    wh.write_version("price_repairs", repair.rouble_repairs(before, read_table(spark, data_dir, "currency_rates")))
    repairs = wh.read("price_repairs")
    done = repairs.filter("price_rub_new is not null").groupBy("price_id").agg(F.max("price_rub_new").alias("repaired"))
    days = _days_of(before.join(done, "price_id", "left_semi"))
    if days:
        wh.table("prices").replace(wh.table("prices").read(days).join(done, "price_id", "left").withColumn(
            "price_rub", F.coalesce("repaired", "price_rub")).select(*before.columns))
    _refresh_history(wh, days)
    return repairs


def clean_price_table(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Move orphans, reloaded copies and misread prices from the observations to quarantine.

    Both tables are written under ``warehouse`` (default: a new folder) and the
    history of every affected day is recomputed.  Returns the removed rows.
    """
    session.prepare(spark)
    wh = Warehouse(spark, warehouse or session.new_run_dir(spark, "cleaning"), seed_dir=data_dir)
    table = wh.table("prices")
    wh.write_version("quarantined_prices", repair.unwanted_observations(wh.read("prices"), wh.read("products")))
    removed = wh.read("quarantined_prices")
    if days := table.parts_of(removed):
        before = table.read(days)
        same = [before[c].eqNullSafe(removed[c]) for c in ("price_id", "product_id", "price_rub")]
        table.replace(before.join(removed, same, "left_anti"), days)
    _refresh_history(wh, _days_of(removed))
    return removed.select("price_id", "product_id", "reason")


def complete_categories(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Which category does each product's name speak for?

    Missing categories are filled in the products table of the warehouse; known
    ones stay as stored, and a suggestion that differs marks a doubtful one.
    """
    session.prepare(spark)
    wh = Warehouse(spark, warehouse or session.new_run_dir(spark, "categories"), seed_dir=data_dir)
    stored = wh.read("products", PRODUCTS)
    wh.write_version("category_suggestions", names.suggest_categories(stored))
    found = wh.read("category_suggestions")
    missing = found.filter("category is null").select("product_id", "suggested_category")
    filled = F.when(names.known_category(F.col("category")).isNull(), F.coalesce("suggested_category", "category")).otherwise(F.col("category"))
    wh.write_version("products", stored.join(missing, "product_id", "left").withColumn("category", filled).select(*stored.columns))
    return found
