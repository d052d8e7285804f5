"""Data-quality checks on stored tables: rule violations and reloaded copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.schemas import CURRENCY_MAX, NAME_MAX, SOURCE_MAX, TEXT_MAX


def _longer(c: str, limit: int) -> Column:
    return F.length(F.col(c)) > limit


def _rule_rows(df: DataFrame, table: str, key: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per row of ``df`` and broken rule, from a list of (name, condition)."""
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.select(
        F.lit(table).alias("table_name"),
        F.explode(names).alias("rule"),
        F.col(key).cast("string").alias("row_key"),
    )


def _duplicated(df: DataFrame, keys: list[str], rule: str, key: str, table: str) -> DataFrame:
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    dup = df.join(counts.drop("n"), [df[k].eqNullSafe(counts[k]) for k in keys], "left_semi")
    return dup.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
        F.col(key).cast("string").alias("row_key"),
    )


def constraint_violations(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Rows of the two tables that break the warehouse's declared rules."""
    product_rules = _rule_rows(products, "products", "product_id", [
        ("name_null", F.col("name").isNull()),
        ("source_null", F.col("source").isNull()),
        ("name_length", _longer("name", NAME_MAX)),
        ("source_length", _longer("source", SOURCE_MAX)),
        ("external_id_length", _longer("external_id", TEXT_MAX)),
        ("category_length", _longer("category", TEXT_MAX)),
        ("brand_length", _longer("brand", TEXT_MAX)),
    ])
    price_rules = _rule_rows(prices, "prices", "price_id", [
        ("price_null", F.col("price").isNull()),
        ("currency_null", F.col("currency").isNull()),
        ("collected_at_null", F.col("collected_at").isNull()),
        ("availability_null", F.col("availability").isNull()),
        ("currency_length", _longer("currency", CURRENCY_MAX)),
    ])
    orphans = prices.join(products.select("product_id"), "product_id", "left_anti").select(
        F.lit("prices").alias("table_name"), F.lit("orphan_product").alias("rule"),
        F.col("price_id").cast("string").alias("row_key"),
    )
    return (
        product_rules.unionByName(price_rules)
        .unionByName(orphans)
        .unionByName(_duplicated(products, ["product_id"], "duplicate_product_id", "product_id", "products"))
        .unionByName(
            _duplicated(products, ["external_id", "source"], "duplicate_external_source", "product_id", "products")
        )
    )


COPY_KEY = ["product_id", "collected_at", "price", "price_rub", "currency", "availability"]


def duplicate_observations(prices: DataFrame) -> DataFrame:
    """Groups of observations stored more than once, with the ids to keep and drop.

    One shuffle: a window count over the copy key marks repeated rows, and
    the aggregation that lists their ids reuses the window's partitioning.
    Copy groups are groups of identical readings, so each stays small.
    """
    w = Window.partitionBy(*COPY_KEY)
    repeated = (
        prices.select(*COPY_KEY, "price_id")
        .withColumn("copies", F.count(F.lit(1)).over(w))
        .filter(F.col("copies") > 1)
    )
    groups = repeated.groupBy(*COPY_KEY).agg(
        F.max("copies").alias("copies"),
        F.min("price_id").alias("kept_price_id"),
        F.array_sort(F.collect_list("price_id")).alias("ids"),
    )
    return groups.select(
        *COPY_KEY, "copies", "kept_price_id",
        F.slice(F.col("ids"), 2, F.size("ids") - 1).alias("extra_price_ids"),
    )
