"""What names tell: the stored product behind a scraped offer, and the category of a product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.text import normalize_name
from pricelake.operators.dimension import clean_label

# Shops whose pages carry the product's own id; elsewhere ids are positions on the page.
SHOPS_WITH_IDS = ["polka"]
# What page collectors store where they found no category.
NO_CATEGORY = ["", "unknown"]
SMOOTHING = 0.5


def name_key(name: Column) -> Column:
    """Letters and decimal digits of a name in lower case; null if there are none."""
    return F.nullif(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", ""), F.lit(""))


def resolve_offers(offers: DataFrame, products: DataFrame) -> DataFrame:
    """Adds to scraped ``offers`` the ``product_id`` of the stored product of the same shop, null if none fits.

    Shops with ids of their own are matched by them.  Elsewhere the product with
    the longest name that the offer's name starts with is taken, as link texts
    go on after the name.  Each different name is looked up once, and cut only
    at lengths that names of the shop's products have.
    """
    by_id = F.col("source").isin(SHOPS_WITH_IDS)
    ids = products.filter(by_id).groupBy("source", "external_id").agg(F.min("product_id").alias("id_match"))
    known = (
        products.filter(~by_id).groupBy("source", name_key(F.col("name")).alias("start")).agg(F.min("product_id").alias("product_id"))
        .filter("start is not null")
    )
    lengths = known.select("source", F.length("start").alias("size")).distinct()
    keyed = offers.withColumn("key", F.when(~by_id, name_key(F.col("name"))))
    cut = keyed.select("source", "key").distinct().join(lengths, "source").filter(F.col("size") <= F.length("key"))
    named = cut.withColumn("start", F.expr("left(key, size)")).join(known, ["source", "start"]).groupBy("source", "key").agg(
        F.max_by("product_id", "size").alias("name_match"))
    return keyed.join(ids, ["source", "external_id"], "left").join(named, ["source", "key"], "left").select(
        *offers.columns, F.coalesce("id_match", "name_match").alias("product_id"))


def known_category(category: Column) -> Column:
    """The cleaned category, null where it says nothing."""
    clean = clean_label(category)
    return F.when(~clean.isin(NO_CATEGORY), clean)


def suggest_categories(products: DataFrame) -> DataFrame:
    """``product_id, category, suggested_category, confidence``: naive Bayes over the words of product names.

    Every product is judged by the others alone: its own words and category are
    taken off the counts first.  Categories that share no word with the name are
    not considered; if none does, the most common one is suggested.  Rows grow
    with the words of a name times the categories that use them.
    """
    words = F.array_distinct(F.filter(F.split(F.lower(normalize_name(F.col("name"))), "[ -]+"), lambda w: w != ""))
    named = products.select("product_id", known_category(F.col("category")).alias("category"), words.alias("words"))
    sizes = named.filter("category is not null").groupBy(F.col("category").alias("other")).agg(F.count("*").alias("size"))
    each = named.select("product_id", "category", F.explode("words").alias("word"))
    uses = each.filter("category is not null").groupBy("word", F.col("category").alias("other")).agg(F.count("*").alias("uses"))

    own = F.coalesce(F.col("category") == F.col("other"), F.lit(False)).cast("int")
    shared = each.join(uses, "word").withColumn("uses", F.col("uses") - own).filter("uses > 0")
    sums = shared.groupBy("product_id", "category", "other").agg(
        F.round(F.sum(F.log((F.col("uses") + SMOOTHING) / SMOOTHING)), 9).alias("evidence"))
    size = F.col("size") - own
    score = F.col("evidence") + F.log(size) - F.size("words") * F.log(size + 2 * SMOOTHING)
    scored = sums.join(sizes, "other").join(named.select("product_id", "words"), "product_id").select("product_id", "other", score.alias("score"))
    best = scored.groupBy("product_id").agg(F.max("score").alias("top"), F.min_by("other", F.struct(-F.col("score"), "other")).alias("likeliest"))
    sure = scored.join(best, "product_id").groupBy("product_id", "likeliest").agg((1 / F.sum(F.exp(F.col("score") - F.col("top")))).alias("sure"))

    # Without its own row a product's category can fall behind the second most common one, but no further.
    common = [(r["other"], r["size"]) for r in sizes.orderBy(F.desc("size"), "other").limit(2).collect()]
    (first, most), (second, next_most) = [*common, (None, 0), (None, 0)][:2]
    falls = most == 1 or most - 1 < next_most or (most - 1 == next_most and second < first)
    behind = F.coalesce(F.col("category") == F.lit(first), F.lit(False)) & F.lit(falls)
    fallback = F.when(behind, F.lit(second)).otherwise(F.lit(first))
    return named.join(sure, "product_id", "left").select(
        "product_id", "category", F.coalesce("likeliest", fallback).alias("suggested_category"),
        # Without a shared word the suggestion is hardly more than a guess.
        F.coalesce("sure", F.when(fallback.isNotNull(), F.lit(0.0))).alias("confidence"))
