"""The same item at several shops: price gaps, and links for products that have none yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.money import money_avg, pct_change
from pricelake.functions.text import normalize_name
from pricelake.operators.dimension import clean_label
from pricelake.operators.history import utc_day

# Parts of the vocabulary in which words are numbered.
WORD_PARTS = 1 << 16

# Names at least this similar are looked for before all others.
VERY_SIMILAR = 0.8


def source_price_gaps(links: DataFrame, products: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per item (products that share an ``item_id``) priced by at least two shops.

    A product's price is the rouble price of its newest observation; without a
    positive one it has none.  Observations are reduced to one per product
    before any join, within each task first.
    """
    newest = prices.groupBy("product_id").agg(F.max(F.struct("collected_at", "price_id", "price_rub")).alias("newest"))
    current = newest.select("product_id", F.col("newest.price_rub").alias("price")).filter("price > 0")
    shops = (
        links.select("item_id", "product_id").join(products.select("product_id", "source"), "product_id").join(current, "product_id")
        .filter("source is not null").groupBy("item_id", "source").agg(F.min("price").alias("price"))
    )
    items = shops.groupBy("item_id").agg(
        F.count("*").alias("shops"), F.min(F.struct("price", "source")).alias("cheapest"), F.max("price").alias("highest_price_rub")).filter("shops >= 2")
    lowest, highest = F.col("cheapest.price"), F.col("highest_price_rub")
    return items.select(
        "item_id", "shops", F.col("cheapest.source").alias("cheapest_source"), lowest.alias("lowest_price_rub"), "highest_price_rub",
        (highest - lowest).cast("decimal(12,2)").alias("spread_rub"), pct_change(highest, lowest).alias("spread_pct"))


def suggest_item_links(products: DataFrame, links: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """For each product without a link, the item of the most similarly named product of another shop.

    Names are compared as sets of words within a category.  Very similar names are
    looked for first, as few words are enough to find them by; only products that
    have none are compared with less similar names.  Products of one shop with the
    same words are compared once.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    items = links.groupBy("product_id").agg(F.min("item_id").alias("item_id"))
    named = _numbered_words(products).join(items, "product_id", "left")
    name = ["source", "words"]
    names = named.groupBy(*name).agg(
        F.min(F.when(F.col("item_id").isNotNull(), F.col("product_id"))).alias("linked"), F.bool_or(F.col("item_id").isNull()).alias("open"))
    unlinked, linked = names.filter("open").select(*name), names.filter("linked is not null").select(*name, "linked")
    best = _most_similar(unlinked, linked, max(min_similarity, VERY_SIMILAR))
    if min_similarity < VERY_SIMILAR:
        rest = unlinked.join(best, name, "left").filter("best is null").select(*name)
        best = best.union(_most_similar(rest, linked, min_similarity))
    found = named.filter("item_id is null").select("product_id", *name).join(best, name).groupBy("product_id").agg(F.max("best").alias("best")).select(
        "product_id", (-F.col("best.order")).alias("matched_product_id"), "best.similarity")
    return found.join(items.withColumnRenamed("product_id", "matched_product_id"), "matched_product_id").select(
        "product_id", "item_id", "matched_product_id", "similarity")


def _most_similar(names: DataFrame, linked: DataFrame, least: float) -> DataFrame:
    """For each name, the greatest similarity to a linked name of another shop, if ``least`` or more, and the smallest such product.

    The sizes of two sets tell how many words they must share, and so how many of
    each one's rarest words are enough to find the other by.  Names meet on those
    alone, apart for each pair of sizes; a common word joins names only if they
    could be similar by it alone.
    """
    # Sets of n and m words share at least s / (1 + s) * (n + m) of them, so all but so many of the rarest may differ.
    n, s = F.size("words"), least
    sizes = F.sequence(F.ceil(n * s - 1e-9).cast("int"), F.floor(n / s + 1e-9).cast("int"))
    needed = n - F.ceil((n + F.col("other_size")) * (s / (1 + s)) - 1e-9).cast("int") + 1
    rarest = F.explode(F.slice("words", F.lit(1), needed))
    ours = names.withColumn("other_size", F.explode(sizes)).select(
        "source", "words", n.alias("our_size"), F.col("other_size").alias("their_size"), rarest.alias("word"))
    theirs = linked.withColumn("other_size", F.explode(sizes)).select(
        F.col("source").alias("their_source"), F.col("words").alias("their_words"), "linked",
        F.col("other_size").alias("our_size"), n.alias("their_size"), rarest.alias("word"))
    shared = F.size(F.array_intersect("words", "their_words"))
    similarity = shared / (F.size("words") + F.size("their_words") - shared)
    # Pairs are reduced to one per name and similarity as they are found, never sorted.  The hint keeps Spark from
    # broadcasting rows that it takes to be as few as the names.
    alike = (
        ours.join(theirs.hint("merge"), ["word", "our_size", "their_size"]).filter("source <> their_source").withColumn("similarity", similarity)
        .filter(F.col("similarity") >= least).groupBy("source", "words", "similarity").agg(F.min("linked").alias("linked"))
    )
    return alike.groupBy("source", "words").agg(F.max(F.struct("similarity", (-F.col("linked")).alias("order"))).alias("best"))


def _numbered_words(products: DataFrame) -> DataFrame:
    """Each product's shop and the distinct words of its name as numbers, the rarest of its category first.

    Equal words of two categories have different numbers.  Products without a
    shop, a category or words are left out.
    """
    words = F.array_distinct(F.filter(F.split(normalize_name(F.col("name")), " "), lambda w: w != ""))
    each = (
        products.select("product_id", "source", clean_label(F.col("category")).alias("category"), F.array_sort(words).alias("words"))
        .filter("category is not null and source is not null")
        .select("product_id", "source", "category", F.xxhash64("category", "words").alias("name"), F.explode("words").alias("word"))
    )
    # Words are numbered within small parts of the vocabulary, so that no task sees all of it.
    part = F.pmod(F.xxhash64("category", "word"), F.lit(WORD_PARTS))
    vocabulary = each.groupBy("category", "word").agg(F.count("*").alias("names")).withColumn("part", part).withColumn(
        "number", F.row_number().over(Window.partitionBy("part").orderBy("category", "word")).cast("long") * WORD_PARTS + F.col("part"))
    ranked = F.array_sort(F.collect_set(F.struct("names", "number")))
    return each.join(vocabulary, ["category", "word"]).groupBy("product_id", "source", "name").agg(ranked.alias("ranked")).select(
        "product_id", "source", F.col("ranked.number").alias("words"))


def price_move_followers(links: DataFrame, products: DataFrame, prices: DataFrame, threshold: float = 15, window: int = 14) -> DataFrame:
    """For each sharp move of a linked product's day price, the other shops that moved the item's price likewise soon after.

    A move is a change of ``threshold`` percent or more since the product's
    previous day with a price; followers come 1 to ``window`` days later.  Moves
    meet by item, direction and stretch of ``window`` days, once per shop and day.
    """
    if window < 1:
        raise ValueError("window must be at least one day")
    order = Window.partitionBy("product_id").orderBy("move_date")
    days = prices.filter("price_rub > 0").groupBy("product_id", utc_day().alias("move_date")).agg(
        money_avg(F.sum("price_rub"), F.count("price_rub")).alias("price"))
    moves = (
        days.withColumn("change_pct", pct_change(F.col("price"), F.lag("price").over(order))).filter(F.abs("change_pct") >= threshold)
        .join(products.select("product_id", "source"), "product_id").join(links.select("product_id", "item_id"), "product_id")
        .withColumn("rise", F.col("change_pct") > 0)
    )
    event = ["item_id", "rise", "source", "move_date"]
    stretch = F.floor(F.unix_date("move_date") / window)
    once = moves.select(*event).distinct()
    later = once.select("item_id", "rise", F.col("source").alias("follower"), F.col("move_date").alias("followed"), stretch.alias("stretch"))
    after = F.datediff("followed", "move_date")
    found = (
        once.withColumn("stretch", F.explode(F.array(stretch, stretch + 1))).join(later, ["item_id", "rise", "stretch"])
        .filter((F.col("source") != F.col("follower")) & after.between(1, window)).groupBy(*event)
        .agg(F.count_distinct("follower").alias("followers"), F.min(F.struct(after.alias("days"), "follower")).alias("first"))
    )
    return moves.join(found, event, "left").select(
        "product_id", "move_date", "item_id", "change_pct", F.coalesce("followers", F.lit(0)).alias("followers"),
        F.col("first.follower").alias("first_follower"), F.col("first.days").alias("days_to_follow"))
