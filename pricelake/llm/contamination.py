"""Benchmark items found in documents: a prefix-filtered set join on word shingles.

An item is cut into windows of consecutive words.  A document holds a window
only if it holds all of the window's shingles, so it is enough to look for the
rarest one; where that stands tells where the window would start.  The places
left after the bounds are checked shingle by shingle over the whole window.
All steps are DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.running import prepare, small_side, stored

SHINGLE = 5
# Shingles of benchmark items that are broadcast to the scan of the documents; more are joined by a shuffle.
MOST_BROADCAST = 2_000_000
# Everything in ASCII but digits and lower-case letters.
PARTING = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case; null has none."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lower, PARTING), ""), F.array().cast("array<string>"))


def shingles_of(words: str, size: int) -> Column:
    """Hash of the ``size`` words from each word on; the last ones run over the end."""
    following = [f"get({words}, i + {k})" for k in range(1, size)]
    return F.expr(f"transform({words}, (w, i) -> xxhash64({', '.join(['w', *following])}))")


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """``item_id, window, length, shingle_size, at, shingle``: the shingles of every window of every item."""
    worded = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words")).filter("size(words) > 0")
    cut = worded.withColumn("length", F.least(F.size("words"), F.lit(size))).select(
        "item_id", "length", F.explode(F.expr("transform(sequence(1, size(words) - length + 1), i -> slice(words, i, length))")).alias("part"))
    sizes = F.least("length", F.lit(SHINGLE))
    hashes = F.lit(None)
    for k in range(SHINGLE, 0, -1):
        hashes = F.when(sizes == k, F.slice(shingles_of("part", k), F.lit(1), F.col("length") - k + 1)).otherwise(hashes)
    return cut.select("item_id", F.md5(F.array_join("part", " ").cast("binary")).alias("window"), "length", sizes.alias("shingle_size"), F.posexplode(hashes).alias("at", "shingle"))


def _found_shingles(texts: DataFrame, wanted: DataFrame, sizes: list[int]) -> DataFrame:
    """Where documents hold a wanted shingle: ``text_key, n_words, place, shingle``."""
    worded = texts.select(F.md5(F.col("text").cast("binary")).alias("text_key"), words_of(F.col("text")).alias("words"))
    found = None
    for k in sizes:
        placed = worded.select("text_key", F.size("words").alias("n_words"), F.posexplode(shingles_of("words", k)).alias("place", "shingle"))
        part = placed.filter(F.col("place") + k <= F.col("n_words")).join(wanted.filter(F.col("shingle_size") == k).drop("shingle_size"), "shingle")
        found = part if found is None else found.union(part)
    return found.select("text_key", "n_words", "place", "shingle").distinct()


def _by_text(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """``text_key, n_text_words, n_hit, items`` of each distinct text that holds a window of an item."""
    parts = stored(item_windows(items, window), "benchmark-windows")
    wanted = stored(parts.select("shingle", "shingle_size").distinct(), "benchmark-shingles")
    sizes = sorted(r[0] for r in wanted.select("shingle_size").distinct().collect()) or [SHINGLE]
    found = stored(_found_shingles(docs.select("text"), small_side(wanted, wanted.count(), MOST_BROADCAST), sizes), "found-shingles")

    windows = parts.drop("item_id").distinct()
    counts = found.groupBy("shingle").agg(F.count("*").alias("documents"))
    rarest = (
        windows.join(counts, "shingle", "left").groupBy("window", "length")
        .agg(F.min(F.struct("documents", "at", "shingle")).alias("rare"), F.count("documents").alias("present"), F.count("*").alias("needed"))
        .filter("present = needed").select("window", "length", "needed", "rare.at", "rare.shingle")
    )
    places = (
        found.join(rarest, "shingle").withColumn("start", F.col("place") - F.col("at"))
        .filter("start >= 0 and start + length <= n_words").select("text_key", "n_words", "start", "window", "length", "needed")
    )
    checked = places.join(windows.select("window", "at", "shingle"), "window").withColumn("place", F.col("start") + F.col("at"))
    held = stored(
        checked.join(found.select("text_key", "place", "shingle"), ["text_key", "place", "shingle"])
        .groupBy("text_key", "n_words", "start", "window", "length", "needed").agg(F.count("*").alias("n")).filter("n = needed"), "found-windows")

    hit = (
        held.select("text_key", "n_words", F.explode(F.expr("sequence(start, start + length - 1)")).alias("word")).distinct()
        .groupBy("text_key", F.col("n_words").alias("n_text_words")).agg(F.count("*").alias("n_hit"))
    )
    named = (
        held.select("text_key", "window").distinct().join(parts.select("item_id", "window").distinct(), "window")
        .groupBy("text_key").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    return hit.join(named, "text_key")


def contaminated_documents(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every row of ``docs`` (doc_id, text).

    ``n_hit`` counts the words inside any occurrence of a window of ``window``
    words of an item (item_id, text); shorter items are one window.  ``items``
    lists the ids, as text in ascending order, of the items with occurrences.
    Null and empty texts have no words.  Items without words or id never
    count, items that repeat an id count once.  Equal texts are searched once
    and each get the result; other columns are ignored.
    """
    prepare(docs.sparkSession)
    per_document = docs.select("doc_id", F.md5(F.col("text").cast("binary")).alias("text_key"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return per_document.join(_by_text(docs, items, window), "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = 13, most: float = 0.05) -> DataFrame:
    """``docs`` without the texts of which at least the share ``most`` of words lies in windows of items; all columns stay."""
    prepare(docs.sparkSession)
    held = _by_text(docs, items, window).filter(F.col("n_hit") >= most * F.col("n_text_words")).select(F.col("text_key").alias("_text_key"))
    keyed = docs.withColumn("_text_key", F.md5(F.col("text").cast("binary")))
    return keyed.join(held, "_text_key", "left_anti").select(*docs.columns)
