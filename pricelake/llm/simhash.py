"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

Two fingerprints that differ in at most ``radius`` bits agree on at least ``c``
of ``radius + c`` blocks of bits, so fingerprints meet in buckets keyed by the
first bits of every choice of ``c`` blocks.  The keys are just long enough for a
bucket to hold some hundreds of fingerprints: trees find the matches there.
Each bucket is cut into shards of bounded size; the tree of a shard goes to
every other shard of its bucket, and a search follows only the edges whose
distance can hold a match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.components import connected_components
from pricelake.llm.running import prepare, stored

SHARD = 2048
# Fingerprints that an average bucket holds.
BUCKET = 256
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """Bits set in over half the XXH64 hashes of the text's word shingles, repeats included; 0 without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return xxh64_intdigest(line, 42)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], stops[:-1]])[: len(words) - shingle + 1].tolist()
    stops = (stops[shingle - 1 :] - 1).tolist()
    total = np.zeros(64, np.int64)
    for k in range(0, len(starts), CHUNK):
        some = [xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[k : k + CHUNK], stops[k : k + CHUNK])]
        total += np.unpackbits(np.array(some, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "bits"])

    return run


def bucket_masks(radius: int, many: int) -> list[int]:
    """Bits that key a bucket, one mask per choice of agreeing blocks, for ``many`` distinct fingerprints.

    Fewer agreeing blocks mean fewer buckets to be in, more of them allow longer
    keys.  Any choice finds every match.
    """
    wanted = max(0, math.ceil(math.log2(max(many, 1) / BUCKET)))
    agree = next((c for c in (1, 2) if c * (64 // (radius + c)) >= wanted), 3)
    width, n = -(-wanted // agree), radius + agree
    edges = [64 * k // n for k in range(n + 1)]
    blocks = [(1 << min(b, a + width)) - (1 << a) for a, b in zip(edges, edges[1:])]
    return sorted({sum(chosen) for chosen in combinations(blocks, agree)})


def bucket_keys(bits: Column, masks: list[int]) -> Column:
    """One hash per mask: of its number and the bits in it."""
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.xxhash64(F.lit(k), bits.bitwiseAND(F.lit(m).cast("long"))) for k, m in enumerate(signed)])


class Tree:
    """A BK-tree: a child hangs on the edge numbered by its distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, bits: int) -> None:
        if self.root is None:
            self.root = (bits, {})
            return
        node = self.root
        while bits != node[0]:
            node = node[1].setdefault((bits ^ node[0]).bit_count(), (bits, {}))

    def within(self, bits: int, radius: int) -> Iterator[int]:
        open_nodes = [self.root] if self.root else []
        while open_nodes:
            value, children = open_nodes.pop()
            away = (bits ^ value).bit_count()
            if away <= radius:
                yield value
            if children:
                open_nodes += [child for edge, child in children.items() if away - radius <= edge <= away + radius]


def _linked(first: list[int], second: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the fingerprints of two shards (or one with itself): a spanning forest of all matches."""
    tree, parent = Tree(), {}

    def top(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for bits in first:
        if first is second:
            for near in tree.within(bits, radius):
                if (a := top(bits)) != (b := top(near)):
                    parent[a] = b
                    yield bits, near
        tree.add(bits)
    for bits in second if first is not second else ():
        for near in tree.within(bits, radius):
            if (a := top(bits)) != (b := top(near)):
                parent[a] = b
                yield bits, near


def _search(radius: int):
    """Search the shard pairs of a partition sorted by ``task``; a pair has at most two shards of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task: tuple | None = None
        shards: dict[int, list[int]] = {}
        found: list[tuple[int, int]] = []

        def close() -> None:
            if sum(map(len, shards.values())) > 1:
                parts = list(shards.values())
                found.extend(_linked(parts[0], parts[-1], radius))

        for batch in batches:
            for key, cross, shard, bits in zip(*[c.to_pylist() for c in batch.columns]):
                if (key, cross) != task:
                    close()
                    task, shards = (key, cross), {}
                shards.setdefault(shard, []).append(bits & 0xFFFFFFFFFFFFFFFF)
            if found:
                ends = np.array(found, np.uint64).view(np.int64)
                found = []
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])
        close()
        if found:
            ends = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return run


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``bits``) that connect all within ``radius`` bits."""
    masks = bucket_masks(radius, prints.count())
    keyed = prints.select("bits", F.explode(bucket_keys(F.col("bits"), masks)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    shards = F.ceil(F.col("size") / SHARD).cast("int")
    dealt = (
        keyed.join(shared, "key")
        .select("key", "bits", shards.alias("shards"), F.pmod(F.xxhash64("bits", F.lit(1)), shards).cast("int").alias("shard"))
        .select("key", "bits", "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("other"))
        # A pair of different shards is numbered from 1; 0 and below: a shard with itself.
        .select("key", F.when(F.col("shard") == F.col("other"), -F.col("shard").cast("long")).otherwise(
            F.greatest("shard", "other").cast("long") * (1 << 31) + F.least("shard", "other") + 1).alias("cross"), "shard", "bits")
    )
    tasks = dealt.repartition("key", "cross").sortWithinPartitions("key", "cross")
    return tasks.mapInArrow(_search(radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, bits, component_id`` for every row of ``docs`` (doc_id, text).

    Fingerprints link at ``radius`` or fewer differing bits; ``component_id``
    is the smallest ``doc_id`` reachable over links.  Null and empty texts have
    fingerprint 0 and link like any other.  Repeated rows each give a row.  A
    row with a null id gets its group's component, which is null if no row of
    the group has an id.  Other columns are ignored; an empty table gives none.
    """
    prepare(docs.sparkSession)
    prints = stored(docs.select("doc_id", "text").mapInArrow(_fingerprints(shingle), "doc_id long, bits long"), "fingerprints")
    classes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    stars = connected_components(fingerprint_links(classes.select("bits"), radius))
    rooted = classes.join(stars.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(lowest, "root").select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` without the near copies: of each group, the document with the smallest ``doc_id`` stays.

    Rows that repeat both id and text stay once.  A row with a null id stays
    unless an equal text with a null id is there.  All columns are kept.
    """
    found = near_duplicates(docs, shingle, radius)
    copies = found.filter("doc_id <> component_id").select("doc_id").distinct()
    return (
        docs.join(copies, "doc_id", "left_anti").withColumn("_text_hash", F.xxhash64("text"))
        .dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns)
    )
