"""Drawing documents that resemble a target corpus, by importance weights over hashed word features."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.running import prepare, stored

# Bytes of a word: digits, letters (A-Z as a-z) and all beyond ASCII; any other byte parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
BLOCK = 1 << 20
SKETCH_ACCURACY = 10_000


def feature_buckets(text: bytes | None, buckets: int) -> Iterator[np.ndarray]:
    """Buckets of all words and all pairs of neighbouring words of a text, a block of text at a time."""
    words_only, at, before = (text or b"").translate(WORD_BYTES), 0, None
    while at < len(words_only):
        cut = words_only.find(b" ", at + BLOCK)
        cut = len(words_only) if cut < 0 else cut
        words, at = words_only[at:cut].split(), cut
        if words:
            hashes = list(map(crc32, words))
            # A checksum can be carried on: that of "a b" starts from that of "a ".
            spaced = list(map(crc32, repeat(b" "), hashes))
            pairs = list(map(crc32, words[1:], spaced))
            if before is not None:
                pairs.append(crc32(words[0], before))
            before = spaced[-1]
            yield np.array(hashes + pairs, np.int64) % buckets


def bucket_counts(docs: DataFrame, buckets: int) -> DataFrame:
    """``bucket, n``: how many features of all texts fall in each bucket; added up within each task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                for found in feature_buckets(text, buckets):
                    total += np.bincount(found, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    return docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """How much likelier each bucket is in the target than in the corpus: 1000 times the logarithm, floored.

    One number a bucket reaches the driver, whatever the size of the corpus.
    """
    s, t = np.zeros(buckets), np.zeros(buckets)
    for counts, texts in ((s, docs), (t, target)):
        for row in bucket_counts(texts, buckets).collect():
            counts[row["bucket"]] = row["n"]
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_features, weight``: the mean gain of a document's features, floored; 0 without features."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((2, batch.num_rows), np.int64)
            for i, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                for found in feature_buckets(text, len(gains)):
                    sums[:, i] += len(found), gains[found].sum()
            n, total = sums
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(total // np.maximum(n, 1))], ["doc_id", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, n_features long, weight long")


def luck(seed: int) -> Column:
    """Noise of a document, the same in every run: adding it to the weights draws in proportion to them."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((h + 0.5) / 4294967296.0)))


def in_order(rows: DataFrame, *keys: Column) -> DataFrame:
    """Adds ``place``: 1, 2, 3 ... in the order of ``keys``.

    Ranges are sorted in parallel; a row's place is its place in its range
    after the rows of the ranges before, so no task sees the whole order.
    """
    sorted_rows = stored(rows.orderBy(*keys).withColumn("at", F.monotonically_increasing_id()), "in-order")
    # The id holds the number of the range above its lowest 33 bits.
    part, inside = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = {r[0]: r[1] for r in sorted_rows.groupBy(part.cast("int")).count().collect()}
    before, starts = 0, {}
    for k in sorted(sizes):
        starts[k], before = before, before + sizes[k]
    ranges = rows.sparkSession.createDataFrame(list(starts.items()) or [(0, 0)], "part int, start long")
    return sorted_rows.withColumn("part", part.cast("int")).join(F.broadcast(ranges), "part").withColumn(
        "place", F.col("start") + inside + 1).drop("at", "part", "start")


def bracket(scores: DataFrame, wanted: int, n: int) -> tuple[int, int, int]:
    """Two scores around the ``wanted``-th highest of ``n``, and how many lie above both.

    A quantile sketch proposes them; exact counts of the scores outside prove
    them or widen the bracket.
    """
    margin = 2 / SKETCH_ACCURACY
    while True:
        middle = 1 - wanted / n
        ends = [max(0.0, middle - margin), min(1.0, middle + margin)]
        low, high = scores.agg(F.percentile_approx("score", ends, SKETCH_ACCURACY)).first()[0]
        above, upto = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < wanted <= upto:
            return low, high, above
        margin *= 8


def resample_to_target(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20,
                       buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents so that together they resemble the ``target`` texts.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are ignored.  Returns ``doc_id, n_features, weight, score, rank``
    for every row: ``rank`` is its place in the draw, highest score first and
    ties by smaller id, or null if it is not drawn.  Only documents of at least
    ``min_words`` words take part.  Texts that are null or without words have
    weight 0.  Rows that repeat an id are drawn one by one; a null id comes
    before the others.  An empty table gives an empty result.
    """
    prepare(docs.sparkSession)
    weights = weigh(docs, bucket_gains(docs, target, buckets))
    scored = stored(weights.withColumn("score", F.col("weight") + luck(seed)), "importance")
    # Of w words come w features and w - 1 pairs.
    able = F.col("n_features") >= 2 * min_words - 1
    n = scored.filter(able).count()
    wanted, blank = n * percent // 100, F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select("*", blank)
    low, high, above = bracket(scored.filter(able), wanted, n)
    order = [F.desc("score"), F.asc("doc_id")]
    edge = in_order(scored.filter(able & F.col("score").between(low, high)), *order)
    inside = F.col("place") <= wanted - above
    drawn = scored.filter(able & (F.col("score") > high)).union(edge.filter(inside).drop("place"))
    rest = scored.filter(~able | (F.col("score") < low)).union(edge.filter(~inside).drop("place"))
    return in_order(drawn, *order).withColumnRenamed("place", "rank").union(rest.select("*", blank))
