"""Token-id files with random access: directly addressable codes in Parquet.

An id is cut into 8-bit chunks.  Level 0 holds the low chunk of every id; a
bitmap tells which ids go on, and the next level holds only their next chunk.
A directory counts the set bits before each block of 512, so the place of one
id in the next level is a table look-up and a few bit counts: any token is read
from one byte a level, and nothing around it is decoded.

A file row is a segment of whole documents.  Segments are in ascending
``doc_id`` order: by shard (the task that wrote them), then by position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.running import prepare
from pricelake.llm.tokenization import word_table

BLOCK_BITS = 512
SEGMENT_TOKENS = 1 << 20

SEGMENT = (
    "shard int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "levels array<struct<chunks: binary, more: binary, ranks: binary>>"
)
SEGMENT_ARROW = pa.schema([
    ("shard", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    ("levels", pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())]))),
])
DOCUMENT_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("shard", pa.int32()), ("place", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()),
])


def pack_ids(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of unsigned 32-bit ids."""
    levels, rest = [], ids
    while len(rest) or not levels:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), BLOCK_BITS), dtype=np.int64) if len(more) else []
        ranks = np.concatenate([[0], np.cumsum(blocks)[:-1]]) if len(more) else np.zeros(0)
        levels.append({"chunks": (rest & 0xFF).astype(np.uint8).tobytes(), "more": bits.tobytes(),
                       "ranks": ranks.astype("<u4").tobytes()})
        rest = rest[more] >> 8
    return levels


def unpack_ids(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, dtype="<u4")
    for level in reversed(levels):
        low = np.frombuffer(level["chunks"], np.uint8).astype("<u4")
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(low), bitorder="little")
        low[more.view(bool)] |= ids << 8
        ids = low
    return ids


def id_at(levels: list[dict[str, bytes]], place: int) -> int:
    """One id of a segment, from one byte of each level it reaches."""
    value = 0
    for k, level in enumerate(levels):
        value |= level["chunks"][place] << (8 * k)
        more = level["more"]
        if not more[place >> 3] >> (place & 7) & 1:
            break
        block = place // BLOCK_BITS
        before = int.from_bytes(more[block * BLOCK_BITS // 8 : (place >> 3) + 1], "little")
        before &= (1 << (place - block * BLOCK_BITS)) - 1
        place = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little") + before.bit_count()
    return value


def _segments(tokenizer: str, end: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, shard, first = word_table(tokenizer), TaskContext.get().partitionId(), 0
        docs: list[int] = []
        parts: list[bytes] = []
        held = 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            row = {"shard": shard, "first_token": first, "n_tokens": len(ids), "doc_ids": docs,
                   "doc_tokens": [len(p) // 4 for p in parts], "levels": pack_ids(ids)}
            return pa.RecordBatch.from_pylist([row], SEGMENT_ARROW)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = table.ids(text, end)
                docs.append(doc)
                parts.append(ids)
                held += len(ids) // 4
                if held >= SEGMENT_TOKENS:
                    yield segment()
                    first, held, docs, parts = first + held, 0, [], []
        if docs:
            yield segment()

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int) -> None:
    """Encode ``docs`` (doc_id, text) and write the segments, in ascending ``doc_id`` order, to ``path``.

    Every row counts as a document: null and empty texts hold the end id
    alone, repeated ids follow one another, and null ids come first.  Other
    columns are ignored.  An empty table writes no segment.
    """
    prepare(docs.sparkSession)
    keys = ["doc_id", F.xxhash64("text")]  # the hash spreads rows that share an id
    ordered = docs.select("doc_id", "text").repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The chunks are codes already; uncompressed pages keep them addressable.
    ordered.mapInArrow(_segments(tokenizer, end), SEGMENT).write.option("compression", "none").parquet(path)


def _shard_starts(segments: DataFrame) -> DataFrame:
    """Tokens before each shard: one row for each task that wrote, so always a small table."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (
        segments.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
        .select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("shard_start"))
    )


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack_ids(row["levels"])
            counts = np.array(row["doc_tokens"], np.int64)
            places = np.cumsum(counts) - counts
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array([row["shard"]] * len(counts), pa.int32()),
                pa.array(places + row["first_token"]), pa.array(counts),
                pa.array([ids[a : a + n].tobytes() for a, n in zip(places, counts)], pa.binary()),
            ], schema=DOCUMENT_ARROW)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files at ``path``.

    ``start`` counts the tokens of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    segments = prepare(spark).read.schema(SEGMENT).parquet(path)
    docs = segments.mapInArrow(_documents, "doc_id long, shard int, place long, n_tokens long, ids binary")
    return docs.join(F.broadcast(_shard_starts(segments)), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("place")).alias("start"), "n_tokens", "ids")


def read_token(spark: SparkSession, path: str, position: int) -> int:
    """The token at ``position`` of the whole corpus; reads the one segment that holds it."""
    segments = prepare(spark).read.schema(SEGMENT).parquet(path)
    shard = _shard_starts(segments).filter(F.col("shard_start") <= position).orderBy(F.desc("shard_start"), F.desc("shard")).first()
    if position < 0 or shard is None:
        raise IndexError(position)
    place = position - shard.shard_start
    row = segments.filter((F.col("shard") == shard.shard) & (F.col("first_token") <= place)
                          & (F.col("first_token") + F.col("n_tokens") > place)).first()
    if row is None:
        raise IndexError(position)
    return id_at([level.asDict() for level in row.levels], place - row.first_token)
