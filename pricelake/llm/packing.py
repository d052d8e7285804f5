"""Packing documents into fixed-length training sequences by minimum bin slack.

Whole stretches of a long document fill sequences of their own.  What remains
of each document waits in a window; each sequence then takes the longest
waiting piece and, by a subset-sum search over the counts of waiting lengths,
the multiset of others that fills it best.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pricelake.llm.running import prepare
from pricelake.llm.tokenization import word_table

WINDOW_PIECES = 8192

PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
PIECE_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
])


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, each at most ``counts`` times, whose sum is the largest that fits ``room``.

    Bit ``s`` of a set tells that some choice sums to ``s``.  Each length adds
    a set for one, two, ... uses; the sets are walked back to read how often
    each length was used.
    """
    mask, reached = (1 << (room + 1)) - 1, 1
    layers: list[tuple[int, int]] = []
    for length in sorted((n for n in counts if counts[n] and n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            grown = (reached | reached << length) & mask
            if grown == reached:
                break
            layers.append((length, reached))
            reached = grown
            if reached >> room & 1:
                break
        if reached >> room & 1:
            break
    best, chosen = reached.bit_length() - 1, []
    for length, before in reversed(layers):
        if not before >> best & 1:
            chosen.append(length)
            best -= length
    return chosen


def _packed(tokenizer: str, end: int, size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer)
        sequence = TaskContext.get().partitionId() << 40
        waiting: dict[int, list[tuple]] = defaultdict(list)
        counts: dict[int, int] = {}
        rows: list[tuple] = []

        def take(length: int) -> tuple:
            counts[length] -= 1
            if not counts[length]:
                del counts[length]
            return waiting[length].pop()

        def put(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, len(ids) // 4, total, sequence, offset, ids))
                offset += len(ids) // 4
            sequence += 1

        def fill(left: int) -> None:
            """Close sequences until at most ``left`` pieces wait; a slack is closed by cutting a piece."""
            held = sum(counts.values())
            while held > left:
                longest = max(counts)
                lengths = [longest]
                counts[longest] -= 1
                lengths += fullest(counts, size - longest)
                counts[longest] += 1
                if sum(lengths) < size and held - len(lengths) < WINDOW_PIECES // 8:
                    return  # the rest is cut to measure at the end
                put([take(n) for n in lengths])
                held -= len(lengths)

        def out() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), PIECE_ARROW)], schema=PIECE_ARROW)
            rows.clear()
            return batch

        def wait(doc: int, start: int, ids: bytes, total: int) -> None:
            n = len(ids) // 4
            waiting[n].append((doc, start, ids, total))
            counts[n] = counts.get(n, 0) + 1

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = table.ids(text, end)
                total = len(ids) // 4
                whole = total - total % size
                for start in range(0, whole, size):
                    put([(doc, start, ids[4 * start : 4 * (start + size)], total)])
                if whole < total:
                    wait(doc, whole, ids[4 * whole :], total)
                if len(rows) >= 4096:
                    yield out()
            if sum(counts.values()) >= WINDOW_PIECES:
                fill(WINDOW_PIECES // 2)
        fill(0)
        # What no choice fills is laid end to end and cut: full sequences first, then powers of two.
        rest = [p for n in sorted(counts, reverse=True) for p in waiting[n]]
        tokens = sum(len(p[2]) // 4 for p in rest)
        while tokens:
            room = size if tokens >= size else 1 << (tokens.bit_length() - 1)
            tokens -= room
            pieces = []
            while room:
                doc, start, ids, total = rest.pop(0)
                n = min(room, len(ids) // 4)
                pieces.append((doc, start, ids[: 4 * n], total))
                if 4 * n < len(ids):
                    rest.insert(0, (doc, start + n, ids[4 * n :], total))
                room -= n
            put(pieces)
        if rows:
            yield out()

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, end: int, size: int = 2048) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``size`` tokens.

    Columns: ``doc_id``, ``start`` (in its document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in its sequence) and ``ids``
    (little-endian unsigned 32-bit integers).  Each task packs the documents it
    reads, so no text is shuffled; a task holds at most a window of pieces.

    Every row of ``docs`` is packed: null and empty texts as the end id alone,
    repeated rows each on their own, null ids as null.  Other columns are
    ignored; an empty table gives no piece.
    """
    prepare(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_packed(tokenizer, end, size), PIECE)
