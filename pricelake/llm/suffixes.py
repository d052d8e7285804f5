"""Repeated passages, byte by byte, from suffix order.

A string of ``length`` bytes that also starts in a document with a smaller id
is removed.  Documents are kept in compressed blocks.  Every string has an
anchor, the smallest hash of a 16-byte string in it, and equal strings have
equal anchors; so strings whose anchor stands in one document only are unique
and need no sorting.  Where a 16-byte string is so common that too many different
stretches would gather around it, wider strings are the anchors.  The stretches of text around the other anchors are dealt
to shards by anchor.  Each shard puts its suffixes in order by induced sorting:
equal strings become neighbours, and the smallest document among them is the
one that keeps the passage.  Shards answer with a bit for each string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.running import prepare, stored
from pricelake.llm.suffix_sort import sorted_suffixes

GRAM = 16
BLOCK_BYTES = 1 << 22
CHUNK = 1 << 16
LONGEST_RUN = 64
CROWD = 1 << 14  # different stretches around one anchor, about a quarter of a shard
NO_ID = np.iinfo(np.int64).max  # a null id counts as the largest

BLOCK = "block long, doc_ids binary, sizes binary, data binary, others binary"
RESULT = "doc_id long, n_bytes long, n_removed long, removed array<struct<start: long, length: long>>, kept binary"
RESULT_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
    ("removed", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), ("kept", pa.binary()),
])


def _rows(names: list[str], rows: list[tuple], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _blocks(most: int) -> Callable:
    """Blocks of whole documents; ``others`` holds their other columns as an Arrow stream."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        press, block = zstandard.ZstdCompressor(3), TaskContext.get().partitionId() << 32
        docs: list[int] = []
        texts: list[bytes] = []
        others: list[pa.RecordBatch] = []
        held = 0

        def close() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, others[0].schema) as stream:
                for part in others:
                    stream.write_batch(part)
            row = (block, np.array(docs, np.int64).tobytes(), np.array([len(t) for t in texts], np.int64).tobytes(),
                   press.compress(b"".join(texts)), press.compress(sink.getvalue().to_pybytes()))
            return _rows(["block", "doc_ids", "sizes", "data", "others"], [row], [pa.int64(), *[pa.binary()] * 4])

        for batch in batches:
            rest, cut = batch.select(range(2, batch.num_columns)) if batch.num_columns > 2 else batch.select([0]), 0
            for row, (doc, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), 1):
                docs.append(NO_ID if doc is None else doc)
                texts.append((text or "").encode("utf-8", "replace"))
                held += len(texts[-1])
                if held >= most:
                    others.append(rest.slice(cut, row - cut))
                    yield close()
                    block, held, cut, docs, texts, others = block + 1, 0, row, [], [], []
            if cut < batch.num_rows:
                others.append(rest.slice(cut))
        if docs:
            yield close()

    return run


class Block:
    """The documents of a block, end to end, and the anchor of the string at each byte."""

    def __init__(self, doc_ids: bytes, sizes: bytes, data: bytes):
        import zstandard

        self.ids, self.sizes = np.frombuffer(doc_ids, np.int64), np.frombuffer(sizes, np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.text = zstandard.ZstdDecompressor().decompress(data, max_output_size=int(self.sizes.sum()) + 1)

    def runs(self, length: int, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, number of strings, anchor and document (its place in the block) of each run of strings with one anchor."""
        raw = np.frombuffer(self.text, np.uint8)
        starts, stops, anchors = [], [], []
        for at in range(0, max(0, len(raw) - length + 1), CHUNK):
            found = _anchors(raw[at : at + CHUNK + length - 1], length, crowded)
            first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
            starts.append(at + first)
            stops.append(at + np.append(first[1:], len(found)))
            anchors.append(found[first])
        if not starts:
            return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        start, stop, anchor = map(np.concatenate, (starts, stops, anchors))
        # Cut runs at the documents' ends and at LONGEST_RUN strings; drop strings that reach into the next document.
        cut = np.zeros(len(raw), bool)
        cut[start] = cut[self.starts[self.sizes > 0]] = True
        for k in np.flatnonzero(stop - start > LONGEST_RUN):
            cut[start[k] : stop[k] : LONGEST_RUN] = True
        cuts = np.flatnonzero(cut[: stop[-1]])
        anchor = anchor[np.searchsorted(start, cuts, "right") - 1]
        filled = np.flatnonzero(self.sizes)
        doc = filled[np.searchsorted(self.starts[filled], cuts, "right") - 1]
        last = np.minimum(np.append(cuts[1:], stop[-1]), self.starts[doc] + self.sizes[doc] - length + 1)
        whole = last > cuts
        return cuts[whole], (last - cuts)[whole], anchor[whole], doc[whole]


def _anchors(raw: np.ndarray, length: int, crowded: np.ndarray) -> np.ndarray:
    """Smallest hash of a ``GRAM``-byte string in the ``length`` bytes from each byte on.

    Where that is one of the ``crowded`` hashes (in order), the smallest hash of
    a string of middle width counts, and if that is one too, the hash of all
    ``length`` bytes.
    """
    values = raw.astype(np.uint64) + np.uint64(1)
    for k, factor in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)):
        values = values[: -(1 << k)] * np.uint64(factor) + values[1 << k :]
    values = _mixed(values)
    anchors = _smallest(values, length - GRAM + 1)
    for width in ((GRAM + length) // 2, length):
        if not (common := _among(anchors, crowded)).any():
            break
        wide = np.full(len(values) - (width - GRAM), width, np.uint64)
        for at in [*range(0, width - GRAM, GRAM), width - GRAM]:
            wide = wide * np.uint64(0x9E3779B97F4A7C15) + values[at : at + len(wide)]
        anchors = np.where(common, _smallest(_mixed(wide), length - width + 1), anchors)
    return anchors


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(29)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each place on."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is one of ``known``, which are in order."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _surroundings(length: int, crowded: np.ndarray) -> Callable:
    """Anchors with several different stretches in a block, and how many."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, *parts in zip(*[c.to_pylist() for c in batch.columns]):
                own = Block(*parts)
                start, strings, anchor, _ = own.runs(length, crowded)
                order = np.argsort(anchor)
                same = anchor[order[1:]] == anchor[order[:-1]]
                several = order[(np.append(False, same) | np.append(same, False))[: len(order)]]
                start, strings, anchor = start[several], strings[several], anchor[several]
                # A stretch is told by its first and its last string.
                words, told = np.ndarray((max(0, len(own.text) - 7),), "<u8", own.text, strides=(1,)), strings.astype(np.uint64)
                for first in (start, start + strings - 1):
                    for at in [*range(0, length - 8, 8), length - 8]:
                        told = _mixed(told * np.uint64(0x9E3779B97F4A7C15) + words[first + at])
                order = np.lexsort((told, anchor))
                anchor, told = anchor[order], told[order]
                once = np.append(True, (anchor[1:] != anchor[:-1]) | (told[1:] != told[:-1]))[: len(anchor)]
                value, many = np.unique(anchor[once], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(value[many > 1].view(np.int64)), pa.array(many[many > 1])], ["anchor", "stretches"])

    return run


def _crowded(texts: DataFrame, length: int, most: int) -> np.ndarray:
    """Anchors around which more than ``most`` different stretches would gather, in order.

    Stretches that are alone with their anchor in a block are not counted; they
    add one a block at most.  As ``most`` is no less than the number of blocks,
    there are fewer such anchors than stretches in an average block.
    """
    crowded = np.zeros(0, np.uint64)
    for _ in range(2):  # the two widths below the whole string
        counts = texts.mapInArrow(_surroundings(length, crowded), "anchor long, stretches long").groupBy("anchor").agg(F.sum("stretches").alias("n"))
        found = [row["anchor"] for row in counts.filter(F.col("n") > most).select("anchor").collect()]
        if not found:
            break
        crowded = np.union1d(crowded, np.array(found, np.int64).view(np.uint64))
    return crowded


def _anchor_lists(length: int, buckets: int, crowded: np.ndarray) -> Callable:
    """The distinct anchors of each block by bucket; a bit marks those that stand in several of its documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *parts in zip(*[c.to_pylist() for c in batch.columns]):
                _, _, anchor, doc = Block(*parts).runs(length, crowded)
                order = np.argsort(anchor, kind="stable")
                anchor, doc = anchor[order], doc[order]
                first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)])
                shared = np.maximum.reduceat(doc, first) != np.minimum.reduceat(doc, first) if len(first) else first
                bucket, value = _dealt(anchor[first], buckets)
                value = value & np.uint32(0xFFFFFFFE) | shared.astype(np.uint32)
                order = np.argsort(bucket, kind="stable")
                bucket, value = bucket[order], value[order]
                cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
                rows = [(int(bucket[a]), block, part.tobytes()) for a, part in zip(cuts, np.split(value, cuts[1:]))] if len(cuts) else []
                yield _rows(["bucket", "block", "anchors"], rows, [pa.int32(), pa.int64(), pa.binary()])

    return run


def _dealt(anchor: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of an anchor and 32 more of its bits."""
    return (anchor % np.uint64(buckets)).astype(np.int32), (anchor >> np.uint64(20)).astype(np.uint32)


def _repeated(table: pa.Table) -> pa.Table:
    """For each block, the anchors of one bucket that stand in more than one document."""
    blocks = table["block"].to_pylist()
    lists = [np.frombuffer(a, np.uint32) for a in table["anchors"].to_pylist()]
    every = np.sort(np.concatenate([x >> np.uint32(1) for x in lists]))
    twice = np.unique(every[1:][every[1:] == every[:-1]])
    rows = []
    for block, own in zip(blocks, lists):
        plain = own >> np.uint32(1)
        place = np.minimum(np.searchsorted(twice, plain), max(len(twice) - 1, 0))
        found = plain[(own & np.uint32(1) == 1) | (twice[place] == plain if len(twice) else False)]
        if len(found):
            rows.append((block, table["bucket"][0].as_py(), found.tobytes()))
    return pa.Table.from_batches([_rows(["block", "bucket", "anchors"], rows, [pa.int64(), pa.int32(), pa.binary()])])


def _asked(pieces: int, packed: bytes) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Lengths of the stretches a block asks about, the smallest document of each, and their text."""
    import zstandard

    data = zstandard.ZstdDecompressor().decompress(packed)
    return np.frombuffer(data, np.uint8, pieces), np.frombuffer(data, np.int64, pieces, pieces), data[9 * pieces :]


def _stretches(length: int, buckets: int, crowded: np.ndarray) -> Callable:
    """Text around repeated anchors: each distinct stretch of a block once, by shard, and where it stands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        press = zstandard.ZstdCompressor(3)
        for batch in batches:
            for block, doc_ids, sizes, data, found in zip(*[c.to_pylist() for c in batch.columns]):
                own = Block(doc_ids, sizes, data)
                start, strings, anchor, doc = own.runs(length, crowded)
                bucket, value = _dealt(anchor, buckets)
                code = bucket.astype(np.int64) << 32 | (value >> np.uint32(1)).astype(np.int64)
                wanted = np.sort(np.concatenate([np.int64(f["bucket"]) << 32 | np.frombuffer(f["anchors"], np.uint32).astype(np.int64) for f in found]))
                keep = wanted[np.minimum(np.searchsorted(wanted, code), len(wanted) - 1)] == code
                start, strings, bucket, doc = start[keep], strings[keep], bucket[keep], doc[keep]
                order = np.argsort(bucket, kind="stable")
                start, strings, bucket, ids = start[order], strings[order], bucket[order], own.ids[doc[order]]
                cuts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)]), len(bucket))
                rows = []
                for a, b in zip(cuts, cuts[1:]):
                    known: dict[bytes, int] = {}
                    lowest: list[int] = []
                    which = []
                    for s, n, d in zip(start[a:b].tolist(), strings[a:b].tolist(), ids[a:b].tolist()):
                        piece = own.text[s : s + n + length - 1]
                        k = known.setdefault(piece, len(lowest))
                        if k == len(lowest):
                            lowest.append(d)
                        elif d < lowest[k]:
                            lowest[k] = d
                        which.append(k)
                    asked = [np.fromiter(map(len, known), np.uint8, len(known)), np.array(lowest, np.int64), *known]
                    where = [start[a:b].astype(np.int64), np.array(which, np.int32)]
                    rows.append((int(bucket[a]), block, len(known), press.compress(b"".join(asked)), press.compress(b"".join(where))))
                yield _rows(["bucket", "block", "pieces", "asked", "places"], rows, [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()])

    return run


def _smallest_owner(pieces: list[bytes], lowest: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings of all pieces by number, in suffix order, and the smallest document that holds each."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    text = np.append(np.frombuffer(b"\0".join(pieces), np.uint8).astype(np.uint16) + 1, 0).astype(np.uint16)
    begins = np.cumsum(sizes + 1) - sizes - 1
    text[begins[1:] - 1] = 0
    strings = sizes - length + 1
    # -1 marks suffixes that reach over the end of their piece.
    number = np.full(len(text), -1, np.int64)
    number[np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings) + np.repeat(begins, strings)] = np.arange(strings.sum())
    order = sorted_suffixes(text, length)
    order = order[number[order] >= 0]
    same = np.ones(len(order) - 1, bool)
    packed = np.ndarray((len(text) - 3,), "<u8", text.tobytes(), strides=(2,))
    for k in [*range(0, length - 4, 4), length - 4]:
        same &= packed[order[1:] + k] == packed[order[:-1] + k]
    group = np.flatnonzero(np.append(True, ~same))
    least = np.minimum.reduceat(np.repeat(lowest, strings)[number[order]], group)
    return number[order], np.repeat(least, np.diff(np.append(group, len(order))))


def _owners(length: int, crowded: np.ndarray) -> Callable:
    """Sort the suffixes of a shard; answer each block which of its strings start in a smaller document."""
    def run(table: pa.Table) -> pa.Table:
        known: dict[bytes, int] = {}
        lowest: list[int] = []
        asked = []
        for block, *packed in zip(*[table[c].to_pylist() for c in ("block", "pieces", "asked")]):
            lengths, own, pieces = _asked(*packed)
            at, which = 0, []
            for n, doc in zip(lengths.tolist(), own.tolist()):
                k = known.setdefault(pieces[at : at + n], len(lowest))
                if k == len(lowest):
                    lowest.append(doc)
                elif doc < lowest[k]:
                    lowest[k] = doc
                which.append(k)
                at += n
            asked.append((block, np.array(which), own))
        sizes = np.fromiter(map(len, known), np.int64, len(known))
        lows, strings = np.array(lowest, np.int64), sizes - length + 1
        first = np.cumsum(strings) - strings
        owner = np.repeat(lows, strings)
        # Equal stretches are one by now.  One left alone with its anchor has no string in common with any other.
        raw = b"".join(known)
        anchor = np.concatenate([_anchors(np.frombuffer(raw, np.uint8)[a : a + CHUNK + length - 1], length, crowded) for a in range(0, len(raw) - length + 1, CHUNK)])[np.cumsum(sizes) - sizes]
        _, group, many = np.unique(anchor, return_inverse=True, return_counts=True)
        joint = np.flatnonzero(many[group] > 1)
        if len(joint):
            pieces = list(known)
            number, owners = _smallest_owner([pieces[k] for k in joint.tolist()], lows[joint], length)
            at = np.arange(len(number)) - np.repeat(np.cumsum(strings[joint]) - strings[joint], strings[joint]) + np.repeat(first[joint], strings[joint])
            owner[at[number]] = owners
        rows = []
        for block, which, own in asked:
            n = strings[which]
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[which], n)
            rows.append((block, table["bucket"][0].as_py(), sizes[which].astype(np.uint8).tobytes(), np.packbits(owner[at] < np.repeat(own, n)).tobytes()))
        return pa.Table.from_batches([_rows(["block", "bucket", "lengths", "bits"], rows, [pa.int64(), pa.int32(), pa.binary(), pa.binary()])])

    return run


def _removed_bytes(own: Block, answers: list[dict] | None, length: int) -> np.ndarray:
    """Whether each byte of a block goes, from the shards' answers."""
    import zstandard

    owner = np.repeat(own.ids, own.sizes)
    edges = np.zeros(len(own.text) + 1, np.int64)
    for answer in answers or ():
        places = zstandard.ZstdDecompressor().decompress(answer["places"])
        starts, which = np.frombuffer(places, np.int64, len(places) // 12), np.frombuffer(places, np.int32, len(places) // 12, len(places) // 12 * 8)
        lengths = np.frombuffer(answer["lengths"], np.uint8)
        n, lowest = lengths.astype(np.int64) - length + 1, np.full(len(lengths), NO_ID)
        np.minimum.at(lowest, which, owner[starts])
        bits = np.unpackbits(np.frombuffer(answer["bits"], np.uint8), count=int(n.sum())).view(bool)
        first, many = (np.cumsum(n) - n)[which], n[which]
        step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        later = np.repeat(owner[starts] > lowest[which], many)
        hit = (step + np.repeat(starts, many))[later | bits[step + np.repeat(first, many)]]
        edges[hit] += 1  # each string starts once
        edges[hit + length] -= 1
    return np.cumsum(edges[:-1]) > 0


def _spans(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, sizes, data, _, answers in zip(*[c.to_pylist() for c in batch.columns]):
                own, rows = Block(doc_ids, sizes, data), []
                gone, raw = _removed_bytes(own, answers, length), np.frombuffer(own.text, np.uint8)
                for doc, a, n in zip(own.ids.tolist(), own.starts.tolist(), own.sizes.tolist()):
                    part = gone[a : a + n]
                    ends = np.flatnonzero(np.diff(part, prepend=False, append=False)).tolist() if part.any() else []
                    spans = [{"start": s, "length": e - s} for s, e in zip(ends[::2], ends[1::2])]
                    kept = raw[a : a + n][~part].tobytes() if spans else own.text[a : a + n]
                    rows.append((None if doc == NO_ID else doc, n, n - len(kept), spans, kept))
                yield _rows(RESULT_ARROW.names, rows, RESULT_ARROW.types)

    return run


def _cleaned(length: int, has_others: bool) -> Callable:
    """The documents again, with all their columns; a character that lost a byte goes whole."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        for batch in batches:
            for doc_ids, sizes, data, others, answers in zip(*[c.to_pylist() for c in batch.columns]):
                own = Block(doc_ids, sizes, data)
                gone, raw = _removed_bytes(own, answers, length), np.frombuffer(own.text, np.uint8)
                texts = [raw[a : a + n][~gone[a : a + n]].tobytes().decode("utf-8", "ignore") for a, n in zip(own.starts.tolist(), own.sizes.tolist())]
                ids = [None if doc == NO_ID else doc for doc in own.ids.tolist()]
                rest = pa.ipc.open_stream(zstandard.ZstdDecompressor().decompressobj().decompress(others)).read_all().combine_chunks()
                columns = dict(zip(rest.column_names, rest.columns)) if has_others else {}
                yield from pa.table({"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())} | columns).to_batches()

    return run


def _answered(docs: DataFrame, length: int, block_bytes: int) -> DataFrame:
    """Blocks of ``docs`` (doc_id, text, others) with the shards' answers on their strings."""
    prepare(docs.sparkSession)
    blocks = stored(docs.mapInArrow(_blocks(block_bytes), BLOCK), "text-blocks", "none")
    # Shards hold about as much text as a block, however large the corpus is.
    buckets = max(16, blocks.count())
    texts = blocks.drop("others")
    crowded = _crowded(texts, length, max(CROWD, buckets))
    anchors = texts.mapInArrow(_anchor_lists(length, buckets, crowded), "bucket int, block long, anchors binary")
    repeated = anchors.groupBy("bucket").applyInArrow(_repeated, "block long, bucket int, anchors binary")
    asked = repeated.groupBy("block").agg(F.collect_list(F.struct("bucket", "anchors")).alias("found"))
    stretches = stored(texts.join(asked, "block").select("block", "doc_ids", "sizes", "data", "found").mapInArrow(
        _stretches(length, buckets, crowded), "bucket int, block long, pieces int, asked binary, places binary"), "stretches", "none")
    answers = stretches.select("bucket", "block", "pieces", "asked").groupBy("bucket").applyInArrow(
        _owners(length, crowded), "block long, bucket int, lengths binary, bits binary")
    placed = answers.join(stretches.select("block", "bucket", "places"), ["block", "bucket"]).groupBy("block").agg(
        F.collect_list(F.struct("lengths", "places", "bits")).alias("answers"))
    return blocks.join(placed, "block", "left").select("doc_ids", "sizes", "data", "others", "answers")


def remove_repeats(docs: DataFrame, length: int = 50, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, removed, kept`` for every row of ``docs`` (doc_id, text).

    Every byte covered by a string of ``length`` bytes (16 to 190) that also
    starts in a document with a smaller ``doc_id`` is removed; strings are
    judged on the input and never cross documents.  ``removed`` are the spans,
    ``kept`` the remaining UTF-8 bytes.  Null and empty texts have no bytes;
    rows that share an id are one document to each other; a null id counts as
    the largest.  Other columns are ignored; an empty table gives no row.
    """
    return _answered(docs.select("doc_id", "text"), length, block_bytes).mapInArrow(_spans(length), RESULT)


def without_repeats(docs: DataFrame, length: int = 50, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``; rows and other columns stay, null texts become empty."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *others)
    return _answered(ordered, length, block_bytes).mapInArrow(_cleaned(length, bool(others)), ordered.schema).select(*docs.columns)
