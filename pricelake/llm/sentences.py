"""Passages that documents share, removed by sentence: hashed runs of consecutive sentences."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.running import prepare, stored

# A sentence ends after a stop with white space behind it, or at a line end; the white space belongs to it.
SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?](?!\s)[^.!?\n]*)*(?:[.!?]+\s*|\n\s*|$)")
# Words from which one or two sentences are a passage of their own.
LEAST_WORDS = 20
# Two halves of a run's hash: 64 bits alone would clash in a corpus of some billion documents.
HASH = ["hash", "hash_rest"]
RESULT = "doc_id long, text string, n_sentences int, n_removed int, removed array<struct<first_sentence: int, n_sentences: int>>"


def sentences_of(text: str | None) -> list[str]:
    """The sentences of a text; joined they give the text again."""
    return [s for s in SENTENCE.findall(text or "") if s]


def _runs(size: int, least_words: int) -> Callable:
    """A hash for every run of sentences that is long enough to count, white space and case aside.

    Of the sentences that hold words, runs of ``size`` count, shorter ones from
    ``least_words`` words on, and the whole of a text with fewer sentences.
    ``run`` is ``size`` times the first sentence plus the number of further ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            docs, keys, places, hashes = [], [], [], []
            for doc, key, text in zip(*[c.to_pylist() for c in batch.columns]):
                worded = [words for s in sentences_of(text) if (words := s.lower().split())]
                plain, lengths, before = [" ".join(words) for words in worded], [len(words) for words in worded], len(places)
                for i in range(len(plain)):
                    n_words = 0
                    for n in range(1, min(size, len(plain) - i) + 1):
                        n_words += lengths[i + n - 1]
                        if n == size or n_words >= least_words or n == len(plain):
                            hashes.append(xxh3_128_digest("\n".join(plain[i : i + n]).encode("utf-8", "replace")))
                            places.append(i * size + n - 1)
                docs += [doc] * (len(places) - before)
                keys += [key] * (len(places) - before)
            halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(keys, pa.int64()), pa.array(places, pa.int32()), *[pa.array(h) for h in halves.T.copy()]],
                ["doc_id", "text_key", "run", *HASH])

    return run


def _removed(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(*[c.to_pylist() for c in batch.columns]):
                parts = sentences_of(text)
                worded = [k for k, s in enumerate(parts) if s.strip()]
                gone = {worded[i // size + k] for i in runs or () for k in range(i % size + 1)}
                spans: list[dict] = []
                for k in sorted(gone):
                    if spans and spans[-1]["first_sentence"] + spans[-1]["n_sentences"] == k:
                        spans[-1]["n_sentences"] += 1
                    else:
                        spans.append({"first_sentence": k, "n_sentences": 1})
                kept = text if not gone else "".join([s for k, s in enumerate(parts) if k not in gone])
                rows.append({"doc_id": doc, "text": kept, "n_sentences": len(parts), "n_removed": len(gone), "removed": spans})
            span = pa.list_(pa.struct([("first_sentence", pa.int32()), ("n_sentences", pa.int32())]))
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("text", pa.string()), ("n_sentences", pa.int32()), ("n_removed", pa.int32()), ("removed", span)]))

    return run


def remove_repeated_spans(docs: DataFrame, size: int = 3, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, text, n_sentences, n_removed, removed`` for every row of ``docs`` (doc_id, text).

    A run of ``size`` sentences, or of fewer with at least ``least_words`` words,
    that stands more than once in the corpus stays where it comes first, by
    ``doc_id`` and then by place; the sentences of all other occurrences are
    removed.  So are whole texts of fewer than ``size`` sentences that repeat an
    earlier text.  ``removed`` holds the passages by sentence number.  Rows that
    repeat both id and text count as one document.  Null texts stay null; null
    ids come first.
    """
    prepare(docs.sparkSession)
    keyed = docs.select("doc_id", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_key"), "text")
    runs = stored(keyed.mapInArrow(_runs(size, least_words), "doc_id long, text_key long, run int, hash long, hash_rest long"), "sentence-runs")
    place = F.struct("doc_id", "text_key", "run")
    # Written first: with a plain table on either side Spark can split the join of a sentence that stands in every document.
    first = stored(runs.groupBy(*HASH).agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first <> last").select(*HASH, "first"), "first-runs")
    later = (
        runs.join(first, HASH).filter(~place.eqNullSafe(F.col("first"))).groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text"))
        .agg(F.collect_set("run").alias("runs"))
    )
    same = keyed["doc_id"].eqNullSafe(later["of_doc"]) & (keyed["text_key"] == later["of_text"])
    return keyed.join(later, same, "left").select("doc_id", "text", "runs").mapInArrow(_removed(size), RESULT)
