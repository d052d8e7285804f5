"""Quality rules whose limits follow the corpus: per language and source, from mergeable quantile sketches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.running import prepare, small_side, stored

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals"]

# Each measure of a text, and the least spread that its usual values are taken to have.
MEASURES: dict[str, tuple[str, float]] = {
    "word_length": ("word_chars / greatest(n_words, 1)", 0.5),
    "symbols": ("n_symbols / greatest(n_words, 1)", 0.05),
    "dup_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.1),
    "repeats": ("n_repeat_words / greatest(n_words, 1)", 0.1),
    "capitals": ("n_capitals / greatest(word_chars, 1)", 0.1),
}
FENCE = 3.0
LANGUAGE_WEIGHT = 200
MOST_BROADCAST = 100_000


def text_counts(text: str | None) -> tuple[int, ...]:
    """``COUNTS`` of a whole text; words are parted by ASCII white space."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return (0,) * len(COUNTS)
    joined = b"".join(words)
    chars = len(joined) if joined.isascii() else len(joined.decode("utf-8"))
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    repeated = 0
    if len(words) > 3:
        ids = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
        windows = ids[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ (ids[1:-1] + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F) ^ ids[2:] * np.uint64(0x165667B19E3779F9)
        order = np.sort(windows)
        twice = order[1:][order[1:] == order[:-1]]
        if len(twice):
            found = np.isin(windows, twice)
            hit = np.zeros(len(words), bool)
            for k in range(3):
                hit[k : k + len(found)] |= found
            repeated = int(hit.sum())
    return (len(words), chars, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines), len(lines) - len(set(lines)),
            repeated, len(raw) - len(raw.translate(None, CAPITALS)))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.array([text_counts(t) for t in batch.column(3).to_pylist()], np.int64).reshape(-1, len(COUNTS))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], *[pa.array(np.ascontiguousarray(c)) for c in counts.T]], ["doc_id", "lang", "source", *COUNTS])


def count_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and ``COUNTS`` of every row."""
    prepare(docs.sparkSession)
    kinds = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "lang", "source", "text").mapInArrow(_counted, kinds)


def adaptive_limits(counts: DataFrame) -> DataFrame:
    """Limits ``low_*`` and ``high_*`` of each measure per ``lang`` and ``source``.

    A limit lies ``FENCE`` spreads (between the quartiles) outside the
    quartiles.  A group's quartiles are drawn towards those of its language, whose
    sketch is merged from the sketches of its sources, as if ``LANGUAGE_WEIGHT``
    documents held the latter: the fewer documents a group has, the more so.
    """
    worded = counts.filter("n_words > 0")
    sketches = stored(worded.groupBy("lang", "source").agg(
        F.count("*").alias("documents"), *[F.kll_sketch_agg_double(F.expr(e)).alias(m) for m, (e, _) in MEASURES.items()]), "quality-sketches")
    merged = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES])
    both = sketches.join(merged, sketches["lang"].eqNullSafe(merged["lang"])).drop(merged["lang"])
    limits = []
    for measure, (_, least) in MEASURES.items():
        low, high = (
            (F.col("documents") * F.kll_sketch_get_quantile_double(measure, F.lit(q))
             + LANGUAGE_WEIGHT * F.kll_sketch_get_quantile_double(f"all_{measure}", F.lit(q))) / (F.col("documents") + LANGUAGE_WEIGHT)
            for q in (0.25, 0.75))
        room = FENCE * F.greatest(high - low, F.lit(least))
        limits += [(low - room).alias(f"low_{measure}"), (high + room).alias(f"high_{measure}")]
    return both.select("lang", "source", *limits)


def judge_quality(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``COUNTS``, ``base_failed`` and ``kept`` for every row of ``docs`` (doc_id, text, lang, source).

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    3-word windows.  Others are ``kept`` if every measure lies within the limits
    of their language and source.  Null and empty texts have no words and fail;
    a null language or source is a group like any other.  Repeated rows and null
    ids each give a row; other columns are ignored.
    """
    counts = stored(count_texts(docs), "quality-counts")
    limits = stored(adaptive_limits(counts), "quality-limits")
    limits = small_side(limits.withColumnsRenamed({"lang": "of_lang", "source": "of_source"}), limits.count(), MOST_BROADCAST)
    within = F.lit(True)
    for measure, (value, _) in MEASURES.items():
        within = within & F.expr(f"{value} between low_{measure} and high_{measure}")
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return counts.join(limits, same, "left").select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & F.coalesce(within, F.lit(False))).alias("kept"))
