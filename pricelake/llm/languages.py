"""Language of documents and of the passages in them.

Byte trigrams score every word for every language.  The script of a word's
letters first narrows the languages that can have written it.  A Viterbi search
then labels all words of a text, paying a penalty for each change of language,
so a passage in another language is a span and a stray word is not.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.running import prepare

CELLS = 1 << 16
SAMPLE_DOCUMENTS = 4000
SLOT_DOCUMENTS = 500
SWITCH_PENALTY = 20.0
UNSEEN = 0.01
GROUP_SCORES = 1 << 22

# First and last code points of the letters of each script.
SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "thai": [(0xE00, 0xE7F)],
    "kana": [(0x3040, 0x30FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "han": [(0x3400, 0x9FFF)],
}
LETTER = regex.compile(r"\p{L}")
FIRST_OF_SCRIPT = re.compile("|".join(
    f"(?P<{name}>[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in ranges) + "])" for name, ranges in SCRIPTS.items()))
OTHER_SCRIPT = re.compile("[Ͱ-᷿ἀ-￿\U00010000-\U0010ffff]")

SPANS = "array<struct<lang: string, first_word: int, n_words: int>>"
RESULT = f"doc_id long, lang_pred string, score double, spans {SPANS}"
RESULT_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()),
    ("spans", pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))),
])


def _cells(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigram at each byte of a text's words, and where each word starts; a space stands before each word."""
    raw = np.frombuffer(b" " + b" ".join(text.lower().encode("utf-8", "replace").split()) + b" ", np.uint8).astype(np.uint32)
    cells = (raw[:-2] * np.uint32(0x9E3779B1) + raw[1:-1] * np.uint32(0x85EBCA77) + raw[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    return cells, np.flatnonzero(raw[:-2] == 32)


def script_of(word: str) -> str | None:
    """Script of the first letter of ``word`` that belongs to a known one."""
    found = FIRST_OF_SCRIPT.search(word)
    return found.lastgroup if found else None


@dataclass
class LanguageModel:
    """Languages, log-likelihoods by trigram cell, and which languages use which script."""

    languages: list[str]
    scores: np.ndarray
    scripts: dict[str, np.ndarray]

    def word_scores(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Scores (words x languages), zero for the best, and the bytes of each word."""
        cells, starts = _cells(text)
        scores = np.add.reduceat(self.scores[cells], starts, axis=0)
        if len(self.scripts) > 1 or OTHER_SCRIPT.search(text):
            latin = self.scripts.get("latin")
            for k, word in enumerate(text.split()[: len(starts)] if OTHER_SCRIPT.search(text) else ()):
                fits = self.scripts.get(script_of(word) or "")
                if fits is not None:
                    scores[k, ~fits] -= 50
            if latin is not None and not OTHER_SCRIPT.search(text):
                scores[:, ~latin] -= 50
        return scores - scores.max(axis=1, keepdims=True), np.diff(starts, append=len(cells) + 1) - 1


def best_paths(scores: list[np.ndarray], penalty: float) -> list[np.ndarray]:
    """Most likely language of every word of several texts at once, each change costing ``penalty``."""
    steps, many, n = max(map(len, scores)), len(scores), scores[0].shape[1]
    table = np.zeros((steps, many, n), np.float32)
    for k, own in enumerate(scores):
        table[: len(own), k] = own
    changed, source = np.empty((steps, many, n), bool), np.empty((steps, many), np.int32)
    value = np.zeros((many, n), np.float32)
    for t in range(steps):
        source[t] = value.argmax(1)
        moved = value.max(1, keepdims=True) - penalty
        np.less(value, moved, out=changed[t])
        value = np.maximum(value, moved)
        value += table[t]
    path, rows = np.empty((steps, many), np.int32), np.arange(many)
    state = value.argmax(1)
    for t in range(steps - 1, -1, -1):
        path[t] = state
        state = np.where(changed[t, rows, state], source[t], state)
    return [path[: len(own), k] for k, own in enumerate(scores)]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram cells and scripts of each language in a partition of the sample."""
    cells, scripts = {}, {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if text:
                cells[lang] = cells.get(lang, 0) + np.bincount(_cells(text)[0], minlength=CELLS)
                for word in text.split():
                    if script := script_of(word):
                        scripts[lang, script] = scripts.get((lang, script), 0) + 1
    for lang, counts in cells.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used)), pa.array(used.astype(np.int32)), pa.array([None] * len(used), pa.string()), pa.array(counts[used])],
            ["lang", "cell", "script", "n"])
    rows = [(lang, None, script, n) for (lang, script), n in scripts.items()]
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), [pa.string(), pa.int32(), pa.string(), pa.int64()])], ["lang", "cell", "script", "n"])


def learn_languages(docs: DataFrame, usable: Column, most: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit trigram scores on at most ``most`` documents of each ``lang`` that are ``usable`` and have text.

    The sample is the documents of a language with the smallest hashed ids, so
    it is the same on every run and holds rare languages too.  Its counts are summed by Spark; the driver gets one number
    per language and trigram cell.
    """
    prepare(docs.sparkSession)
    labelled = docs.filter(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Ranks this low are cut off in each task, before a language's ids meet in one.
    slots = -(-most // SLOT_DOCUMENTS)
    rank = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("doc_id"), F.lit(slots))).orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = labelled.select("doc_id", "lang").withColumn("rank", rank).filter(F.col("rank") <= most // slots).select("doc_id", "lang").distinct()
    sample = labelled.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text")
    counts = (
        sample.mapInArrow(_counted, "lang string, cell int, script string, n long")
        .groupBy("lang", "cell", "script").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.zeros((CELLS, len(languages)))
    used = counts[counts["cell"].notna()]
    np.add.at(table, (used["cell"].astype(int), used["lang"].map(languages.index).astype(int)), used["n"])
    scripts = {}
    for script, rows in counts[counts["script"].notna()].groupby("script"):
        by = rows.groupby("lang")["n"].sum()
        total = counts[counts["script"].notna()].groupby("lang")["n"].sum()
        scripts[script] = np.array([by.get(x, 0) > 0.01 * total[x] for x in languages])
    # Unseen trigrams are equally likely in all languages, however much text each was learnt from.
    table = (1 - UNSEEN) * table / np.maximum(table.sum(0), 1) + UNSEEN / CELLS
    return LanguageModel(languages, np.log(table).astype(np.float32), {k: v for k, v in scripts.items() if v.any()})


def _spans(path: np.ndarray, languages: list[str]) -> list[dict]:
    starts = np.flatnonzero(np.diff(path, prepend=-1))
    stops = np.append(starts[1:], len(path))
    return [{"lang": languages[path[a]], "first_word": int(a), "n_words": int(b - a)} for a, b in zip(starts, stops)]


def _labelled(model: LanguageModel, penalty: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if text and model.languages and LETTER.search(text):
                    texts.append((doc, *model.word_scores(text)))
                else:
                    rows.append((doc, "und", 0.0, []))
            texts.sort(key=lambda x: len(x[1]))
            while texts:  # texts of like length share the steps of a search
                many = max(1, min(256, GROUP_SCORES // texts[-1][1].size))
                group, texts = texts[-many:], texts[:-many]
                for (doc, _, sizes), path in zip(group, best_paths([x[1] for x in group], penalty)):
                    share = np.bincount(path, weights=sizes, minlength=len(model.languages))
                    best = int(share.argmax())
                    rows.append((doc, model.languages[best], float(share[best] / max(share.sum(), 1)), _spans(path, model.languages)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RESULT_ARROW)], schema=RESULT_ARROW)

    return run


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` for every row of ``docs`` (doc_id, text).

    ``lang_pred`` is the language of most of the text, ``score`` its share of
    the bytes in words, ``spans`` the passages by word number.  Texts that are
    null or without a letter are ``und`` with score 0 and no span; ties go to
    the language first in the alphabet.  Repeated rows and null ids each give a
    row; other columns are ignored.  Without any labelled text all are ``und``.
    """
    prepare(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_labelled(model, penalty), RESULT)
