"""Toxic passages by a linear-chain conditional random field.

Labels mark whole documents, so what speaks for a toxic word is found first: a
word, or the stem that it shares with others, is evidence if it stands in many
different contexts of toxic documents and hardly ever elsewhere.  The field
weighs the evidence of a word, of its stem and of its neighbours.  It is fitted
to the clearest words of toxic documents, then again to those that it tags
itself there, so that fainter words are learnt too.  Its forward-backward
marginals tag the words of every text; the chance that at least one of them is
toxic is the document's score.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.running import prepare, stored

SAMPLE_DOCUMENTS = 20_000
# Gain in log-likelihood over the base rate from which a word counts as toxic: far beyond chance for any vocabulary.
MARKER_GAIN = 14.0
STEM = 5
SIDE = 4
FITS = 3

# Bytes that part words: ASCII but letters and digits.
PARTING = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))

RESULT = "doc_id long, score double, spans array<struct<first_word: int, n_words: int, words: string>>"
RESULT_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("score", pa.float64()),
    ("spans", pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("words", pa.string())]))),
])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(PARTING).split()


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word and stem of a labelled text with the word before it, once a document."""
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = words_of(text)
            seen = {(w, zlib.crc32(before)) for before, w in zip([b"", *words], words)}
            # No word holds an asterisk, so it marks stems.
            seen |= {(w[:STEM] + b"*", before) for w, before in seen if len(w) >= STEM}
            if seen:
                columns = list(zip(*seen))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int64()), pa.array([toxic] * len(seen), pa.int32())],
                    ["word", "before", "toxic"])


@dataclass
class ToxicityModel:
    """Evidence of words and stems, the weights of a toxic word's features, and those of tag changes (clean 0, toxic 1)."""

    words: dict[bytes, float]
    stems: dict[bytes, float]
    weights: np.ndarray
    changes: np.ndarray

    def features(self, words: list[bytes]) -> dict[int, tuple[float, float, float]]:
        """Evidence of the word, of its stem and of its neighbours, for every place where there is any."""
        own = {k: (self.words.get(w, 0.0), self.stems.get(w[:STEM], 0.0)) for k, w in enumerate(words) if w in self.words or w[:STEM] in self.stems}
        best, none = {k: max(pair) for k, pair in own.items()}, (0.0, 0.0)
        around = sorted({k + d for k in own for d in (-1, 0, 1) if 0 <= k + d < len(words)})
        return {k: (*own.get(k, none), best.get(k - 1, 0.0) + best.get(k + 1, 0.0)) for k in around}

    def marginals(self, places: list[int], emitted: list[float], length: int) -> list[float]:
        """Chance that the words at ``places`` of a text of ``length`` words are toxic.

        All other words have one emission, so each gap is a power of one matrix.
        """
        step = np.exp(self.changes) * np.array([1.0, np.exp(self.weights[0])])

        def across(gap: int) -> np.ndarray:
            total = np.linalg.matrix_power(step / np.abs(step).sum(), gap)
            return total / total.sum()

        link = np.exp(self.changes)
        forward, vector, last = [], np.array([1.0, 0.0]), -1
        for place, value in zip(places, emitted):
            vector = vector @ across(place - last - 1) @ link * np.array([1.0, np.exp(min(value, 50.0))])
            vector /= vector.sum()
            forward.append(vector)
            last = place
        backward, after, out = np.ones(2), length, []
        for k in range(len(places) - 1, -1, -1):
            backward = across(after - places[k] - 1) @ backward
            both = forward[k] * backward
            out.append(float(both[1] / both.sum()))
            backward = link @ (np.array([1.0, np.exp(min(emitted[k], 50.0))]) * backward)
            backward /= backward.sum()
            after = places[k]
        return out[::-1]


def _tag_chances(features: np.ndarray, weights: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward marginals of the tags (windows x words x 2), and of pairs of neighbouring tags."""
    steps = features.shape[1]
    emit = np.exp(np.clip(np.stack([np.zeros(features.shape[:2]), features @ weights], -1), -50, 50))
    link = np.exp(changes)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[:, 0] = emit[:, 0] / emit[:, 0].sum(-1, keepdims=True)
    for t in range(1, steps):
        now = (forward[:, t - 1] @ link) * emit[:, t]
        forward[:, t] = now / now.sum(-1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        now = (backward[:, t + 1] * emit[:, t + 1]) @ link.T
        backward[:, t] = now / now.sum(-1, keepdims=True)
    tags = forward * backward
    tags /= tags.sum(-1, keepdims=True)
    joint = forward[:, :-1, :, None] * link * (emit * backward)[:, 1:, None, :]
    return tags, joint / joint.sum((-1, -2), keepdims=True)


def fit_chain(features: np.ndarray, toxic: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights of a two-tag chain over windows of words.

    ``features`` is (windows x words x features), ``toxic`` (windows x words) and
    ``counts`` says how often each window stands.  Returns the weights of the
    features for the toxic tag and the 2 x 2 weights of changes.
    """
    share, n = counts / counts.sum(), features.shape[2]

    def sums(tags: np.ndarray, joint: np.ndarray) -> np.ndarray:
        return np.concatenate([np.einsum("w,wtf,wt->f", share, features, tags), np.einsum("w,wtij->ij", share, joint).ravel()])

    both = np.eye(2)[toxic]
    target = sums(toxic, both[:, :-1, :, None] * both[:, 1:, None, :])
    weights, first, second = np.zeros(n + 4), np.zeros(n + 4), np.zeros(n + 4)
    for k in range(1, rounds + 1):
        tags, joint = _tag_chances(features, weights[:n], weights[n:].reshape(2, 2))
        slope = target - sums(tags[..., 1], joint) - 1e-3 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights += 0.1 * (first / (1 - 0.9**k)) / (np.sqrt(second / (1 - 0.99**k)) + 1e-8)
    return weights[:n], weights[n:].reshape(2, 2)


def _windows(model: ToxicityModel) -> Callable:
    """Features around every word with evidence, and around one word of a text without any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                found, none = model.features(words), (0.0, 0.0, 0.0)
                # In quarters, so that most windows are equal and can be counted.
                rounded = {k: [round(4 * x) / 4 for x in f] for k, f in found.items()}
                places = [k for k, f in found.items() if f[0] or f[1]] or ([len(words) // 2] if words else [])
                rows += [(toxic, [x for d in range(-SIDE, SIDE + 1) for x in rounded.get(k + d, none)]) for k in places]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.list_(pa.float64()))], ["toxic", "evidence"])

    return run


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, most: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit the field on at most ``most`` labelled documents whose label row is ``usable``.

    The sample is the labels with the smallest hashed ids.  Spark counts the
    contexts of its words; the driver gets the words with evidence and the distinct
    windows around them, so what it holds is bounded by the sample.  Null
    labels and repeated label rows are left out.  Without a toxic and a clean
    document no word has evidence and every score is 0.
    """
    prepare(docs.sparkSession)
    chosen = (
        labels.filter(usable & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).dropDuplicates(["doc_id"])
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    # A near copy repeats a word in its old context, which counts once.
    contexts = sample.mapInArrow(_contexts, "word binary, before long, toxic int").groupBy("word", "before").agg(F.avg("toxic").alias("toxic"))
    counts = stored(contexts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")), "toxic-words")
    totals = counts.agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all")).first()
    base = (totals["toxic"] or 0) / max(totals["all"] or 0, 1)
    nothing = ToxicityModel({}, {}, np.array([-10.0, 0, 0, 0]), np.zeros((2, 2)))
    if not 0 < base < 1:
        return nothing
    share = F.col("toxic") / F.col("all")
    gain = F.col("toxic") * F.log(share / base) + F.when(
        F.col("all") > F.col("toxic"), (F.col("all") - F.col("toxic")) * F.log((1 - share) / (1 - base))).otherwise(0)
    found = counts.filter((F.col("toxic") >= 3) & (share > 0.5)).select("word", gain.alias("gain")).filter("gain > 3").collect()
    gains = {bytes(r.word): min(float(r.gain), 40.0) / MARKER_GAIN for r in found}
    model = ToxicityModel(
        {w: g for w, g in gains.items() if w[-1:] != b"*"}, {w[:-1]: g for w, g in gains.items() if w[-1:] == b"*"}, nothing.weights, nothing.changes)
    windows = sample.mapInArrow(_windows(model), "toxic int, evidence array<double>").groupBy("toxic", "evidence").count().toPandas()
    if not gains or windows.empty:
        return nothing
    evidence = np.array(windows["evidence"].tolist()).reshape(len(windows), 2 * SIDE + 1, 3)
    features = np.concatenate([np.ones((*evidence.shape[:2], 1)), evidence], -1)
    in_toxic = windows["toxic"].to_numpy()[:, None] == 1
    tags = in_toxic & (evidence[..., :2].max(-1) >= 1)
    for _ in range(FITS):
        model.weights, model.changes = fit_chain(features, tags.astype(int), windows["count"].to_numpy())
        tags = in_toxic & (_tag_chances(features, model.weights, model.changes)[0][..., 1] >= 0.5)
    return model


def _tagged(model: ToxicityModel, text: str | None) -> tuple[list[bytes], list[int], list[float], float]:
    """Words of a text, the places of those with evidence, their chances to be toxic, and the text's score."""
    words = words_of(text)
    found = model.features(words)
    places = list(found)
    emitted = [float(model.weights @ (1.0, *f)) for f in found.values()]
    chances = model.marginals(places, emitted, len(words)) if places else []
    return words, places, chances, float(1 - np.prod([1 - p for p in chances]))


def _scored(model: ToxicityModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = [], []
            for text in batch.column(1).to_pylist():
                words, places, chances, score = _tagged(model, text)
                scores.append(score)
                own: list[dict] = []
                for k in (k for k, p in zip(places, chances) if p >= 0.5):
                    word = words[k].decode("utf-8", "replace")
                    if own and own[-1]["first_word"] + own[-1]["n_words"] == k:
                        own[-1]["n_words"] += 1
                        own[-1]["words"] += " " + word
                    else:
                        own.append({"first_word": k, "n_words": 1, "words": word})
                spans.append(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(scores, pa.float64()), pa.array(spans, RESULT_ARROW.field("spans").type)], schema=RESULT_ARROW)

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, spans`` for every row of ``docs`` (doc_id, text).

    ``score`` is the chance that at least one word is toxic; ``spans`` are the
    tagged passages by word number.  Null and empty texts score 0 without a
    span.  Repeated rows and null ids each give a row; other columns are ignored.
    """
    prepare(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_scored(model), RESULT)


def _clean_rows(model: ToxicityModel, column: int, least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([_tagged(model, text)[3] < least for text in batch.column(column).to_pylist()], pa.bool_()))

    return run


def without_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.3) -> DataFrame:
    """``docs`` without the texts that score at least ``least``; all columns stay, null texts are kept."""
    prepare(docs.sparkSession)
    return docs.mapInArrow(_clean_rows(model, docs.columns.index("text"), least), docs.schema)
