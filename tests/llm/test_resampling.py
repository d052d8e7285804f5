import hashlib
import math
import re
from zlib import crc32

from pricelake.llm import resampling

# All texts here are made up for the tests.
TARGET = ["the red fox jumps over the lazy dog", None, "what is the capital of France ?"]


def brute_force(rows, target, percent, min_words):
    """The same draw in plain Python, one document after another."""
    def features(text):
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
        return [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]], len(words)

    found = [(doc, *features(text)) for doc, text in rows]
    s, t = [0] * 10_000, [0] * 10_000
    for _, buckets, _ in found:
        for b in buckets:
            s[b] += 1
    for text in target:
        for b in features(text)[0]:
            t[b] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    out, able = {}, []
    for doc, buckets, n_words in found:
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc] = [doc, len(buckets), weight, score, None]
        if n_words >= min_words:
            able.append(doc)
    for place, doc in enumerate(sorted(able, key=lambda d: (-out[d][3], d))[: percent * len(able) // 100], 1):
        out[doc][4] = place
    return sorted(map(tuple, out.values()))


def odd_rows():
    rows = [(i, f"Text {i % 37} of the CAPITAL fox, éà and numbers {i * i} jumps over {'dog ' * (i % 29)}") for i in range(400)]
    return rows + [(1000, None), (1001, ""), (1002, " .,; "), (1003, "one"), (1004, "the lazy dog " * 150_000), (1005, "x" * 3_000_000)]


def test_same_draw_as_one_by_one(spark, table):
    rows = odd_rows()
    target = spark.createDataFrame([(t, 1) for t in TARGET], "text string, doc_id int")
    got = resampling.resample_to_target(table(rows), target, percent=25, min_words=20)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, TARGET, 25, 20)


def test_repeated_rows_are_drawn_one_by_one(spark, table):
    rows = [(i % 10, "the lazy dog jumps over the red fox again") for i in range(100)]
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = resampling.resample_to_target(table(rows), target, percent=33, min_words=1).collect()
    assert len(got) == 100
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 34))


def test_empty_tables(spark, table):
    none = spark.createDataFrame([], "text string")
    assert resampling.resample_to_target(table([]), none).collect() == []
    assert len(resampling.resample_to_target(table([(1, "a b")]), none, min_words=1, percent=100).collect()) == 1


def test_a_wrong_sketch_is_widened(spark, monkeypatch):
    scores = spark.range(1000).selectExpr("id as score")
    monkeypatch.setattr(resampling, "SKETCH_ACCURACY", 5)
    for wanted in (1, 250, 999, 1000):
        low, high, above = resampling.bracket(scores, wanted, 1000)
        assert low <= 1000 - wanted <= high and above == 999 - high
