import random

import pytest

from pricelake.llm import spelling


def near(a, b):
    """One insertion, deletion or replacement, by trying every place."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts):
    out = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        out[word] = [word, form, word, n, len(others), counts[form] if form else None]
    for row in out.values():
        while out[row[2]][1]:
            row[2] = out[row[2]][1]
    return sorted(map(tuple, out.values()), key=repr)


@pytest.mark.parametrize("shard", [20, 50_000])
def test_variants_are_those_of_comparing_all_words(spark, monkeypatch, shard):
    deal = random.Random(shard)
    counts = {"".join(deal.choice("abqré") for _ in range(deal.choice((3, 4, 5, 6)))): deal.choice((3, 3, 5, 9, 40, 300)) for _ in range(300)}
    counts |= {"a" * 300: 3, "a" * 301: 7, "a" * 299 + "ÿ": 20}
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard)
    words = spark.createDataFrame([(w, n, 1) for w, n in counts.items()], "word string, n long, branch int").repartition(3)
    got = spelling.group_variants(words)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(counts)


def test_words_of_texts(spark, table, monkeypatch):
    rows = [(1, "Straße, STRASSE straße—Élan"), (2, None), (3, ""), (4, "élan Élan ÉLAN слово abc" + " longword" * 200_000), (4, "straße")]
    monkeypatch.setattr(spelling, "MOST_COUNTED", 2)
    got = {r["word"]: r["n"] for r in spelling.count_words(table(rows), min_letters=4, min_count=1).collect()}
    # Only A-Z become small, as in É; other scripts part words.
    assert got == {"straße": 3, "strasse": 1, "Élan": 3, "élan": 1, "longword": 200_000}


def test_nothing(spark, table):
    assert spelling.group_variants(spelling.count_words(table([]))).collect() == []
    with pytest.raises(ValueError):
        spelling.group_variants(table([]).selectExpr("text as word", "doc_id as n"), min_ratio=1)
