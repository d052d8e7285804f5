"""Near copies, repeated passages and repeated sentences against brute force."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from pricelake.llm import sentences, simhash, suffixes
from pricelake.llm.components import connected_components
from pricelake.llm.suffix_sort import sorted_suffixes

WORDS = ["alder", "birch", "cedar", "dogwood", "elm", "fir", "ginkgo", "hazel", "ivy", "juniper", "été", "日本"]


def _texts(seed, many=40):
    rng = random.Random(seed)
    line = lambda n: " ".join(rng.choice(WORDS) for _ in range(n)) + "."
    shared = [line(14) for _ in range(4)]
    rows = [(k, "\n".join(rng.choice([line(rng.randint(1, 12)), rng.choice(shared)]) for _ in range(rng.randint(1, 6)))) for k in range(many)]
    odd = [(100, None), (101, ""), (102, rows[0][1]), (102, rows[0][1]), (None, rows[1][1]), (103, "a" * 400), (104, "a" * 170), (105, " \n"), (106, line(4000))]
    return rows + odd


def test_suffix_order_of_small_strings():
    import numpy as np

    rng = random.Random(5)
    for _ in range(200):
        text = [rng.randint(1, rng.choice([1, 2, 4])) for _ in range(rng.randint(1, 50))] + [0]
        want = sorted(range(len(text) - 1), key=lambda k: text[k:])
        assert sorted_suffixes(np.array(text, np.uint16), 100).tolist() == want


def test_queues_on_disk_keep_their_order(monkeypatch):
    import numpy as np

    from pricelake.llm import suffix_sort

    text = np.array([*np.random.default_rng(3).integers(1, 5, 5000), 0], np.uint16)
    want = sorted_suffixes(text, 100)
    monkeypatch.setattr(suffix_sort, "MOST_HELD", 50)
    monkeypatch.setattr(suffix_sort, "CHUNK", 64)
    assert (sorted_suffixes(text, 100) == want).all()


def _without_repeats(rows, length=50):
    first = {}
    top = 1 << 62
    texts = [(top if doc is None else doc, (text or "").encode()) for doc, text in rows]
    for doc, text in texts:
        for k in range(len(text) - length + 1):
            part = text[k : k + length]
            first[part] = min(first.get(part, top), doc)
    out = []
    for doc, text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if first[text[k : k + length]] < doc:
                gone[k : k + length] = b"\1" * length
        out.append((None if doc == top else doc, bytes(c for c, g in zip(text, gone) if not g)))
    return sorted(out, key=repr)


def test_repeated_passages_match_brute_force(table):
    rows = _texts(1)
    found = suffixes.remove_repeats(table(rows), 50, block_bytes=900).collect()
    assert sorted([(r.doc_id, bytes(r.kept)) for r in found], key=repr) == _without_repeats(rows)
    for r in found:
        assert r.n_removed == sum(s.length for s in r.removed) == r.n_bytes - len(r.kept)


def test_strings_with_many_surroundings_are_dealt_out(table, monkeypatch):
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    short, passage = "a common phrase here", noise(90)
    rows = [(k, noise(70) + rng.choice([short, passage, passage[:45]]) + noise(70)) for k in range(240)]
    rows += [(300 + k, noise(20) + rows[k][1][rng.randint(0, 60) :]) for k in range(40)]
    docs, most = table(rows), 20
    monkeypatch.setattr(suffixes, "CROWD", most)
    found = suffixes.remove_repeats(docs, 50, block_bytes=5000)
    assert sorted([(r.doc_id, bytes(r.kept)) for r in found.collect()], key=repr) == _without_repeats(rows)

    blocks = docs.select("doc_id", "text").mapInArrow(suffixes._blocks(5000), suffixes.BLOCK).drop("others")
    gathered = lambda crowded: blocks.mapInArrow(suffixes._surroundings(50, crowded), "anchor long, n long").groupBy("anchor").agg(
        F.sum("n").alias("n")).agg(F.max("n")).first()[0]
    crowded = suffixes._crowded(blocks, 50, most)
    assert len(crowded) and gathered(crowded[:0]) > 2 * most >= 2 * (gathered(crowded) or 0)


def test_cleaned_documents_keep_rows_and_columns(table):
    docs = table(_texts(2))
    clean = suffixes.without_repeats(docs, 50, block_bytes=900)
    assert clean.schema.names == docs.schema.names
    assert {r.lang for r in clean.collect()} == {"en"} and clean.count() == docs.count()
    assert suffixes.without_repeats(table([]), 50).count() == 0


def test_fingerprint_groups_match_brute_force(table):
    rng = random.Random(4)
    base = [rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(400)]
    near = [(200 + k, " ".join([*base[:k], "changed", *base[k + 1 :]])) for k in range(0, 60, 3)]
    rows = _texts(3) + near
    found = simhash.near_duplicates(table(rows)).collect()
    prints = {simhash.fingerprint(t, 3) for _, t in rows}
    group = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 3 and group[a] != group[b]:
                old = group[a]
                group = {p: group[b] if g == old else g for p, g in group.items()}
    lowest = {}
    for doc, text in rows:
        g = group[simhash.fingerprint(text, 3)]
        lowest[g] = min(lowest.get(g, 1 << 62), 1 << 62 if doc is None else doc)
    want = sorted([(doc, lowest[group[simhash.fingerprint(text, 3)]]) for doc, text in rows], key=repr)
    assert sorted([(r.doc_id, r.component_id) for r in found], key=repr) == want
    kept = simhash.keep_one_of_each(table(rows))
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({c for _, c in want})


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_their_definition():
    for _, text in [*_texts(8), (0, "ÉTÉ Ünder\x0bA\x1cb C"), (0, "one TWO"), (0, "\u2003 x\u00a0y z w")]:
        assert simhash.fingerprint(text, 3) == _plain_fingerprint(text)


def test_trees_search_buckets_of_many_fingerprints(spark):
    rng = random.Random(6)
    prints = {rng.getrandbits(64) for _ in range(20_000)}
    pairs = set()
    for bits in rng.sample(sorted(prints), 300):
        flips = rng.sample(range(64), rng.randint(1, 4))
        other = bits ^ sum(1 << k for k in flips)
        pairs |= {(bits, other)} if len(flips) < 4 else set()
        prints.add(other)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    table = spark.createDataFrame([(signed(x),) for x in prints], "bits long")
    found = {frozenset(r) for r in simhash.fingerprint_links(table, 3).collect()}
    assert found == {frozenset(map(signed, p)) for p in pairs}
    keys = simhash.bucket_keys(F.col("bits"), simhash.bucket_masks(3, len(prints)))
    sizes = table.select(F.explode(keys).alias("key")).groupBy("key").count()
    assert 100 < sizes.agg(F.avg("count")).first()[0] <= simhash.BUCKET


def test_buckets_miss_no_match_at_any_size():
    rng = random.Random(7)
    for many in [0, 1, 10**3, 10**6, 10**8, 10**10, 10**13]:
        for radius in [0, 1, 3, 6]:
            masks = simhash.bucket_masks(radius, many)
            for _ in range(200):
                changed = sum(1 << k for k in rng.sample(range(64), radius))
                assert any(not changed & m for m in masks)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    assert {r.node: r.root for r in connected_components(links).collect()} == {**{k: 0 for k in range(1, 41)}, 101: 100}


def test_repeated_sentences_stay_where_they_come_first(table):
    passage = "One elm stood. Two firs fell. Three ivies grew. "
    rows = [(1, "First. " + passage + "End."), (2, passage + "Other words."), (3, "One elm stood. Alone."), (4, None), (5, ""), (6, passage + passage)]
    found = {r.doc_id: r.text for r in sentences.remove_repeated_spans(table(rows)).collect()}
    assert found == {1: rows[0][1], 2: "Other words.", 3: rows[2][1], 4: None, 5: "", 6: ""}
    for text in ["a.b c! \n\n d", "...", " x", "1.5 is. it?\n"]:
        assert "".join(sentences.sentences_of(text)) == text


def test_long_sentences_and_short_texts_count_as_passages(table):
    long = " ".join(f"elm{k}" for k in range(30)) + ". "
    half = [" ".join(f"{tree}{k}" for k in range(15)) + ". " for tree in ("fir", "ivy")]
    rows = [(1, "First. " + long + "End."), (2, "Other. " + long + "Words."), (3, "".join(half)), (4, "".join(half) + "More."), (5, half[0] + "Alone."),
            (6, "Two words."), (7, "two  words."), (8, "Two words. And more.")]
    found = {r.doc_id: r.text for r in sentences.remove_repeated_spans(table(rows)).collect()}
    assert found == dict(rows) | {2: "Other. Words.", 4: "More.", 7: ""}


def test_repeated_spans_match_brute_force(table):
    rng = random.Random(9)
    pool = [" ".join(rng.choice(WORDS) for _ in range(rng.choice([2, 3, 12, 25]))) + rng.choice([". ", "! ", "\n"]) for _ in range(25)]
    rows = [(k, "".join(rng.choice(pool) for _ in range(rng.randint(0, 7)))) for k in range(60)] + [(70, None), (71, pool[0].upper())]
    first, want = {}, {}
    for doc, text in rows:  # in order of ids, so a run is first where it is first seen
        parts = re.findall(r"[^.!\n]+(?:[.!] |\n)", text or "")
        gone = set()
        for a in range(len(parts)):
            for n in range(1, min(3, len(parts) - a) + 1):
                run = [p.lower().split() for p in parts[a : a + n]]
                counts = n == 3 or sum(map(len, run)) >= 20 or n == len(parts)
                if counts and first.setdefault(str(run), (doc, a)) != (doc, a):
                    gone |= set(range(a, a + n))
        want[doc] = text and "".join(p for k, p in enumerate(parts) if k not in gone)
    found = {r.doc_id: r.text for r in sentences.remove_repeated_spans(table(rows)).collect()}
    assert found == want and any(want[k] != text for k, text in rows)
