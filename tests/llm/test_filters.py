"""Quality, decontamination, licences, languages and toxicity on small made-up rows."""

import random

from pyspark.sql import functions as F

from pricelake.llm import contamination, languages, licenses, quality, toxicity


def _count_brute(text):
    words = (text or "").split()
    grams = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    return len(words), len({k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(3)})


def test_text_counts():
    for text in [None, "", " \n ", "a b c a b c", "a a a a", "é b\né b\n\nx #*", "one two three four"]:
        found = dict(zip(quality.COUNTS, quality.text_counts(text)))
        assert (found["n_words"], found["n_repeat_words"]) == _count_brute(text)
    found = dict(zip(quality.COUNTS, quality.text_counts("é b\né b\n\nX #*")))
    assert (found["word_chars"], found["n_symbols"], found["n_dup_lines"], found["n_capitals"]) == (7, 2, 1, 1)


def test_limits_reject_what_is_unusual(table):
    rng = random.Random(1)
    usual = [(k, " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80))) for k in range(60)]
    rows = [*usual, (100, " ".join(f"{w}###" for w in usual[0][1].split())), (101, None), (102, "few words")]
    found = {r.doc_id: r for r in quality.judge_quality(table(rows)).collect()}
    assert all(found[k].kept for k, _ in usual) and not found[100].kept and not found[100].base_failed
    assert found[101].base_failed and found[102].base_failed
    assert quality.judge_quality(table([])).count() == 0


def test_limits_grow_steadily_with_the_size_of_a_group(spark):
    """One more document never makes a group change from its language's limits to its own."""
    def low(n):
        rows = [(lang, source, 100, 100 * size, 0, 10, 0, 0, 0) for lang, source, size, many in (("en", "big", 4, 1000), ("en", "small", 9, n)) for _ in range(many)]
        counts = spark.createDataFrame(rows, "lang string, source string, " + ", ".join(f"{c} long" for c in quality.COUNTS))
        return quality.adaptive_limits(counts).filter("source = 'small'").first()["low_word_length"]

    limits = [low(n) for n in (2, 199, 200, 5000)]
    assert limits == sorted(limits) and limits[2] - limits[1] < 0.02 < limits[3] - limits[0]


def test_windows_of_items_are_found(spark, table):
    words = [f"w{k}" for k in range(60)]
    items = spark.createDataFrame([(1, " ".join(words[:20])), (2, "Short item"), (3, None), (4, "..."), (1, " ".join(words[:20]))], "item_id long, text string")
    rows = [(1, "x " + ", ".join(words[:13]).upper() + " y"), (2, " ".join(words[:12]) + " z " + words[12]), (3, "a short-item b"), (4, None), (5, ""),
            (6, " ".join(words[:20])), (6, " ".join(words[:20])), (None, "short item " * 3)]
    found = contamination.contaminated_documents(table(rows), items).collect()
    want = [(1, 15, 13, ["1"]), (2, 14, 0, []), (3, 4, 2, ["2"]), (4, 0, 0, []), (5, 0, 0, []), (6, 20, 20, ["1"]), (6, 20, 20, ["1"]), (None, 6, 6, ["2"])]
    assert sorted([tuple(r) for r in found], key=repr) == sorted(want, key=repr)
    assert sorted(r.doc_id for r in contamination.without_contaminated(table(rows), items).collect()) == [2, 4, 5]
    assert contamination.contaminated_documents(table(rows), items.limit(0)).filter("n_hit > 0").count() == 0


def test_licences_are_found_and_inherited(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    files = spark.createDataFrame([
        ("a/LICENSE", mit), ("a/x.txt", "nothing"), ("a/b/y.txt", None), ("a/b/c/COPYING", gpl), ("a/b/c/z.txt", "text"), ("a/b/own.txt", "x\n" + gpl),
        ("d/z.txt", "a driving licence"), (None, mit), ("a/x.txt", "nothing")], "path string, text string")
    found = sorted([(r.path, r.license, r.found_in) for r in licenses.scan_licenses(files).collect()], key=repr)
    want = [("a/LICENSE", "MIT", "a/LICENSE"), ("a/x.txt", "MIT", "a/LICENSE"), ("a/x.txt", "MIT", "a/LICENSE"), ("a/b/y.txt", "MIT", "a/LICENSE"),
            ("a/b/c/COPYING", "GPL-3.0", "a/b/c/COPYING"), ("a/b/c/z.txt", "GPL-3.0", "a/b/c/COPYING"), ("a/b/own.txt", "GPL-3.0", "a/b/own.txt"),
            ("d/z.txt", None, None), (None, "MIT", None)]
    assert found == sorted(want, key=repr)


def test_licence_files_are_compared_as_a_whole(spark):
    texts = licenses.full_texts()
    files = [(f"{name}/COPYING", "Copyright 2020 The Authors\n\n" + text) for name, text in texts.items()] + [(f"{name}/x.txt", "text") for name in texts]
    found = {r.path: r.license for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {path: path.split("/")[0] for path, _ in files}


def test_notices_over_several_lines_and_within_long_ones(spark):
    other = "alder birch cedar dogwood elm fir ginkgo hazel ivy juniper " * 20
    gnu = "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n" \
        "# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version.\n"
    rows = [
        ("GPL-2.0", gnu.format(2) + other), ("GPL-3.0", gnu.format(3) + other), ("LGPL-2.1", gnu.replace("General", "Lesser General").format(2.1)),
        ("MIT", other + "Released under the MIT License. " + other), ("CC-BY-SA-3.0", other + "licensed under CC BY-SA 3.0, " + other),
        ("BSD-3-Clause", "/* " + licenses.full_texts()["BSD-3-Clause"] + "*/ " + other), ("BSD-2-Clause", licenses.full_texts()["BSD-2-Clause"] + other),
        ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0\n" + other), (None, other + "a licence to drive, with permission. " + other)]
    files = spark.createDataFrame([(str(k), text) for k, (_, text) in enumerate(rows)], "path string, text string")
    found = {r.path: r.license for r in licenses.scan_licenses(files).collect()}
    assert found == {str(k): want for k, (want, _) in enumerate(rows)}


def _made_up(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def test_languages_and_mixed_text(spark):
    rng = random.Random(2)
    sets = {"aa": "abcdeé", "bb": "vwxyzé", "ru": "абвгд"}
    rows = [(k, _made_up(rng, sets[lang], 60), lang) for k, lang in enumerate(["aa", "bb", "ru"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.learn_languages(docs, F.col("doc_id") < 90)
    mixed = _made_up(rng, sets["aa"], 30) + " " + _made_up(rng, sets["bb"], 80)
    more = spark.createDataFrame([(900, mixed), (901, None), (902, "12 !"), (903, "абв")], "doc_id long, text string")
    found = {r.doc_id: r for r in languages.identify_languages(docs.select("doc_id", "text").union(more), model).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows)
    assert [(s.lang, s.n_words) for s in found[900].spans] == [("aa", 30), ("bb", 80)] and found[900].lang_pred == "bb"
    assert found[901].lang_pred == found[902].lang_pred == "und" and found[903].lang_pred == "ru"
    empty = languages.learn_languages(docs.limit(0), F.lit(True))
    assert {r.lang_pred for r in languages.identify_languages(docs.select("doc_id", "text"), empty).collect()} == {"und"}


def test_hundreds_of_languages(spark):
    rng = random.Random(9)
    own = {f"l{k:03d}": [_made_up(rng, "abcdefghijklmnop", 1) for _ in range(12)] for k in range(300)}
    rows = [(k, " ".join(rng.choices(own[lang], k=80)), lang) for k, lang in enumerate(list(own) * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in languages.identify_languages(docs, languages.learn_languages(docs, F.lit(True))).collect()}
    assert sum(found[k] == lang for k, _, lang in rows) > 0.97 * len(rows) and len(set(found.values())) > 290


def test_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(k, t, "aa") for k, t in enumerate(["abc abd", "½", "② ³ 7", "ª", "字"])], "doc_id long, text string, lang string")
    found = languages.identify_languages(docs, languages.learn_languages(docs, F.col("doc_id") == 0))
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["aa", "und", "und", "aa", "aa"]


def test_rare_languages_are_learnt(spark):
    rng = random.Random(6)
    rows = [(k, _made_up(rng, "vwxyz" if k % 200 == 7 else "abcde", 60), "rare" if k % 200 == 7 else "usual") for k in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.learn_languages(docs, F.lit(True), most=10)
    found = {r.doc_id: r.lang_pred for r in languages.identify_languages(docs, model).collect()}
    assert found == {k: lang for k, _, lang in rows}


def test_toxic_words_are_learnt_from_document_labels(spark):
    rng = random.Random(3)
    rows, marks = [], []
    for k in range(600):
        words = _made_up(rng, "abcdefghij", 40).split()
        if k % 8 == 0:
            words[rng.randrange(40)] = "Nastyword,"
        rows.append((k, " ".join(words)))
        marks.append((k, int(k % 8 == 0)))
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*marks, (None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels, F.col("doc_id") < 400)
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs.union(spark.createDataFrame([(900, None), (901, "")], docs.schema)), model).collect()}
    assert all((found[k].score >= 0.3) == bool(toxic) for k, toxic in marks)
    assert found[592].spans[0].words == "nastyword" and found[900].score == found[901].score == 0
    assert toxicity.without_toxic(docs, model).count() == 525
    late = spark.createDataFrame([(902, "jab " * 5000 + "nastyword " + "cab " * 5000), (903, "jab " * 5000), (903, "jab")], docs.schema)
    assert [r.score >= 0.3 for r in toxicity.score_toxicity(late, model).orderBy("doc_id").collect()] == [True, False, False]
    nothing = toxicity.learn_toxicity(docs, labels.limit(0), F.lit(True))
    assert toxicity.score_toxicity(docs, nothing).filter("score > 0").count() == 0


def test_words_of_a_toxic_stem_and_late_ones_are_learnt(spark):
    """Words made up for the test; each ending is rare, and evidence stands behind many other evident words."""
    rng = random.Random(4)
    ends = [_made_up(rng, "klmno", 1) for _ in range(150)]
    rows = []
    for k in range(900):
        words = _made_up(rng, "abcdefghij", 60).split()
        if k % 6 == 0:
            words[55] = "nasty" + rng.choice(ends)
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 6 = 0) as toxic")
    found = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels, F.col("doc_id") < 600)).filter("doc_id >= 600")
    assert {r.doc_id for r in found.filter("score >= 0.3").collect()} == set(range(600, 900, 6))


def test_chain_weights_are_those_of_all_tag_sequences():
    """Marginals against a sum over every way to tag a window."""
    import itertools

    import numpy as np

    rng = np.random.default_rng(1)
    features, weights, changes = rng.normal(size=(2, 5, 3)), rng.normal(size=3), rng.normal(size=(2, 2))
    tags, _ = toxicity._tag_chances(features, weights, changes)
    for window, got in zip(features, tags):
        total = np.zeros(5)
        everything = 0.0
        for way in itertools.product((0, 1), repeat=5):
            chance = np.exp(sum(window[t] @ weights for t in range(5) if way[t]) + sum(changes[a, b] for a, b in zip(way, way[1:])))
            total, everything = total + chance * np.array(way), everything + chance
        assert np.allclose(got[:, 1], total / everything)
