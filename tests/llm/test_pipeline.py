import random

import corpus_pipeline

# Texts, labels and the benchmark item are made up for the tests.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _tables(spark, folder, docs, labels, items):
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in docs], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, None, x) for i, x in labels], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_every_stage_takes_what_it_should(spark, tmp_path):
    rng = random.Random(5)
    text = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(n))
    docs = {i: text(60) for i in range(300)}
    toxic = set(range(0, 200, 8))
    for i in toxic:
        docs[i] += " nastyword " + text(3)
    item, shared = text(14), text(30)
    docs |= {300: docs[1], 301: docs[3] + " end", 302: text(20) + " " + item, 303: shared + " " + text(60), 304: text(60) + " " + shared, 305: None, 306: "", 307: "x"}
    data = _tables(spark, tmp_path, [*docs.items(), (5, docs[5])], [(i, int(i in toxic)) for i in range(200)], [("a", item), ("b", None)])

    now, kept = spark.read.parquet(f"{data}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, data)
        assert now.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString(), name
        now = corpus_pipeline.stored(now, name)
        kept.append({r.doc_id: r.text for r in now.collect()})
    assert set(docs) - set(kept[0]) == toxic
    assert set(kept[0]) - set(kept[1]) in ({300, 301, 306}, {300, 301, 305}) and now.filter("doc_id = 5").count() == 1
    assert shared in kept[2][303] and shared not in kept[2][304]
    assert set(kept[2]) - set(kept[3]) == {302}

    packed = corpus_pipeline.run(spark, data)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept[3])


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    data = _tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, data).count() == 0
