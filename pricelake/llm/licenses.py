"""Which licence each file of a tree is under.

Licence files are compared as a whole with full licence texts, by word pairs.
In every file, a stretch as long as a usual notice is cut out around each word
like "license", across line ends, and compared with that notice by its words.
Both comparisons are TF-IDF cosines; how rare a word is follows from the licence
texts and notices, so a file's licence does not depend on the other files.
Files without a licence of their own inherit from the licence file in the
nearest directory above them.  All steps are DataFrame operations.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.running import prepare, stored

TEXTS = Path(__file__).with_name("license_texts")
# Where the GNU Affero licence differs from the GNU licence of the same version, besides its name.
REMOTE_USE = """if you modify the Program, your modified version must prominently offer all users interacting with it
remotely through a computer network an opportunity to receive the Corresponding Source of your version"""

GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation, either version {} of the License"
CREATIVE = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Usual notices by SPDX identifier, each with the words that tell it from other licences and versions.
NOTICES = [
    ("Apache-2.0", "apache 2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "apache 2.0", "Licensed under the Apache 2.0 License"),
    ("BSD-2-Clause", "redistribution source binary", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("ISC", "permission fee", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MIT", "mit", "Released under the MIT License"),
    ("MIT", "mit", "Licensed under the terms of the MIT License"),
    ("MIT", "permission charge person software", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    *[(f"MPL-{v}", f"mozilla {v}", f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {v}") for v in ("1.1", "2.0")],
    *[(f"{short}-{v}.0" if len(v) == 1 else f"{short}-{v}", f"{name.lower()} {v}", text.format(name, v))
      for short, name, versions in [
          ("GPL", "General Public", "1 2 3"), ("LGPL", "Lesser General Public", "2.1 3"), ("LGPL", "Library General Public", "2"), ("AGPL", "Affero General Public", "3")]
      for v in versions.split() for text in (GNU, "This work is licensed under the GNU {} License, version {}")],
    *[(f"CC-{kind}-{v}", words.lower().replace("-", " ") + f" {v}", f"This work is licensed under a Creative Commons {words} {v} International License")
      for kind, words in CREATIVE.items() for v in ("1.0", "2.0", "2.5", "3.0", "4.0")],
    *[(f"CC-{kind}-{v}", f"cc {kind.lower().replace('-', ' ')} {v}", f"Licensed under CC {kind} {v}")
      for kind in CREATIVE for v in ("1.0", "2.0", "2.5", "3.0", "4.0")],
]
HINT = r"(?i)licen[cs]e|permission|redistribution"
ANCHOR = r"^(licen[cs]e[ds]?|permission|redistribution)$"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
LEAST_COSINE = 0.5


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?![\p{N}])"), lambda w: w != "")


def _words(text: str) -> list[str]:
    """The terms of a licence text or notice."""
    return [w for w in re.split(r"[^a-z0-9.]+|\.(?![0-9])", text.lower()) if w]


def full_texts() -> dict[str, str]:
    """Full licence texts by SPDX identifier."""
    texts = {file.name.removesuffix(".txt"): file.read_text() for file in sorted(TEXTS.glob("*.txt"))}
    return texts | {"AGPL-3.0": re.sub(r"(?i)(GNU) (General)", r"\1 Affero \2", texts["GPL-3.0"]) + REMOTE_USE}


def _weigh(templates: list[list[str]]) -> tuple[dict[str, float], float, list[dict[str, float]]]:
    """Rarity of each term, that of a term in no template, and the TF-IDF weights of each template, of length 1."""
    held = Counter(term for terms in templates for term in set(terms))
    rarity = {term: math.log((1 + len(templates)) / (1 + n)) + 1 for term, n in held.items()}
    weights = []
    for terms in templates:
        own = {term: n * rarity[term] for term, n in Counter(terms).items()}
        norm = math.sqrt(sum(w * w for w in own.values()))
        weights.append({term: w / norm for term, w in own.items()})
    return rarity, math.log(1 + len(templates)) + 1, weights


def whole_licenses(texts: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``text_key, license, cosine`` of each of ``texts`` (text_key, text) that is like a full licence text."""
    full = full_texts()
    names, words = list(full), [_words(text) for text in full.values()]
    rarity, unknown, weights = _weigh([[f"{a} {b}" for a, b in zip(w, w[1:])] for w in words])
    known = texts.sparkSession.createDataFrame(
        [(pair, idf, [w.get(pair, 0.0) for w in weights]) for pair, idf in rarity.items()], "pair string, idf double, weights array<double>")
    pairs = F.transform(F.array(_terms(F.col("text"))), lambda w: F.zip_with(
        w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b)))[0]
    counted = texts.dropDuplicates(["text_key"]).select("text_key", F.explode(pairs).alias("pair")).filter("pair is not null").groupBy("text_key", "pair").agg(F.count("*").alias("n"))
    value = F.col("n") * F.coalesce("idf", F.lit(unknown))
    sums = counted.join(F.broadcast(known), "pair", "left").groupBy("text_key").agg(
        F.sqrt(F.sum(value * value)).alias("norm"), *[F.sum(value * F.col("weights")[k]).alias(f"like_{k}") for k in range(len(names))])
    best = F.greatest(*[F.struct((F.coalesce(f"like_{k}", F.lit(0.0)) / F.col("norm")).alias("cosine"), F.lit(name).alias("license")) for k, name in enumerate(names)])
    return sums.select("text_key", best.alias("best")).filter(F.col("best.cosine") >= least).select("text_key", "best.license", "best.cosine")


def _notice_templates(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame, float, int, int]:
    """Notices by place of their anchor, their weights, rarities, that of other terms, and the most words before and from an anchor on."""
    identifiers = sorted({name for name, _, _ in NOTICES} | set(full_texts()))
    notices = [
        *NOTICES, ("BSD-3-Clause", "redistribution endorse promote", full_texts()["BSD-3-Clause"]),
        *[(name, " ".join(["spdx", *_words(name)]), f"SPDX-License-Identifier: {name}") for name in identifiers],
    ]
    words = [_words(text) for _, _, text in notices]
    rarity, unknown, weights = _weigh(words)
    places = [(k, name, needed.split(), at, len(words[k])) for k, (name, needed, _) in enumerate(notices) for at, w in enumerate(words[k]) if re.search(ANCHOR, w)]
    return (
        spark.createDataFrame(places, "template int, license string, needed array<string>, anchor int, length int"),
        spark.createDataFrame([(k, term, w) for k, own in enumerate(weights) for term, w in own.items()], "template int, term string, weight double"),
        spark.createDataFrame(list(rarity.items()), "term string, idf double"), unknown,
        max(p[3] for p in places), max(p[4] - p[3] for p in places),
    )


def notice_licenses(files: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``path, text_key, license, cosine`` of the notices in ``files`` (path, text_key, text).

    Where several notices fit one place, the one that shares most words with it
    counts, so a long notice goes before a short one that it contains.
    """
    templates, weights, rarity, unknown, before, after = _notice_templates(files.sparkSession)
    # Words are bound once for all anchors of a text.
    around = F.flatten(F.transform(F.array(_terms(F.col("text"))), lambda words: F.transform(
        F.filter(F.transform(words, lambda w, k: F.when(w.rlike(ANCHOR), k)), lambda k: k.isNotNull()),
        lambda k: F.struct(F.least(k, F.lit(before)).alias("lead"), F.slice(words, F.greatest(k - before, F.lit(0)) + 1, before + after).alias("words")))))
    places = files.filter(F.col("text").rlike(HINT)).select("path", "text_key", F.explode(F.array_distinct(around)).alias("place"))
    start = F.greatest(F.col("place.lead") - F.col("anchor"), F.lit(0))
    window = F.slice("place.words", start + 1, F.col("place.lead") - F.col("anchor") + F.col("length") - start)
    windows = places.withColumn("place_key", F.xxhash64("place")).join(F.broadcast(templates), F.size(F.array_except("needed", window)) == 0).select(
        "path", "text_key", "place_key", "template", "license", "length", window.alias("window"))
    windows = stored(windows, "licence-notices")
    value = F.col("n") * F.coalesce("idf", F.lit(unknown))
    cosines = (
        windows.select("template", "window").distinct().select("template", "window", F.explode("window").alias("term"))
        .groupBy("template", "window", "term").agg(F.count("*").alias("n"))
        .join(F.broadcast(rarity), "term", "left").join(F.broadcast(weights), ["template", "term"], "left")
        .groupBy("template", "window").agg((F.sum(value * F.coalesce("weight", F.lit(0.0))) / F.sqrt(F.sum(value * value))).alias("cosine"))
    )
    best = F.max(F.struct((F.col("cosine") * F.col("length")).alias("shared"), "license", "cosine")).alias("best")
    return (
        windows.join(cosines.filter(F.col("cosine") >= least), ["template", "window"]).groupBy("path", "text_key", "place_key").agg(best)
        .select("path", "text_key", "best.license", "best.cosine")
    )


def scan_licenses(files: DataFrame) -> DataFrame:
    """``path, license, cosine, found_in`` for every row of ``files`` (path, text).

    ``found_in`` is the file itself if it holds a licence, else the licence file
    it inherits from; all three are null if there is none.  A licence file that
    is like a full licence text is under that licence, whatever others the text
    names.  If several notices or licence files of one directory apply, the
    closest to a template counts, then the last in the alphabet.  Null and empty
    texts hold no notice, rows with a null path get their own notice but inherit
    none, repeated rows each give a row; other columns are ignored.
    """
    prepare(files.sparkSession)
    texts = files.filter("text is not null").select("path", F.xxhash64("text").alias("text_key"), "text")
    whole = texts.filter(F.col("path").rlike(LICENSE_FILE))
    whole = whole.select("path", "text_key").join(whole_licenses(whole.select("text_key", "text")), "text_key")
    found = whole.select("path", "text_key", "license", "cosine", F.lit(1).alias("whole")).union(notice_licenses(texts).withColumn("whole", F.lit(0)))
    own = stored(
        found.groupBy("path", "text_key").agg(F.max(F.struct("whole", F.round("cosine", 9).alias("cosine"), "license")).alias("best"))
        .select(F.col("path").alias("own_path"), "text_key", "best.license", "best.cosine"), "licensed-files")

    folder = F.regexp_replace("own_path", r"/?[^/]*$", "")
    given = own.filter(F.col("own_path").rlike(LICENSE_FILE)).groupBy(folder.alias("folder")).agg(
        F.max(F.struct("cosine", "license", F.col("own_path").alias("found_in"))).alias("given"))
    parts = F.split("folder", "/")
    folders = files.filter("path is not null").select(F.regexp_replace("path", r"/?[^/]*$", "").alias("folder")).distinct()
    above = folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))).alias("up"))
    inherited = (
        above.select(F.col("folder").alias("of_folder"), "up.depth", F.col("up.above").alias("folder")).join(given, "folder")
        .groupBy("of_folder").agg(F.max(F.struct("depth", "given")).alias("nearest")).select("of_folder", "nearest.given")
    )
    keyed = files.select("path", F.xxhash64("text").alias("text_key"), F.regexp_replace("path", r"/?[^/]*$", "").alias("of_folder"))
    same = keyed["path"].eqNullSafe(own["own_path"]) & (keyed["text_key"] == own["text_key"])
    joined = keyed.join(own, same, "left").drop("own_path").join(inherited, "of_folder", "left")
    has = F.col("license").isNotNull()
    return joined.select(
        "path", F.coalesce("license", "given.license").alias("license"), F.coalesce("cosine", "given.cosine").alias("cosine"),
        F.when(has, F.col("path")).otherwise(F.col("given.found_in")).alias("found_in"))
