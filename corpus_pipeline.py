"""From raw documents to packed training sequences, one written table a stage.

Every stage takes the columns of ``documents`` and all but the last return them.
Null and empty texts stay until near copies are dropped: texts without words are
copies of one another, so one of them stays.  Rows that repeat an id are judged
one by one by what they hold, and repeated texts are near copies too.  An empty
table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import contamination, packing, simhash, suffixes, toxicity
from pricelake.llm.running import stored
from pricelake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learnt from the labelled ones takes for toxic go; without labels none does."""
    # One label in four stays out of the model, so its accuracy can be measured.
    learnt = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2
    return toxicity.without_toxic(docs, toxicity.learn_toxicity(docs, read_table(spark, sf_dir, "labels"), learnt))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id stays."""
    return simhash.keep_one_of_each(docs, shingle=3, radius=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that a document with a smaller id holds are cut out of the later ones; ``n_chars``, if there, follows."""
    cut = suffixes.without_repeats(docs, length=50)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a twentieth or more of their words in benchmark passages go; those without words stay."""
    return contamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=13)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """What is left, as token ids in sequences of 2048; a text without tokens is its end mark alone."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end=1, size=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each is written to the shared folder and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
