"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root): the documents that the stage before kept,
and the folder of tables that holds ``labels``.  All but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import mixing, near_duplicates, packing, quality_classifier, quality_rules
from tickwright.llm.queries import table, tokenizer_file
from tickwright.llm.storage import stored
from tickwright.llm.text_statistics import counts_of


def _counts(docs: DataFrame) -> DataFrame:
    """Counts of each text, stored without the text to learn from; deciding
    counts again, which costs less than a second copy of all documents."""
    return stored(docs.select("doc_id", counts_of("text").alias("counts")), "counts")


def passing_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rules = quality_rules.fit_quality_rules(_counts(docs), table(spark, root, "labels"))
    return docs.where(quality_rules.verdict(rules, counts_of("text"))["kept"])


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely good than not."""
    model = quality_classifier.fit_quality_model(
        quality_classifier.labelled_counts(_counts(docs), table(spark, root, "labels")))
    return docs.where(quality_classifier.quality_score(model, counts_of("text")) >= 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of texts that share at least 80 hundredths
    of their shingles, and one row of each document; documents without an id
    all stay."""
    kept = near_duplicates.near_duplicates(docs, percent=80).where("kept and doc_id is not null").select("doc_id").distinct()
    rows = docs.where("doc_id is not null").select("doc_id", F.struct("*").alias("row"))
    once = rows.join(kept, "doc_id").withColumn("copy", F.expr("row_number() over (partition by doc_id order by doc_id)"))
    return once.where("copy = 1").select("row.*").unionByName(docs.where("doc_id is null"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of a mix of sources at target weights; some come twice."""
    return mixing.mixed(mixing.mix_plan(docs, mixing.word_count(F.col("text"))))


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", passing_rules),
    ("quality classifier", good_quality),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in turn over the documents of ``root``, each stored before
    the next one reads it."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
