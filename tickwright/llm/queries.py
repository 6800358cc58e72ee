"""Each operator applied to a folder of tables with production parameters."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import (centroids, fingerprints, manifests, mixing, near_duplicates, neighbours, packing, page_templates,
                            quality_classifier, quality_rules, sharding, token_files, warc, web_archives)
from tickwright.llm.storage import stored
from tickwright.llm.text_statistics import COUNTS, counts_of
from tickwright.workspace import new_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Pages written as WARC records, equal ones as revisits, and read back."""
    warc.register(spark)
    folder = new_dir(spark, "llm", "archives")
    web_archives.page_records(table(spark, root, "pages")).write.format("warc").mode("append").save(folder)
    return spark.read.format("warc").load(folder).select(
        web_archives.page_id_of(F.col("record_id")).alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        web_archives.page_id_of(F.col("refers_to")).alias("refers_to"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of one and a half times all words takes of each document,
    with source weights 3, 1, 2 in turn."""
    sized = stored(table(spark, root, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("words")), "sizes")
    return mixing.mix_plan(sized, F.col("words")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "row.source", "shards")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality."""
    counted = stored(table(spark, root, "documents").select("doc_id", counts_of("text").alias("counts")), "counts")
    model = quality_classifier.fit_quality_model(
        quality_classifier.labelled_counts(counted, table(spark, root, "labels")))
    return counted.select("doc_id", quality_classifier.is_held_out(F.col("doc_id")).alias("held_out"),
                          quality_classifier.quality_score(model, F.col("counts")).alias("score")
                          ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight equal shards by document key, and where each document would be
    with a ninth."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(rows, [1.0] * 8).select(
        "row.*", F.lit("key").alias("law"), "shard", "slot",
        sharding.rendezvous_shard(F.col("row.doc_id"), [1.0] * 9).alias("grown_shard"))


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents written to token files and read back."""
    return token_files.read_token_files(*token_files.write_token_files(
        table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json")))


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics of each document and whether it is kept."""
    counted = stored(table(spark, root, "documents").select("doc_id", counts_of("text").alias("counts")), "counts")
    rules = quality_rules.fit_quality_rules(counted, table(spark, root, "labels"))
    return counted.withColumn("verdict", quality_rules.verdict(rules, F.col("counts"))).select(
        "doc_id", *(F.col("counts")[COUNTS.index(c)].alias(c)
                    for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), "verdict.*")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Component and verdict of each document among texts that share at least
    85 hundredths of their five-word shingles."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    return page_templates.extract_main_text(table(spark, root, "pages"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy."""
    return fingerprints.fingerprint_documents(table(spark, root, "documents"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The twenty vectors nearest to every twentieth one."""
    return neighbours.nearest_neighbours(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, dims=64)


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle manifest of the documents, checked against a copy in which every
    third text, by its key's checksum, has lost its capital letters."""
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return manifests.dataset_manifest(table(spark, root, "documents"), F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 0, small).otherwise(F.col("text")))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Forty clusters of the vectors after five rounds."""
    return centroids.cluster_vectors(table(spark, root, "embeddings"), dims=64, clusters=40, rounds=5,
                                     key=F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256))
