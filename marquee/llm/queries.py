"""Jobs over the corpus tables: each applies one operator with its production settings.

All take a session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet``, ``pages.parquet`` and ``embeddings.parquet``.
Most return one row per document (or page, or packed piece) with digests instead of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, quality_model, simhash, warc
from marquee.llm.license_scan import scan_licenses
from marquee.llm.line_dedup import remove_repeated_lines
from marquee.llm.neighbours import nearest_neighbours
from marquee.llm.packing import default_vocabulary, pack_documents
from marquee.llm.quality_rules import judge_quality
from marquee.llm.repeated_bytes import remove_repeated_bytes
from marquee.llm.repeated_passages import remove_repeated_passages
from marquee.session import scratch_folder
from marquee.sources.tables import read_table


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from each document because their 200-byte surroundings occur elsewhere."""
    cleaned = remove_repeated_bytes(read_table(spark, folder, "documents"), length=200)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document because a 20-word passage around them was seen earlier."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"), length=20)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the near-duplicate group it belongs to."""
    groups = simhash.simhash_groups(read_table(spark, folder, "documents"), shingle=3, distance=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))).drop("group")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in a 10-word window of a benchmark item."""
    found = decontamination.benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document by an additive model that never saw a fifth of the labels."""
    documents = read_table(spark, folder, "documents")
    model = quality_model.train(documents, read_table(spark, folder, "labels").filter(~quality_model.held_out()))
    return quality_model.score(documents, model).select(
        "doc_id", quality_model.held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text signals of each document and the verdict of rules with certified thresholds."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices found in each document."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    joined = lambda name: F.array_join(name, ",")
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        joined("phrase_labels").alias("base_labels"), joined("labels").alias("labels"), "score")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read every record back."""
    archive = scratch_folder(spark, "warc")
    index = warc.write_archives(read_table(spark, folder, "pages"), archive)
    return warc.read_records(index, archive, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of sequences of at most 1024 tokens."""
    pieces = pack_documents(read_table(spark, folder, "documents"), default_vocabulary(), size=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document because an equal or nearly equal one was seen earlier."""
    cleaned = remove_repeated_lines(read_table(spark, folder, "documents"), distance=2)
    return cleaned.withColumn("kept", F.sha2(F.col("kept").cast("binary"), 256)).withColumnRenamed("kept", "kept_sha256")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
