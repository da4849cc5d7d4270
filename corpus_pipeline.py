"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, written to and
reread from the shared scratch folder, and the folder of the tables.  All but the
last return rows with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import quality_model
from marquee.llm.decontamination import benchmark_overlap
from marquee.llm.line_dedup import remove_repeated_lines
from marquee.llm.packing import default_vocabulary, pack_documents
from marquee.llm.simhash import one_of_each_group
from marquee.llm.storage import materialized
from marquee.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, trained on the labelled ones, rejects."""
    model = quality_model.train(docs, read_table(spark, sf_dir, "labels").filter(~quality_model.held_out()))
    scored = quality_model.score(docs, model, keep=[F.struct("*").alias("document")])
    return scored.filter("score >= 0.3").select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines seen earlier, and drop documents that had nothing else."""
    cleaned = remove_repeated_lines(docs, keep=[F.struct("*").alias("document")])
    left = cleaned.filter((F.col("n_copies") + F.col("n_similar") == 0) | F.col("kept").rlike(r"\S"))
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return left.select(*(changed[c].alias(c) if c in changed else F.col("document")[c].alias(c) for c in docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs, shingle=3, distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ten-word window of a benchmark item."""
    found = benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"), window=10, keep=[F.struct("*").alias("document")])
    return found.filter("n_hit = 0").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    return pack_documents(docs, default_vocabulary(), size=1024)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
