"""From a table of documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is written before
the next begins: documents of low quality go, one of each group of near duplicates stays,
documents with benchmark text go, personal data is masked, and what is left is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, near_duplicates, packing, personal_data, quality
from marquee.llm.tables import documents, stored
from marquee.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is at least 0.3."""
    model = quality.fit_neighbours(quality.labelled_sample(spark, sf_dir))
    return docs.filter(quality.quality(F.col("text"), model) >= 0.3)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents but those near one with a smaller id; a row without id stays."""
    groups = near_duplicates.near_duplicates(docs)
    copies = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = decontamination.benchmark_overlap(docs, benchmark)
    return found.filter(~decontamination.is_contaminated(F.col("overlap"))).drop("overlap")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = personal_data.redacted(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of bytes, with the documents in each."""
    return packing.pack_sequences(docs, packing.byte_length(F.col("text")))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the written result of the one before."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
