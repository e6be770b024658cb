"""From raw documents to packed training windows.

Stages, in order: toxic documents go; of each group of near duplicates one
document stays; documents that hold a benchmark item go; personal data is
replaced by its kind; what is left is packed.  Every stage but the last returns
the columns of ``documents``.  Each result is written as Parquet and read again,
so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.llm.decontaminate import drop_leaked
from feedlake.llm.packing import pack
from feedlake.llm.personal_data import redact_documents
from feedlake.llm.queries import vocabulary
from feedlake.llm.simhash import keep_one_per_group
from feedlake.llm.toxicity import drop_toxic
from feedlake.session import run_dir
from feedlake.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_per_group(docs, shingle=4, max_bits=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return redact_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack(docs, vocabulary())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
