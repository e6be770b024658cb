"""The operators with production parameters, each over the whole of its tables.

Every function takes the session and the folder holding ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.decontaminate import leaks
from feedlake.llm.licenses import scan_licenses
from feedlake.llm.merkle import folded, leaf_digest, manifest, siblings_text
from feedlake.llm.nearest import nearest
from feedlake.llm.packing import pack
from feedlake.llm.personal_data import personal_data
from feedlake.llm.quality import quality
from feedlake.llm.repeats import without_repeats
from feedlake.llm.simhash import near_duplicates
from feedlake.llm.toxicity import toxicity
from feedlake.llm.url_rules import Rule, judge_urls
from feedlake.llm.vector_codes import codebooks_digest, encode, fit_codebooks, usable_vectors, with_label_error
from feedlake.sources.tables import read_table

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def vocabulary() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the stretch that matches best."""
    return leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An allow or block verdict for every crawled page's URL."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training windows of 4096 tokens."""
    return pack(read_table(spark, tables_dir, "documents"), vocabulary())


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document."""
    return quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as 16 codes, with its error and that of its label."""
    vectors = usable_vectors(read_table(spark, tables_dir, "embeddings"))
    codebooks = fit_codebooks(vectors)
    return with_label_error(encode(vectors, codebooks)).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat elsewhere, and a digest of the rest."""
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, repeat: n + repeat["n_words"])
    return without_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256")
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's leaf and proof in the manifest by language, checked against the root.

    The check recomputes the root from the leaf; for a seventh of the documents
    from one whose number of characters was tampered with, which must fail.
    """
    documents = read_table(spark, tables_dir, "documents")

    def leaf(n_chars: Column) -> Column:
        return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    n_chars = F.col("n_chars")
    proven = manifest(
        documents, leaf(n_chars), F.col("lang"), F.col("doc_id"),
        doc_id=F.col("doc_id"), claimed=F.when(tampered, leaf(n_chars + 1)),
    )
    root = folded(F.coalesce("claimed", "leaf"), F.col("proof"))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings_text(F.col("proof")), 256).alias("proof_sha256"),
        root.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
