"""Queries that run the corpus operators on a directory of tables. Each takes a SparkSession and the directory path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import (
    decontamination,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    repeats,
    secrets,
)
from skytally.llm.secret_examples import generate_example_findings
from skytally.llm.similarity import SimilarityConfig
from skytally.llm.tables import read_corpus_table


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every license notice in the documents and how its wording differs from the template."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and return each document's removal stats and remaining text digest."""
    return repeats.deduplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate credentials, redacted to length and digest, with the forest model's prediction for each."""
    model = secrets.train_secret_model(generate_example_findings(spark))
    findings = secrets.scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), model, path="source"
    )
    redacted_columns = F.length("candidate").alias("length"), F.sha2(
        "candidate", 256
    ).alias("sha256")
    return findings.select("doc_id", "ordinal", *redacted_columns, "score", "is_secret")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains at least half of a benchmark item, in any order, or one of its word 13-grams."""
    docs = read_corpus_table(spark, data_dir, "documents")
    overlaps = decontamination.find_benchmark_overlaps(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contamination(docs, overlaps)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking documents that share 80% of their 4-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.cluster_near_duplicates(
        docs, SimilarityConfig(shingle_words=4)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model trained without the held-out labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality.train_quality_model(docs, labels.filter(~quality.is_held_out()))
    scored = docs.select(
        "doc_id",
        quality.is_held_out().alias("held_out"),
        model.score("text").alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.MIN_SCORE).cast("int")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th embedding, after quantizing to steps of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", neighbours.quantize("embedding", 256).alias("vector")
    )
    return neighbours.top_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix with round-robin source weights of 5, 2 and 1."""
    sizes = mixing.document_sizes(read_corpus_table(spark, data_dir, "documents"))
    return mixing.plan_mix(
        sizes, mixing.source_targets(sizes, mixing.cyclic_weights(sizes))
    )
