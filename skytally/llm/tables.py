"""Schemas and a reader for the corpus Parquet tables, plus document transformations shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.plans.joins import prepare_for_skew_join
from skytally.plans.partitions import repartition_if_small
from skytally.schema import to_ddl

CORPUS_COLUMNS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}
DOCUMENT_COLUMNS = tuple(CORPUS_COLUMNS["documents"])


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `{data_dir}/{name}.parquet`, which may be a file or a directory."""
    return spark.read.schema(to_ddl(CORPUS_COLUMNS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` from rows with a non-null ID."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    return repartition_if_small(texts, ["doc_id"])


def text_digest() -> Column:
    """Return the SHA-256 digest of `text`, used as the key for exact deduplication."""
    return F.unhex(F.sha2("text", 256))


def find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Map each `doc_id` that shares its `digest` with a smaller ID to the smallest such ID, as `first_id`."""
    id_bounds = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicates = digests.join(
        prepare_for_skew_join(id_bounds.filter("first_id < last_id")), "digest"
    ).filter("first_id < doc_id")
    return duplicates.groupBy("doc_id").agg(F.min("first_id").alias("first_id"))
