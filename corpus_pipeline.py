"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate, redact secrets and mix.

Each stage takes a session, the previous stage's output, and the corpus directory, from which it reads only the
labels and the benchmark. Stages ignore columns outside the `documents` schema and return an empty result for
empty input. See each operator's docstring for how it handles nulls and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import decontamination, mixing, near_duplicates, quality, secrets
from skytally.llm.secret_examples import generate_example_findings
from skytally.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from skytally.plans.lineage import LoopState

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null text is scored as an empty string."""
    _limit_arrow_batch_size(spark)
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~quality.is_held_out())
    model = quality.train_quality_model(docs, labels)
    return docs.select(*DOCUMENT_COLUMNS).filter(
        model.score("text") >= quality.MIN_SCORE
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the first of each group.

    Documents with no words or no ID are always kept.
    """
    _limit_arrow_batch_size(spark)
    return near_duplicates.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain half of a benchmark item or 13 consecutive words from it.

    Documents with no text or no ID are always kept.
    """
    _limit_arrow_batch_size(spark)
    overlaps = decontamination.find_benchmark_overlaps(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs.select(*DOCUMENT_COLUMNS), overlaps)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars` where the text changed. No rows are dropped."""
    model = secrets.train_secret_model(generate_example_findings(spark))
    redacted = secrets.redact_secrets(
        docs.select(*DOCUMENT_COLUMNS, F.col("text").alias("original")), model, "source"
    )
    n_chars = F.when(F.col("text") != F.col("original"), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop("original")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match source weights that cycle through 5, 2, 1.

    Copies of a document are numbered in `copy`. Empty documents are dropped.
    """
    _limit_arrow_batch_size(spark)
    sizes = mixing.document_sizes(docs)
    plan = mixing.plan_mix(
        sizes, mixing.source_targets(sizes, mixing.cyclic_weights(sizes))
    )
    return mixing.apply_mix(docs.select(*DOCUMENT_COLUMNS), plan)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB.

    Python workers are reused across stages and retain the memory of their largest batch, 64 MB of text by default.
    """
    spark.conf.set(_BATCH_BYTES, 8 << 20)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    state = LoopState(spark)
    original_batch_bytes = spark.conf.get(_BATCH_BYTES)
    docs = read_corpus_table(spark, sf_dir, "documents")
    try:
        for _, stage in STAGES:
            docs = state.advance(stage(spark, docs, sf_dir))
    finally:
        spark.conf.set(_BATCH_BYTES, original_batch_bytes)
    return docs
