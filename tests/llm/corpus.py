"""Builders for small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.sources.tables import literal_table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bucket",
    "candidates",
    "cell",
    "copies",
    "copy",
    "count",
    "digest",
    "draw",
    "features",
    "found",
    "group",
    "item",
    "kept",
    "label",
    "level",
    "node",
    "path",
    "position",
    "root",
    "row",
    "score",
    "seed",
    "size",
    "spans",
    "thread",
)


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 9)))
        for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("unrelated")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_documents_df(spark: SparkSession, records) -> DataFrame:
    """Build single-source documents from (id, text) pairs, with extra columns to expose name collisions."""
    docs = literal_table(spark, records, {"doc_id": "bigint", "text": "string"})
    return with_conflicting_columns(docs.withColumn("source", F.lit("web")))


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def run_sql(query: str, data_dir: str, table_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
        return pa.table(connection.sql(query))
