"""Output datasets backed by a directory, a catalog database or a warehouse connector."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from urllib.parse import quote, urlsplit

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from skytally.functions.predicates import is_one_of
from skytally.plans.lineage import checkpoint, new_work_folder
from skytally.plans.partitions import filter_partitions
from skytally.schema import to_ddl
from skytally.sources.tables import literal_table
from skytally.storage import folders

# File-based formats that round-trip data losslessly, including empty strings.
FILE_FORMATS = ("parquet", "orc", "json")

# Writer option that sets the staging bucket for each warehouse connector.
STAGING_BUCKET_OPTIONS = {"bigquery": "temporaryGcsBucket"}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Marker files that record whether a staged rewrite has been published to the table.
_PENDING, _PUBLISHED = "_PENDING", "_PUBLISHED"

# Each key hash is a single long, so a broadcast of this size takes tens of megabytes.
_BROADCAST_LIMIT_HASHES = 4_000_000


@dataclass(frozen=True)
class Table:
    """Name, schema and partitioning of a stored table.

    Rows are rebalanced before a partitioned write, so small partitions get one file and skewed ones are split
    across tasks. Disable `rebalance` to skip the shuffle if the input is already partitioned or spans few partitions.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    rebalance: bool = True


class Dataset(ABC):
    """A group of tables that can be read, overwritten and appended to."""

    def __init__(self, spark: SparkSession, output_format: str) -> None:
        self.spark = spark
        self.output_format = output_format

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the current contents of the table."""

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table, regardless of the session's partition overwrite mode."""
        self._save(
            self._writer(table, df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static"),
            table,
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table, creating it if it does not exist."""
        self.require_layout(table)
        self._save(self._writer(table, df).mode("append"), table)

    def require_layout(self, table: Table) -> None:
        """Validate an existing table's partitioning. A no-op by default, as catalogs and warehouses enforce it."""

    @abstractmethod
    def _save(self, writer: DataFrameWriter, table: Table) -> None:
        """Save to the table's destination using the configured writer."""

    def _writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        df = df.select(*table.columns)
        if not table.partition_by:
            return df.write.format(self.output_format)
        output_df = df.hint("rebalance", *table.partition_by) if table.rebalance else df
        return output_df.write.format(self.output_format).partitionBy(
            *table.partition_by
        )


class FolderDataset(Dataset):
    """A dataset with one subdirectory per table. Needs no metastore and supports partition-level overwrites."""

    def __init__(
        self, spark: SparkSession, root: str, output_format: str = "parquet"
    ) -> None:
        super().__init__(spark, output_format)
        self.root = root

    def location(self, table: Table) -> str:
        """Return the table's directory."""
        return f"{self.root}/{table.name}"

    def read(self, table: Table) -> DataFrame:
        """Read the table in declared column order, or return an empty DataFrame if it does not exist."""
        if not folders.exists(self.spark, self.location(table)):
            return literal_table(self.spark, [], table.columns)
        reader = self.spark.read.format(self.output_format).schema(
            to_ddl(table.columns)
        )
        return reader.load(self.location(table)).select(*table.columns)

    def partitions(self, table: Table) -> set[tuple]:
        """Parse the table's integer partition values from directory names, without opening any files."""
        depth = len(table.partition_by)
        glob = "/".join(
            [
                folders.escape_glob(self.location(table)),
                *(f"{column}=*" for column in table.partition_by),
            ]
        )
        raw_values = (
            [name.split("=")[1] for name in path.split("/")[-depth:]]
            for path in folders.expand_glob(self.spark, glob)
        )
        return {
            tuple(None if value == _NULL_PARTITION else int(value) for value in values)
            for values in raw_values
        }

    def read_matching(
        self, table: Table, df: DataFrame, keys: Collection[str]
    ) -> DataFrame:
        """Read the stored rows whose key hash matches a row in `df`. The keys must determine the partition.

        Only partitions present in both `df` and the table are scanned. If the key hashes for those partitions fit
        the broadcast limit, a broadcast semi join filters the table without shuffling it.
        Above the limit, only the partitions with the most incoming rows are shuffled.
        """
        if not (existing_partitions := self.partitions(table)):
            return literal_table(self.spark, [], table.columns)
        key_hash = F.xxhash64(*keys).alias("key_hash")
        keys_df = checkpoint(
            df.filter(is_one_of(table.partition_by, existing_partitions)).select(
                *table.partition_by, key_hash
            )
        )
        hashed_df = self.read(table).select("*", key_hash)
        matched_df = filter_partitions(
            hashed_df,
            keys_df,
            table.partition_by,
            ["key_hash"],
            "left_semi",
            _BROADCAST_LIMIT_HASHES,
        )
        return matched_df.drop("key_hash")

    def require_layout(self, table: Table) -> None:
        """Raise on a partition layout mismatch. Spark would mix both layouts, making readers miss rows or fail."""

        def has_entries(pattern: str) -> bool:
            return folders.glob_has_matches(
                self.spark, f"{folders.escape_glob(self.location(table))}/{pattern}"
            )

        expected_glob = f"{table.partition_by[0]}=*" if table.partition_by else "part-*"
        if not has_entries(expected_glob) and has_entries("[^_.]*"):
            raise ValueError(
                f"{self.location(table)} is stored in another layout; use that one, or rebuild it"
            )

    def replace_partitions(
        self, table: Table, df: DataFrame, emptied: Iterable[tuple] = ()
    ) -> None:
        """Overwrite the partitions present in `df` using dynamic partition overwrite.

        Spark deletes a partition before committing its new files, so the caller must be able to retry the write.
        `emptied` lists the values of partitions that the change leaves with no rows.
        Dynamic overwrite skips those partitions, so they are explicitly overwritten with empty data.
        """
        self.require_layout(table)
        self._save(
            self._writer(table, df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic"),
            table,
        )
        for values in emptied:
            empty_df = literal_table(self.spark, [], table.columns).drop(
                *table.partition_by
            )
            empty_df.write.format(self.output_format).mode("overwrite").save(
                self._partition_location(table, values)
            )

    def rewrite_partitions(
        self, table: Table, df: DataFrame, emptied: Iterable[tuple] = ()
    ) -> None:
        """Overwrite partitions with rows derived from the same table, without risking data loss on a crash.

        The rows are staged and marked as pending before `replace_partitions` runs. Call `finish_rewrites` before
        reading the rows to update. An unpartitioned table is rewritten in full.
        """
        self.require_layout(table)
        staging_dir = folders.TemporaryFolder(
            self.spark, self._rewrites_location(table)
        )
        df = df.select(*table.columns)
        output_df = df.hint("rebalance", *table.partition_by) if table.rebalance else df
        output_df.write.mode("append").parquet(staging_dir.location)
        folders.touch(self.spark, f"{staging_dir.location}/{_PENDING}")
        self._publish(table, staging_dir.location, emptied)
        staging_dir.remove()

    def finish_rewrites(self, table: Table) -> None:
        """Recover interrupted rewrites by publishing their staged rows. The staging directories are not removed."""
        for marker in folders.expand_glob(
            self.spark,
            f"{folders.escape_glob(self._rewrites_location(table))}/*/{_PENDING}",
        ):
            self._publish(table, marker.removesuffix(f"/{_PENDING}"))

    def _publish(
        self, table: Table, staging_dir: str, emptied: Iterable[tuple] = ()
    ) -> None:
        staged_df = self.spark.read.schema(to_ddl(table.columns)).parquet(
            folders.escape_glob(staging_dir)
        )
        self.replace_partitions(replace(table, rebalance=False), staged_df, emptied)
        folders.move(
            self.spark, f"{staging_dir}/{_PENDING}", f"{staging_dir}/{_PUBLISHED}"
        )

    def _rewrites_location(self, table: Table) -> str:
        return f"{self.root}/_rewrites/{table.name}"

    def _partition_location(self, table: Table, values: tuple) -> str:
        segments = (
            f"{column}={_NULL_PARTITION if value is None else quote(str(value), safe='')}"
            for column, value in zip(table.partition_by, values, strict=True)
        )
        return "/".join([self.location(table), *segments])

    def _save(self, writer: DataFrameWriter, table: Table) -> None:
        writer.save(self.location(table))


class CatalogDataset(Dataset):
    """A database in the session catalog, with tables registered as `{database}.{table}`."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        output_format: str = "parquet",
        location: str | None = None,
    ) -> None:
        super().__init__(spark, output_format)
        self.database = database
        statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)" + (
            " LOCATION :location" if location else ""
        )
        spark.sql(statement, args={"database": database, "location": location})

    def read(self, table: Table) -> DataFrame:
        """Read the table from the catalog."""
        return self.spark.table(f"{self.database}.{table.name}")

    def _save(self, writer: DataFrameWriter, table: Table) -> None:
        writer.saveAsTable(f"{self.database}.{table.name}")


class ConnectorDataset(Dataset):
    """A warehouse dataset accessed through a Spark connector that takes its target from the `table` option."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output_format: str,
        options: Mapping[str, str],
    ) -> None:
        super().__init__(spark, output_format)
        self.name = name
        self.options = dict(options)

    def read(self, table: Table) -> DataFrame:
        """Read the table through the connector."""
        return (
            self.spark.read.format(self.output_format)
            .options(**self._options_for(table))
            .load()
        )

    def _save(self, writer: DataFrameWriter, table: Table) -> None:
        writer.options(**self._options_for(table)).save()

    def _options_for(self, table: Table) -> dict[str, str]:
        return self.options | {"table": f"{self.name}.{table.name}"}


def open_dataset(
    spark: SparkSession,
    dataset: str,
    output_format: str = "parquet",
    staging_dir: str | None = None,
    options: Mapping[str, str] | None = None,
) -> Dataset:
    """Resolve a command-line dataset name to a `Dataset`.

    For file formats, a name containing a slash is a directory and any other is a catalog database. Other formats
    are treated as connectors, which receive `options` and, if they stage their loads, the bucket of `staging_dir`.
    """
    if output_format in FILE_FORMATS:
        dataset_cls = FolderDataset if "/" in dataset else CatalogDataset
        return dataset_cls(spark, dataset, output_format)
    options = dict(options or {})
    if output_format in STAGING_BUCKET_OPTIONS and (
        bucket := urlsplit(staging_dir or "").netloc
    ):
        options.setdefault(STAGING_BUCKET_OPTIONS[output_format], bucket)
    return ConnectorDataset(spark, dataset, output_format, options)


def create_scratch_dataset(spark: SparkSession) -> FolderDataset:
    """Create an empty dataset in the cluster's shared directory, for runs that must not modify published tables."""
    return FolderDataset(spark, new_work_folder(spark))
