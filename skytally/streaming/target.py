"""Idempotent streaming sinks that make it safe to replay a batch after a crash."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skytally.functions.predicates import is_one_of
from skytally.plans.joins import broadcast_if_small, join_null_safe
from skytally.plans.lineage import staged
from skytally.plans.partitions import collect_partition_values, find_empty_partitions
from skytally.sinks.datasets import FolderDataset, Table

# By default a file stream skips files a week older than the newest, such as copies with preserved timestamps.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": True}


@dataclass(frozen=True)
class StreamTarget:
    """Output dataset for streaming queries. It also stores their checkpoints, so tables and progress stay together.

    `every` is the trigger interval, such as '5 minutes'. Without it, queries process the available data and stop.
    """

    dataset: FolderDataset
    every: str | None = None

    def append(self, table: Table, stream_df: DataFrame) -> StreamingQuery:
        """Append a stream to a table. The file sink's metadata log hides files from uncommitted batches."""
        writer = stream_df.select(*table.columns).writeStream.format(
            self.dataset.output_format
        )
        return self._start(
            table.name, writer.option("path", self.dataset.location(table))
        )

    def upsert(
        self,
        table: Table,
        agg_df: DataFrame,
        keys: list[str],
        keep: Column | None = None,
    ) -> StreamingQuery:
        """Upsert a streaming aggregate by key, deleting keys whose totals do not satisfy `keep`.

        Each batch contains the complete totals for the changed keys, and only their partitions are rewritten.
        """

        def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with staged(batch_df) as updates:
                _upsert(
                    self.dataset,
                    table,
                    updates,
                    keys,
                    F.lit(True) if keep is None else keep,
                )

        return self._start(
            table.name,
            agg_df.writeStream.outputMode("update").foreachBatch(write_batch),
        )

    def each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        write_fn: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Call `write_fn` with each micro-batch and its ID. It must be idempotent, as batches can be replayed."""
        return self._start(name, stream_df.writeStream.foreachBatch(write_fn))

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.dataset.root}/_checkpoints/{name}"
        )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


def _upsert(
    dataset: FolderDataset,
    table: Table,
    updates: DataFrame,
    keys: list[str],
    keep: Column,
) -> None:
    partition_flags = collect_partition_values(
        updates.withColumn("is_kept", keep), [*table.partition_by, "is_kept"]
    )
    affected_partitions = {row[:-1] for row in partition_flags}
    if not affected_partitions:
        return
    dataset.finish_rewrites(table)
    existing = dataset.read(table).filter(
        is_one_of(table.partition_by, affected_partitions)
    )
    unchanged = join_null_safe(
        existing, broadcast_if_small(updates.select(*keys)), keys, "left_anti"
    )

    upserted_partitions = {row[:-1] for row in partition_flags if row[-1]}
    empty_partitions = find_empty_partitions(
        unchanged, table.partition_by, affected_partitions - upserted_partitions
    )
    dataset.rewrite_partitions(
        table,
        unchanged.unionByName(updates.filter(keep).select(*table.columns)),
        empty_partitions,
    )
