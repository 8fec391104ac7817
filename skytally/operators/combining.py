"""Map-side combiners that merge duplicates so that a hot key does not skew the next shuffle.

Spark's partial aggregation buffers or sorts a task's entire input, which is memory-intensive and saves little for
nearly unique keys. These combiners use a bounded buffer, so duplicates across chunks must be merged after the shuffle.
"""

from collections.abc import Callable, Collection, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skytally.schema import to_ddl

_ROWS_AT_ONCE = 500_000


def count_within_partitions(
    df: DataFrame, count_column: str, greatest: Collection[str] = ()
) -> DataFrame:
    """Merge duplicate rows within each chunk of a partition and count them in `count_column`, without a shuffle.

    This is the partial aggregation of `groupBy().count()`, which Spark always follows with a shuffle on all columns.
    Columns in `greatest` are excluded from the grouping key and aggregated with max.
    """
    columns = df.columns
    keys = [column for column in columns if column not in greatest]
    aggregates = [([], "count_all"), *((column, "max") for column in greatest)]
    column_mapping = {"count_all": count_column} | {
        f"{column}_max": column for column in greatest
    }

    def aggregate_chunk(table: pa.Table) -> pa.Table:
        aggregated = table.group_by(keys, use_threads=False).aggregate(aggregates)
        return aggregated.rename_columns(column_mapping).select(
            [*columns, count_column]
        )

    return _combine_in_chunks(
        df, aggregate_chunk, to_ddl(dict(df.dtypes) | {count_column: "bigint"})
    )


def keep_latest_within_partitions(
    df: DataFrame, keys: Iterable[str], order_by: Iterable[str]
) -> DataFrame:
    """Keep each key's latest row, by `order_by` descending, within each chunk of a partition, without a shuffle."""
    keys, sort_keys = list(keys), [(column, "descending") for column in order_by]

    def deduplicate_chunk(table: pa.Table) -> pa.Table:
        sorted_indices = pc.sort_indices(table, sort_keys)
        ranked = (
            table.select(keys)
            .take(sorted_indices)
            .append_column("position", sorted_indices)
        )
        latest_per_key = ranked.group_by(keys, use_threads=False).aggregate(
            [("position", "first")]
        )
        return table.take(latest_per_key["position_first"].sort())

    return _combine_in_chunks(df, deduplicate_chunk, to_ddl(dict(df.dtypes)))


def _combine_in_chunks(
    df: DataFrame, combiner: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            if (n_buffered_rows := n_buffered_rows + len(batch)) >= _ROWS_AT_ONCE:
                yield from combiner(pa.Table.from_batches(buffer)).to_batches()
                buffer, n_buffered_rows = [], 0
        if buffer:
            yield from combiner(pa.Table.from_batches(buffer)).to_batches()

    return df.mapInArrow(combine_batches, schema)
