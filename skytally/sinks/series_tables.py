"""Read and write a dataset's three daily tables as a single combined DataFrame."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.plans.concurrency import run_concurrently
from skytally.schema import ALL_SERIES, DAY_COLUMNS, MEASURES, Series
from skytally.sinks.datasets import Dataset, Table


def series_columns(series: Series) -> dict[str, str]:
    """Return the names and types of the eight published columns of a series table."""
    return {**DAY_COLUMNS, series.name_column: "string", **MEASURES}


class SeriesTables:
    """Maps a DataFrame with `series` and `name` columns to one table per series, each with its own name column.

    A load strategy may add `extra_columns` after the published columns. Writes do not add a shuffle.
    """

    def __init__(
        self,
        dataset: Dataset,
        extra_columns: Mapping[str, str] | None = None,
        partition_by: tuple[str, ...] = (),
    ) -> None:
        self.dataset = dataset
        extra_schema = dict(extra_columns or {})
        self.tables = {
            series: Table(
                series.table_name,
                series_columns(series) | extra_schema,
                partition_by,
                rebalance=False,
            )
            for series in ALL_SERIES
        }

    def read(self) -> DataFrame:
        """Return the union of all three tables, with each row labeled by its series."""
        series_dfs = (
            self.dataset.read(table)
            .withColumnRenamed(series.name_column, "name")
            .select(F.lit(series.label).alias("series"), "*")
            for series, table in self.tables.items()
        )
        return reduce(DataFrame.unionByName, series_dfs)

    def require_layout(self) -> None:
        """Raise if any table's stored partitioning differs from its declared partitioning."""
        for table in self.tables.values():
            self.dataset.require_layout(table)

    def replace(self, combined_df: DataFrame) -> None:
        """Overwrite all three tables in full."""
        self._write_each(self.dataset.replace, combined_df)

    def append(self, combined_df: DataFrame) -> None:
        """Append rows to all three tables."""
        self._write_each(self.dataset.append, combined_df)

    def replace_partitions(
        self, combined_df: DataFrame, emptied: Iterable[tuple] = ()
    ) -> None:
        """Overwrite the affected partitions in all three tables."""
        self._write_each(
            partial(self.dataset.replace_partitions, emptied=list(emptied)), combined_df
        )

    def _write_each(
        self, write_fn: Callable[[Table, DataFrame], None], combined_df: DataFrame
    ) -> None:
        def write_series(series: Series) -> None:
            series_df = combined_df.filter(F.col("series") == series.label)
            write_fn(
                self.tables[series],
                series_df.withColumnRenamed("name", series.name_column),
            )

        run_concurrently(
            self.dataset.spark,
            (partial(write_series, series) for series in self.tables),
        )
