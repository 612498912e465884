"""Data skew handling: detect heavy keys and distribute their rows across tasks.

A shared account or a stuck session can account for a large fraction of all rows. Aggregations tolerate this because
Spark partially aggregates before the shuffle. Windows and joins do not, so operators that use them first count the
rows per key and then handle the heavy keys separately. The count only affects the query plan: results are the same
whichever keys are classified as heavy.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowloom.functions.columns import ColumnOrName, as_column, count_distinct_via_set
from flowloom.operators.spreading import repartition_for_join
from flowloom.scratch import checkpoint_eagerly

HEAVY_ROWS_CONF = "spark.flowloom.heavyKeyRows"
DEFAULT_HEAVY_ROWS = 200_000

# A key outside the top 4096 has less than 1/4096 of the rows, so it cannot cause a straggler task.
MAX_HEAVY_KEYS = 4096
NUM_SALTS = 1024

# Column that splits a group into consecutive slices; ``operators.ordered`` checks for it.
SLICE_COL = "_slice"
SLICE_MS = 10_000
_UNSPLIT_SLICE_ID = -(2**62)

# Constant column that marks range-partitioned slices, where rows with the same timestamp may span several slices.
RANGE_SLICED_COL = "_by_size"


def get_heavy_row_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is split."""
    return int(spark.conf.get(HEAVY_ROWS_CONF, str(DEFAULT_HEAVY_ROWS)))


def slice_columns(df: DataFrame) -> list[str]:
    """Return the slice columns present in ``df``, for use in a window's partition keys or a projection."""
    return [name for name in (SLICE_COL, RANGE_SLICED_COL) if name in df.columns]


def is_split() -> Column:
    """Return true for rows of a group that was split into slices; only those need merging across slices."""
    return F.col(SLICE_COL) != _UNSPLIT_SLICE_ID


def time_slice(epoch_ms: ColumnOrName) -> Column:
    """Bucket epoch milliseconds into ten-second slices. A day has 8640 slices regardless of its row count."""
    return F.floor(as_column(epoch_ms) / SLICE_MS)


def count_distinct(df: DataFrame, column: ColumnOrName) -> Column:
    """Return a distinct count aggregate. Collecting a set is faster, but only suits groups that need no slicing."""
    return (
        F.count_distinct(column)
        if slice_columns(df)
        else count_distinct_via_set(column)
    )


@dataclass(frozen=True)
class HeavyKeys:
    """The values of one column that have too many rows for one task."""

    column: str
    values: frozenset = frozenset()

    @classmethod
    def find(cls, df: DataFrame, column: str, *group_cols: ColumnOrName) -> HeavyKeys:
        """Find heavy keys by counting rows per ``column`` and ``group_cols``. Runs one pre-aggregated job on just those."""
        counts_df = (
            df.groupBy(column, *group_cols)
            .count()
            .filter(F.col("count") > get_heavy_row_threshold(df.sparkSession))
        )
        if group_cols:
            counts_df = counts_df.groupBy(column).agg(F.max("count").alias("count"))
        top_rows = counts_df.orderBy(F.desc("count")).limit(MAX_HEAVY_KEYS).collect()
        return cls(column, frozenset(row[column] for row in top_rows))

    def is_heavy(self) -> Column:
        """Return true for rows with a heavy key. The result is never null."""
        in_heavy_keys = F.col(self.column).isin(sorted(self.values - {None}))
        return F.when(F.col(self.column).isNull(), None in self.values).otherwise(
            in_heavy_keys
        )

    def sliced(self, df: DataFrame, epoch_ms: ColumnOrName = "start_time") -> DataFrame:
        """Split the rows of heavy keys into time slices. No slice column is added if there are no heavy keys."""
        df = df.drop(SLICE_COL, RANGE_SLICED_COL)
        if not self.values:
            return df
        return df.withColumn(
            SLICE_COL,
            F.coalesce(
                F.when(self.is_heavy(), time_slice(epoch_ms)), F.lit(_UNSPLIT_SLICE_ID)
            ),
        )

    def has_burst(self, df: DataFrame) -> bool:
        """Check whether any time slice of a heavy key exceeds the threshold, e.g. from duplicates or a stuck clock."""
        if not self.values:
            return False
        return bool(
            self.find(
                df.filter(self.is_heavy()), self.column, time_slice("start_time")
            ).values
        )

    def sliced_in_order(self, df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
        """Slice by time or, if there is a burst, by range over ``order_cols``, which must start with the group keys."""
        return (
            with_range_slices(df, order_cols) if self.has_burst(df) else self.sliced(df)
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to a ``lookup_df`` that has one row per key, or one per key and day.

        Heavy keys avoid a shuffle through a broadcast join on just their lookup rows, of which there
        are at most ``MAX_HEAVY_KEYS`` per day. All other rows use a regular join.
        """
        if not self.values:
            return df.join(lookup_df, list(on), how)
        is_heavy = self.is_heavy()
        heavy_joined_df = df.filter(is_heavy).join(
            F.broadcast(lookup_df.filter(is_heavy)), list(on), how
        )
        return (
            df.filter(~is_heavy)
            .join(lookup_df, list(on), how)
            .unionByName(heavy_joined_df)
        )

    def salted_join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: Sequence[str],
        how: str,
        spread: Sequence[str],
    ) -> DataFrame:
        """Join like ``join``, but evaluate ``df`` only once, which matters when it is expensive to compute.

        A heavy key's rows are salted with a hash of the ``spread`` columns, in which they must differ, and its lookup
        rows are replicated for each salt. The partition count scales with the size of the input files of ``df``.
        """
        if not self.values:
            return repartition_for_join(df, on).join(lookup_df, list(on), how)
        num_salts = F.when(self.is_heavy(), NUM_SALTS).otherwise(1)
        salted_df = df.withColumn("_salt", F.pmod(F.hash(*spread), num_salts))
        replicated_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        join_keys = [*on, "_salt"]
        return (
            repartition_for_join(salted_df, join_keys)
            .join(replicated_df, join_keys, how)
            .drop("_salt")
        )


def slice_by_range(
    df: DataFrame, order_cols: Sequence[str], *output_cols: ColumnOrName
) -> DataFrame:
    """Range-partition and sort ``df`` into slices of roughly equal size, and select ``output_cols``.

    Unlike time slices, these adapt to any distribution, at the cost of a shuffle. Spark resamples the range
    boundaries on every evaluation, so the result is checkpointed.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    return checkpoint_eagerly(
        sorted_df.select(
            *output_cols, F.spark_partition_id().cast("long").alias(SLICE_COL)
        )
    )


def with_range_slices(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Apply ``slice_by_range``, keeping all columns and adding the ``RANGE_SLICED_COL`` marker."""
    return slice_by_range(
        df.drop(SLICE_COL, RANGE_SLICED_COL),
        list(dict.fromkeys(order_cols)),
        "*",
        F.lit(True).alias(RANGE_SLICED_COL),
    )
