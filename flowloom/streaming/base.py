"""The base class and sinks shared by streaming jobs, and helpers to replay stored tables through a job."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flowloom.functions.columns import any_of
from flowloom.schemas import DATE, LONG, make_schema
from flowloom.scratch import persisted
from flowloom.sources.files import HadoopFolder
from flowloom.sources.tables import DayPartitionedTable, ParquetTable

# Keep streaming state in RocksDB, off the executor heap, unless the Spark session overrides these settings.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Above this many range predicates, a lookup falls back to one min-max range per day.
_MAX_RANGES = 64

_start_lock = threading.Lock()


class BatchLog:
    """A table partitioned by day and micro-batch id.

    Spark retries an interrupted batch. The retry overwrites that batch's own partitions, so no rows are duplicated.
    Files are sorted by ``sorted_by`` so that ``read_near`` can skip most of them using Parquet statistics.
    """

    def __init__(
        self, folder: HadoopFolder, schema: StructType, sorted_by: str | None = None
    ) -> None:
        table_schema = make_schema(schema, local_day=DATE, batch_id=LONG)
        self._table = DayPartitionedTable(
            folder,
            table_schema,
            ("local_day", "batch_id"),
            (sorted_by,) if sorted_by else (),
        )

    def put(self, df: DataFrame, batch_id: int, *, clustered: bool = False) -> None:
        """Write the rows of a batch; see ``ParquetTable`` for ``clustered``."""
        self._table.replace_partitions(
            df.withColumn("batch_id", F.lit(batch_id)), clustered=clustered
        )

    def days(self) -> list[date]:
        """List the days that have rows."""
        return self._table.days()

    def day_folder(self, day: date) -> HadoopFolder:
        """Return the partition folder for ``day``."""
        return self._table.day_folder(day)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days, or all days by default."""
        return self._table.read() if days is None else self._table.read_days(days)

    def read_near(
        self, lookup_df: DataFrame, stretch: Column | None = None
    ) -> DataFrame:
        """Read a superset of the rows that match ``lookup_df`` on ``local_day`` and the sort key.

        ``stretch`` buckets the lookup keys into one range predicate per bucket. Without it, each key gets its own.
        """
        (sort_key,) = self._table.sort_by
        day_ranges = (
            lookup_df.groupBy("local_day")
            .agg(F.min(sort_key), F.max(sort_key))
            .collect()
        )
        buckets = lookup_df.groupBy(sort_key if stretch is None else stretch)
        bucket_ranges = (
            buckets.agg(F.min(sort_key), F.max(sort_key))
            .limit(_MAX_RANGES + 1)
            .collect()
        )
        ranges = bucket_ranges if len(bucket_ranges) <= _MAX_RANGES else day_ranges
        is_in_range = any_of(
            F.col(sort_key).between(lower, upper) for _, lower, upper in ranges
        )
        return self.read([day for day, _, _ in day_ranges]).filter(is_in_range)


class Quarantine:
    """Rows rejected by a stream, partitioned by micro-batch id like a ``BatchLog``."""

    def __init__(self, folder: HadoopFolder, schema: StructType) -> None:
        self._table = ParquetTable(
            folder, make_schema(schema, batch_id=LONG), ("batch_id",)
        )

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write the rejected rows of a batch."""
        self._table.replace_partitions(df.withColumn("batch_id", F.lit(batch_id)))

    def read(self) -> DataFrame:
        """Read all quarantined rows."""
        return self._table.read()


class StreamJob(ABC):
    """Base class for streaming jobs whose micro-batches update tables under ``root``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.folder = HadoopFolder(spark, root)

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. By default, return the single input stream unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables from one micro-batch of ``transform`` output. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Without ``trigger_interval``, it processes all available data and stops."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with persisted(batch_df):
                self.apply(batch_df, batch_id)

        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        ).trigger(**trigger)
        # A query copies the session config when it starts, so the defaults only need to be set during that call.
        conf = self.folder.spark.conf
        with _start_lock:
            unset_keys = [
                key for key in STATE_STORE_SETTINGS if conf.get(key, None) is None
            ]
            try:
                for key in unset_keys:
                    conf.set(key, STATE_STORE_SETTINGS[key])
                return writer.start()
            finally:
                for key in unset_keys:
                    conf.unset(key)


def read_parquet_stream(folder: HadoopFolder, schema: StructType) -> DataFrame:
    """Read the Parquet files that land in ``folder`` as a stream."""
    folder.create()
    return folder.spark.readStream.schema(schema).parquet(folder.path)


def split_by_time(
    timestamp_col: str, num_loads: int, *dfs: DataFrame
) -> Iterator[list[DataFrame]]:
    """Split the range of ``timestamp_col`` into equal intervals and yield each DataFrame's rows per interval."""
    micros = F.unix_micros(timestamp_col)
    time_ranges = [df.agg(F.min(micros), F.max(micros)).first() for df in dfs]
    bounds = [
        bound for time_range in time_ranges for bound in time_range if bound is not None
    ] or [0]
    step = (max(bounds) - min(bounds)) // num_loads + 1
    for start in range(min(bounds), max(bounds) + 1, step):
        is_in_interval = F.col(timestamp_col).between(
            F.timestamp_micros(F.lit(start)),
            F.timestamp_micros(F.lit(start + step - 1)),
        )
        yield [df.filter(is_in_interval) for df in dfs]


def replay(
    job: StreamJob, timestamp_col: str, *dfs: DataFrame, num_loads: int = 3
) -> DataFrame:
    """Replay stored tables through a new job in ``timestamp_col`` order and return its result.

    Each load is written as input files. The job then resumes from its checkpoint, processes them and stops, as it
    would in a scheduled run.
    """
    input_folders = [job.folder / f"inbox-{index}" for index in range(len(dfs))]
    streams = [
        read_parquet_stream(folder, df.schema)
        for folder, df in zip(input_folders, dfs, strict=True)
    ]
    for load_dfs in split_by_time(timestamp_col, num_loads, *dfs):
        for folder, load_df in zip(input_folders, load_dfs, strict=True):
            load_df.write.mode("append").parquet(folder.path)
        job.start(*streams).awaitTermination()
    return job.result()
