"""Read actions, and write Parquet tables in full or by partition."""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowloom.functions.documents import to_camel_case
from flowloom.operators.actions import conform_actions
from flowloom.schemas import SOURCE_COLUMNS, drop_fields
from flowloom.scratch import ZSTD_WRITE_OPTIONS, ScratchDirectory
from flowloom.sources.files import HadoopFolder

# Maps each source column to its name in the monitoring API.
API_NAMES = {name: to_camel_case(name) for name in SOURCE_COLUMNS} | {
    "action_name": "name",
    "action_type": "type",
}

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]
"""Takes the existing and incoming rows of the affected partitions and returns their merged contents."""


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of control rows, such as one per day, as a local relation that needs no Python worker."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def read_actions(
    spark: SparkSession, path: str, merge_schemas: bool = False
) -> DataFrame:
    """Read Parquet actions that use either this library's or the API's column names; see ``conform_actions``.

    Set ``merge_schemas`` when the chunks have different columns; this reads every file's footer.
    """
    raw_df = spark.read.parquet(path, mergeSchema=merge_schemas)
    renames = {
        api_name: name
        for name, api_name in API_NAMES.items()
        if api_name in raw_df.columns and name not in raw_df.columns
    }
    return conform_actions(raw_df.withColumnsRenamed(renames) if renames else raw_df)


def write_table(df: DataFrame, folder: HadoopFolder) -> DataFrame:
    """Write or overwrite a zstd-compressed Parquet table and read it back."""
    df.write.mode("overwrite").parquet(folder.claim().path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def make_upsert_merge(*keys: str) -> MergeFn:
    """Return a merge function in which incoming rows replace existing rows with the same keys."""
    return lambda existing_df, incoming_df: existing_df.join(
        incoming_df, list(keys), "left_anti"
    ).unionByName(incoming_df)


@dataclass(frozen=True)
class ParquetTable:
    """A zstd Parquet table with a known schema, which need not exist yet. Concurrent writers are not supported.

    Writes shuffle rows by the partition columns. Pass ``clustered=True`` to skip the shuffle when the input is
    already split into moderately sized tasks that each cover few table partitions.
    """

    folder: HadoopFolder
    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been written yet."""
        return self._read_folders([self.folder] if self.folder.exists() else [])

    def _read_folders(self, folders: Sequence[HadoopFolder]) -> DataFrame:
        if not folders:
            return create_local_df(self.folder.spark, [], self.schema)
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(folder.path for folder in folders)).select(
            *self.schema.names
        )

    def _writer(self, df: DataFrame, clustered: bool) -> DataFrameWriter:
        self.folder.claim()
        output_df = df.select(*self.schema.names)
        if not clustered:
            # Rebalancing coalesces small partitions and splits large ones, so a skewed day is written by many tasks.
            output_df = output_df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        return output_df.write.partitionBy(*self.partition_by).option(
            "compression", "zstd"
        )

    def append(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Append rows to the table."""
        self._writer(df, clustered).mode("append").parquet(self.folder.path)

    def append_few(self, rows: Iterable[Sequence]) -> None:
        """Append a few control rows to an unpartitioned table as a single file, without running a Spark job."""
        buffer = io.BytesIO()
        pq.write_table(_to_arrow_table(rows, self.schema), buffer, compression="zstd")
        self.folder.claim().add_file(
            f"part-{uuid.uuid4().hex}.zstd.parquet", buffer.getvalue()
        )

    def replace_partitions(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = self._writer(df, clustered).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.folder.path)

    def empty_partition(self, partition_name: str) -> None:
        """Truncate an existing partition, which a dynamic partition overwrite cannot do."""
        empty_df = create_local_df(
            self.folder.spark, [], drop_fields(self.schema, *self.partition_by)
        )
        empty_df.write.mode("overwrite").parquet(
            (self.folder.claim() / partition_name).path, compression="zstd"
        )

    @property
    def _rewrite_note(self) -> HadoopFolder:
        return self.folder / "_rewrite.json"

    def rewrite_partitions(self, df: DataFrame) -> None:
        """Crash-safe ``replace_partitions``, for partitions that a rerun could not restore after a failed overwrite.

        Swapping partition folders is not atomic, so the rows are staged first and the staging path is recorded in a
        marker file. After an interruption, ``finish_rewrite`` completes the overwrite from the staged data.
        """
        scratch_dir = ScratchDirectory(self.folder.spark, "rewrite")
        staged_df = scratch_dir.keep(
            df.select(*self.schema.names), "rows", ZSTD_WRITE_OPTIONS
        )
        self.folder.claim()
        self._rewrite_note.write_json({"staged_at": scratch_dir.path("rows")})
        self.replace_partitions(staged_df)
        self._rewrite_note.write_json({})
        scratch_dir.discard()

    def finish_rewrite(self) -> None:
        """Complete an interrupted rewrite, if any. Writers call this before reading the table."""
        if staging_path := self._rewrite_note.read_json().get("staged_at"):
            self.replace_partitions(
                self.folder.spark.read.schema(self.schema).parquet(staging_path)
            )
            self._rewrite_note.write_json({})

    def upsert(self, df: DataFrame, merge_fn: MergeFn) -> list:
        """Merge rows into their partitions and return the affected partition values."""
        self.finish_rewrite()
        (partition_col,) = self.partition_by
        partition_values = [
            row[partition_col] for row in df.select(partition_col).distinct().collect()
        ]
        existing_names = set(self.folder.subfolders())
        folders_to_merge = [
            self.folder / name
            for value in partition_values
            if (name := f"{partition_col}={value}") in existing_names
        ]
        if partition_values:
            write_fn = (
                self.rewrite_partitions if folders_to_merge else self.replace_partitions
            )
            write_fn(
                merge_fn(
                    self._read_folders(folders_to_merge), df.select(*self.schema.names)
                )
            )
        return partition_values


@dataclass(frozen=True)
class DayPartitionedTable(ParquetTable):
    """A Parquet table partitioned by ``local_day``."""

    partition_by: tuple[str, ...] = ("local_day",)

    def day_folder(self, day: date) -> HadoopFolder:
        """Return the partition folder for ``day``."""
        return self.folder / f"local_day={day.isoformat()}"

    def days(self) -> list[date]:
        """List the days that have a partition, ignoring folders not named ``local_day=YYYY-MM-DD``."""
        partition_days = []
        for name in self.folder.subfolders():
            try:
                day = date.fromisoformat(name.removeprefix("local_day="))
            except ValueError:
                continue
            if self.day_folder(day) == self.folder / name:
                partition_days.append(day)
        return partition_days

    def read(self) -> DataFrame:
        """Read all day partitions."""
        return self._read_folders([self.day_folder(day) for day in self.days()])

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for ``days`` without listing the files of other partitions."""
        folders = (self.day_folder(day) for day in sorted(set(days)))
        return self._read_folders([folder for folder in folders if folder.exists()])

    def write_empty_days(self, days: Iterable[date]) -> None:
        """Truncate the existing partitions for ``days``."""
        for day in sorted(set(days) & set(self.days())):
            self.empty_partition(f"local_day={day.isoformat()}")
