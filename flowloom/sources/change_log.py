"""A merge-on-read keyed table. Upserts append only the changed rows, so their cost scales with the update size.

Each batch is a partition of one Parquet table, and reads merge the partitions into the current row per key. Periodic
compaction writes a batch together with all current rows, after which earlier partitions are no longer read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowloom.schemas import LONG, make_schema
from flowloom.sources.files import HadoopFolder, DeleteFn
from flowloom.sources.tables import ParquetTable


def make_latest_reducer(
    version_col: str, *key_cols: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a reducer that keeps the row with the highest ``version_col`` for each key."""
    return (
        lambda df: df.groupBy(*key_cols)
        .agg(F.max_by(F.struct("*"), version_col).alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class ChangeLog:
    """A change log with periodic compaction. ``current`` must reduce to one row per key, tolerating duplicate and stale rows.

    Do not change ``compact_every`` for an existing table. Partitions made obsolete by compaction are passed to
    ``remove`` if it is set, and are retained otherwise.
    """

    folder: HadoopFolder
    schema: StructType
    current: Callable[[DataFrame], DataFrame]
    compact_every: int = 16
    remove: DeleteFn | None = None

    def __post_init__(self) -> None:
        if (self.folder / "level-0").exists():
            raise ValueError(
                f"{self.folder.path} holds rows in levels, which would not be read; rebuild it elsewhere"
            )

    @property
    def _table(self) -> ParquetTable:
        return ParquetTable(
            self.folder / "changes", make_schema(self.schema, batch=LONG), ("batch",)
        )

    def _batches(self) -> list[int]:
        return [
            int(name.removeprefix("batch="))
            for name in self._table.folder.subfolders()
            if name[0] not in "._"
        ]

    def _compacts(self, batch_id: int) -> bool:
        return (batch_id + 1) % self.compact_every == 0

    def _first_needed(self, end_batch_id: int) -> int:
        return max(
            (
                batch_id
                for batch_id in self._batches()
                if batch_id < end_batch_id and self._compacts(batch_id)
            ),
            default=0,
        )

    def _rows_before(self, end_batch_id: int) -> DataFrame:
        return (
            self._table.read()
            .filter(
                F.col("batch").between(
                    self._first_needed(end_batch_id), end_batch_id - 1
                )
            )
            .drop("batch")
        )

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df`` as batch ``batch_id``. Ids must be consecutive from 0; retry an interrupted batch with the same id."""
        if self._compacts(batch_id):
            df = self.current(
                self._rows_before(batch_id).unionByName(df.select(*self.schema.names))
            )
        self._table.replace_partitions(df.withColumn("batch", F.lit(batch_id)))
        if self.remove:
            # A compaction may be retried, so retain its input partitions until the next batch.
            min_retained_id = self._first_needed(batch_id)
            for stored_id in self._batches():
                if stored_id < min_retained_id:
                    self.remove((self._table.folder / f"batch={stored_id}").path)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.current(self._rows_before(max(self._batches(), default=0) + 1))
