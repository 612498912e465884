"""A stored table with the current state of every session, kept up to date by upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowloom.operators.sessions import current_sessions
from flowloom.schemas import USER_SESSIONS
from flowloom.sources.change_log import ChangeLog
from flowloom.sources.files import HadoopFolder, DeleteFn


class SessionTable:
    """The session table under ``root``. Each upsert writes a delta, and every ``merge_every`` deltas are compacted.

    ``merge_every`` must not change over the table's lifetime. Folders obsoleted by compaction are passed to ``remove``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge_every: int = 16,
        remove: DeleteFn | None = None,
    ) -> None:
        self._log = ChangeLog(
            HadoopFolder(spark, root) / "sessions",
            USER_SESSIONS,
            current_sessions,
            merge_every,
            remove,
        )
        self._finished_loads = HadoopFolder(spark, root) / "loads"

    def read(self) -> DataFrame:
        """Return the current state, one row per session."""
        return self._log.read()

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert a load of session states. Loads may arrive out of order and more than once."""
        load_id = self._finished_loads.entries()
        self._log.put(
            current_sessions(updates_df.select(*USER_SESSIONS.names)), load_id
        )
        (self._finished_loads / str(load_id)).create()
