"""Run log: one row per run of a load, mart or export step.

Events are appended to the ``etl_log`` table outside the step's own write, so a failed write
still leaves its ``FAILED`` row: a start event (``IN PROGRESS``) and an end event
(``COMPLETED`` with the row count, or ``FAILED`` with the message). ``runs`` folds the events
into one row per run, the latest event winning.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.schemas import ETL_LOG
from bankmart.sources.store import TableStore

IN_PROGRESS, COMPLETED, FAILED = "IN PROGRESS", "COMPLETED", "FAILED"
SKIPPED = "SKIPPED"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class Run:
    def __init__(self, log_id: str, table_name: str, start: dt.datetime):
        self.log_id, self.table_name, self.start = log_id, table_name, start
        self.rows = 0


class RunLog:
    def __init__(self, store: TableStore, table: str = "etl_log"):
        self.store, self.table = store, table
        store.declare(ETL_LOG, table)

    def _event(self, run: Run, status: str, end: dt.datetime | None, error: str | None) -> None:
        row = [(run.log_id, run.table_name, run.start, end, status, int(run.rows), error,
                _now())]
        df = self.store.spark.createDataFrame(row, ETL_LOG.schema)
        self.store.append(self.table, df, checked=False)

    @contextmanager
    def run(self, table_name: str, single_event: bool = False):
        """Logs a step. Set ``run.rows`` inside the block; an exception is logged as ``FAILED``
        with its message and raised again. ``single_event`` logs only the final row, with no
        end time, as export and import steps do."""
        r = Run(uuid.uuid4().hex, table_name, _now())
        if not single_event:
            self._event(r, IN_PROGRESS, None, None)
        try:
            yield r
        except Exception as e:
            self._event(r, FAILED, _now(), str(e))
            raise
        self._event(r, COMPLETED, None if single_event else _now(), None)

    def skipped(self, table_name: str, reason: str) -> None:
        """Logs a step that had nothing to work on."""
        self._event(Run(uuid.uuid4().hex, table_name, _now()), SKIPPED, _now(), reason)

    def events(self) -> DataFrame:
        return self.store.read(self.table)

    def runs(self) -> DataFrame:
        """One row per run: its latest event."""
        cols = [c for c in ETL_LOG.names if c != "log_id"]
        return (self.events().groupBy("log_id")
                .agg(F.max_by(F.struct(*cols), "event_time").alias("_e"))
                .select("log_id", *[F.col(f"_e.{c}").alias(c) for c in cols if c != "event_time"]))
