"""Job run logging, persisted to the warehouse."""

import logging
from datetime import UTC, datetime
from typing import Self

from ledgerflow.operators.frames import create_literal_df
from ledgerflow.sources.tables import RUN_LOG
from ledgerflow.sources.warehouse import Warehouse


class RunLog:
    """Context manager that logs messages immediately and appends them to ``RUN_LOG`` on exit."""

    def __init__(self, warehouse: Warehouse, job: str) -> None:
        self._warehouse = warehouse
        self._job = job
        self._entries: list[tuple] = []

    def __enter__(self) -> Self:
        self.note("started")
        return self

    def __exit__(
        self, _exc_type: object, error: BaseException | None, _traceback: object
    ) -> None:
        if error is None:
            self.note("finished")
        else:
            self.note(f"stopped by {error!r}", logging.ERROR)
        entries = create_literal_df(
            self._warehouse.spark, self._entries, RUN_LOG.schema
        )
        self._warehouse.append(RUN_LOG, entries.coalesce(1))

    def note(self, message: str, level: int = logging.INFO) -> None:
        """Log a message and buffer it for the run log table."""
        logging.getLogger(__name__).log(level, "%s: %s", self._job, message)
        self._entries.append(
            (datetime.now(UTC), self._job, logging.getLevelName(level), message)
        )
