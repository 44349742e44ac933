"""A persistent log of job runs for alerting and scheduling systems."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cdcflow.sources.folders import Folder

logger = logging.getLogger(__name__)

RUN_SCHEMA = (
    "run_no int, job string, status string, step string, error string, started_at timestamp, ended_at timestamp, "
    "figures map<string, bigint>"
)


class Run:
    """An in-progress job run that tracks its current step."""

    def __init__(self, job: str):
        self.job = job
        self.current_step: str | None = None

    def step(self, name: str) -> None:
        logger.info("%s: %s", self.job, name)
        self.current_step = name


class RunLog:
    """A log with one JSON file per finished run: its status, last step, error and ``collect_metrics`` output."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        collect_metrics: Callable[[], dict[str, int]] = dict,
    ):
        self.spark = spark
        self.measure = collect_metrics
        self.folder = Folder(spark, root)

    @contextmanager
    def record(self, job: str) -> Iterator[Run]:
        """Record the outcome of the ``with`` block. Exceptions are recorded and re-raised, so the run still fails."""
        run = Run(job)
        started_at = datetime.now(timezone.utc)
        try:
            yield run
        except BaseException as error:
            self._write(run, started_at, "FAILED", f"{type(error).__name__}: {error}")
            raise
        self._write(run, started_at, "SUCCEEDED", None)

    def _write(
        self, run: Run, started_at: datetime, status: str, error: str | None
    ) -> None:
        entry = {
            "run_no": len(self.folder.names()) + 1,
            "job": run.job,
            "status": status,
            "step": run.current_step,
            "error": error,
            "started_at": started_at.isoformat(),
            "ended_at": datetime.now(timezone.utc).isoformat(),
            "figures": self.measure(),
        }
        self.folder.create_text(
            f"{started_at:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}.json",
            json.dumps(entry),
        )
        logger.log(
            logging.ERROR if error else logging.INFO,
            "%s %s at step %s",
            run.job,
            status,
            run.current_step,
        )

    def last(self) -> dict | None:
        names = self.folder.names()
        return json.loads(self.folder.read_text(names[-1])) if names else None

    def read(self) -> DataFrame:
        return self.spark.read.schema(RUN_SCHEMA).json(self.folder.make())
