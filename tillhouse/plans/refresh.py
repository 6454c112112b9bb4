"""Resumable full refresh from the landing CSV files to the marts."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.marts.definitions import MARTS, Mart
from tillhouse.parallel import run_concurrently
from tillhouse.plans.bronze import build_bronze
from tillhouse.plans.gold import publish_mart
from tillhouse.plans.lake import Lake
from tillhouse.plans.silver import build_silver
from tillhouse.sources.landing import LoadOptions, NoSourceError
from tillhouse.storage.filesystem import Folder
from tillhouse.storage.journal import Journal, read_journals
from tillhouse.storage.table import Table

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = (
    "stage string, version bigint, run_time timestamp_ntz, status string, error string"
)
_RUN_LOG = "runs"


def refresh_all(
    landing: str,
    lake: Lake,
    run_time: datetime,
    resume: bool = False,
    max_retries: int = 1,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Overwrite bronze, silver and the marts, then read them back and return a summary.

    Each stage reads the table written by the previous stage. A failed stage is retried up to
    ``max_retries`` times, after which its error is raised and downstream stages do not run.
    With ``resume``, stages completed by an earlier attempt with the same ``run_time`` are
    skipped. A failed overwrite leaves the table's rows unchanged. If no file is loadable, no table
    changes and the run fails with ``NoSourceError`` and the status ``no_source``.
    """
    lake = replace(lake, bronze_in_use=lake.bronze.name)
    run = _Run(lake, run_time, resume, max_retries)
    bronze = lake.bronze
    try:
        source_id = f"delivery for {run_time.isoformat()}"
        bronze_id = run.stage(
            bronze, source_id, lambda: build_bronze(landing, bronze, run_time, options)
        )
        _build_downstream_layers(run, bronze, bronze_id)
    except Exception as error:
        run.note("refresh", _error_status(error), error=repr(error))
        raise
    run.note("refresh", "succeeded")
    if resume:
        lake.register_views()
    return lake.summary()


def rebuild_stale_layers(
    lake: Lake,
    bronze: Table,
    version: str,
    run_time: datetime,
    across_files: bool = False,
) -> None:
    """Rebuild silver and the marts, skipping intact tables built from this bronze ``version``."""
    run = _Run(lake, run_time, resume=True, retries=0)
    _build_downstream_layers(run, bronze, f"{bronze.name} {version}", across_files)


def read_run_log(lake: Lake) -> DataFrame:
    """Return the run log entries for each stage and for the overall ``refresh``, oldest first."""
    entries = read_journals(lake.spark, lake.path(_RUN_LOG), RUN_LOG_SCHEMA)
    return entries.orderBy("stage", "version")


def _error_status(error: Exception) -> str:
    return "no_source" if isinstance(error, NoSourceError) else "failed"


def _build_downstream_layers(
    run: "_Run", bronze: Table, bronze_id: str, across_files: bool = False
) -> None:
    lake = run.lake
    run_time = run.run_time
    silver = run.lake.silver
    silver_id = run.stage(
        silver,
        bronze_id,
        lambda: build_silver(bronze.read(), silver, run_time, across_files),
    )
    lines = silver.read()

    def run_gold_stage(mart: Mart) -> None:
        run.stage(
            lake.mart(mart),
            silver_id,
            lambda: publish_mart(mart, lines, lake, run_time),
        )

    run_concurrently(lake.spark, run_gold_stage, MARTS)


@dataclass(frozen=True)
class _Run:
    """Runs the stages of one attempt and records their outcomes.

    Each completed table build gets an id, recorded in the run log with its input id and total file
    size. An empty marker file named after the id is written to the table directory. An overwrite
    removes the marker, so partial output is never treated as complete. A build is also invalidated
    if its input was rebuilt or its size changed without a recorded write.
    """

    lake: Lake
    run_time: datetime
    resume: bool
    retries: int

    def stage(self, table: Table, input_id: str, build_fn: Callable[[], object]) -> str:
        """Build ``table``, or reuse a completed build when resuming, and return the build id."""
        folder = Folder(self.lake.spark, table.path)
        reused_id = (
            self._completed(table.name, folder, input_id) if self.resume else None
        )
        build_id = reused_id or uuid.uuid4().hex
        if not reused_id:
            self._attempt(table.name, build_fn)
            folder.create(f"_build-{build_id}", "")
        status = "kept" if reused_id else "succeeded"
        state = {
            "size": folder.size_bytes(),
            "written": self.lake.history.version(table.name),
        }
        self.note(table.name, status, build=build_id, input=input_id, **state)
        return build_id

    def note(self, stage: str, status: str, **details: object) -> None:
        """Append a stage's status to the run log."""
        log.log(
            logging.WARNING if "error" in details else logging.INFO,
            "%s: %s",
            stage,
            status,
        )
        self._journal(stage).append(
            stage=stage, run_time=self.run_time, status=status, **details
        )

    def _journal(self, stage: str) -> Journal:
        return Journal(self.lake.spark, self.lake.path(_RUN_LOG, stage))

    def _completed(self, stage: str, folder: Folder, input_id: str) -> str | None:
        """Return the id of the latest build if it used this input and is still intact."""
        latest = self._journal(stage).latest()
        if latest.get("input") != input_id or not folder.exists(
            f"_build-{latest['build']}"
        ):
            return None
        version_changed = self.lake.history.version(stage) != latest.get("written")
        return (
            latest["build"]
            if version_changed or folder.size_bytes() == latest["size"]
            else None
        )

    def _attempt(self, stage: str, build_fn: Callable[[], object]) -> None:
        for retries_left in range(self.retries, -1, -1):
            try:
                build_fn()
                return
            except Exception as error:
                self.note(stage, _error_status(error), error=repr(error))
                if not retries_left or isinstance(error, NoSourceError):
                    raise
