"""Append-only audit logs for table writes and pipeline stage outcomes."""

import json
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.storage.filesystem import Folder, escape_glob


class Journal:
    """A folder of single-line JSON records with sequential ``version`` numbers starting at 0."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def append(self, **fields: Any) -> int:
        """Append a record and return its version. If two writers race for a version, one fails."""
        version = self._folder.entry_count()
        record = json.dumps({"version": version, **fields}, default=datetime.isoformat)
        self._folder.create(_record_file_name(version), record + "\n")
        return version

    def latest(self) -> dict[str, Any]:
        """Return the latest record, or an empty dict if there is none or a crash truncated it."""
        count = self._folder.entry_count()
        if not count:
            return {}
        try:
            return json.loads(self._folder.first_line(_record_file_name(count - 1)))
        except json.JSONDecodeError:
            return {}


def read_journals(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all journals under ``path``, skipping incomplete records."""
    paths = [escape_glob(path)] if Folder(spark, path).exists() else []
    records_df = spark.read.schema(schema).json(paths, recursiveFileLookup=True)
    return records_df.filter(F.col("version").isNotNull())


def _record_file_name(version: int) -> str:
    return f"{version:010d}.json"
