"""Track which version of each landing file has been loaded into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schema import BIGINT, with_column
from tillhouse.sources.files import LISTING_SCHEMA
from tillhouse.storage.filesystem import Folder
from tillhouse.storage.table import Table
from tillhouse.storage.workspace import materialize

NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"


class LoadedFiles:
    """A table at ``path`` with the name, size and modification time of every loaded file."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(
            spark, "files", path, with_column(LISTING_SCHEMA, "version", BIGINT)
        )

    def compare(self, listing: DataFrame) -> DataFrame:
        """Add each listed file's ``state``: new, changed or unchanged."""
        if not self._table.exists():
            return listing.withColumn("state", F.lit(NEW))
        latest = F.max(F.struct("version", "size_bytes", "modified_at")).alias("loaded")
        loaded = self._table.read().groupBy("file_name").agg(latest)
        is_unchanged = F.expr(
            "loaded.size_bytes = size_bytes AND loaded.modified_at = modified_at"
        )
        state = (
            F.when(F.col("loaded").isNull(), NEW)
            .when(is_unchanged, UNCHANGED)
            .otherwise(CHANGED)
        )
        compared = listing.join(loaded, "file_name", "left").withColumn("state", state)
        return materialize(compared.drop("loaded"))

    def record(self, listing: DataFrame) -> None:
        """Record the listed files as loaded."""
        # Every call appends to the table's folder, so its entry count increases monotonically.
        version = Folder(self._table.spark, self._table.path).entry_count()
        self._table.append(
            listing.withColumn("version", F.lit(version).cast(BIGINT)).coalesce(1)
        )
