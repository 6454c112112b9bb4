"""The layout of the lake's tables under a root directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.marts.definitions import MARTS, Mart
from tillhouse.quality import quarantine
from tillhouse.quality.layers import LayerTable, layer_summary
from tillhouse.schema import BRONZE_SCHEMA, MONTH_COLUMNS, SILVER_SCHEMA
from tillhouse.storage.catalog import register_tables, register_views
from tillhouse.storage.filesystem import join_path
from tillhouse.storage.history import TableHistory
from tillhouse.storage.table import Table, TableError
from tillhouse.storage.workspace import new_scratch_path

# View names that analysts use to query the line item tables; mart views use the mart's name.
BRONZE_VIEW = "bronze_online_retail"
SILVER_VIEW = "silver_online_retail"
# The line item tables make up nearly all write volume, and maintenance jobs rewrite them often.
_LINES_CODEC = "zstd"


@dataclass(frozen=True)
class Lake:
    """The tables stored as ``<layer>/<folder>`` under ``root``, any URI that Spark can write to.

    ``layer_folders`` overrides layer locations, such as ``{"gold": "s3a://reports/retail"}``.
    ``bronze_in_use`` is ``"bronze"`` or ``"arrivals"``, and is needed only if the lake has both.
    With ``in_place``, overwrites keep no backup of the previous data.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    layer_folders: Mapping[str, str] = field(default_factory=dict)
    bronze_in_use: str | None = None
    in_place: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def path(self, *parts: str) -> str:
        """Resolve a lake-relative path to a full path."""
        layer, *subpath = "/".join(parts).split("/")
        return join_path(
            self.layer_folders.get(layer) or join_path(self.root, layer), *subpath
        )

    @property
    def history(self) -> TableHistory:
        """The log of all writes to the lake's tables."""
        return TableHistory(self.spark, self.path("history"))

    def table(
        self,
        name: str,
        folder: str,
        schema: StructType | None,
        partition_by: tuple[str, ...] = (),
    ) -> Table:
        """Return a table in ``folder`` whose writes are logged to the history under ``name``."""
        layout = (self.path(folder), schema, partition_by, self.format)
        return Table(
            self.spark, name, *layout, history=self.history, in_place=self.in_place
        )

    @property
    def bronze(self) -> Table:
        """The raw line items with lineage columns, partitioned by ingestion date."""
        table = self.table(
            "bronze", "bronze/lines", BRONZE_SCHEMA, ("_ingestion_date",)
        )
        return replace(table, compression=_LINES_CODEC)

    @property
    def arrivals(self) -> Table:
        """The bronze sink for the file stream, in a directory that batch jobs never write to."""
        return self.table(
            "arrivals", "bronze/arrivals", BRONZE_SCHEMA, ("_ingestion_date",)
        )

    @property
    def silver(self) -> Table:
        """The cleaned line items, partitioned by sale month. Sorting by time cuts storage 25%."""
        table = self.table("silver", "silver/lines", SILVER_SCHEMA, MONTH_COLUMNS)
        return replace(
            table, sort_by=("invoicedate", "invoice"), compression=_LINES_CODEC
        )

    @property
    def copied(self) -> Table:
        """The bronze table written by the direct copy; its schema follows the column mapping."""
        return self.table("copied", "bronze/copied", None)

    @property
    def accepted_lines(self) -> Table:
        """The well-formed landing rows, parsed into typed columns."""
        return self.table(
            "accepted_lines", "bronze/accepted", quarantine.ACCEPTED_SCHEMA
        )

    @property
    def malformed_lines(self) -> Table:
        """The quarantined landing rows that do not match the declared schema, as raw text."""
        return self.table(
            "malformed_lines", "quarantine/malformed", quarantine.MALFORMED_SCHEMA
        )

    @property
    def invalid_lines(self) -> Table:
        """The quarantined bronze rows that fail the validity filter."""
        return self.table(
            "invalid_lines", "quarantine/invalid", quarantine.INVALID_SCHEMA
        )

    def mart(self, mart: Mart) -> Table:
        """Return the unpartitioned gold table for ``mart``."""
        return self.table(mart.name, f"gold/{mart.name}", mart.schema)

    def loaded_bronze(self) -> Table:
        """Return the active bronze table. Raises if ambiguous, as guessing would ignore rows."""
        if self.bronze_in_use:
            return {"bronze": self.bronze, "arrivals": self.arrivals}[
                self.bronze_in_use
            ]
        if not self.arrivals.exists():
            return self.bronze
        if self.bronze.exists():
            raise TableError(
                "The lake has both 'bronze' and 'arrivals'; name the bronze in use"
            )
        return self.arrivals

    def stream_state(self, table: Table) -> str:
        """Return the state directory of the stream that writes to ``table``."""
        return self.path("streams", table.name)

    def gold_layer(self) -> list[LayerTable]:
        """Return the marts as entries for a layer summary."""
        return [
            LayerTable("gold", self.mart(mart), mart.revenue_column) for mart in MARTS
        ]

    def summary(self, bronze: Table | None = None) -> DataFrame:
        """Summarise each layer's shape, revenue, format and path; ``bronze`` may be external."""
        line_tables = [
            LayerTable("bronze", bronze or self.loaded_bronze(), None),
            LayerTable("silver", self.silver, "line_total"),
        ]
        return layer_summary([*line_tables, *self.gold_layer()])

    def register_views(self) -> None:
        """Register bronze, silver and the marts as temp views in this session."""
        tables = {BRONZE_VIEW: self.loaded_bronze(), SILVER_VIEW: self.silver}
        tables |= {mart.name: self.mart(mart) for mart in MARTS}
        register_views({name: table.read() for name, table in tables.items()})

    def register_tables(self, database: str, location: str | None = None) -> list[str]:
        """Register bronze, silver and ``gold_<mart>`` as external tables; return their names."""
        tables = {"bronze": self.loaded_bronze(), "silver": self.silver}
        tables |= {f"gold_{mart.name}": self.mart(mart) for mart in MARTS}
        register_tables(self.spark, database, tables, location)
        return list(tables)
