"""Quarantine the rows that ingestion and cleaning would drop, each with a rejection reason."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import column
from tillhouse.functions.lines import invalid_reason
from tillhouse.functions.names import normalize_name
from tillhouse.functions.parsing import parse_field
from tillhouse.operators.cleaning import conform_bronze
from tillhouse.schema import (
    BUSINESS_TYPES,
    LANDING_TYPES,
    LINEAGE_TYPES,
    TEXT,
    build_schema,
)
from tillhouse.sources.delimited import text_schema
from tillhouse.sources.landing import SourceFiles, LoadOptions
from tillhouse.storage.table import Table, Write
from tillhouse.storage.workspace import materialize, release

INVALID_SCHEMA = build_schema(BUSINESS_TYPES | LINEAGE_TYPES | {"reason": TEXT})
MALFORMED_SCHEMA = build_schema({"file_name": TEXT, "line_text": TEXT, "reason": TEXT})
ACCEPTED_SCHEMA = build_schema(LANDING_TYPES | {"file_name": TEXT})
SCREENED_SCHEMA = build_schema(
    LANDING_TYPES | dict.fromkeys(MALFORMED_SCHEMA.names, TEXT)
)


@dataclass(frozen=True)
class Screening:
    """Counts of accepted and quarantined landing lines."""

    accepted_lines: int
    malformed_lines: int


def invalid_lines(bronze: DataFrame) -> DataFrame:
    """Return exactly the rows that the validity filter drops, unchanged, with a ``reason``."""
    return (
        conform_bronze(bronze)
        .withColumn("reason", invalid_reason())
        .filter("reason IS NOT NULL")
    )


def quarantine_invalid_lines(
    bronze: DataFrame, quarantine: Table, run_time: datetime | None = None
) -> Write:
    """Overwrite ``quarantine`` with the invalid bronze lines, for auditing returns and errors."""
    return quarantine.overwrite(invalid_lines(bronze).hint("rebalance"), run_time)


def read_raw_lines(sources: SourceFiles) -> DataFrame:
    """Read ``file_name`` and raw ``line_text`` for every non-blank line of the loadable files."""
    lines = sources.files.raw_lines(sources.options.header)
    return lines.select(F.col("_source_file").alias("file_name"), "line_text")


def parse_and_validate_lines(
    lines: DataFrame, options: LoadOptions = LoadOptions()
) -> DataFrame:
    """Parse each ``line_text`` into typed columns, adding a ``reason`` if it is malformed.

    The reason is ``field_count``, or else the name of the first column that fails to parse.
    Empty fields are allowed. For well-formed lines, ``reason`` and ``line_text`` are both null.
    """
    # Spark populates the corrupt record column when a line has too few or too many fields.
    schema_ddl = text_schema([*LANDING_TYPES, "_misfit"]).toDDL()
    csv_options = options.dialect.options() | {"columnNameOfCorruptRecord": "_misfit"}
    # Wrap from_csv in a generator so that filtering on the reason cannot re-parse the line.
    parsed = F.inline(F.array(F.from_csv("line_text", schema_ddl, csv_options)))
    fields = lines.select("file_name", "line_text", parsed)

    reason = F.when(F.col("_misfit").isNotNull(), "field_count")
    typed_columns = {}
    for name, data_type in LANDING_TYPES.items():
        if data_type != TEXT:
            typed_columns[name] = parse_field(
                column(name), data_type, options.time_formats
            )
            parse_failed = column(name).isNotNull() & typed_columns[name].isNull()
            reason = reason.when(parse_failed, normalize_name(name))
    validated = fields.withColumns({**typed_columns, "reason": reason}).drop("_misfit")
    return validated.withColumn(
        "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
    )


def quarantine_malformed_lines(
    sources: SourceFiles,
    accepted: Table,
    quarantine: Table,
    run_time: datetime | None = None,
) -> Screening:
    """Overwrite ``accepted`` with the well-formed lines, and ``quarantine`` with the rest."""
    lines = materialize(
        parse_and_validate_lines(read_raw_lines(sources), sources.options)
    )
    accepted_result = accepted.overwrite(lines.filter("reason IS NULL"), run_time)
    quarantine_result = quarantine.overwrite(select_malformed(lines), run_time)
    release(lines)
    return Screening(accepted_result.rows, quarantine_result.rows)


def select_malformed(validated: DataFrame) -> DataFrame:
    """Return the malformed lines of ``validated`` in the quarantine table's schema."""
    return (
        validated.filter("reason IS NOT NULL")
        .select(*MALFORMED_SCHEMA.names)
        .hint("rebalance")
    )
