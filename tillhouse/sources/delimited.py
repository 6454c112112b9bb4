"""CSV readers. Records are single-line, so Spark can split a large file across tasks."""

import csv
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions import column
from tillhouse.functions.parsing import parse_field
from tillhouse.schema import LANDING_SCHEMA, TEXT, build_schema

Paths = str | list[str]


@dataclass(frozen=True)
class Dialect:
    """The delimiter, quote and escape characters of a CSV source."""

    sep: str = ","
    quote: str = '"'
    escape: str = "\\"

    def options(self) -> dict[str, str]:
        """Return the dialect as Spark CSV reader options."""
        return asdict(self)

    def split_header(self, header: str) -> list[str]:
        """Parse a header line into column names."""
        escape = None if self.escape == self.quote else self.escape
        reader = csv.reader(
            [header], delimiter=self.sep, quotechar=self.quote, escapechar=escape
        )
        return next(reader)


STANDARD_DIALECT = Dialect()


def text_schema(names: Sequence[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return build_schema(dict.fromkeys(names, TEXT))


def apply_types(
    df: DataFrame, schema: StructType = LANDING_SCHEMA, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse string columns into the types in ``schema``. Unparsable values become null."""
    non_string_fields = [field for field in schema if field.dataType != TEXT]
    return df.withColumns(
        {
            f.name: parse_field(column(f.name), f.dataType, time_formats)
            for f in non_string_fields
        }
    )


def read_csv_typed(
    spark: SparkSession,
    paths: Paths,
    schema: StructType = LANDING_SCHEMA,
    dialect: Dialect = STANDARD_DIALECT,
) -> DataFrame:
    """Read CSV files with an explicit schema in a single pass. Codes keep their leading zeros."""
    raw_df = spark.read.csv(
        paths, text_schema(schema.names), header=True, **dialect.options()
    )
    return apply_types(raw_df, schema)


def read_csv_inferred(
    spark: SparkSession, paths: Paths, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Read CSV files with a header and schema inference, which costs an extra pass.

    Intended for exploring unknown files: a column of all-digit codes is inferred as numeric.
    """
    return spark.read.csv(paths, header=True, inferSchema=True, **dialect.options())
