"""Column names, table schemas and sentinel values shared by all layers."""

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
# Point-of-sale timestamps are wall-clock times, so no result depends on the session time zone.
TIMESTAMP_NTZ = TimestampNTZType()

# Placeholders for a missing customer ID and description, and the prefix of cancelled invoices.
ANONYMOUS_CUSTOMER_ID = -1
NO_DESCRIPTION = "NO DESCRIPTION"
CANCELLATION_PREFIX = "C"


def build_schema(types: dict[str, DataType]) -> StructType:
    """Build a flat schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def with_column(schema: StructType, name: str, data_type: DataType) -> StructType:
    """Copy ``schema`` and append a column, which reads as null from files that lack it."""
    return StructType([*schema, StructField(name, data_type)])


# The standard header of a source CSV file, with the declared type of each column.
LANDING_TYPES = {
    "Invoice": TEXT,
    "StockCode": TEXT,
    "Description": TEXT,
    "Quantity": INT,
    "InvoiceDate": TIMESTAMP_NTZ,
    "Price": DOUBLE,
    "Customer ID": DOUBLE,
    "Country": TEXT,
}
BUSINESS_TYPES = {
    "invoice": TEXT,
    "stockcode": TEXT,
    "description": TEXT,
    "quantity": INT,
    "invoicedate": TIMESTAMP_NTZ,
    "price": DOUBLE,
    "customer_id": DOUBLE,
    "country": TEXT,
}
LINEAGE_TYPES = {
    "_ingestion_timestamp": TIMESTAMP_NTZ,
    "_source_file": TEXT,
    "_ingestion_date": DATE,
}
DERIVED_TYPES = {
    "line_total": DOUBLE,
    "invoice_year": INT,
    "invoice_month": INT,
    "invoice_day": INT,
    "invoice_hour": INT,
    "day_of_week": INT,
    "is_cancelled": BOOLEAN,
}

BUSINESS_COLUMNS = tuple(BUSINESS_TYPES)
LINEAGE_COLUMNS = tuple(LINEAGE_TYPES)
MONTH_COLUMNS = ("invoice_year", "invoice_month")

LANDING_SCHEMA = build_schema(LANDING_TYPES)
BRONZE_SCHEMA = build_schema(LANDING_TYPES | LINEAGE_TYPES)
SILVER_SCHEMA = build_schema(
    BUSINESS_TYPES
    | {"customer_id": INT}
    | LINEAGE_TYPES
    | DERIVED_TYPES
    | {"_silver_timestamp": TIMESTAMP_NTZ}
)


class ColumnMapping(NamedTuple):
    """Maps the column ``source`` to the column ``target`` of type ``data_type``."""

    source: str
    target: str
    data_type: DataType


# Target names and types of the landing columns in the direct copy.
COPY_MAPPING = (
    ColumnMapping("Invoice", "invoice", TEXT),
    ColumnMapping("StockCode", "stock_code", TEXT),
    ColumnMapping("Description", "description", TEXT),
    ColumnMapping("Quantity", "quantity", INT),
    ColumnMapping("InvoiceDate", "invoice_date", TIMESTAMP_NTZ),
    ColumnMapping("Price", "price", DOUBLE),
    ColumnMapping("Customer ID", "customer_id", DOUBLE),
    ColumnMapping("Country", "country", TEXT),
)
# The two columns whose names differ between the direct copy and silver.
COPY_COLUMN_RENAMES = {"stock_code": "stockcode", "invoice_date": "invoicedate"}
