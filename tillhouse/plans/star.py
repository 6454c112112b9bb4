"""Sales star schema for BI tools: a fact table and four dimensions with stable surrogate keys."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.marts.days import add_calendar
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.ordering import add_running_totals
from tillhouse.parallel import run_concurrently
from tillhouse.plans.lake import Lake
from tillhouse.schema import BIGINT, DATE, DOUBLE, INT, TEXT, build_schema
from tillhouse.storage.catalog import register_views
from tillhouse.storage.table import Table, TableError, Write

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dimension:
    """A dimension's natural key (``member``) and the ``attributes`` that ``describe`` derives."""

    name: str
    member: dict[str, DataType]
    attributes: dict[str, DataType] = field(default_factory=dict)
    describe: Callable[[DataFrame], DataFrame] = lambda members: members

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.name}_key"

    def table(self, lake: Lake) -> Table:
        """Return the dimension table, with one row per natural key. Null is a valid key value."""
        schema = build_schema({self.key: BIGINT} | self.member | self.attributes)
        return lake.table(f"dim_{self.name}", f"gold/star/dim_{self.name}", schema)


DIMENSIONS = (
    Dimension("product", {"stockcode": TEXT, "description": TEXT}),
    Dimension("customer", {"customer_id": INT}),
    Dimension("country", {"country": TEXT}),
    Dimension(
        "date",
        {"date": DATE},
        {"day_of_week": INT, "day_name": TEXT, "month": INT, "year": INT},
        add_calendar,
    ),
)
KEYS = [dimension.key for dimension in DIMENSIONS]
MEASURES = {"quantity": INT, "price": DOUBLE, "line_total": DOUBLE}


def fact_table(lake: Lake) -> Table:
    """Return the fact table, with one row per sale, partitioned by load number."""
    types = (
        dict.fromkeys(KEYS, BIGINT)
        | {"invoice": TEXT}
        | MEASURES
        | {"load_number": INT}
    )
    return lake.table(
        "fact_sales", "gold/star/fact_sales", build_schema(types), ("load_number",)
    )


def load_star(
    sales: DataFrame, lake: Lake, load_number: int, run_time: datetime
) -> Write:
    """Load ``sales`` as one fact partition, verify referential integrity, and register the views.

    New dimension members get the next surrogate keys; existing keys never change. A rerun overwrites
    its own partition, so loads are idempotent. ``sales`` is read once per table, so materialize it.
    """
    dated_sales = sales.withColumn("date", F.to_date("invoicedate"))
    facts = fact_table(lake)
    run_concurrently(
        lake.spark,
        lambda d: _insert_new_members(d, dated_sales, lake, run_time),
        DIMENSIONS,
    )

    def add_surrogate_key(df: DataFrame, dimension: Dimension) -> DataFrame:
        members = dimension.table(lake).read().select(dimension.key, *dimension.member)
        return join_null_safe(df, members, list(dimension.member), "left")

    fact_rows = reduce(add_surrogate_key, DIMENSIONS, dated_sales).withColumn(
        "load_number", F.lit(load_number)
    )
    partitions = [f"load_number={load_number}"]
    result = facts.replace_partitions(
        fact_rows.select(*facts.schema.names), partitions, run_time
    )
    loaded_facts = facts.read_partitions(partitions)
    run_concurrently(
        lake.spark,
        lambda dimension: _verify_referential_integrity(dimension, loaded_facts, lake),
        DIMENSIONS,
    )

    tables = [facts, *(dimension.table(lake) for dimension in DIMENSIONS)]
    register_views({table.name: table.read() for table in tables})
    log.info("Loaded %d facts into %s", result.rows, facts.path)
    return result


def read_star(lake: Lake) -> DataFrame:
    """Return the facts joined to all dimensions, with both surrogate and natural keys."""
    df = fact_table(lake).read()
    for dimension in DIMENSIONS:
        df = df.join(dimension.table(lake).read(), dimension.key)
    natural_keys = [name for dimension in DIMENSIONS for name in dimension.member]
    return df.select(*KEYS, "invoice", *natural_keys, *MEASURES)


def _insert_new_members(
    dimension: Dimension, sales: DataFrame, lake: Lake, run_time: datetime
) -> None:
    table = dimension.table(lake)
    natural_key = list(dimension.member)
    existing = table.read()
    max_key = existing.agg(F.max(dimension.key)).first()[0] or 0
    new_members = join_null_safe(
        sales.select(*natural_key).distinct(), existing, natural_key, "left_anti"
    )
    numbered = add_running_totals(
        new_members.withColumn("_one", F.lit(1)), natural_key, "_one"
    )
    dimension_rows = numbered.withColumn(dimension.key, F.col("position") + max_key)
    table.append(dimension.describe(dimension_rows), run_time)


def _verify_referential_integrity(
    dimension: Dimension, facts: DataFrame, lake: Lake
) -> None:
    unique_keys = (
        dimension.table(lake).read().groupBy(dimension.key).count().filter("count = 1")
    )
    foreign_keys = facts.select(dimension.key).distinct()
    if not foreign_keys.join(unique_keys, dimension.key, "left_anti").isEmpty():
        raise TableError(f"Some facts do not find exactly one {dimension.name}")
