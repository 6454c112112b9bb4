"""Erase customer IDs from a lake, keeping their line items in anonymised form."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import normalize_customer_id
from tillhouse.marts.definitions import (
    COUNTRY_MART,
    CUSTOMER_MART,
    DAILY_MART,
    MARTS,
    PRODUCT_MART,
)
from tillhouse.operators.cleaning import deduplicate_by_day
from tillhouse.operators.joins import MAX_BROADCAST_KEYS
from tillhouse.plans.gold import publish_marts
from tillhouse.plans.lake import Lake
from tillhouse.plans.upkeep_records import applied_changes, with_change_ids
from tillhouse.schema import ANONYMOUS_CUSTOMER_ID, BUSINESS_COLUMNS, LINEAGE_COLUMNS
from tillhouse.storage.filesystem import Folder
from tillhouse.storage.journal import Journal
from tillhouse.storage.table import Table, TableError
from tillhouse.storage.workspace import materialize

log = logging.getLogger(__name__)

# Customer count column for each mart that has no customer IDs.
_CUSTOMER_COUNT_COLUMNS = {
    COUNTRY_MART.name: "unique_customers",
    PRODUCT_MART.name: "unique_buyers",
    DAILY_MART.name: "unique_customers",
}


def erase_customers(
    lake: Lake, customers_df: DataFrame, run_time: datetime, across_files: bool = False
) -> DataFrame:
    """Remove each ``customer_id`` in ``customers_df`` from bronze, silver and the marts.

    Only the affected partitions are rewritten. Silver rows that become identical are deduplicated;
    ``across_files`` must match the setting silver was built with. The marts are rebuilt without a
    backup, and the erasure is verified afterwards. The job is idempotent, and rerunning it
    completes an interrupted run. Returns each table's row and customer counts before and after.

    Backups from earlier overwrites are logged in a warning and must be expired by their owner.
    """
    lake = replace(lake, in_place=True)
    bronze, silver = lake.loaded_bronze().required(), lake.silver.required()
    if bronze.name == lake.arrivals.name:
        raise TableError(
            "A stream's bronze cannot be rewritten; load the lake in batches instead"
        )
    requested_ids_df = customers_df.select(
        normalize_customer_id().alias("_listed")
    ).distinct()
    ids_df = materialize(
        requested_ids_df.filter(F.col("_listed") != ANONYMOUS_CUSTOMER_ID)
    )
    ids_df = F.broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_KEYS else ids_df
    before_df = materialize(_count_rows_and_customers(lake)).toDF(
        "table_name", "rows_before", "customers_before"
    )

    # Once silver is rewritten, the journal is the only record that the marts still need a rebuild.
    journal = Journal(lake.spark, lake.path("erasures"))
    if any(
        _contains_any_customer(table, ids_df)
        for table in (silver, lake.mart(CUSTOMER_MART))
    ):
        journal.append(run_time=run_time, marts_due=True)
    dedup_keys = (
        BUSINESS_COLUMNS if across_files else BUSINESS_COLUMNS + LINEAGE_COLUMNS
    )
    silver = with_change_ids(silver) if applied_changes(silver).exists() else silver
    _anonymise(bronze, ids_df, None, run_time)
    _anonymise(silver, ids_df, ANONYMOUS_CUSTOMER_ID, run_time, merge_by=dedup_keys)
    if journal.latest().get("marts_due"):
        publish_marts(lake.silver, lake, run_time)
        journal.append(run_time=run_time, marts_due=False)

    _verify_erasure(lake, ids_df)
    after_df = _count_rows_and_customers(lake).join(lake.summary(), "table_name")
    return before_df.join(after_df, "table_name").selectExpr(
        "table_name",
        "rows_before",
        "rows AS rows_after",
        "customers_before",
        "customers AS customers_after",
        "revenue AS revenue_after",
    )


def _with_customer_id(df: DataFrame) -> DataFrame:
    """Add ``_id``, the integer customer ID, to rows from bronze, silver or the customer mart."""
    renamed_df = df.withColumnRenamed("Customer ID", "customer_id")
    return renamed_df.withColumn("_id", normalize_customer_id()).toDF(
        *df.columns, "_id"
    )


def _read_customer_rows(table: Table, ids_df: DataFrame) -> DataFrame:
    return _with_customer_id(table.read()).join(
        ids_df, F.expr("_id = _listed"), "left_semi"
    )


def _contains_any_customer(table: Table, ids_df: DataFrame) -> bool:
    return not _read_customer_rows(table, ids_df).isEmpty()


def _anonymise(
    table: Table,
    ids_df: DataFrame,
    replacement: int | None,
    run_time: datetime,
    merge_by: Sequence[str] = (),
) -> None:
    if not (partitions := table.partition_sizes(_read_customer_rows(table, ids_df))):
        return
    id_col = "customer_id" if "customer_id" in table.schema.names else "Customer ID"
    existing_df = _with_customer_id(table.read_partitions(partitions))
    joined_df = existing_df.join(ids_df, F.expr("_id = _listed"), "left")
    masked_df = joined_df.withColumn(
        id_col, F.nvl2("_listed", F.lit(replacement), F.col(id_col))
    )
    df = masked_df.drop("_id", "_listed")
    df = deduplicate_by_day(df, merge_by) if merge_by else df
    table.replace_partitions(
        df, partitions, run_time, operation="ERASE", rebalance=not merge_by
    )


def _verify_erasure(lake: Lake, ids_df: DataFrame) -> None:
    for table in (lake.loaded_bronze(), lake.silver, lake.mart(CUSTOMER_MART)):
        if _contains_any_customer(table, ids_df):
            raise TableError(
                f"{table.name} still holds a customer that was to be erased"
            )
        if Folder(lake.spark, table.replaced_path).entry_count():
            log.warning(
                "Earlier versions in %s may hold erased customers", table.replaced_path
            )


def _count_rows_and_customers(lake: Lake) -> DataFrame:
    def get_counts(table: Table) -> DataFrame:
        if count_col := _CUSTOMER_COUNT_COLUMNS.get(table.name):
            df = table.read()
            customer_count = F.coalesce(F.sum(count_col), F.lit(0))
        else:
            df = _with_customer_id(table.read())
            customer_count = F.count_distinct(
                F.nullif("_id", F.lit(ANONYMOUS_CUSTOMER_ID))
            )
        return df.agg(F.lit(table.name), F.count("*"), customer_count)

    tables = [lake.loaded_bronze(), lake.silver, *map(lake.mart, MARTS)]
    return reduce(DataFrame.union, map(get_counts, tables)).toDF(
        "table_name", "rows", "customers"
    )
