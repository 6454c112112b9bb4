"""Merge rows into a table, reading and writing only the affected partitions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.operators.joins import join_null_safe, split_by_keys
from tillhouse.storage.table import Table, Write
from tillhouse.storage.workspace import materialize


def insert_missing(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    run_time: datetime | None = None,
) -> Write:
    """Append the rows whose key is not yet in the table, without rewriting existing files.

    ``keys`` must be unique in ``source_df`` and determine the partition. The operation is
    idempotent: retrying an interrupted append inserts only the remaining rows.
    """
    return table.append(
        find_missing_rows(table, source_df, keys), run_time, operation="MERGE"
    )


def find_missing_rows(
    table: Table, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in the table, scanning only the affected partitions.

    Regardless of the size of ``source_df``, a Bloom filter on its keys prefilters the existing
    rows before the exact anti join.
    """
    if not table.exists():
        return source_df
    source_df = materialize(source_df)
    partition_sizes = table.partition_sizes(source_df)
    existing_df = table.read_partitions(partition_sizes).select(*keys)
    existing_df, _ = split_by_keys(
        existing_df, source_df, keys, sum(partition_sizes.values())
    )
    return join_null_safe(source_df, existing_df, keys, "left_anti")


def upsert(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    run_time: datetime | None = None,
) -> Write:
    """Upsert ``source_df``, replacing existing rows with matching keys and inserting the rest.

    ``keys`` must be unique in ``source_df`` and determine the partition. An unpartitioned table
    is fully rewritten.
    """
    if not table.exists():
        return table.overwrite(source_df, run_time, operation="MERGE")
    source_df = materialize(source_df)

    def merge_into(existing_df: DataFrame) -> DataFrame:
        return join_null_safe(existing_df, source_df, keys, "left_anti").unionByName(
            source_df
        )

    if not table.partition_by:
        return table.overwrite(
            materialize(merge_into(table.read())), run_time, operation="MERGE"
        )
    affected_df = table.read_partitions(table.partition_sizes(source_df))
    return table.replace_partitions(
        merge_into(affected_df), run_time=run_time, operation="MERGE"
    )
