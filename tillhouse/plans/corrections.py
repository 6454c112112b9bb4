"""Apply the back-office change data capture (CDC) feed to silver."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import is_valid
from tillhouse.operators.cleaning import (
    add_lineage,
    enrich,
    fill_missing,
    add_layer_timestamp,
)
from tillhouse.operators.joins import split_by_keys
from tillhouse.plans.upkeep_records import (
    CORRECTED_SCHEMA,
    LINE_KEY,
    PRECEDENCE,
    applied_changes,
    record_affected_days,
    with_change_ids,
)
from tillhouse.schema import MONTH_COLUMNS
from tillhouse.storage.table import Table
from tillhouse.storage.workspace import materialize, release

log = logging.getLogger(__name__)

# Source file name recorded in the lineage of corrected rows.
FEED_NAME = "corrections"


@dataclass(frozen=True)
class CorrectionReport:
    """Counts of invalid feed rows and corrected keys, and the month partitions rewritten."""

    ignored_changes: int
    corrected_keys: int
    partitions: list[str]


def is_delete() -> Column:
    """Return a predicate that matches deletes."""
    return F.col("change_type") == "delete"


def is_usable() -> Column:
    """Return a predicate that matches deletes and valid upserts with a non-null line key."""
    has_line_key = F.col("invoice").isNotNull() & F.col("stockcode").isNotNull()
    return has_line_key & (
        is_delete() | ((F.col("change_type") == "upsert") & is_valid())
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each line key, breaking ties by the highest change ID."""
    payload = [name for name in changes.columns if name not in (*LINE_KEY, *PRECEDENCE)]
    latest_df = changes.groupBy(*LINE_KEY).agg(
        F.max(F.struct(*PRECEDENCE, *payload)).alias("last")
    )
    return latest_df.select(*LINE_KEY, "last.*")


def apply_corrections(
    feed: DataFrame, silver: Table, run_time: datetime
) -> CorrectionReport:
    """Delete all silver rows for each corrected line key, then insert the upserted rows.

    Only the affected month partitions are rewritten. The feed may arrive in batches, out of order
    or more than once: a change is skipped if a later one has already been applied.
    """
    silver, change_log = with_change_ids(silver), applied_changes(silver)
    changes = materialize(
        _exclude_superseded(latest_changes(feed.filter(is_usable())), change_log)
    )
    change_log.append(changes.join(change_log.read(), "change_id", "left_anti"))
    key_count = changes.count()
    keys_df = changes.select(*LINE_KEY)
    upserts_df = add_lineage(
        fill_missing(changes.filter(~is_delete())), run_time, F.lit(FEED_NAME)
    )
    new_df = add_layer_timestamp(enrich(upserts_df), "silver", run_time).select(
        *CORRECTED_SCHEMA.names
    )

    candidates_df, _ = split_by_keys(silver.read(), keys_df, LINE_KEY, key_count)
    affected_df = candidates_df.join(keys_df, LINE_KEY, "left_semi").unionByName(new_df)
    sale_date = F.to_date("invoicedate").alias("invoicedate")
    affected_days_df = materialize(
        affected_df.select(sale_date, *MONTH_COLUMNS).distinct()
    )
    record_affected_days(affected_days_df, silver)
    partitions = sorted(silver.partition_sizes(affected_days_df))
    existing_df = silver.read_partitions_apart(partitions)
    candidates_df, unmatched_df = split_by_keys(
        existing_df, keys_df, LINE_KEY, key_count
    )
    merged_df = candidates_df.join(keys_df, LINE_KEY, "left_anti").unionByName(new_df)
    output_df = unmatched_df.unionByName(
        merged_df.hint("rebalance", *silver.partition_by)
    )
    silver.replace_partitions(
        output_df, partitions, run_time, operation="MERGE", rebalance=False
    )
    release(changes, affected_days_df)

    ignored_count = feed.agg(F.count("*") - F.count_if(is_usable())).first()[0]
    report = CorrectionReport(ignored_count, key_count, partitions)
    log.info("Corrected %s: %s", silver.path, report)
    return report


def _exclude_superseded(changes: DataFrame, change_log: Table) -> DataFrame:
    keys_match = " AND ".join(f"done.{key} = due.{key}" for key in LINE_KEY)
    applied_is_newer = (
        "(done.changed_at, done.change_id) > (due.changed_at, due.change_id)"
    )
    is_superseded = F.expr(f"{keys_match} AND {applied_is_newer}")
    return changes.alias("due").join(
        change_log.read().alias("done"), is_superseded, "left_anti"
    )
