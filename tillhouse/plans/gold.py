"""Publish the marts and update them incrementally between full refreshes."""

import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import is_on_days
from tillhouse.marts.definitions import DAILY_MART, MARTS, Mart
from tillhouse.operators.cleaning import (
    exclude_cancelled,
    collect_sale_dates,
    add_layer_timestamp,
)
from tillhouse.parallel import run_concurrently
from tillhouse.plans.lake import Lake
from tillhouse.plans.upkeep_records import touched_days
from tillhouse.quality.layers import layer_summary
from tillhouse.schema import INT, with_column
from tillhouse.storage.table import Table, Write
from tillhouse.storage.workspace import materialize, release

log = logging.getLogger(__name__)


def publish_mart(
    mart: Mart, silver_df: DataFrame, lake: Lake, run_time: datetime
) -> DataFrame:
    """Overwrite one mart from silver, register it as a temp view and return the written rows."""
    table = lake.mart(mart)
    mart_df = add_layer_timestamp(
        mart.build(exclude_cancelled(silver_df)), "gold", run_time
    )
    result = table.overwrite(mart_df.sortWithinPartitions(mart.order), run_time)
    log.info("Built %s: %d rows", table.path, result.rows)
    published_df = table.read()
    published_df.createOrReplaceTempView(mart.name)
    return published_df


def publish_marts(silver: Table, lake: Lake, run_time: datetime) -> None:
    """Publish all marts concurrently, without caching: each scans only the columns it needs."""
    silver_df = silver.read()
    run_concurrently(
        lake.spark, lambda mart: publish_mart(mart, silver_df, lake, run_time), MARTS
    )


def build_gold(silver: Table, lake: Lake, run_time: datetime) -> DataFrame:
    """Publish all marts from an existing silver table and summarise the written tables."""
    publish_marts(silver.required(), lake, run_time)
    return layer_summary(lake.gold_layer())


def incremental_daily_mart(lake: Lake) -> Table:
    """Return the daily mart with ``last_round``, the update number that last computed each day."""
    return replace(
        lake.mart(DAILY_MART), schema=with_column(DAILY_MART.schema, "last_round", INT)
    )


def update_daily_trends(
    silver_df: DataFrame,
    batch_df: DataFrame,
    lake: Lake,
    update_number: int,
    run_time: datetime,
) -> Write:
    """Recompute the days with new sales in ``batch_df`` and upsert them into the daily mart.

    ``silver_df`` must hold all rows so far, including the new ones. Distinct counts are not
    additive, so each affected day is recomputed in full, which also makes the update idempotent.
    """
    return recompute_days(
        silver_df, collect_sale_dates(batch_df), lake, update_number, run_time
    )


def recompute_days(
    silver_df: DataFrame,
    days: Collection[date | None],
    lake: Lake,
    update_number: int,
    run_time: datetime,
) -> Write:
    """Recompute ``days`` in the daily mart from ``silver_df``, removing any that have no sales."""
    sales_df = exclude_cancelled(silver_df).filter(
        _month_partition_filter(days) & is_on_days("invoicedate", days)
    )
    daily_df = add_layer_timestamp(DAILY_MART.build(sales_df), "gold", run_time)
    mart = incremental_daily_mart(lake)
    unchanged_df = mart.read().filter(~is_on_days("date", days).eqNullSafe(True))
    merged_df = materialize(
        unchanged_df.unionByName(
            daily_df.withColumn("last_round", F.lit(update_number))
        )
    )
    result = mart.overwrite(merged_df.hint("rebalance"), run_time, operation="MERGE")
    release(merged_df)
    return result


def update_marts(
    silver: Table, lake: Lake, update_number: int, run_time: datetime
) -> DataFrame:
    """Refresh all marts after merges, corrections and backfills, and summarise them.

    In the daily mart, only the days affected by those jobs are recomputed. The other marts have
    ranks and distinct counts over the full history, so they are rebuilt.
    """
    pending_days_table = touched_days(silver.required())
    silver_df = silver.read()
    days = {day for (day,) in pending_days_table.read().distinct().collect()}

    def update_mart(mart: Mart) -> None:
        if not lake.mart(mart).exists() or (days and mart is not DAILY_MART):
            publish_mart(mart, silver_df, lake, run_time)
        elif days:
            recompute_days(silver_df, days, lake, update_number, run_time)
            lake.mart(mart).read().createOrReplaceTempView(mart.name)

    run_concurrently(lake.spark, update_mart, MARTS)
    if days:
        pending_days_table.clear()
    return layer_summary(lake.gold_layer())


def _month_partition_filter(days: Collection[date | None]) -> Column:
    """Build a partition pruning predicate that limits silver to the months containing ``days``."""
    months = {day.year * 100 + day.month if day else 0 for day in days}
    return F.expr("nvl(invoice_year * 100 + invoice_month, 0)").isin(*months)
