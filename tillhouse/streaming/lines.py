"""Streaming jobs that maintain the line-level silver and corrections tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import utc_now
from tillhouse.plans.corrections import is_delete, is_usable, latest_changes
from tillhouse.plans.lake import Lake
from tillhouse.plans.silver import merge_into_silver
from tillhouse.plans.upkeep_records import LINE_KEY
from tillhouse.schema import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    TEXT,
    TIMESTAMP_NTZ,
    build_schema,
)
from tillhouse.storage.table import Table
from tillhouse.streaming.batches import (
    NUM_BUCKETS,
    get_bucket_column,
    process_available_batches,
)
from tillhouse.streaming.change_log import ChangeLog

CORRECTIONS_SCHEMA = build_schema(
    {
        "invoice": TEXT,
        "stockcode": TEXT,
        "change_id": BIGINT,
        "changed_at": TIMESTAMP_NTZ,
        "is_deleted": BOOLEAN,
        "quantity": INT,
        "price": DOUBLE,
        "bucket": INT,
        "_batch": BIGINT,
    }
)


def stream_silver(bronze: DataFrame, lake: Lake) -> Table:
    """Clean incoming bronze rows, deduplicate them across files, and append them to silver.

    Rows are deduplicated against silver itself, so replaying a batch adds no rows.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_into_silver(batch_df, lake.silver, utc_now())

    process_available_batches(bronze, lake.stream_state(lake.silver), process_batch)
    return lake.silver


def stream_corrections(
    feed: DataFrame, lake: Lake, buckets: int = NUM_BUCKETS
) -> ChangeLog:
    """Consume the change feed and keep the latest change for each invoice line.

    Deletes are kept as tombstones so that an older, late-arriving upsert cannot undo them.
    """
    table = lake.table(
        "corrections", "silver/corrections", CORRECTIONS_SCHEMA, ("bucket",)
    )
    state_path = lake.stream_state(table)
    changes_df = feed.filter(is_usable()).select(
        *LINE_KEY,
        "change_id",
        "changed_at",
        is_delete().alias("is_deleted"),
        *(
            F.when(~is_delete(), F.col(name)).alias(name)
            for name in ("quantity", "price")
        ),
        get_bucket_column(lake.spark, LINE_KEY, buckets, state_path).alias("bucket"),
    )
    corrections_log = ChangeLog(table, latest_changes)
    process_available_batches(changes_df, state_path, corrections_log.add)
    return corrections_log
