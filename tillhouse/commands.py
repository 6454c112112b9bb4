"""CLI commands.

Each public function is a command: its docstring is the help text and its parameters are the
options. ``spark``, ``lake`` and ``options`` are injected from options shared across commands.
"""

import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import (
    assortment,
    baskets,
    loyalty,
    prices,
    returns,
    revenue,
    segments,
)
from tillhouse.analytics import queries as analytics_queries
from tillhouse.analytics.sketches import frequent_products, line_value_quantiles
from tillhouse.marts import queries as mart_queries
from tillhouse.marts import reports
from tillhouse.marts.customers import quartile_report
from tillhouse.marts.definitions import (
    COUNTRY_MART,
    CUSTOMER_MART,
    DAILY_MART,
    PRODUCT_MART,
    Mart,
)
from tillhouse.models import outlook
from tillhouse.models import queries as model_queries
from tillhouse.models.categories import product_categories
from tillhouse.models.clusters import customer_clusters
from tillhouse.models.demand import demand_forecast
from tillhouse.models.recommendations import product_recommendations
from tillhouse.operators import cleaning
from tillhouse.operators import queries as operator_queries
from tillhouse.operators.cleaning import filter_sold_before
from tillhouse.plans import audit as audits
from tillhouse.plans import queries as plan_queries
from tillhouse.plans.bronze import (
    BronzeReport,
    CopyReport,
    build_bronze,
    copy_csv_to_parquet,
)
from tillhouse.plans.corrections import CorrectionReport, apply_corrections
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.gold import build_gold, update_marts
from tillhouse.plans.lake import Lake
from tillhouse.plans.refresh import refresh_all, read_run_log
from tillhouse.plans.reload import reload_changed_files
from tillhouse.plans.replay import (
    QuarantineReport,
    load_with_quarantine,
    replay_quarantine,
)
from tillhouse.plans.silver import (
    SilverReport,
    build_silver,
    compact_silver,
    merge_landing_into_silver,
    replace_silver_month,
)
from tillhouse.plans.star import load_star
from tillhouse.quality import layers, loads, profile, quarantine
from tillhouse.quality import queries as quality_queries
from tillhouse.quality.deliveries import landing_schema_drift, redelivered_files
from tillhouse.sources.delimited import Dialect
from tillhouse.sources.files import file_inventory, validate_sources
from tillhouse.sources.inference import infer_column_types
from tillhouse.sources.landing import (
    LoadOptions,
    validate_source_files,
    read_csv_dialects,
    read_files_and_raw_lines,
)
from tillhouse.storage import queries as storage_queries
from tillhouse.storage.catalog import count_rows
from tillhouse.storage.compaction import ROWS_PER_FILE
from tillhouse.storage.table import Table, Write
from tillhouse.streaming import alerts, lines, totals
from tillhouse.streaming.arrivals import (
    ArrivalReport,
    ingest_new_files,
    ingest_and_refresh,
)
from tillhouse.streaming.batches import read_parquet_stream


def refresh(
    lake: Lake,
    landing: str,
    run_time: datetime,
    options: LoadOptions,
    resume: bool = False,
) -> DataFrame:
    """Rebuild bronze, silver and the marts from landing files, or resume an interrupted run."""
    return refresh_all(landing, lake, run_time, resume, options=options)


def bronze(
    lake: Lake,
    landing: str,
    run_time: datetime,
    options: LoadOptions,
    set_aside: bool = False,
) -> BronzeReport | QuarantineReport:
    """Load landing files into bronze with the declared schema and lineage columns."""
    if set_aside:
        return load_with_quarantine(landing, lake, run_time, options)
    return build_bronze(landing, lake.bronze, run_time, options)


def copy(
    lake: Lake,
    landing: str,
    run_time: datetime,
    options: LoadOptions,
    require: Sequence[str] = (),
) -> CopyReport:
    """Copy landing files directly to Parquet, without lineage columns."""
    return copy_csv_to_parquet(
        landing, lake.copied, run_time=run_time, options=options, required=require
    )


def silver(
    lake: Lake, run_time: datetime, source: str = "", across_files: bool = False
) -> SilverReport:
    """Rebuild silver from the lake's bronze, or from a table with either bronze schema."""
    table = (
        _open_external_table(lake, source)
        if source
        else lake.loaded_bronze().required()
    )
    return build_silver(table.read(), lake.silver, run_time, across_files)


def gold(lake: Lake, run_time: datetime, source: str = "") -> DataFrame:
    """Rebuild the four marts from the lake's silver, or from another silver table."""
    return build_gold(
        replace(lake.silver, path=source or lake.silver.path), lake, run_time
    )


def star(
    lake: Lake,
    number: int,
    run_time: datetime,
    loaded_since: date = date.min,
    loaded_before: date = date.max,
) -> Write:
    """Load silver sales from an ingestion date range into the star schema as one batch."""
    ingestion_date = F.coalesce("_ingestion_date", F.lit(str(date.min)).cast("date"))
    sales = _sales(lake).filter(
        (ingestion_date >= str(loaded_since)) & (ingestion_date < str(loaded_before))
    )
    return load_star(sales, lake, number, run_time)


def ingest(
    lake: Lake,
    landing: str,
    run_time: datetime,
    options: LoadOptions,
    rebuild: bool = False,
) -> ArrivalReport:
    """Ingest each new file once, and optionally rebuild silver and the marts."""
    if rebuild:
        return ingest_and_refresh(landing, lake, run_time, options)
    state = lake.stream_state(lake.arrivals)
    return ingest_new_files(landing, lake.arrivals, state, run_time, options=options)


def reload(
    lake: Lake, landing: str, run_time: datetime, options: LoadOptions
) -> DataFrame:
    """Load new files, replace rows from re-uploaded files, and update downstream layers."""
    return reload_changed_files(landing, lake, run_time, options).actions


def replay(
    lake: Lake, landing: str, run_time: datetime, options: LoadOptions
) -> QuarantineReport:
    """Replay quarantined lines and files into bronze if they pass under relaxed options."""
    return replay_quarantine(landing, lake, run_time, options)


def merge(
    lake: Lake, landing: str, run_time: datetime, options: LoadOptions
) -> DataFrame:
    """Merge landing files into silver, inserting only the missing lines."""
    return merge_landing_into_silver(landing, lake.silver, run_time, options)


def correct(lake: Lake, feed: str, run_time: datetime) -> CorrectionReport:
    """Apply a Parquet feed of upserts and deletes to silver."""
    return apply_corrections(
        lake.spark.read.parquet(feed), lake.silver.required(), run_time
    )


def backfill(
    lake: Lake, source: str, year: int, month: int, run_time: datetime
) -> DataFrame:
    """Overwrite one month of silver with the same month from another bronze table."""
    source_df = _open_external_table(lake, source).read()
    replace_silver_month(source_df, lake.silver.required(), year, month, run_time)
    return layers.month_summary(lake.silver.read())


def update(lake: Lake, number: int, run_time: datetime) -> DataFrame:
    """Sync the marts with silver after merges, corrections and backfills."""
    return update_marts(lake.silver, lake, number, run_time)


def compact(lake: Lake, target: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact silver into fewer, larger files in another directory."""
    source = lake.silver.required()
    return compact_silver(source, replace(source, path=target), rows_per_file)


def erase(
    lake: Lake, customers: str, run_time: datetime, across_files: bool = False
) -> DataFrame:
    """Anonymize invoice lines in every layer for the customers listed in a Parquet file."""
    return erase_customers(
        lake, lake.spark.read.parquet(customers), run_time, across_files
    )


def audit(lake: Lake) -> audits.Audit:
    """Reconcile the stored layers and list stale mart rows."""
    return audits.audit_lake(lake)


def screen(
    lake: Lake, landing: str, run_time: datetime, options: LoadOptions
) -> quarantine.Screening:
    """Validate landing lines, accepting well-formed ones and quarantining malformed ones."""
    tables = lake.accepted_lines, lake.malformed_lines
    source_files = validate_source_files(lake.spark, landing, options)
    return quarantine.quarantine_malformed_lines(source_files, *tables, run_time)


def inventory(spark: SparkSession, landing: str, pattern: str = "*") -> DataFrame:
    """List the files in a directory with their sizes and modification times."""
    return file_inventory(spark, landing, pattern)


def validate(spark: SparkSession, landing: str, expected: str) -> DataFrame:
    """Check whether each file in a Parquet manifest exists and meets its minimum size."""
    return validate_sources(
        file_inventory(spark, landing), spark.read.parquet(expected)
    )


def infer(spark: SparkSession, landing: str) -> DataFrame:
    """Report mismatches between each source file's values and the declared types."""
    return infer_column_types(validate_source_files(spark, landing))


def drift(spark: SparkSession, landing: str, sep: str = ",") -> DataFrame:
    """Report schema drift between each source file's header and the declared schema."""
    return landing_schema_drift(
        *read_files_and_raw_lines(spark, landing, default=Dialect(sep))
    )


def redelivered(spark: SparkSession, landing: str) -> DataFrame:
    """List source files that fully or partially duplicate earlier ones."""
    return redelivered_files(*read_files_and_raw_lines(spark, landing))


def convert(
    spark: SparkSession, landing: str, sep: str = ",", escape: str = "\\"
) -> DataFrame:
    """Read files with a different CSV dialect or column layout into the declared schema."""
    lines, _ = read_csv_dialects(spark, landing, default=Dialect(sep, escape=escape))
    return lines


def history(lake: Lake, table: str = "") -> DataFrame:
    """Show the write history of one table or all tables, newest first."""
    return lake.history.read(table)


def runs(lake: Lake) -> DataFrame:
    """List the status of each stage of every refresh run."""
    return read_run_log(lake)


def register(lake: Lake, database: str) -> DataFrame:
    """Register the layers as external tables in a database and report their row counts."""
    return count_rows(lake.spark, lake.register_tables(database), database)


def sql(lake: Lake, statement: str) -> DataFrame:
    """Run SQL against views of bronze, silver and the four marts."""
    lake.register_views()
    return lake.spark.sql(statement)


def report(lake: Lake, name: str) -> DataFrame:
    """Compute a report or an analysis from the lake's stored tables."""
    return REPORTS[name](lake)


def model(lake: Lake, name: str, cutoff: date) -> DataFrame:
    """Train on sales before a cutoff date and predict; fitted models are saved to ROOT/models."""
    return MODELS[name](_sales(lake), cutoff, lake.path("models", name))


def stream(lake: Lake, name: str, source: str = "") -> DataFrame:
    """Incrementally update a table from new Parquet files in a directory or ingested bronze."""
    source_path = source or lake.arrivals.path
    schema = _open_external_table(lake, source_path).read().schema
    return STREAMS[name](
        read_parquet_stream(lake.spark, source_path, schema), lake
    ).read()


def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a named query on a directory of Parquet datasets; any files it writes are temporary."""
    return QUERIES[name](spark, data)


def _open_external_table(lake: Lake, path: str) -> Table:
    """Open a table outside the lake's layout, inferring the schema from its files."""
    return Table(lake.spark, "source", path, format=lake.format).required()


def _bronze(lake: Lake) -> DataFrame:
    return cleaning.conform_bronze(lake.loaded_bronze().required().read())


def _purchases(lake: Lake) -> DataFrame:
    return cleaning.purchase_lines(_bronze(lake))


def _sales(lake: Lake) -> DataFrame:
    return cleaning.exclude_cancelled(lake.silver.required().read())


def _make_mart_reader(mart: Mart) -> Callable[[Lake], DataFrame]:
    return lambda lake: lake.mart(mart).required().read()


_REPORTS_BY_INPUT = {
    _bronze: [
        profile.table_profile,
        profile.null_counts,
        profile.null_rates,
        profile.duplicate_count,
        layers.cleaning_funnel,
        quarantine.invalid_lines,
        loads.load_quality_report,
        loads.invoice_conflicts,
        cleaning.deduplicate_across_files,
        returns.net_revenue_monthly,
        returns.product_return_rates,
        returns.match_cancellations,
    ],
    _purchases: [
        loyalty.cohort_retention,
        loyalty.repurchase_intervals,
        assortment.product_dimension,
        assortment.linked_stock_codes,
        prices.product_price_history,
        prices.price_outliers,
        baskets.basket_pairs,
        baskets.frequent_itemsets,
        frequent_products,
        product_categories,
    ],
    _sales: [
        quartile_report,
        loads.resent_revenue,
        loyalty.customer_flows,
        revenue.order_value_by_country,
        revenue.revenue_rollup,
        revenue.country_monthly_growth,
        revenue.revenue_bridge,
        revenue.rolling_daily_trends,
        revenue.hour_weekday_profile,
        revenue.revenue_restatements,
        segments.segment_history,
        assortment.top_products_per_country,
        assortment.product_abc_classes,
        prices.price_elasticity,
        line_value_quantiles,
    ],
    _make_mart_reader(COUNTRY_MART): [reports.top_countries],
    _make_mart_reader(PRODUCT_MART): [reports.best_selling_products],
    _make_mart_reader(CUSTOMER_MART): [
        reports.top_customers,
        reports.segment_distribution,
        reports.segment_summary,
    ],
    _make_mart_reader(DAILY_MART): [reports.weekday_summary, reports.unusual_days],
}
REPORTS = {
    report_fn.__name__: lambda lake, read_fn=read_fn, report_fn=report_fn: report_fn(
        read_fn(lake)
    )
    for read_fn, report_fns in _REPORTS_BY_INPUT.items()
    for report_fn in report_fns
} | {
    "preview": audits.bronze_preview,
    "reconcile_layers": audits.stored_layers,
    "top_countries_from_lines": audits.stored_top_countries,
    "mart_disagreements": audits.mart_disagreements,
}
MODELS = {
    "churn": outlook.churn_scores,
    "spend": outlook.customer_spend_forecast,
    "clusters": lambda sales, cutoff, path: customer_clusters(
        filter_sold_before(sales, cutoff), path
    ),
    "demand": lambda sales, cutoff, _: demand_forecast(sales, cutoff),
    "recommendations": lambda sales, cutoff, _: product_recommendations(sales, cutoff),
}
STREAMS = {
    "silver": lines.stream_silver,
    "corrections": lines.stream_corrections,
    "hourly_revenue": totals.stream_hourly_revenue,
    "customer_totals": totals.stream_customer_totals,
    "quick_cancellations": alerts.stream_quick_cancellations,
}
QUERIES = {
    name: function
    for module in (
        plan_queries,
        mart_queries,
        quality_queries,
        analytics_queries,
        model_queries,
        operator_queries,
        storage_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

BUILD_COMMANDS = (refresh, bronze, copy, screen, silver, gold, star)
MAINTENANCE_COMMANDS = (
    ingest,
    reload,
    replay,
    merge,
    correct,
    backfill,
    update,
    compact,
    erase,
)
LANDING_COMMANDS = (inventory, validate, infer, drift, redelivered, convert)
INSPECTION_COMMANDS = (audit, history, runs, register, sql)
# Maps each command that takes a name to its registry of valid names.
REGISTRY_BY_COMMAND = {report: REPORTS, model: MODELS, stream: STREAMS, query: QUERIES}
COMMANDS = (
    *BUILD_COMMANDS,
    *MAINTENANCE_COMMANDS,
    *LANDING_COMMANDS,
    *INSPECTION_COMMANDS,
    *REGISTRY_BY_COMMAND,
)
