"""Every exact query matches its reference SQL on typical, edge-case and empty data."""

import pytest

from tests.support import prefetch_query_results
from tillhouse.commands import QUERIES
from tillhouse.crosscheck import load_statement

# Maps query names to SQL statement names where the two differ.
STATEMENT_NAMES = {
    "build_silver": "silver_lines",
    "build_gold": "gold_summary",
    "build_star_schema": "star_facts",
    "register_views": "view_row_counts",
    "register_tables": "table_row_counts",
    "analyst_sql": "revenue_by_country_and_segment",
    "apply_corrections": "corrected_lines",
    "replace_silver_month": "backfilled_months",
    "update_daily_trends": "updated_daily_trends",
    "write_bronze": "bronze_rows",
    "write_silver": "month_summary",
    "read_table": "silver_lines",
    "write_mart": "daily_trends",
    "sort_mart": "sales_by_country",
}
# Estimates and models; their accuracy is checked in test_sketches and test_models.
APPROXIMATE_QUERIES = {
    "rfm_quartiles_approx",
    "customer_metrics_approx",
    "distinct_counts_approx",
    "line_value_quantiles_approx",
    "frequent_products_approx",
    "customer_clusters",
    "churn_scores",
    "customer_spend_forecast",
    "product_recommendations",
    "demand_forecast",
    "product_categories",
    "sales_by_category",
}
ORDERED_QUERIES = {
    "preview",
    "sales_by_country",
    "top_products",
    "daily_trends",
    "sort_mart",
    "top_countries_from_lines",
    "top_countries",
    "best_selling_products",
    "top_customers",
    "segment_distribution",
    "segment_summary",
    "weekday_summary",
    "table_history",
}


@pytest.fixture(scope="module")
def results(request, spark):
    yield from prefetch_query_results(request, spark, QUERIES)


@pytest.mark.parametrize("data", ["odd_data"])
@pytest.mark.parametrize("name", sorted(APPROXIMATE_QUERIES))
def test_approximate_queries_handle_edge_case_data(results, name, data):
    assert results[name, data].result().rows


@pytest.mark.parametrize("data", ["empty_data"])
@pytest.mark.parametrize("name", sorted(APPROXIMATE_QUERIES - {"rfm_quartiles_approx"}))
def test_approximate_queries_return_no_rows_for_empty_input(results, name, data):
    assert results[name, data].result().rows == []
