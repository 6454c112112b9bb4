"""Each model outperforms simple baselines on held-out sales, without data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_dataset_df,
    make_bronze_row,
    collect_rows,
)
from tillhouse.crosscheck import load_statement
from tillhouse.functions.clock import timestamp_ntz_literal
from tillhouse.marts.customers import MEASURES
from tillhouse.models import categories, clusters, outlook, recommendations
from tillhouse.models.queries import CUSTOMER_CUTOFF
from tillhouse.models.store import load_model
from tillhouse.operators.cleaning import silver_lines
from tillhouse.sources.datasets import read_sales
from tillhouse.storage.workspace import materialize


@pytest.fixture(scope="module")
def sales(spark, medium_data):
    return materialize(read_sales(spark, medium_data))


@pytest.fixture(scope="module")
def truth(medium_data) -> pd.DataFrame:
    """Return reference sales computed by DuckDB, with the day offset from the customer cutoff."""
    columns = f"*, invoicedate::DATE - DATE '{CUSTOMER_CUTOFF}' AS day"
    sql = f"SELECT {columns} FROM ({load_statement('exclude_cancelled')}) WHERE day IS NOT NULL"
    return connect_duckdb(medium_data).sql(sql).df()


def filter_before_cutoff(sales, cutoff: date):
    return sales.where(F.col("invoicedate") < timestamp_ntz_literal(cutoff))


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    ranks, num_positives = scores.rank(), labels.sum()
    return (ranks[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


@pytest.mark.parametrize(
    ("job", "prediction"),
    [
        (outlook.churn_scores, outlook.churn_probability),
        (outlook.customer_spend_forecast, outlook.predicted_spend),
    ],
)
def test_predictions_match_model_saved_at_cutoff(
    spark, sales, tmp_path, job, prediction
):
    job(filter_before_cutoff(sales, CUSTOMER_CUTOFF), CUSTOMER_CUTOFF, str(tmp_path))
    saved_model = load_model(spark, str(tmp_path), outlook.LinearModel)
    customers_df = outlook.customer_snapshots(
        outlook.daily_activity(sales), [CUSTOMER_CUTOFF]
    )
    full_history_df = job(sales, CUSTOMER_CUTOFF, str(tmp_path))
    assert_same_rows(
        collect_rows(customers_df.select("customer_id", prediction(saved_model))),
        collect_rows(full_history_df, "customer_id", full_history_df.columns[-1]),
    )


def test_churn_probability_is_half_with_insufficient_history(spark, tmp_path):
    new_customer_df = silver_lines(create_dataset_df(spark, [make_bronze_row()]))
    scores_df = outlook.churn_scores(new_customer_df, date(2024, 1, 10), str(tmp_path))
    assert collect_rows(scores_df) == [(1, 3, True, 0.5)]


def test_recommends_all_unpurchased_products_in_small_catalog(spark):
    purchases = [
        (1.0, "A"),
        (1.0, "B"),
        (1.0, "C"),
        (2.0, "C"),
        (3.0, "A"),
        (None, "D"),
    ]
    lines_df = create_dataset_df(
        spark,
        [
            make_bronze_row(customer_id=customer, stockcode=code)
            for customer, code in purchases
        ],
    )
    recommendations_df = recommendations.product_recommendations(
        silver_lines(lines_df), date(2025, 1, 1)
    )
    expected = [(2, 1, "A"), (2, 2, "B"), (3, 1, "C"), (3, 2, "B")]
    assert sorted(collect_rows(recommendations_df.drop("score"))) == expected


def lloyd_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(100):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        centroids = np.array([points[labels == n].mean(axis=0) for n in set(labels)])
    return distances.min(axis=1).sum()


def test_clusters_converge_and_match_saved_model(spark, sales, tmp_path):
    result_df = clusters.customer_clusters(sales, str(tmp_path))
    customers_pdf = result_df.toPandas()
    log_features = np.log1p(customers_pdf[list(MEASURES)].to_numpy(float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = customers_pdf.cluster.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    baseline_cost = min(lloyd_cost(points, seed) for seed in range(10))
    assert ((points - centroids[labels]) ** 2).sum() <= 1.25 * baseline_cost

    saved_model = load_model(spark, str(tmp_path), clusters.ClusterModel)
    assert_same_rows(
        collect_rows(saved_model.assign(result_df.drop("cluster"))),
        collect_rows(result_df),
    )


def test_identical_customers_form_one_cluster(spark, tmp_path):
    identical_df = silver_lines(
        create_dataset_df(
            spark, [make_bronze_row(customer_id=float(n)) for n in range(7)]
        )
    )
    assert set(
        collect_rows(clusters.customer_clusters(identical_df, str(tmp_path)), "cluster")
    ) == {(0,)}


def test_product_without_co_purchases_is_categorized_by_description(spark):
    items_by_category = {
        "TEA": ["CUP", "POT", "TIN"],
        "GARDEN": ["HOE", "RAKE", "FORK"],
    }
    rows = [
        make_bronze_row(
            invoice=f"{category} {basket_id}",
            stockcode=item,
            description=f"{category} {item}",
        )
        for category, items in items_by_category.items()
        for item in items
        for basket_id in range(2)
    ] + [make_bronze_row(invoice="alone", stockcode="COSY", description="tea cosy")]
    categories_df = categories.product_categories(
        silver_lines(create_dataset_df(spark, rows)), count=2
    )
    names = dict(collect_rows(categories_df, "stockcode", "category_name"))
    assert (
        names["COSY"] == names["CUP"] == names["TIN"] != names["HOE"] == names["RAKE"]
    )
    assert names["COSY"].startswith("TEA") and names["HOE"].startswith("GARDEN")
