"""Churn and spend predictions for identified customers over a 90-day horizon.

Both models are regressions on the same features. They are trained on two historical snapshots
whose labels are fully observed by the cutoff: the latest such snapshot, and one from the same
season a year earlier.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_cents
from tillhouse.models.store import save_model
from tillhouse.operators.cleaning import exclude_anonymous, filter_not_null
from tillhouse.parallel import run_concurrently
from tillhouse.storage.workspace import materialize

HORIZON_DAYS = 90
YEAR_DAYS = 365
# SQL expressions over customer_snapshots. Log transforms keep resellers from dominating the fit.
FEATURES = {
    "silence": "log1p(days_silent)",
    "tenure": "log1p(days_known)",
    "visits": "log1p(visits)",
    "recent_visits": "log1p(recent_visits)",
    "year_visits": "log1p(year_visits)",
    "spend_per_visit": "log1p(past_spend / visits)",
    "recent_spend": "log1p(recent_spend)",
    # Expected visits since the last purchase, given the customer's historical visit rate.
    "missed_visits": "log1p(days_silent * visits / (days_known - days_silent + 30))",
}
# Light regularization keeps the coefficients finite under perfect separation.
_L2_PENALTY = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight for each of :data:`FEATURES`."""

    intercept: float
    weights: dict[str, float]

    def predictor(self) -> Column:
        """Return the linear predictor over the columns of :func:`customer_snapshots`."""
        terms = (
            F.expr(FEATURES[name]) * weight for name, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept))


def daily_activity(sales: DataFrame) -> DataFrame:
    """Sum spend in ``cents`` per identified customer and ``day``, in a single eager scan."""
    dated_sales = filter_not_null(exclude_anonymous(sales), "invoicedate")
    by_customer_day = dated_sales.groupBy(
        "customer_id", F.to_date("invoicedate").alias("day")
    )
    return materialize(by_customer_day.agg(sum_cents().alias("cents")))


def customer_snapshots(activity: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build point-in-time features for each cutoff and customer with an earlier purchase.

    The labels ``churned`` and ``actual_spend`` cover the horizon starting at the cutoff.
    """
    recent = f"age BETWEEN 1 AND {HORIZON_DAYS}"
    future = f"age BETWEEN {1 - HORIZON_DAYS} AND 0"
    aggregations = [
        "min(age) FILTER (WHERE age > 0) AS days_silent",
        "max(age) AS days_known",
        "count_if(age > 0) AS visits",
        f"count_if({recent}) AS recent_visits",
        f"count_if(age BETWEEN 1 AND {YEAR_DAYS}) AS year_visits",
        "double(sum(if(age > 0, cents, 0)) / 100) AS past_spend",
        f"double(sum(if({recent}, cents, 0)) / 100) AS recent_spend",
        f"count_if({future}) = 0 AS churned",
        f"double(sum(if({future}, cents, 0)) / 100) AS actual_spend",
    ]
    return (
        activity.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .withColumn("age", F.datediff("cutoff", "day"))
        .groupBy("customer_id", "cutoff")
        .agg(*map(F.expr, aggregations))
        .filter("visits > 0")
    )


def fit_churn(activity: DataFrame, cutoff: date) -> LinearModel:
    """Fit a logistic regression for churn, defined as no purchase within the horizon."""
    return _fit(activity, cutoff, F.col("churned").cast("double"), "binomial")


def fit_spend(activity: DataFrame, cutoff: date) -> LinearModel:
    """Fit a least-squares regression for ln(1 + spend) within the horizon."""
    return _fit(activity, cutoff, F.log1p("actual_spend"), "gaussian")


def churn_probability(model: LinearModel) -> Column:
    """Return the predicted churn probability for a row of :func:`customer_snapshots`."""
    return (1 / (1 + F.exp(-model.predictor()))).alias("churn_probability")


def predicted_spend(model: LinearModel) -> Column:
    """Return the predicted typical spend. It is not a mean, so do not sum it for budgeting."""
    return F.expm1(F.greatest(model.predictor(), F.lit(0.0))).alias("predicted_spend")


def churn_scores(sales: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Return each customer's churn probability at ``cutoff`` and the observed outcome.

    The model is saved with its ROC AUC and mean squared error (MSE), plus two baselines: the AUC
    of days since the last purchase, and the MSE of the best constant prediction.
    """
    spark = sales.sparkSession
    activity = daily_activity(sales)
    model = fit_churn(activity, cutoff)
    customers = customer_snapshots(activity, [cutoff])
    scored = materialize(
        customers.select(
            "customer_id", "days_silent", "churned", churn_probability(model)
        )
    )
    metrics = _compute_error_metrics(
        scored, F.col("churned").cast("double"), F.col("churn_probability")
    )

    def compute_auc(score_col: str) -> float:
        df = scored.selectExpr(
            "double(churned) AS label", f"double({score_col}) AS rawPrediction"
        )
        return BinaryClassificationEvaluator().evaluate(df)

    if metrics["constant_mse"]:
        auc_scores = run_concurrently(
            spark, compute_auc, ["churn_probability", "days_silent"]
        )
        metrics |= dict(zip(("auc", "days_silent_auc"), auc_scores))
    save_model(spark, model_path, model, **metrics)
    return scored


def customer_spend_forecast(
    sales: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Return each customer's past spend and their predicted and actual spend from ``cutoff``.

    The model is saved with its MSE on ln(1 + spend) and that of the best constant baseline.
    """
    activity = daily_activity(sales)
    model = fit_spend(activity, cutoff)
    customers = customer_snapshots(activity, [cutoff])
    scored = materialize(
        customers.select(
            "customer_id", "past_spend", "actual_spend", predicted_spend(model)
        )
    )
    metrics = _compute_error_metrics(
        scored, F.log1p("actual_spend"), F.log1p("predicted_spend")
    )
    save_model(sales.sparkSession, model_path, model, **metrics)
    return scored


def _fit(activity: DataFrame, cutoff: date, label: Column, family: str) -> LinearModel:
    history = activity.filter(F.col("day") < cutoff)
    cutoffs = [cutoff - timedelta(days=lag) for lag in (HORIZON_DAYS, YEAR_DAYS)]
    features = [F.expr(sql).alias(name) for name, sql in FEATURES.items()]
    train_df = materialize(
        customer_snapshots(history, cutoffs).select(label.alias("y"), *features)
    )

    count, min_label, max_label = train_df.agg(
        F.count("*"), F.min("y"), F.max("y")
    ).first()
    if min_label == max_label:
        return LinearModel(_constant_predictor(count, max_label or 0.0, family), {})
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        train_df
    )
    regression = GeneralizedLinearRegression(
        labelCol="y", family=family, regParam=_L2_PENALTY, tol=1e-4
    )
    model = regression.fit(vectors)
    return LinearModel(
        model.intercept, dict(zip(FEATURES, model.coefficients.tolist()))
    )


def _constant_predictor(count: int, label: float, family: str) -> float:
    """Return the intercept for empty or constant-label data. Log-odds use Laplace smoothing."""
    if family == "gaussian":
        return label
    return math.log((count * label + 1) / (count * (1 - label) + 1))


def _compute_error_metrics(
    df: DataFrame, actual: Column, predicted: Column
) -> dict[str, float | None]:
    errors = df.agg(
        F.avg((predicted - actual) ** 2).alias("mse"),
        F.var_pop(actual).alias("constant_mse"),
    )
    return errors.first().asDict()
