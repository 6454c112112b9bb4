"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.marts.customers import MEASURES, customer_rfm
from tillhouse.models.kmeans import Centres, fit_centres, nearest_centre
from tillhouse.models.store import save_model
from tillhouse.operators.cleaning import filter_not_null
from tillhouse.storage.workspace import materialize

# A standard deviation below this is floating-point noise from a constant feature.
_MIN_STDDEV = 1e-12


@dataclass(frozen=True)
class ClusterModel:
    """Per-feature mean and standard deviation of ln(1 + x), and centres in standardized space."""

    means: list[float]
    spreads: list[float]
    centres: Centres = ()

    def point(self) -> Column:
        """Return a customer's log-transformed, standardized RFM features as an array."""
        return F.array(
            *(
                (
                    (F.log1p(measure) - mean) / stddev
                    if stddev > _MIN_STDDEV
                    else F.lit(0.0)
                )
                for measure, mean, stddev in zip(MEASURES, self.means, self.spreads)
            )
        )

    def assign(self, rfm: DataFrame) -> DataFrame:
        """Add each customer's ``cluster``. Cluster 0 has the most recent buyers."""
        return rfm.withColumn("cluster", nearest_centre(self.point(), self.centres))


def fit_clusters(rfm: DataFrame, k: int = 5) -> ClusterModel:
    """Fit the scaling parameters and cluster centres. RFM features must be non-null."""
    log_features = [F.log1p(measure) for measure in MEASURES]
    moments = rfm.agg(
        *map(F.avg, log_features), *map(F.stddev_pop, log_features)
    ).first()
    moments = [moment or 0.0 for moment in moments]
    scaler = ClusterModel(moments[: len(MEASURES)], moments[len(MEASURES) :])
    return ClusterModel(
        scaler.means, scaler.spreads, fit_centres(rfm, scaler.point(), k)
    )


def customer_clusters(sales: DataFrame, model_path: str, k: int = 5) -> DataFrame:
    """Cluster identified customers and save the model for scoring new ones."""
    rfm = materialize(
        filter_not_null(customer_rfm(sales), "recency_days").select(
            "customer_id", *MEASURES
        )
    )
    model = fit_clusters(rfm, k)
    save_model(sales.sparkSession, model_path, model)
    return model.assign(rfm)
