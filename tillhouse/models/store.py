"""Model persistence. Models have few parameters, so each version is one human-readable record."""

import logging
from dataclasses import asdict
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from tillhouse.storage.journal import Journal

log = logging.getLogger(__name__)
Model = TypeVar("Model")


def save_model(
    spark: SparkSession, path: str, model: Any, **measures: float | None
) -> int:
    """Save a model and its evaluation metrics at ``path`` and return the new version number."""
    version = Journal(spark, path).append(model=asdict(model), measures=measures)
    log.info("Stored version %d of %s: %s", version, path, measures)
    return version


def load_model(spark: SparkSession, path: str, model_class: type[Model]) -> Model:
    """Load the latest model version at ``path``."""
    return model_class(**_read_latest_record(spark, path)["model"])


def load_metrics(spark: SparkSession, path: str) -> dict[str, float | None]:
    """Load the evaluation metrics of the latest model version at ``path``."""
    return _read_latest_record(spark, path)["measures"]


def _read_latest_record(spark: SparkSession, path: str) -> dict[str, Any]:
    record = Journal(spark, path).latest()
    if not record:
        raise FileNotFoundError(f"No model at {path}")
    return record
