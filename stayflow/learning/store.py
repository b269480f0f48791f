"""Versioned model persistence. Earlier versions are never overwritten."""

import uuid
from typing import TypeVar

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import SparkSession

from stayflow.sources.tables import Table

# Spark estimators default to a low iteration limit. Use this as ``maxIter`` to stop only on the convergence tolerance.
UNBOUNDED_MAX_ITER = 2**31 - 1

Model = TypeVar("Model", bound=MLReadable)


def save_model(spark: SparkSession, model: MLWritable, path: str) -> None:
    """Save ``model`` to a new directory under ``path``, updating the ``current`` pointer only after the save succeeds."""
    model_dir = f"model-{uuid.uuid4().hex}"
    model.save(f"{path}/{model_dir}")
    Table(spark, f"{path}/current", "text").replace(
        spark.sql("SELECT :folder AS value", {"folder": model_dir})
    )


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load the latest successfully saved model under ``path``."""
    model_dir = Table(spark, f"{path}/current", "text").read().first().value
    return model_class.load(f"{path}/{model_dir}")
