"""Listing segmentation using k-means on standardised price and size features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, log

from stayflow.learning.store import UNBOUNDED_MAX_ITER, load_model, save_model

_SIZE_COLUMNS = ("accommodates", "bedrooms", "bathrooms")
_IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in _SIZE_COLUMNS)


def _points(listings: DataFrame) -> DataFrame:
    features = array(
        *(col(name).cast("double") for name in _SIZE_COLUMNS), log("price_per_night")
    )
    return listings.where(_IS_COMPLETE).withColumn("point", array_to_vector(features))


def fit_segments(
    listings: DataFrame, path: str, n_segments: int = 8, seed: int = 0
) -> None:
    """Fit on silver listings with no null size columns, and save the scaler and cluster centres.

    Falls back to a single segment if there are no such listings.
    """
    train_df = _points(listings)
    if train_df.isEmpty():
        stages = [SQLTransformer(statement="SELECT *, 0 AS segment FROM __THIS__")]
    else:
        stages = [
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
            KMeans(
                k=n_segments,
                seed=seed,
                maxIter=UNBOUNDED_MAX_ITER,
                tol=0.01,
                predictionCol="segment",
            ),
        ]
    save_model(listings.sparkSession, Pipeline(stages=stages).fit(train_df), path)


def assign_segments(listings: DataFrame, path: str) -> DataFrame:
    """Assign each listing the saved model's nearest ``segment``, or null if a size is missing (not ``is_complete``)."""
    assigned = load_model(listings.sparkSession, PipelineModel, path).transform(
        _points(listings)
    )
    incomplete = listings.where(f"NOT ({_IS_COMPLETE})").selectExpr(
        "listing_id", "false", "NULL"
    )
    return assigned.selectExpr("listing_id", "true AS is_complete", "segment").union(
        incomplete
    )
