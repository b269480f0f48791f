"""Nightly price prediction using ridge regression of log price on listing location, type and size."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, greatest, least, lit, log, log1p

from stayflow.functions.common import normalize_label
from stayflow.learning.store import UNBOUNDED_MAX_ITER, load_model, save_model

OUTLIER_FRACTION = 0.01

_SIZE_COLUMNS = ("accommodates", "bedrooms", "bathrooms")

# Price of a synthetic listing with null features, added so that a model can be fitted even on empty training data.
_PRIOR_PRICE = 100

# Minimum and maximum valid listing prices, on a log scale.
_LOG_PRICE_RANGE = math.log(0.01), math.log(1e10)


def _build_features() -> dict[str, Column]:
    categories = {
        name: coalesce(normalize_label(name), lit(""))
        for name in ("country", "city", "property_type", "room_type")
    }
    return {
        **{f"label_{name}": category for name, category in categories.items()},
        **{f"log_{name}": log1p(greatest(col(name), lit(0))) for name in _SIZE_COLUMNS},
        **{
            f"no_{name}": coalesce(col(name) <= 0, lit(True)).cast("double")
            for name in _SIZE_COLUMNS
        },
    }


def _clamp(value: Column, low: float, high: float) -> Column:
    return greatest(least(value, lit(high)), lit(low))


def fit_price_model(
    train_df: DataFrame, path: str, outlier_fraction: float = OUTLIER_FRACTION
) -> None:
    """Fit the model on silver listings and save it.

    Training prices are winsorized to limit the impact of data entry errors: the most extreme ``outlier_fraction``,
    half in each tail, is clipped. Pass 0 to disable clipping.
    """
    features = _build_features()
    prior = train_df.sparkSession.sql(f"SELECT {_PRIOR_PRICE} AS price_per_night")
    with_prior = train_df.unionByName(prior, allowMissingColumns=True)
    labelled = with_prior.withColumns({**features, "label": log("price_per_night")})
    low, high = labelled.approxQuantile(
        "label", [outlier_fraction / 2, 1 - outlier_fraction / 2], 0.001
    )
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(features), outputCol="features", numFeatures=2**15
            ),
            LinearRegression(
                regParam=0.01, solver="l-bfgs", maxIter=UNBOUNDED_MAX_ITER, tol=1e-4
            ),
        ]
    )
    save_model(
        train_df.sparkSession,
        pipeline.fit(labelled.withColumn("label", _clamp(col("label"), low, high))),
        path,
    )


def predict_prices(listings: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_price`` to listings using the saved model. The actual price is not used."""
    scored = load_model(listings.sparkSession, PipelineModel, path).transform(
        listings.withColumns(_build_features())
    )
    return scored.select(
        *listings.columns,
        exp(_clamp(col("prediction"), *_LOG_PRICE_RANGE)).alias("predicted_price"),
    )
