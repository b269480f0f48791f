"""Cancellation risk prediction using logistic regression on features available at booking time."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from stayflow.functions.bookings import CANCELLED, CONFIRMED, has_status
from stayflow.learning.store import UNBOUNDED_MAX_ITER, load_model, save_model

_NUMERIC_FEATURES = (
    "nights_booked",
    "booking_amount",
    "price_per_night",
    "accommodates",
)

# Values to one-hot encode for each categorical feature; the omitted value is the baseline.
_CATEGORICAL_FEATURES = {
    "booking_duration_category": ("SHORT_STAY", "LONG_STAY"),
    "price_per_night_tag": ("low", "medium", "high"),
    "host_tier": ("ELITE", "SUPERHOST", "PROFESSIONAL", "STANDARD"),
    "response_rate_quality": ("VERY_GOOD", "GOOD", "FAIR", "POOR"),
}


def get_labelled_bookings(wide_df: DataFrame) -> DataFrame:
    """Return confirmed or cancelled bookings that have a date, with the ``is_cancelled`` label and feature columns."""
    eligible = wide_df.where(
        isnotnull("booking_date") & (has_status(CONFIRMED) | has_status(CANCELLED))
    )
    is_cancelled = has_status(CANCELLED).alias("is_cancelled")
    return eligible.select(
        "booking_id",
        "booking_date",
        is_cancelled,
        *_NUMERIC_FEATURES,
        *_CATEGORICAL_FEATURES,
    )


def _build_features() -> Column:
    """Build a vector of log-scaled numeric features, their null indicators and one-hot encoded categories."""
    exprs = [
        f"log1p(greatest({name}, 0)), double({name} IS NULL)"
        for name in _NUMERIC_FEATURES
    ]
    exprs += [
        f"double({name} <=> '{value}')"
        for name, values in _CATEGORICAL_FEATURES.items()
        for value in values
    ]
    return array_to_vector(expr(f"array({', '.join(exprs)})"))


def fit_cancellation_model(train_df: DataFrame, path: str) -> None:
    """Fit the model on the output of ``get_labelled_bookings`` and save it.

    One synthetic row per class, with null features, acts as a prior and keeps the fit defined when a class is absent.
    """
    spark = train_df.sparkSession
    prior = spark.sql("VALUES (true), (false) AS outcomes(is_cancelled)")
    with_prior = train_df.unionByName(prior, allowMissingColumns=True)
    labelled = with_prior.select(
        _build_features().alias("features"),
        col("is_cancelled").cast("double").alias("label"),
    )
    save_model(
        spark,
        LogisticRegression(regParam=0.005, maxIter=UNBOUNDED_MAX_ITER, tol=1e-3).fit(
            labelled
        ),
        path,
    )


def score_cancellations(bookings: DataFrame, path: str) -> DataFrame:
    """Add ``cancel_probability`` to wide-table rows using the saved model."""
    model = load_model(bookings.sparkSession, LogisticRegressionModel, path)
    scored = model.transform(bookings.withColumn("features", _build_features()))
    return scored.select(
        *bookings.columns,
        vector_to_array(col("probability"))[1].alias("cancel_probability"),
    )
