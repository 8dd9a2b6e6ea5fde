"""Regression model of a creator's fair picture price, trained on other creators' list prices."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.plans.creators import primary_category

_NUMERIC_FEATURES = ("fans_num", "click_mid_num", "business_note_count")
_CATEGORY_HASH_BUCKETS = 512
# Predictions are clipped to this magnitude so that exp() stays finite and positive for any input.
_MAX_LOG_PRICE = 700.0


def build_price_features(creators: DataFrame) -> DataFrame:
    """Build the model inputs: category, log-transformed features and missing-value indicators."""
    log_features = [
        f"log1p(greatest({feature}, 0)) AS {feature}" for feature in _NUMERIC_FEATURES
    ]
    null_indicators = [
        f"double({feature} IS NULL) AS no_{feature}" for feature in _NUMERIC_FEATURES
    ]
    return creators.withColumn("category", primary_category()).selectExpr(
        "user_id",
        "picture_price",
        "last_seen",
        "category",
        *log_features,
        *null_indicators,
    )


def train(training_df: DataFrame, model_dir: str) -> None:
    """Fit and save a linear regression of log price with a per-category intercept."""
    input_columns = [
        *_NUMERIC_FEATURES,
        *(f"no_{feature}" for feature in _NUMERIC_FEATURES),
        "category_slot",
    ]
    stages = [
        FeatureHasher(
            numFeatures=_CATEGORY_HASH_BUCKETS,
            inputCols=["category"],
            outputCol="category_slot",
        ),
        VectorAssembler(inputCols=input_columns, outputCol="features"),
        LinearRegression(solver="normal", regParam=0.001),
    ]
    labelled = training_df.withColumn("label", F.ln("picture_price"))
    Pipeline(stages=stages).fit(labelled).save(model_dir)


def predict_fair_prices(features_df: DataFrame, model_dir: str) -> DataFrame:
    """Return each creator's list price and the fair price predicted by the saved model."""
    log_price = F.greatest(
        F.least("prediction", F.lit(_MAX_LOG_PRICE)), F.lit(-_MAX_LOG_PRICE)
    )
    scored = PipelineModel.load(model_dir).transform(features_df)
    return scored.select(
        "user_id", "picture_price", F.exp(log_price).alias("fair_price")
    )


def compute_log_price_mae(
    scored: DataFrame, training_df: DataFrame
) -> dict[str, float | None]:
    """Compute the mean absolute error in log price for the model and a median-price baseline."""
    median = training_df.agg(F.percentile_approx("picture_price", 0.5)).scalar()
    actual_log_price = F.ln("picture_price")
    errors = scored.where("picture_price > 0").select(
        F.abs(F.ln("fair_price") - actual_log_price).alias("error"),
        F.abs(F.ln(median) - actual_log_price).alias("baseline_error"),
    )
    return (
        errors.agg(*(F.avg(name).alias(name) for name in errors.columns))
        .first()
        .asDict()
    )
