"""Classifiers for whether a post goes viral and whether it claims more likes than its page shows."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.operators.joins import skew_aware_join
from paperkite.plans.followers import parse_followers
from paperkite.plans.payouts import VIRAL_LIKES, with_submission_time
from paperkite.session import materialize

# Smoothing for target encodings: the number of pseudo-observations at the global mean.
_SHRINKAGE = 3

# Log follower count, capped at a plausible maximum, and a missing-value indicator.
_AUDIENCE_FEATURES = (
    "nvl2(wan, ln(least(wan, 1000) + 0.001), 0)",
    "double(wan IS NULL)",
)


@dataclass(frozen=True)
class PostClassifier:
    """A logistic regression on post-level features and target encodings.

    Each of ``record_keys`` (creator or campaign) is encoded as the smoothed mean of the centred
    ``signal`` over its training posts. Training uses leave-one-out encoding, since target leakage
    would otherwise make the model overweight these features.
    """

    label: str
    features: tuple[str, ...]
    signal: str
    record_keys: tuple[str, ...]

    def train(self, posts: DataFrame, model_dir: str) -> None:
        """Fit the model on labelled posts and save it with the target encoding statistics."""
        posts = posts.withColumn("signal", F.expr(self.signal))
        global_mean = posts.agg(F.avg("signal")).first()[0] or 0.0
        posts = posts.withColumn("signal", F.col("signal") - global_mean)
        for key in self.record_keys:
            posts.groupBy(key).agg(
                F.sum("signal").alias(f"{key}_total"),
                F.count("*").alias(f"{key}_posts"),
            ).write.parquet(f"{model_dir}/{key}")

        examples = self._with_features(
            posts, model_dir, own_signal="signal", own_posts=1
        )
        examples = examples.select(
            "features", F.col(self.label).cast("double").alias("label")
        )
        # Add one all-zero example per class so the fit is defined even if a class is missing.
        zero_features = F.array_repeat(
            F.lit(0.0), len(self.features) + len(self.record_keys)
        )
        prior = posts.sparkSession.range(0, 2, numPartitions=1).select(
            array_to_vector(zero_features), "id"
        )
        regression = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)
        regression.fit(materialize(examples.union(prior))).save(
            f"{model_dir}/regression"
        )

    def score(self, posts: DataFrame, model_dir: str, score_column: str) -> DataFrame:
        """Add the saved model's predicted probability for each post as ``score_column``."""
        model = LogisticRegressionModel.load(f"{model_dir}/regression")
        inputs = self._with_features(posts, model_dir, own_signal="0", own_posts=0)
        # Round off floating-point noise caused by non-deterministic summation order across tasks.
        probability = F.round(vector_to_array(F.col("probability"))[1], 6)
        return model.transform(inputs).select(
            *posts.columns, probability.alias(score_column)
        )

    def quality(
        self, scored: DataFrame, score_column: str
    ) -> Mapping[str, float | None]:
        """Compute ROC AUC over the labelled posts. It is None unless both classes are present."""
        labelled = scored.selectExpr(
            f"double({self.label}) AS label", score_column
        ).dropna()
        if labelled.select("label").distinct().count() < 2:
            return {"area_under_roc": None}
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_column)
        return {"area_under_roc": evaluator.evaluate(labelled)}

    def _with_features(
        self, posts: DataFrame, model_dir: str, own_signal: str, own_posts: int
    ) -> DataFrame:
        features = list(self.features)
        for key in self.record_keys:
            posts = skew_aware_join(
                posts, posts.sparkSession.read.parquet(f"{model_dir}/{key}"), key
            )
            encoding = f"({key}_total - {own_signal}) / ({key}_posts - {own_posts} + {_SHRINKAGE})"
            features.append(f"nvl({encoding}, 0)")
        return posts.withColumn(
            "features", array_to_vector(F.array(*map(F.expr, features)))
        )


# Uses none of the post's own engagement counts, so it can score posts before those are known.
VIRAL_CLASSIFIER = PostClassifier(
    label="viral",
    features=_AUDIENCE_FEATURES,
    signal="log1p(least(greatest(like_number, 0), 1000000))",
    record_keys=("nickname", "campaign_id"),
)

# Inflated likes stand out against the post's other engagement counts and its audience size.
OVERCLAIM_CLASSIFIER = PostClassifier(
    label="overclaimed",
    features=(
        *_AUDIENCE_FEATURES,
        "ln(least(like_number, 1000000))",
        "sqrt(least(greatest(collect_number, 0) / like_number, 1))",
        "sqrt(least(greatest(comment_number, 0) / like_number, 1))",
    ),
    signal="double(overclaimed)",
    record_keys=("nickname",),
)


def build_viral_features(posts: DataFrame) -> DataFrame:
    """Return timestamped posts with their followers in wan (10,000s) and the ``viral`` label."""
    return parse_followers(with_submission_time(posts), "raw_fans").select(
        "submission_id",
        "campaign_id",
        "nickname",
        "submitted_at",
        "wan",
        "like_number",
        "collect_number",
        "comment_number",
        (F.col("like_number") >= VIRAL_LIKES).alias("viral"),
    )


def build_bonus_claim_features(
    posts: DataFrame, checked_claims: DataFrame
) -> DataFrame:
    """Return timestamped posts that claim a bonus, labelled ``overclaimed`` (null if unchecked)."""
    labels = checked_claims.select("submission_id", "overclaimed")
    return (
        build_viral_features(posts).where("viral").join(labels, "submission_id", "left")
    )
