"""Evaluate the prediction models on the available data."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide

from idlewatch.models.classifier import SCORE_DIGITS
from idlewatch.models.failures import predict_delivery_failure
from idlewatch.models.inactivity import predict_inactivity
from idlewatch.models.response import predict_notice_response
from idlewatch.policy import DEFAULT_POLICY, Policy
from idlewatch.session import run_concurrently

# Maps each prediction job to its (label, score) columns.
_MODELS = {
    predict_inactivity: ("went_idle", "risk"),
    predict_notice_response: ("answered", "chance"),
    predict_delivery_failure: ("failed", "risk"),
}


def prediction_scorecard(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Evaluate each prediction job on the latest period, which is held out from training."""
    predictions = run_concurrently(
        spark, [partial(job, spark, data_dir, policy) for job in _MODELS]
    )
    labelled_scores = [
        df.select(lit(job.__name__), *columns).toDF("model", "label", "score")
        for (job, columns), df in zip(_MODELS.items(), predictions)
    ]
    return evaluate_scores(reduce(DataFrame.union, labelled_scores))


def evaluate_scores(predictions: DataFrame) -> DataFrame:
    """Compute metrics per ``model`` from a ``score`` between 0 and 1 and a boolean ``label``.

    ``auc`` is the probability that a positive scores above a negative, and ``brier`` is the mean
    squared error. Both are computed from a score histogram of at most a million rows.
    """
    score = col("score")
    n_true = col("n_true")
    n_false = col("n_false")
    n_false_below = (
        F.sum(n_false).over(Window.partitionBy("model").orderBy(score)) - n_false / 2
    )
    n_cases = F.sum(n_true + n_false)
    n_pairs = F.sum(n_true).cast("double") * F.sum(n_false)
    return (
        predictions.groupBy("model", F.round(score, SCORE_DIGITS).alias("score"))
        .agg(
            count_if("label").alias("n_true"), count_if(~col("label")).alias("n_false")
        )
        .withColumn("n_outscored", n_false_below)
        .groupBy("model")
        .agg(
            n_cases.alias("n_cases"),
            (F.sum(n_true) / n_cases).alias("true_share"),
            (F.sum(score * (n_true + n_false)) / n_cases).alias("mean_score"),
            try_divide(F.sum(n_true * col("n_outscored")), n_pairs).alias("auc"),
            (F.sum(n_true * (1 - score) ** 2 + n_false * score**2) / n_cases).alias(
                "brier"
            ),
        )
    )
