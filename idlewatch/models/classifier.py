"""Train, save and apply the logistic regression models used for predictions."""

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from idlewatch.session import materialize

_REGULARIZATION = 0.003
# Iterating beyond this tolerance would change a probability by less than 0.1%.
_TOLERANCE = 1e-4
# A weak prior of one example per class, so a model can be fitted before both have been observed.
_PRIOR_WEIGHT = 0.01
# Floating-point sums over partitions vary slightly between runs; round well above that noise.
SCORE_DIGITS = 6


def with_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add the named features as double columns, filling nulls with 0."""
    return df.withColumns(
        {name: zeroifnull(feature.cast("double")) for name, feature in features.items()}
    )


def fit_and_store(
    examples: DataFrame, features: Mapping[str, Column], label: str, path: str
) -> None:
    """Fit a classifier for a boolean ``label`` and save it to ``path``, which must not exist.

    The features derive from small counts, so most examples in a large input are duplicates. They
    are aggregated into weighted rows, so the cost per iteration does not grow with account count.
    """
    weighted_examples = (
        with_features(examples, features)
        .groupBy(*features, col(label).cast("double").alias("label"))
        .agg(count("*").cast("double").alias("weight"))
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        *[lit(0.0).alias(name) for name in features],
        col("id").cast("double").alias("label"),
        lit(_PRIOR_WEIGHT).alias("weight"),
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    classifier = LogisticRegression(
        regParam=_REGULARIZATION, tol=_TOLERANCE, weightCol="weight"
    )
    model = Pipeline(stages=[assembler, classifier]).fit(
        materialize(weighted_examples.unionByName(prior))
    )
    model.save(path)


def score(
    df: DataFrame, features: Mapping[str, Column], path: str, output_column: str
) -> DataFrame:
    """Add the saved model's positive-class probability for each row as ``output_column``."""
    scored = PipelineModel.load(path).transform(with_features(df, features))
    probability = vector_to_array(col("probability"))[1]
    return scored.select(
        *df.columns, F.round(probability, SCORE_DIGITS).alias(output_column)
    )
