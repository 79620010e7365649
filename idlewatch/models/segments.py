"""Segment accounts by usage pattern."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    greatest,
    hour,
    least,
    lit,
    log1p,
    unix_date,
)

from idlewatch.functions.bitmaps import WORD_BITS, single_bit_mask
from idlewatch.functions.dates import elapsed_days, is_weekend, period_number
from idlewatch.operators.signins import filter_valid_logins
from idlewatch.policy import DEFAULT_POLICY, Policy
from idlewatch.session import materialize
from idlewatch.sources.tables import Tables

FEATURES = ["frequency", "idleness", "weekend_share", "off_hours_share"]
# First and last hour of the working day, inclusive.
_OFFICE_HOURS = (8, 17)


def usage_segments(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    n_segments: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Cluster accounts by login behaviour to separate occasional users from abandoned accounts."""
    features = materialize(
        build_usage_features(Tables(spark, data_dir).logins(), policy)
    )
    if features.isEmpty():
        return features.withColumn("segment", lit(0))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        features
    )
    kmeans = KMeans(
        k=n_segments,
        seed=seed,
        initSteps=3,
        maxIter=100,
        tol=1e-3,
        predictionCol="segment",
    )
    return kmeans.fit(assembled).transform(assembled).drop("features")


def build_usage_features(logins: DataFrame, policy: Policy) -> DataFrame:
    """Compute four features per account. Each ranges from 0 to about 1, so needs no scaling."""
    login_at = col("login_at")
    n_logins = F.sum("n_logins")
    day_bit = single_bit_mask(unix_date(login_at.cast("date")))
    period_stats = (
        filter_valid_logins(logins)
        .select("id_usuario", login_at)
        .distinct()
        .groupBy("id_usuario", period_number(login_at, WORD_BITS))
        .agg(
            bit_count(bit_or(day_bit)).alias("n_days"),
            count("*").alias("n_logins"),
            count_if(is_weekend(login_at)).alias("n_weekend"),
            count_if(~hour(login_at).between(*_OFFICE_HOURS)).alias("n_off_hours"),
            F.max(login_at).alias("login_at"),
        )
    )
    idle_days = greatest(elapsed_days(F.max(login_at), policy.run_date), lit(0))
    return period_stats.groupBy("id_usuario").agg(
        (log1p(F.sum("n_days")) / math.log(366)).alias("frequency"),
        least(idle_days / policy.deactivated_days, lit(1.0)).alias("idleness"),
        (F.sum("n_weekend") / n_logins).alias("weekend_share"),
        (F.sum("n_off_hours") / n_logins).alias("off_hours_share"),
    )
