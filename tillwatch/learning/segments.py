"""Cluster cards by spending behaviour so that rules can be configured per segment."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    countDistinct,
    lit,
    log,
    stddev_pop,
    struct,
)

from tillwatch.functions.rules import is_genuine, all_not_null
from tillwatch.sources.dataset import Dataset
from tillwatch.workspace import materialize

NUM_SEGMENTS = 4
SPENDING_FEATURES = ("log_txns", "mean_log_amount", "postcode_ratio")
MAX_ITERATIONS = 60
# K-means has converged once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005
# A standard deviation below this is rounding noise in a constant feature.
MIN_STDDEV = 1e-9


def build_spending_features(ledger: DataFrame) -> DataFrame:
    """Compute ``SPENDING_FEATURES`` (frequency, amount, postcode diversity) from each card's genuine purchases."""
    purchases = ledger.filter(
        is_genuine() & all_not_null("card_id") & (col("amount") > 0)
    )
    return purchases.groupBy("card_id").agg(
        log(count("*")).alias("log_txns"),
        avg(log("amount")).alias("mean_log_amount"),
        (countDistinct("postcode") / count("*")).alias("postcode_ratio"),
    )


def with_segment(
    features_df: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Add a ``segment`` column by running k-means on the standardised features."""
    cards = materialize(features_df, "traits")
    stats = (
        cards.agg(
            *(
                struct(avg(name), stddev_pop(name)).alias(name)
                for name in SPENDING_FEATURES
            )
        )
        .first()
        .asDict()
    )
    non_constant = {
        name: (mean, stddev)
        for name, (mean, stddev) in stats.items()
        if (stddev or 0) > MIN_STDDEV
    }
    if not non_constant:
        return cards.withColumn("segment", lit(0))
    standardised = array(
        *((col(name) - mean) / stddev for name, (mean, stddev) in non_constant.items())
    )
    vectors_df = cards.withColumn("features", array_to_vector(standardised))
    kmeans = KMeans(
        k=num_segments,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        seed=seed,
        predictionCol="segment",
    )
    return kmeans.fit(vectors_df).transform(vectors_df).drop("features")


def learn_card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's spending features and assign it to one of four segments."""
    return with_segment(build_spending_features(Dataset(spark, data_dir).ledger))
