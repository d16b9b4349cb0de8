"""Logistic regression on named features. The log-odds have one term per feature, so scores are fully explainable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    exp,
    floor,
    lit,
    rint,
    sort_array,
    struct,
    try_divide,
)

from tillwatch.functions.rules import is_fraud, is_judged
from tillwatch.learning.features import Feature
from tillwatch.workspace import materialize

# Features are quantised to this step size, which bounds the number of distinct training examples.
STEP_SIZE = 0.25
MAX_ITERATIONS = 40
TOLERANCE = 1e-5
# Just enough to keep the weights finite when a feature perfectly separates the classes.
REGULARISATION = 1e-4
# Number of probability bins used to compute the ROC curve.
ROC_LEVELS = 10_000


def build_feature_table(
    df: DataFrame, features: Sequence[Feature], *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols`` and one quantised double per feature. Missing features default to a neutral 0."""
    quantised_cols = (
        (rint(feature.value.cast("double") / STEP_SIZE) * STEP_SIZE).alias(feature.name)
        for feature in features
    )
    return df.select(*passthrough_cols, *quantised_cols).fillna(
        0.0, [feature.name for feature in features]
    )


def fit(features_df: DataFrame, features: Sequence[Feature]) -> PipelineModel:
    """Fit the model to the labelled rows from ``build_feature_table``.

    Duplicate examples are collapsed into weighted rows, giving the same fit without a full ledger scan per iteration.
    """
    feature_names = [feature.name for feature in features]
    examples = features_df.filter(is_judged()).select(
        is_fraud().cast("double").alias("label"), *feature_names
    )
    # Add one neutral example per class (Laplace smoothing) so the fit is defined even if a class never occurs.
    labels = features_df.sparkSession.range(0, 2, numPartitions=1)
    prior = labels.select(col("id").cast("double"), *(lit(0.0) for _ in feature_names))
    weighted_examples = materialize(
        examples.union(prior).groupBy(*examples.columns).count(), "examples"
    )
    regression = LogisticRegression(
        weightCol="count",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        regParam=REGULARISATION,
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_names, outputCol="features"),
            regression,
        ]
    ).fit(weighted_examples)


def with_probability(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add ``fraud_probability`` to batch or streaming output of ``build_feature_table``, without assembling vectors."""
    terms = (col(name) * weight for name, weight in weights(model).items())
    log_odds = sum(terms, lit(model.stages[-1].intercept))
    return features_df.withColumn("fraud_probability", 1 / (1 + exp(-log_odds)))


def weights(model: PipelineModel) -> dict[str, float]:
    """Return each feature's coefficient: the change in the log-odds of fraud per unit of that feature."""
    assembler, regression = model.stages
    return dict(
        zip(assembler.getInputCols(), regression.coefficients.toArray().tolist())
    )


def quality(scored_df: DataFrame) -> DataFrame:
    """Return a single row of ranking and calibration metrics for the labelled transactions."""
    probability = col("fraud_probability")
    label = is_fraud().cast("int")
    bins_df = (
        scored_df.filter(is_judged())
        .groupBy(floor(probability * ROC_LEVELS).alias("level"))
        .agg(
            F.sum(label).alias("frauds"),
            F.sum(1 - label).alias("others"),
            F.sum(probability).alias("expected"),
            F.sum(F.pow(probability - label, 2)).alias("squared_error"),
        )
    )

    def accumulate_auc(acc: Column, bin_counts: Column) -> Column:
        u_statistic = acc["wins"] + bin_counts["frauds"] * (
            acc["others"] + bin_counts["others"] / 2
        )
        return struct(
            u_statistic.alias("wins"),
            (acc["others"] + bin_counts["others"]).alias("others"),
        )

    sorted_bins = sort_array(collect_list(struct("level", "frauds", "others")))
    auc_totals = aggregate(
        sorted_bins,
        struct(lit(0.0).alias("wins"), lit(0.0).alias("others")),
        accumulate_auc,
    )
    txn_count = F.sum("frauds") + F.sum("others")
    return bins_df.agg(
        coalesce(txn_count, lit(0)).alias("labelled_txns"),
        (F.sum("frauds") / txn_count).alias("fraud_share"),
        (F.sum("expected") / txn_count).alias("mean_probability"),
        (F.sum("squared_error") / txn_count).alias("brier_score"),
        try_divide(auc_totals["wins"], auc_totals["others"] * F.sum("frauds")).alias(
            "area_under_roc"
        ),
    )
