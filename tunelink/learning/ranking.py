"""Logistic regression model for scoring and ranking candidate song matches."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, struct, when

from tunelink.learning.features import FEATURES, weighed_features
from tunelink.operators.comparison import is_right
from tunelink.scaling.joins import lookup_join, sparse_lookup_join
from tunelink.scaling.scratch import materialize, materialize_with_count
from tunelink.scaling.totals import create_local_dataframe

MatchModel = GeneralizedLinearRegressionModel

REGULARIZATION = 0.001
_EXAMPLES_PER_TASK = 250_000


def fit_match_model(evidence: DataFrame, splits: DataFrame) -> MatchModel:
    """Fit a logistic regression on the candidates of identifiers in the "train" split.

    Two pseudo-observations act as a prior: a positive with every feature set to 1 and a negative
    with every feature set to 0. They stabilize the fit when there are few or no labels. With so few
    features, iteratively reweighted least squares needs far fewer passes than gradient descent.
    """
    train_labels = splits.filter(col("split_name") == "train")
    train_df = materialize(
        sparse_lookup_join(evidence, train_labels, "record_id", how="left_semi")
    )
    examples = lookup_join(
        weighed_features(train_df), train_labels, "record_id"
    ).select(*FEATURES, is_right().cast("double").alias("label"))
    prior_rows = [(value,) * len(examples.columns) for value in (0.0, 1.0)]
    prior_df = create_local_dataframe(
        evidence.sparkSession, prior_rows, examples.schema
    )
    weighted_df, num_distinct_examples = materialize_with_count(
        examples.union(prior_df).groupBy(*examples.columns).count()
    )
    # Partition and sort the examples by value alone so the fit is deterministic.
    sorted_df = (
        weighted_df.repartition(
            num_distinct_examples // _EXAMPLES_PER_TASK + 1, *FEATURES
        )
        .sortWithinPartitions(*examples.columns)
        .withColumn("features", array_to_vector(array(*FEATURES)))
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=REGULARIZATION, tol=1e-3
    )
    return regression.fit(sorted_df)


def score_candidate_songs(evidence: DataFrame, model: MatchModel) -> DataFrame:
    """Return each candidate song with its features and predicted match ``probability``.

    The model is applied as a column expression to avoid building a feature vector for every row.
    """
    weights = model.coefficients.toArray().tolist()
    margin = sum(
        weight * col(name) for name, weight in zip(FEATURES, weights, strict=True)
    )
    probability = 1 / (1 + exp(-(margin + model.intercept)))
    return weighed_features(evidence).withColumn("probability", probability)


def select_top_candidates(candidates: DataFrame) -> DataFrame:
    """Return each identifier's most probable ``song_code`` and its rule-based ``rule_code``.

    In both cases, ties are broken by the smallest code.
    """
    return candidates.groupBy("record_id").agg(
        F.min(struct(-col("probability"), "song_code"))["song_code"].alias("song_code"),
        F.min(when(col("rule_choice") == 1, col("song_code"))).alias("rule_code"),
    )
