"""Calibrate writer scores into match probabilities."""

from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, get, lit

from tunelink.operators.comparison import is_right
from tunelink.operators.evaluation import labels
from tunelink.operators.matching import has_song
from tunelink.scaling.scratch import materialize, materialize_with_count


def calibrate_scores(matches: DataFrame, answers: DataFrame) -> DataFrame:
    """Return each match that has a song, with a ``probability`` calibrated from its writer score.

    Fits an isotonic regression on the labelled matches, aggregated to one weighted point per score.
    The model is applied as a step function, since there is no data between observed scores.
    The probability is null if there are no labelled matches.
    """
    matched = materialize(
        matches.filter(has_song()).select("record_id", "song_code", "similarity")
    )
    scored = matched.withColumn("score", col("similarity").cast("double"))
    training_points, point_count = materialize_with_count(
        scored.join(labels(answers), "record_id")
        .groupBy("score")
        .agg(avg(is_right().cast("double")).alias("label"), count("*").alias("weight"))
    )
    if not point_count:
        return matched.withColumn("probability", lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="score", weightCol="weight").fit(
        training_points
    )
    boundaries = model.boundaries.toArray().tolist()
    predictions = model.predictions.toArray().tolist()
    bucketizer = Bucketizer(
        splits=[-inf, *boundaries, inf], inputCol="score", outputCol="step"
    )
    probability = get(lit([predictions[0], *predictions]), col("step").cast("int"))
    return bucketizer.transform(scored).select(
        *matched.columns, probability.alias("probability")
    )
