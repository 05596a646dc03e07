"""Classify a player's position from one week's statistics."""

import logging

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.numbers import zero_if_null
from hashmark.models.learning import feature_vector
from hashmark.schemas import FEED_MEASURES

log = logging.getLogger(__name__)

# The most common position comes first; it is the default prediction when there is no training data.
POSITIONS = ("WR", "RB", "QB", "TE", "DEF")


def infer_positions(stats: DataFrame, first_held_out_season: int) -> DataFrame:
    """Predict the position of every unlabelled row, and of the held-out rows for evaluation."""
    positions = F.array(*map(F.lit, POSITIONS))
    # atan maps infinities to finite values and preserves ordering, which is all that tree splits depend on.
    features = {
        **{f"has_{name}": F.isnotnull(name).cast("double") for name in FEED_MEASURES},
        **{name: F.atan(zero_if_null(name)) for name in FEED_MEASURES},
    }
    examples = stats.withColumns(features).select(
        "stat_seq",
        "position",
        "season",
        feature_vector(list(features)),
        (F.nullif(F.array_position(positions, F.col("position")), F.lit(0)) - 1)
        .cast("double")
        .alias("label"),
    )
    training = examples.filter(
        F.isnotnull("label") & (F.col("season") < first_held_out_season)
    )
    to_predict = examples.filter(
        F.isnull("label") | (F.col("season") >= first_held_out_season)
    )
    if training.isEmpty():
        predictions = to_predict.withColumn("prediction", F.lit(0.0))
    else:
        tree = DecisionTreeClassifier(
            maxDepth=6, seed=0, rawPredictionCol="", probabilityCol=""
        )
        predictions = tree.fit(training).transform(to_predict)
    log.info(
        "held-out accuracy: %s",
        predictions.selectExpr("avg(int(prediction = label))").first()[0],
    )
    return predictions.select(
        "stat_seq",
        "position",
        F.get(positions, F.col("prediction").cast("int")).alias("predicted_position"),
    )
