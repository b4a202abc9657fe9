"""A classifier that learns from reviewed pairs whether two records are duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubkit.operators.fuzzy import pair_scores


def pair_features(pairs: DataFrame, rows: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    """``id1, id2, features`` of every pair whose records exist; the order of the two doesn't matter.

    Features are the score of every field, the lowest and the mean score, and
    the shares of fields that are equal and that fail altogether.
    """
    scored = pair_scores(pairs, rows, id_col, fields, "id1", "id2")
    share = lambda test: F.size(F.filter("scores", test)) / len(fields)
    mean = F.aggregate("scores", F.lit(0.0), lambda a, x: a + x) / len(fields)
    more = F.array(F.array_min("scores"), mean, share(lambda x: x == 1.0), share(lambda x: x == 0.0))
    return scored.select("id1", "id2", array_to_vector(F.concat("scores", more)).alias("features"))


def learn(examples: DataFrame, penalty: float = 0.01) -> PipelineModel:
    """A logistic classifier fitted on ``features`` and the boolean ``label``."""
    numbered = examples.select("features", F.col("label").cast("double").alias("label"))
    scale = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    return Pipeline(stages=[scale, LogisticRegression(featuresCol="scaled", regParam=penalty)]).fit(numbered)


def judge(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``features`` rows with ``probability`` (of being duplicates) and ``predicted``, true from 0.5."""
    found = model.transform(features).withColumn("probability", vector_to_array("probability")[1])
    return found.withColumn("predicted", F.col("probability") >= 0.5).drop("scaled", "rawPrediction", "prediction", "features")
