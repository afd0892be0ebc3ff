"""A learned ranking of query completions.

How often a text will be searched by people not seen before is learned from the log
itself: the searches of one fifth of its users are predicted from those of the others,
from clicked searches and from link texts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIGNALS = ["searches", "clicked", "anchors"]


def fit_demand(texts: DataFrame) -> PipelineModel:
    """Fit the expected logarithm of ``demand`` to the logarithms of the ``SIGNALS``."""
    logs = ", ".join(f"log1p({c}) AS log_{c}" for c in SIGNALS)
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {logs} FROM __THIS__"),
        VectorAssembler(inputCols=[f"log_{c}" for c in SIGNALS], outputCol="features"),
        LinearRegression(labelCol="label", predictionCol="score", regParam=1e-6, solver="normal"),
    ]).fit(texts.withColumn("label", F.log1p("demand")))


def score_demand(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """(text, score) of every text."""
    return model.transform(texts).select("text", "score")
