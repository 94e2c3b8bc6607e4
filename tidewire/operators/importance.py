"""Predicted importance of articles, learned from those that models have scored."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashed words per text column.
WORD_SLOTS = 1 << 12
LOWEST, HIGHEST = 1.0, 10.0


def _texts(articles: DataFrame) -> DataFrame:
    return articles.withColumns({name: F.coalesce(F.col(name), F.lit("")) for name in ("title", "content_clean")})


def predict_importance(scored: DataFrame, articles: DataFrame) -> DataFrame:
    """``articles`` with ``predicted``, from 1 to 10, learned from ``scored`` (with ``importance``).

    A sparse linear model over the words of title and content.  Its penalty is the
    size that the weight of a word without any influence reaches by chance, so few
    scored articles give the mean rather than noise.  Equal texts get equal
    predictions.  With nothing to learn from, every prediction is the middle of the
    scale.
    """
    known = scored.where(F.col("importance").isNotNull()).select(
        "title", "content_clean", F.col("importance").cast("double").alias("importance"))
    spread = known.agg(F.count(F.lit(1)).alias("n"), F.avg("importance").alias("mean"),
                       F.stddev_samp("importance").alias("deviation")).first()
    if spread.n < 2 or not spread.deviation:
        usual = (LOWEST + HIGHEST) / 2 if spread.mean is None else spread.mean
        return articles.withColumn("predicted", F.lit(min(max(float(usual), LOWEST), HIGHEST)))
    by_chance = spread.deviation * math.sqrt(2 * math.log(2 * WORD_SLOTS) / spread.n)
    stages = []
    for name in ("title", "content_clean"):
        stages += [
            RegexTokenizer(inputCol=name, outputCol=f"{name}_words", pattern=r"[\p{L}\p{M}\p{N}]+", gaps=False),
            HashingTF(inputCol=f"{name}_words", outputCol=f"{name}_slots", numFeatures=WORD_SLOTS, binary=True),
        ]
    stages += [
        VectorAssembler(inputCols=["title_slots", "content_clean_slots"], outputCol="features"),
        LinearRegression(labelCol="importance", predictionCol="raw", regParam=by_chance, elasticNetParam=1.0, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(_texts(known))
    bounded = F.least(F.greatest(F.col("raw"), F.lit(LOWEST)), F.lit(HIGHEST))
    return model.transform(_texts(articles)).select(*articles.columns, bounded.alias("predicted"))
