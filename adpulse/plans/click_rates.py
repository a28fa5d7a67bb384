"""Click rates of placements, predicted from those of earlier days."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import aggregates as agg
from adpulse.sources.tables import read_table

# What describes a placement; each value has an effect of its own.
PLACEMENT = ("advertiser_id", "area_id", "terminal_id", "position")

DEFAULT_DAY = "20190107"


def click_rate_prediction(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Expected clicks per impression of each placement that a day's log
    holds, learned from the days before it."""
    return predicted_click_rates(read_table(spark, data_dir, "ad_log"), day)


def predicted_click_rates(log: DataFrame, day: str) -> DataFrame:
    """``advertiser_id, area_id, terminal_id, position, click_rate``.

    A logistic regression tells clicks from impressions by the four values of
    a placement. Half the sum of the squared effects is added to its loss, so
    a value with few rows stays near the average, and one not seen before the
    day has no effect. Without both an impression and a click before the day
    the result is empty.

    Rows are counted by placement first, so that each pass of the fit reads
    placements, not log rows. The model holds one number for each value of the
    four columns.
    """
    events = log.where("view_type IN (1, 2)")
    # The encoder takes no empty names, so each value is marked by a sign before it.
    signs = {f"{c}_value": F.concat(F.lit("="), c) for c in PLACEMENT}
    placements = events.where(F.col("date") == day).select(*PLACEMENT).distinct()
    counts = agg.metric_counts(events.where(F.col("date") < day), PLACEMENT)
    outcomes = F.expr("inline(array(struct(0.0D AS clicked, double(pv) AS weight), struct(1.0D AS clicked, double(click) AS weight)))")
    past = counts.select(*PLACEMENT, outcomes).where("weight > 0").withColumns(signs).persist()
    try:
        total, kinds = past.agg(F.sum("weight"), F.count_distinct("clicked")).first()
        if kinds < 2:
            return placements.withColumn("click_rate", F.lit(0.0)).where(F.lit(False))
        numbers, effects = [f"{c}_number" for c in PLACEMENT], [f"{c}_effects" for c in PLACEMENT]
        model = Pipeline(stages=[
            # Unknown values get the last number, which the encoder leaves out.
            StringIndexer(inputCols=list(signs), outputCols=numbers, handleInvalid="keep"),
            OneHotEncoder(inputCols=numbers, outputCols=effects, dropLast=True),
            VectorAssembler(inputCols=effects, outputCol="features"),
            # The loss is a mean over all rows: the penalty counts as one of them,
            # and the fit goes on until far less than one row's share is left to gain.
            LogisticRegression(labelCol="clicked", weightCol="weight", regParam=1 / total, standardization=False, tol=3e-4 / total, maxIter=1000),
        ]).fit(past)
    finally:
        past.unpersist()
    log_odds = vector_to_array("rawPrediction")[1]
    return model.transform(placements.withColumns(signs)).select(*PLACEMENT, F.exp(log_odds).alias("click_rate"))
