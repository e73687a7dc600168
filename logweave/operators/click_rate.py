"""What a bid request is worth: a logistic regression of clicks on the kind of request."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.audience import is_click, is_impression
from logweave.session import materialize, scratch_tables

REQUEST_FIELDS = ("client", "devicetype", "adspacetype", "networkmannername", "ispname", "provincename")


def click_rates(events: DataFrame, fields: Sequence[str] = REQUEST_FIELDS) -> DataFrame:
    """``(*fields, requests, click_rate)``: expected clicks per impression of every kind of bid request.

    A kind is a combination of values of ``fields``; each value, empty and null ones included, is a category.
    The model has an intercept and a weight per category.  It minimises the log loss summed over impressions
    and clicks plus half the sum of the squared weights.  Values that no impression or click has weigh nothing.
    Without an impression or without a click there is nothing to learn from, and so no rows.

    The log is read once and reduced to one row per kind, so the rounds of the fit run over few rows, however
    long the log is.  The driver holds the weights: one number per category.  The result is stored.
    """
    with scratch_tables(events.sparkSession):
        kinds = materialize(events.groupBy(*fields).agg(
            F.count_if(F.col("requestmode") == 1).alias("requests"),
            F.count_if(is_impression()).alias("seen"), F.count_if(is_click()).alias("clicked")), "request-kinds")
        # The encoder refuses empty names, so every category gets a mark in front.
        names = [f"category_{at}" for at in range(len(fields))]
        named = kinds.select("*", *(F.coalesce(F.concat(F.lit("="), F.col(f).cast("string")), F.lit("null")).alias(n)
                                    for f, n in zip(fields, names)))
        outcomes = F.explode(F.array(F.struct(F.lit(0.0).alias("label"), F.col("seen").cast("double").alias("events")),
                                     F.struct(F.lit(1.0).alias("label"), F.col("clicked").cast("double").alias("events"))))
        training = named.select(*names, outcomes.alias("o")).select(*names, "o.*").where("events > 0")
        seen, clicked = kinds.agg(F.sum("seen"), F.sum("clicked")).first()
        requests = named.where("requests > 0")
        if not seen or not clicked:
            rates = requests.where(F.lit(False)).withColumn("click_rate", F.lit(0.0))
        else:
            places, flags = [f"{n}_place" for n in names], [f"{n}_flags" for n in names]
            # Spark averages the loss, so the penalty is divided by the number of events as well.
            categories = Pipeline(stages=[
                StringIndexer(inputCols=names, outputCols=places, handleInvalid="keep"),
                OneHotEncoder(inputCols=places, outputCols=flags, dropLast=False),
                VectorAssembler(inputCols=flags, outputCol="features"),
            ]).fit(training)
            fitted = LogisticRegression(weightCol="events", regParam=1 / (seen + clicked), standardization=False, tol=0.0,
                                        maxIter=500).fit(categories.transform(training))
            # The weights are joined to the requests: a fitted model holds on to the session, which can't be sent to tasks.
            weights = np.split(fitted.coefficients.toArray(), np.cumsum(categories.stages[1].categorySizes)[:-1])
            log_odds = []
            for name, labels, own in zip(names, categories.stages[0].labelsArray, weights):
                table = events.sparkSession.createDataFrame(list(zip(labels, own.tolist())), f"{name} string, {name}_weight double")
                requests = requests.join(F.broadcast(table), name, "left")
                log_odds.append(F.coalesce(f"{name}_weight", F.lit(0.0)))
            rates = requests.withColumn("click_rate", F.exp(reduce(add, log_odds) + fitted.intercept))
        return materialize(rates.select(*fields, "requests", "click_rate"), "click-rates", keep=True)
