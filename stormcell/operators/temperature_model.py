"""A learned temperature model: a linear regression on place, season and time of day.

The yearly course may differ from place to place, and the daily course from season to season,
which products of their terms express. The whole way from a reading's station, date and time to
its prediction is one Spark ML pipeline, so a saved model needs nothing but those columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Interaction, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.operators.joins import bounded_broadcast

FIRST_TEST_DAY = dt.date(2013, 7, 4)

_TERMS = """
SELECT *, 1.0D AS one, latitude - 60 AS north, longitude - 15 AS east, COALESCE(elevation, 0) / 100 AS height,
       COS(year_angle) AS year_cos, SIN(year_angle) AS year_sin, COS(2 * year_angle) AS half_year_cos, SIN(2 * year_angle) AS half_year_sin,
       COS(day_angle) AS day_cos, SIN(day_angle) AS day_sin, COS(2 * day_angle) AS half_day_cos, SIN(2 * day_angle) AS half_day_sin
FROM (SELECT *, 2 * PI() * DAYOFYEAR(date) / 365.25 AS year_angle,
             2 * PI() * (CAST(SUBSTRING(time, 1, 2) AS INT) * 60 + CAST(SUBSTRING(time, 4, 2) AS INT)) / 1440 AS day_angle
      FROM __THIS__)
"""
PLACE = ["one", "north", "east", "height"]
SEASON = ["one", "year_cos", "year_sin", "half_year_cos", "half_year_sin"]
HOUR = ["day_cos", "day_sin", "half_day_cos", "half_day_sin"]


def placed_readings(temperature: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings with a value and a time, with the latitude, longitude and elevation of their registered station."""
    places = (stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .select("station", "latitude", "longitude", "elevation").dropDuplicates(["station"]))
    rows = temperature.where(F.col("value").isNotNull() & F.col("time").isNotNull()).select("station", "date", "time", "value")
    return rows.join(bounded_broadcast(places), "station")


def fit_temperature_model(readings: DataFrame, penalty: float = 1e-4) -> PipelineModel:
    """Fit the model to ``placed_readings``.

    All terms follow from place, day of the year and time of day. So readings that share these are
    first reduced to their mean and number, which gives the same fit: the years of the data add no
    rows to the regression, only weight.
    """
    same = readings.groupBy("latitude", "longitude", "elevation", "time", F.dayofyear("date")).agg(
        F.min("date").alias("date"), F.avg("value").alias("value"), F.count("*").cast("double").alias("weight"))
    # The sums of products cost far more than the rows weigh, so every core gets a share of them.
    same = same.repartition(readings.sparkSession.sparkContext.defaultParallelism)
    stages = [SQLTransformer(statement=_TERMS),
              *(VectorAssembler(inputCols=columns, outputCol=name) for name, columns in (("place", PLACE), ("season", SEASON), ("hour", HOUR))),
              Interaction(inputCols=["place", "season"], outputCol="yearly_course"),
              Interaction(inputCols=["hour", "season"], outputCol="daily_course"),
              VectorAssembler(inputCols=["yearly_course", "daily_course"], outputCol="features"),
              LinearRegression(featuresCol="features", labelCol="value", predictionCol="prediction", weightCol="weight",
                               solver="normal", regParam=penalty)]
    return Pipeline(stages=stages).fit(same)


def predict(model: PipelineModel | None, readings: DataFrame) -> DataFrame:
    """station, date, time, value, prediction for ``placed_readings``; without a model predictions are null."""
    scored = readings.withColumn("prediction", F.lit(None).cast("double")) if model is None else model.transform(readings)
    return scored.select("station", "date", "time", "value", "prediction")


def prediction_errors(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """predictor, n, rmse: the error of the model and of a baseline that predicts the mean training value of the calendar month."""
    means = training.groupBy(F.month("date").alias("month")).agg(F.avg("value").alias("baseline"))
    rows = predictions.withColumn("month", F.month("date")).join(F.broadcast(means), "month", "left")  # 12 rows
    both = F.explode(F.array(*(F.struct(F.lit(name).alias("predictor"), F.col(column).alias("guess"))
                               for name, column in (("model", "prediction"), ("monthly mean", "baseline")))))
    return (rows.select("value", both.alias("p")).groupBy("p.predictor")
            .agg(F.count("p.guess").alias("n"), F.sqrt(F.avg((F.col("value") - F.col("p.guess")) ** 2)).alias("rmse")))
