"""Kernel temperature forecasts around a point and over a region."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.operators import backtest, forecast, temperature_model
from stormcell.plans.common import Tables, input_tag, publish_report
from stormcell.session import output_path


def station_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle distance from every located station to the default target point."""
    return forecast.station_distances(Tables(spark, folder).weather_stations)


def kernel_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Distance, day and hour kernel weights of every reading before the default target day."""
    t = Tables(spark, folder)
    return forecast.kernel_weights(t.temperature_obs, t.weather_stations)


def forecast_sum_kernel(spark: SparkSession, folder: str) -> DataFrame:
    """Eleven sum-kernel predictions for the default point and day, written as a report."""
    t = Tables(spark, folder)
    result = forecast.forecast_sum_kernel(t.temperature_obs, t.weather_stations)
    return publish_report(spark, result, "forecast_sum_kernel", ["time"], folder)


def forecast_product_kernel(spark: SparkSession, folder: str) -> DataFrame:
    """Eleven product-kernel predictions for the default point and day."""
    t = Tables(spark, folder)
    return forecast.forecast_product_kernel(t.temperature_obs, t.weather_stations)


def regional_forecast_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Sum-kernel noon forecasts for the default day at every region station's position."""
    t = Tables(spark, folder)
    return forecast.regional_forecast_grid(t.temperature_obs, t.weather_stations, t.regional_stations)


def forecast_backtest(spark: SparkSession, folder: str, first_day: str | None = None,
                      last_day: str | None = None) -> DataFrame:
    """Error per station of the sum-kernel forecast of every reading, each forecast
    from all history before its day; the days can be narrowed to a window."""
    t = Tables(spark, folder)
    return backtest.forecast_backtest(t.temperature_obs, t.weather_stations, first_day, last_day)


def kernel_width_search(spark: SparkSession, folder: str, first_day: str | None = None,
                        last_day: str | None = None) -> DataFrame:
    """Distance, day and hour widths ranked by forecast error on all readings, or on those of a window."""
    t = Tables(spark, folder)
    return backtest.kernel_width_search(t.temperature_obs, t.weather_stations, first_day, last_day)


def train_temperature_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the temperature model to readings before 2013-07-04, save it, and predict all later ones.

    The predictions are made by the model as it is loaded from where it was saved. The errors of model and
    baseline on the later readings are published as the report ``temperature_model_errors``.
    """
    t = Tables(spark, folder)
    readings = temperature_model.placed_readings(t.temperature_obs, t.weather_stations)
    first_day = F.lit(temperature_model.FIRST_TEST_DAY)
    training, later = readings.where(F.col("date") < first_day), readings.where(F.col("date") >= first_day)
    model = None
    if not training.isEmpty():
        path = output_path(spark, "models", "temperature", input_tag(folder))
        temperature_model.fit_temperature_model(training).write().overwrite().save(path)
        model = PipelineModel.load(path)
    predictions = temperature_model.predict(model, later)
    publish_report(spark, temperature_model.prediction_errors(predictions, training), "temperature_model_errors", ["predictor"], folder)
    return predictions
