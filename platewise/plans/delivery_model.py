"""How long deliveries take, learnt from past routes."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.geo import haversine_km
from platewise.session import work_path
from platewise.sources.feeds import read_feed
from platewise.sources.files import write

CUTOVER = datetime(2024, 10, 1, tzinfo=timezone.utc)
LONGEST_KM = 200.0
SHORTEST_MINUTES = 1.0
FEATURES = ["km", "estimate"]


def _features(routes: DataFrame) -> DataFrame:
    """Distance and the dispatcher's estimate; the straight line stands in for an impossible distance, null for both."""
    line = haversine_km("start_lat", "start_lon", "end_lat", "end_lon")
    km = F.coalesce(*[F.when((c > 0) & (c <= LONGEST_KM), c) for c in (F.col("distance_km"), line)])
    minutes = (F.unix_micros("end_time") - F.unix_micros("start_time")) / 60e6
    estimate = F.col("estimated_duration_min").cast("double")
    return routes.withColumns({"km": km, "estimate": F.when(estimate > 0, estimate), "actual_minutes": F.when(minutes > 0, minutes)})


def learn_delivery_time(routes: DataFrame) -> PipelineModel:
    """Least squares over all finished routes; needs at least one with a distance and an estimate."""
    steps = [Imputer(inputCols=FEATURES, outputCols=["known_km", "known_estimate"]),
             VectorAssembler(inputCols=["known_km", "known_estimate"], outputCol="features"),
             LinearRegression(labelCol="actual_minutes", solver="normal", regParam=1e-6)]
    return Pipeline(stages=steps).fit(_features(routes).where("actual_minutes IS NOT NULL").select(*FEATURES, "actual_minutes"))


def predict_delivery_time(model: PipelineModel, routes: DataFrame) -> DataFrame:
    return model.transform(_features(routes)).select(
        "route_id", "actual_minutes", F.col("estimated_duration_min").alias("estimated_minutes"),
        F.greatest("prediction", F.lit(SHORTEST_MINUTES)).alias("predicted_minutes"))


def prediction_errors(predicted: DataFrame) -> DataFrame:
    """One row: routes with actual and estimated minutes, and the mean absolute errors of estimate and model over them."""
    known = predicted.where("actual_minutes IS NOT NULL AND estimated_minutes IS NOT NULL")
    return known.agg(F.count("*").alias("routes"),
                     F.avg(F.abs(F.col("estimated_minutes") - F.col("actual_minutes"))).alias("estimate_error"),
                     F.avg(F.abs(F.col("predicted_minutes") - F.col("actual_minutes"))).alias("model_error"))


def delivery_time_job(spark: SparkSession, base: str, root: str | None = None, cutover: datetime = CUTOVER) -> DataFrame:
    """Learn from routes that ended before ``cutover`` and predict those that start later.

    Saves the model to ``root``/model, for later routes, and the errors to ``root``/errors.
    """
    root = root or work_path(spark, "delivery_time")
    routes = read_feed(spark, base, "route_src")
    past = routes.where((F.col("start_time") < F.lit(cutover)) & (F.col("end_time") < F.lit(cutover)))
    learn_delivery_time(past).save(f"{root}/model")
    predicted = predict_delivery_time(PipelineModel.load(f"{root}/model"), routes.where(F.col("start_time") >= F.lit(cutover)))
    write(prediction_errors(predicted), f"{root}/errors")
    return predicted
