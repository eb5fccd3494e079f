"""Finishing-order prediction from facts known before the race.

Features per result: grid slot (a pit-lane start counts as the back of the
field), qualifying position, field size, and the driver's and team's mean
finishing order over training races (target encoding, with the overall
training mean for unseen drivers and teams). A gradient-boosted tree
regressor from Spark ML is trained on races before the split year; the fitted
pipeline is saved, and results from the split year on are scored. Every step
is a distributed DataFrame or ML stage.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.plans.championship import with_year

FEATURES = ["grid_slot", "qualifying_slot", "field_size", "driver_mean", "team_mean", "grid_share"]


def race_entries(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """One row per result of a known race with its pre-race facts and label."""
    rows = with_year(results, races)
    field = F.count(F.lit(1)).over(Window.partitionBy("raceId"))
    quali = qualifying.groupBy("raceId", "driverId").agg(F.min("position").alias("qualifying_position"))
    entries = rows.join(quali, ["raceId", "driverId"], "left").withColumn("field_size", field.cast("double"))
    grid = F.col("grid").cast("double")
    return entries.select(
        "resultId", "raceId", "year", "driverId", "constructorId", "field_size",
        F.when(grid > 0, grid).otherwise(F.col("field_size")).alias("grid_slot"),
        F.coalesce(F.col("qualifying_position").cast("double"), F.col("field_size")).alias("qualifying_slot"),
        F.col("positionOrder").cast("double").alias("label"),
    )


def _encode(entries: DataFrame, training: DataFrame) -> DataFrame:
    overall = F.lit(training.agg(F.avg("label")).first()[0]).cast("double")
    driver = training.groupBy("driverId").agg(F.avg("label").alias("driver_mean"))
    team = training.groupBy("constructorId").agg(F.avg("label").alias("team_mean"))
    joined = (
        entries.join(driver, "driverId", "left")
        .join(team, "constructorId", "left")
    )
    return joined.select(
        *entries.columns,
        F.coalesce(F.col("driver_mean"), overall).alias("driver_mean"),
        F.coalesce(F.col("team_mean"), overall).alias("team_mean"),
        (F.col("grid_slot") / F.col("field_size")).alias("grid_share"),
    )


def train_and_score(
    results: DataFrame,
    races: DataFrame,
    qualifying: DataFrame,
    model_path: str,
    split_year: int = 2020,
    seed: int = 7,
) -> DataFrame:
    """Fit on races before ``split_year``, save the model, and score later races.

    Returns (resultId, predicted) for every result of a known race from ``split_year`` on.
    """
    entries = race_entries(results, races, qualifying)
    training = entries.where(F.col("year") < split_year)
    encoded = _encode(entries, training)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxDepth=4, maxIter=40, seed=seed),
    ])
    model = pipeline.fit(encoded.where(F.col("year") < split_year))
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(encoded.where(F.col("year") >= split_year))
    return scored.select("resultId", F.col("prediction").cast("double").alias("predicted"))


def mean_absolute_errors(results: DataFrame, races: DataFrame, predictions: DataFrame, split_year: int = 2020) -> DataFrame:
    """Model MAE next to the MAE of always predicting the training mean."""
    rows = with_year(results, races)
    mean = F.lit(rows.where(F.col("year") < split_year).agg(F.avg("positionOrder")).first()[0])
    test = rows.where(F.col("year") >= split_year).join(predictions, "resultId")
    return test.agg(
        F.avg(F.abs(F.col("predicted") - F.col("positionOrder"))).alias("model_mae"),
        F.avg(F.abs(mean - F.col("positionOrder"))).alias("baseline_mae"),
    )
