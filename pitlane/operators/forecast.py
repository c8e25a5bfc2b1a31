"""Race lap-time forecast: learn lap time from circuit, compound, tyre age and lap number.

A Spark ML pipeline (distributed training, no data on the driver): circuit and compound are
one-hot encoded, tyre age enters per compound (tyres of different compounds wear at different
rates), and a linear model with a Huber loss is fitted on the laps of training races. The races
held out are those of the latest season: the model forecasts a season it never saw from the
seasons before it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.functions.durations import lap_time_seconds



def forecast_laps(laps: DataFrame, calendar: DataFrame, held_out_year: int | None = None) -> DataFrame:
    """Timed race laps with the model's inputs and a ``held_out`` flag (the latest season unless a
    year is given).

    laps: labelled race laps carrying TyreLife (see ingest.labelled_laps(extra=["TyreLife"])).
    """
    if held_out_year is None:
        held_out_year = calendar.where(F.col("race_round").isNotNull()).agg(F.max("year")).collect()[0][0]
    timed = laps.select(
        "year",
        "circuit",
        "driverId",
        "LapNumber",
        F.coalesce(F.col("Compound"), F.lit("UNKNOWN")).alias("Compound"),
        "TyreLife",
        lap_time_seconds(F.col("LapTime"), strict=False).alias("lap_s"),
    ).where(F.col("lap_s").isNotNull() & F.col("TyreLife").isNotNull() & F.col("LapNumber").isNotNull())
    return timed.withColumn("held_out", F.col("year") == F.lit(held_out_year))


def lap_time_pipeline(reg_param: float = 0.0) -> Pipeline:
    circuit = StringIndexer(inputCol="circuit", outputCol="circuit_ix", handleInvalid="keep")
    compound = StringIndexer(inputCol="Compound", outputCol="compound_ix", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["circuit_ix", "compound_ix"], outputCols=["circuit_vec", "compound_vec"])
    wear = Interaction(inputCols=["compound_vec", "TyreLife"], outputCol="compound_wear")
    features = VectorAssembler(
        inputCols=["circuit_vec", "compound_vec", "compound_wear", "TyreLife", "LapNumber"], outputCol="features"
    )
    # Huber loss: pit, safety-car and mistimed laps are far off the line and must not drag it
    model = LinearRegression(
        featuresCol="features", labelCol="lap_s", predictionCol="predicted_s", regParam=reg_param, loss="huber"
    )
    return Pipeline(stages=[circuit, compound, onehot, wear, features, model])


def fit_lap_time_model(train: DataFrame, reg_param: float = 0.0) -> PipelineModel:
    return lap_time_pipeline(reg_param).fit(train)


def lap_time_forecast(laps: DataFrame, calendar: DataFrame, reg_param: float = 0.0) -> DataFrame:
    """Predicted lap times of the held-out races' laps, next to the actual times."""
    # kept for the fit: indexing, encoding and the solver's iterations each pass over the laps
    data = forecast_laps(laps, calendar).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_lap_time_model(data.where(~F.col("held_out")), reg_param)
    scored = model.transform(data.where(F.col("held_out")))
    return scored.select(
        "year",
        "circuit",
        "driverId",
        "LapNumber",
        "Compound",
        "TyreLife",
        "lap_s",
        F.col("predicted_s").alias("predicted_s"),
        (F.col("predicted_s") - F.col("lap_s")).alias("error_s"),
    )


def forecast_error(predictions: DataFrame) -> float:
    """Root mean squared error of the held-out predictions, in seconds."""
    return RegressionEvaluator(labelCol="lap_s", predictionCol="predicted_s", metricName="rmse").evaluate(predictions)
