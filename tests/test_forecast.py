"""The lap-time model must beat a per-circuit mean on races it did not train on."""

import os

from pyspark.sql import functions as F

from pitlane.operators import forecast, ingest
from pitlane.sources.tables import Feeds


def test_held_out_accuracy_beats_circuit_mean(spark, data_root):
    f = Feeds(spark, os.path.join(data_root, "sf0.01"))
    laps = ingest.labelled_laps(f.lap_feed, f.roster, f.calendar, extra=["TyreLife"]).drop("race_round")
    data = forecast.forecast_laps(laps, f.calendar).cache()
    preds = forecast.lap_time_forecast(laps, f.calendar)
    base = data.where(~F.col("held_out")).groupBy("circuit").agg(F.avg("lap_s").alias("m"))
    scored = preds.join(base, "circuit")
    model_err, base_err = scored.select(
        F.percentile_approx(F.abs(F.col("error_s")), 0.5), F.percentile_approx(F.abs(F.col("lap_s") - F.col("m")), 0.5)
    ).collect()[0]
    assert preds.count() == data.where(F.col("held_out")).count() > 0
    assert model_err < base_err
