"""Race pace of drivers who never all met: how much slower or faster each is than the others, over all seasons.

A driver's typical lap in a race is the median m. It is taken as a product of a factor f of the driver and one
of the race, so that the circuit, the weather and the cars of a season drop out. The factors are those with
the least sum of (ln m - ln f - ln c) squared. The race factors are eliminated, and what is left, one equation
per driver, is solved by conjugate gradients. Each step joins and sums the table of drivers and races, which
stays in Spark; only four sums come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.functions.durations import lap_time_millis
from pitlane.session import shared_dir

RACE = ["year", "circuit"]
#: Weighted size of what is left of the equations (in natural logarithms) at which the factors count as exact.
TOLERANCE = 1e-11
MAX_STEPS = 500


def race_medians(laps: DataFrame) -> DataFrame:
    """(driverId, year, circuit, log_median) of every driver with timed laps in a race."""
    millis = laps.select("driverId", *RACE, lap_time_millis(F.col("LapTime"), strict=True).alias("millis"))
    return millis.where("millis > 0").groupBy("driverId", *RACE).agg(F.log(F.median("millis") / 1000).alias("log_median"))


def driver_groups(pairs: DataFrame) -> DataFrame:
    """(driverId, leader): drivers linked by common races, directly or through others, have the same leader.

    Everyone takes the least leader met in any race, then that leader's own leader, until nothing changes.
    """
    groups = pairs.select("driverId", F.col("driverId").alias("leader")).distinct().checkpoint()
    while True:
        least = pairs.join(groups, "driverId").groupBy(*RACE).agg(F.min("leader").alias("leader"))
        met = pairs.join(least, RACE).groupBy("driverId").agg(F.min("leader").alias("met"))
        leaders = groups.select(F.col("driverId").alias("met"), F.col("leader").alias("beyond"))
        found = groups.join(met, "driverId").join(leaders, "met").select(
            "driverId", F.least("met", "beyond").alias("leader"), (F.least("met", "beyond") != F.col("leader")).alias("changed")
        ).checkpoint()
        groups = found.drop("changed")
        if found.where("changed").isEmpty():
            return groups


def log_factors(pairs: DataFrame) -> DataFrame:
    """(driverId, n_races, x): a solution of the least squares; in each group, x may still be shifted as a whole."""

    def over_races(values: DataFrame, value: str) -> DataFrame:
        """Per driver, the sum over its races of the mean value of all drivers in the race."""
        means = values.groupBy(*RACE).agg(F.avg(value).alias("_mean"))
        return pairs.select("driverId", *RACE).join(means, RACE).groupBy("driverId").agg(F.sum("_mean").alias("shared"))

    own = pairs.groupBy("driverId").agg(F.count("*").alias("n_races"), F.sum("log_median").alias("total"))
    rest = F.col("total") - F.col("shared")
    state = own.join(over_races(pairs, "log_median"), "driverId").select(
        "driverId", "n_races", F.lit(0.0).alias("x"), rest.alias("rest"), (rest / F.col("n_races")).alias("step")
    ).checkpoint()
    for _ in range(MAX_STEPS):
        shared = over_races(pairs.join(state.select("driverId", "step"), "driverId"), "step")
        state = state.join(shared, "driverId").withColumn("image", F.col("n_races") * F.col("step") - F.col("shared"))
        state = state.drop("shared").checkpoint()
        left, along, mixed, moved = state.agg(
            F.sum(F.expr("rest * rest / n_races")),
            F.sum(F.expr("step * image")),
            F.sum(F.expr("rest * image / n_races")),
            F.sum(F.expr("image * image / n_races")),
        ).first()
        if left is None or left <= TOLERANCE**2 or along <= 0:
            return state.select("driverId", "n_races", "x")
        length = left / along
        kept = max(0.0, left - 2 * length * mixed + length**2 * moved) / left
        rest = F.col("rest") - length * F.col("image")
        state = state.select(
            "driverId", "n_races", (F.col("x") + length * F.col("step")).alias("x"),
            rest.alias("rest"), (rest / F.col("n_races") + kept * F.col("step")).alias("step"),
        )
    raise RuntimeError(f"the pace factors did not settle in {MAX_STEPS} steps")


def driver_pace_rating(laps: DataFrame) -> DataFrame:
    """One row per driver with timed race laps: pace_factor (1.01 is 1% slower than the group, whose geometric
    mean is 1), its number of races, and the number of drivers it can be compared with."""
    shared_dir(laps.sparkSession)
    pairs = race_medians(laps).checkpoint()
    rated = log_factors(pairs).join(driver_groups(pairs), "driverId")
    groups = rated.groupBy("leader").agg(F.avg("x").alias("level"), F.count("*").alias("group_size"))
    return rated.join(groups, "leader").select(
        "driverId", F.exp(F.col("x") - F.col("level")).alias("pace_factor"), "n_races", "group_size"
    )
