"""The stint summary on hand-made laps and stops: counting rules, options and plan shape."""

from pyspark.sql import functions as F

from fixtures import GOLDEN_LAPS, GOLDEN_STINTS, GOLDEN_STOPS, LAP_COLUMNS, STOP_COLUMNS
from pitlane.functions.durations import half_up_mean_seconds, lap_time_millis
from pitlane.operators import stints


def _rows(df):
    return {(r.year, r.team, r.driver, r.Stint, r.Compound): (r.avgLapTime, r.NoOfLaps) for r in df.collect()}


def _golden(spark):
    return spark.createDataFrame(GOLDEN_LAPS, LAP_COLUMNS), spark.createDataFrame(GOLDEN_STOPS, STOP_COLUMNS)


def test_default_rules(spark):
    laps, stops = _golden(spark)
    got = _rows(stints.stint_summary(laps, stops))
    want = {k: (v[0], v[1]) for k, v in GOLDEN_STINTS.items() if v[1] is not None}
    assert got == want


def test_corrected_rules(spark):
    laps, _ = _golden(spark)
    got = _rows(stints.stint_summary_corrected(laps))
    assert got == {k: (v[2], v[3]) for k, v in GOLDEN_STINTS.items()}


def test_options_one_at_a_time(spark):
    laps, stops = _golden(spark)
    actual = _rows(stints.stint_summary(laps, stops, lap_count="actual"))
    assert actual[(2022, "red", "ada", 1, "SOFT")] == (90.151, 2)
    everyone = _rows(stints.stint_summary(laps, stops, require_stop=False))
    assert everyone[(2022, "blue", "crawley", 1, "SOFT")] == (95.75, 1)
    assert everyone[(2022, "red", "ada", 1, "SOFT")] == (90.151, 4)
    lenient = _rows(stints.stint_summary(laps, stops, strict=False))
    assert lenient[(2022, "red", "ada", 2, "HARD")] == (92.499, 4)


def test_schema(spark):
    laps, stops = _golden(spark)
    df = stints.stint_summary(laps, stops)
    assert df.columns == stints.STINT_COLUMNS
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "double", "int", "string", "bigint", "string", "string", "int", "string"
    ]


def test_aggregate_first_equals_fan_out_join(spark):
    """Aggregating laps then scaling by the stop count equals aggregating the lap-by-stop pairs."""
    laps, stops = _golden(spark)
    pairs = stints.lap_pit_join(laps, stops)
    t = lap_time_millis(F.col("LapTime"))
    fanned = pairs.groupBy("year", "circuit", "team", "driverId", "Stint", "Compound").agg(
        half_up_mean_seconds(F.sum(t), F.count(t)).alias("avgLapTime"), F.count("LapNumber").alias("NoOfLaps")
    )
    want = {(r.year, r.team, r.driverId, None if r.Stint is None else int(r.Stint), r.Compound): (r.avgLapTime, r.NoOfLaps) for r in fanned.collect()}
    assert _rows(stints.stint_summary(laps, stops)) == want


def test_result_does_not_depend_on_partitioning(spark):
    laps, stops = _golden(spark)
    a = _rows(stints.stint_summary(laps.repartition(1), stops.repartition(1)))
    b = _rows(stints.stint_summary(laps.repartition(7, "driverId"), stops.repartition(3)))
    assert a == b


def test_order_is_total_with_nulls_first(spark):
    laps, stops = _golden(spark)
    rows = stints.stint_order(stints.stint_summary_corrected(laps)).collect()
    keys = [tuple(r[c] for c in stints.STINT_KEY) for r in rows]
    assert keys == sorted(keys, key=lambda k: tuple((v is not None, v) for v in k))
    assert len(stints.stint_preview(stints.stint_summary_corrected(laps), 3).collect()) == 3


def test_driver_parameter_is_never_sql_text(spark):
    laps, stops = _golden(spark)
    s = stints.stint_summary_corrected(laps)
    assert stints.driver_stints(s, "ada' OR '1'='1").count() == 0
    assert stints.driver_stints_sql(spark, s, "ada' OR '1'='1").count() == 0
    assert stints.driver_stints_sql(spark, s, "ada").count() == 4


def test_union_of_seasons_equals_all_seasons(spark):
    laps, stops = _golden(spark)
    whole = stints.stint_summary(laps, stops)
    parts = [stints.stint_summary(laps.where(F.col("year") == y), stops.where(F.col("year") == y)) for y in (2022, 2023)]
    assert sorted(map(tuple, stints.stint_union(parts).collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_plan_has_no_python_and_scans_each_table_once(spark, data_root):
    from pitlane.operators import ingest
    from pitlane.sources.tables import Feeds

    f = Feeds(spark, f"{data_root}/sf0.001")
    df = stints.stint_summary(ingest.lap_ingest(f.lap_feed, f.roster, f.calendar), ingest.pit_ingest(f.pit_payloads, f.calendar))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("lap_feed.parquet") == 1
    assert plan.count("pit_payloads.parquet") == 1


def test_numbered_laps_scan_only_the_columns_in_use(spark, data_root):
    from pitlane import jobs

    plan = jobs.tyre_degradation(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "lap_feed.parquet" in line)
    assert "LapTime" in scan and "Sector1Time" not in scan and "TrackStatus" not in scan


def test_plan_combines_map_side_and_hashes_the_dimension_side(spark, data_root):
    from pitlane.operators import ingest
    from pitlane.sources.tables import Feeds

    f = Feeds(spark, f"{data_root}/sf0.001")
    laps = ingest.lap_ingest(f.lap_feed, f.roster, f.calendar)
    stops = ingest.pit_ingest(f.pit_payloads, f.calendar)
    plan = stints.stint_summary(laps, stops)._jdf.queryExecution().executedPlan().toString()
    # deliveries of a lap are combined before the shuffle
    assert "partial_max(struct(ingested_at" in plan
    # the dimension side is hashed per task; the feed is never the broadcast side
    assert "ShuffledHashJoin" in plan
    # the stint sums are combined map-side too
    assert "partial_sum" in plan
