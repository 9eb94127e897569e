"""Jobs run again: other files, failed writes, new checkpoints, tables kept as folders."""

import pytest
from pyspark.sql import functions as F

from ridewise.functions.time import parse_time
from ridewise.operators import forecast as forecast_ops
from ridewise.plans import forecast, load, reports
from ridewise.plans.tables import CLEAN_TABLE, clean_rides
from ridewise.schemas import RAW_TRIPS_SCHEMA
from ridewise.sources import trips as trip_tables
from ridewise.streaming import late


def raw_lines(spark, n, station="Oak"):
    """Made-up raw trip lines."""
    row = lambda i: (f"{i:016X}", "classic_bike", "2025-01-06 08:00:00", "2025-01-06 08:10:00", station, *[None] * 7, "member")
    return spark.createDataFrame([row(i) for i in range(n)], RAW_TRIPS_SCHEMA)


def test_loads_see_new_files_and_other_folders(spark, scratch):
    near, far = f"{scratch}/exp", f"{scratch}/a{scratch}/exp"
    raw_lines(spark, 3).write.parquet(far)
    assert spark.table(load.load_trips(spark, far, "parquet").clean).count() == 3
    raw_lines(spark, 5).write.mode("append").parquet(far)
    first = spark.table(load.load_trips(spark, far, "parquet").clean)
    assert first.count() == 8
    raw_lines(spark, 7).write.parquet(near)
    names = load.load_trips(spark, near, "parquet")
    assert spark.table(names.clean).count() == 7 and spark.table(names.rejected).count() == 0
    assert first.count() == 8  # a result in use keeps its rows


def test_a_failed_write_leaves_the_table(spark, scratch):
    raw_lines(spark, 4).write.parquet(f"{scratch}/raw")
    clean = load.load_trips(spark, f"{scratch}/raw", "parquet").clean
    broken = spark.table(clean).withColumn("start_hour", F.raise_error(F.lit("made to fail")).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        trip_tables.write_trips(broken, clean)
    assert spark.table(clean).count() == 4


def test_jobs_start_from_a_clean_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    names = load.load_trips(spark, f"{folder}/trips_raw.parquet", "parquet")
    bag = lambda df: sorted(map(tuple, df.collect()), key=repr)
    want, merged = bag(reports.station_hour_profile(spark, folder)), bag(reports.clean_table_reports(spark, folder))
    assert bag(reports.clean_table_reports(spark, "/nowhere", names.clean)) == merged
    spark.conf.set(CLEAN_TABLE, names.clean)
    try:
        assert bag(reports.station_hour_profile(spark, "/nowhere")) == want
    finally:
        spark.conf.unset(CLEAN_TABLE)
    rides = clean_rides(spark, folder).count()
    assert sum(r[-1] for r in merged if r[0] == "rides_by_day") == rides


def test_report_job_writes_where_it_is_told(spark, data_root, scratch, capsys):
    reports.trip_report_summary(spark, f"{data_root}/sf0.001", f"{scratch}/out").collect()
    printed = dict(line.split(": ") for line in capsys.readouterr().out.splitlines() if scratch in line)
    assert len(printed) == 6
    assert all(spark.read.parquet(path).count() > 0 for path in printed.values())


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n", " "])
def test_a_trailing_line_break_is_malformed(spark, end):
    assert spark.createDataFrame([("2025-01-06 08:00:00" + end,)], "s string").select(parse_time("s")).first()[0] is None


def test_events_without_a_station_move_no_watermark(spark):
    rows = [(0, "2025-01-31 09:00:00", None, 0), (1, "2025-01-31 08:00:05", "Oak", 40), (2, "2025-01-31 08:00:06", "Oak", 80)]
    events = spark.createDataFrame(rows, "event_id long, t string, station string, s long").select(
        "event_id", F.col("t").cast("timestamp").alias("event_time"), "station", F.timestamp_seconds("s").alias("received_at")
    )
    assert late.late_event_report(events).count() == 0


def test_a_saved_forest_scores_alike_under_other_settings(spark, data_root):
    from pyspark.ml.regression import RandomForestRegressionModel

    from ridewise.operators import demand

    folder = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    samples = demand.lag_samples(demand.hourly_demand(clean_rides(spark, folder)))

    def scores():
        model = RandomForestRegressionModel.load(forecast.demand_model_fit(spark, folder).first()["model_path"])
        return {(r[0], r[1]): r["prediction"] for r in forecast_ops.predict_demand(model, samples).collect()}

    first = scores()
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        assert first and scores() == pytest.approx(first)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_each_chosen_station_has_a_forest(spark, data_root):
    rows = forecast.chosen_station_forecast_metrics(spark, f"{data_root}/sf0.001").collect()
    assert rows and len({r[0] for r in rows}) == len(rows)
    for r in rows:
        assert r["n_train"] == int(0.8 * r["n_total"]) and r["n_test"] <= r["n_total"] - r["n_train"]
        assert (r["rmse"] is None) == (r["n_train"] == 0 or r["n_test"] == 0)
