"""Physical plans: pushdown, no Python in the hot path, no single-partition windows."""

import contextlib
import io
import re
from ridewise.plans import demand, reports
from ridewise.plans.tables import clean_rides


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_top_stations_prunes_columns_and_avoids_full_sort(spark, data_root):
    df = reports.top_start_stations(spark, f"{data_root}/sf0.001")
    plan = plan_of(df)
    assert "TakeOrderedAndProject" in plan
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("ride_id" not in line and "end_lat" not in line for line in read_schema)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_station_filter_reaches_the_scan(spark, data_root):
    df = clean_rides(spark, f"{data_root}/sf0.001").where("start_station_name = 'Oak'")
    pushed = [line for line in plan_of(df).splitlines() if "PushedFilters" in line]
    assert any("EqualTo(start_station_name,Oak)" in line for line in pushed)


def test_series_windows_are_partitioned_by_station(spark, data_root):
    for job in (demand.demand_lag_features, demand.train_samples, demand.demand_row_numbers):
        plan = plan_of(job(spark, f"{data_root}/sf0.001"))
        assert "SinglePartition" not in plan
        assert "hashpartitioning(start_station_name" in plan


def test_reports_aggregate_map_side(spark, data_root):
    plan = plan_of(reports.rides_by_rider_type(spark, f"{data_root}/sf0.001"))
    assert plan.count("HashAggregate") >= 2


def test_report_job_aggregate_scans_rides_once(spark, data_root):
    from ridewise.operators import reports as report_ops

    combined = report_ops.report_counts(clean_rides(spark, f"{data_root}/sf0.001"))
    plan = plan_of(combined)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert "Expand" in plan


def test_repeated_ids_take_one_scan_and_no_join(spark, data_root):
    from ridewise.operators.quality import duplicate_ride_ids
    from ridewise.plans.tables import raw_trips

    plan = plan_of(duplicate_ride_ids(raw_trips(spark, f"{data_root}/sf0.001")))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert "Join" not in plan


def test_gap_filling_reads_the_rides_once(spark, data_root):
    plan = plan_of(demand.filled_lag_samples(spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 2
    assert "Join" not in plan and "Union" not in plan
