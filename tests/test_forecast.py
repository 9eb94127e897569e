"""Forest fitting, prediction bounds and regression metrics."""

import datetime as dt
import math

import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from ridewise.operators import demand, forecast
from ridewise.plans import forecast as forecast_jobs

DAY = dt.datetime(2025, 1, 6)


def metrics(spark, labels, predictions):
    df = spark.createDataFrame(list(zip(labels, predictions)), "label bigint, prediction double")
    return forecast.regression_metrics(df).first(), df


def test_metrics_known_values(spark):
    row, df = metrics(spark, [1, 2, 3, 4], [1.0, 2.0, 3.0, 6.0])
    assert row.n_test == 4 and abs(row.rmse - 1.0) < 1e-12 and abs(row.r2 - 0.2) < 1e-12
    evaluator = RegressionEvaluator(labelCol="label", predictionCol="prediction")
    assert abs(evaluator.evaluate(df, {evaluator.metricName: "rmse"}) - row.rmse) < 1e-12
    assert abs(evaluator.evaluate(df, {evaluator.metricName: "r2"}) - row.r2) < 1e-12


def test_metrics_constant_labels_give_null_r2(spark):
    row, _ = metrics(spark, [1, 1], [1.0, 2.0])
    assert abs(row.rmse - math.sqrt(0.5)) < 1e-12 and row.r2 is None


def test_metrics_empty(spark):
    df = spark.createDataFrame([], "label bigint, prediction double")
    row = forecast.regression_metrics(df).first()
    assert row.n_test == 0 and row.rmse is None and row.r2 is None


def samples(spark):
    rows = []
    for s, base in (("A", 3), ("B", 10)):
        for h in range(60):
            rows.append((s, DAY + dt.timedelta(hours=h), base + (h * 7) % 5))
    series = spark.createDataFrame(rows, "start_station_name string, hour_ts timestamp_ntz, demand bigint")
    return demand.mark_train(demand.lag_samples(series))


def test_predictions_stay_in_training_range_and_repeat(spark):
    marked = samples(spark)
    train = demand.train_rows(marked)
    labels = [r.demand for r in train.collect()]
    model = forecast.fit_demand_model(train, num_trees=10, max_depth=5)
    scored = forecast.predict_demand(model, demand.holdout_chronological(marked)).collect()
    assert scored and all(min(labels) <= r.prediction <= max(labels) for r in scored)
    again = forecast.fit_demand_model(train, num_trees=10, max_depth=5)
    rescored = forecast.predict_demand(again, demand.holdout_chronological(marked)).collect()
    assert sorted((r.hour_ts, r.prediction) for r in scored) == sorted((r.hour_ts, r.prediction) for r in rescored)


def test_no_training_rows_is_a_clear_error(spark):
    empty = samples(spark).where("false")
    with pytest.raises(forecast.NoTrainingRowsError):
        forecast.fit_demand_model(demand.train_rows(empty))


def test_forecast_jobs_on_small_tables(spark, data_root):
    tables = f"{data_root}/sf0.01"
    scored = forecast_jobs.station_demand_forecast(spark, tables)
    assert scored.columns == ["start_station_name", *[f"lag_{k}" for k in range(1, 7)], "label", "prediction"]
    assert scored.count() > 0
    m = forecast_jobs.forecast_metrics(spark, tables, show_preview=False).first()
    assert m.n_train == math.floor(0.8 * m.n_total)
    assert m.n_test <= m.n_total - m.n_train and m.rmse >= 0 and m.r2 <= 1
    preview = forecast_jobs.prediction_preview(spark, tables)
    assert preview.columns == ["label", "prediction"] and preview.count() <= 20
    nxt = forecast_jobs.next_hour_demand_forecast(spark, tables).collect()
    assert nxt and all(r.prediction is not None for r in nxt)
