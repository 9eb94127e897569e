"""Next-hour demand forecasts with a regression forest.

The hourly series and the marked lag samples of a forecast are checkpointed
into the shared folder: the busiest station, the station list, fitting (many
passes over the training rows) and scoring all start from the stored tables,
which hold one row per station and hour, instead of re-reading and
re-aggregating the rides.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.operators import demand, forecast, ranking
from ridewise.operators.weather import WEATHER_COLUMNS, add_weather
from ridewise.plans.tables import clean_rides, table_path, target_stations
from ridewise.schemas import LAG_COLUMNS
from ridewise.sources.storage import run_dir, shared_dir

STATION = "start_station_name"
METRICS_SCHEMA = f"{STATION} string, n_total bigint, n_train bigint, n_test bigint, rmse double, r2 double"


def _stored(spark: SparkSession, df: DataFrame) -> DataFrame:
    shared_dir(spark)
    return df.checkpoint(eager=True)


def _stored_series(spark: SparkSession, trips: DataFrame, filled: bool = False) -> DataFrame:
    """The hourly demand series of ``trips``, stored once in the shared folder."""
    series = demand.hourly_demand(trips)
    return _stored(spark, demand.fill_gaps(series) if filled else series)


def _target_series(spark: SparkSession, tables_dir: str, filled: bool = False) -> DataFrame:
    trips = ranking.station_trips(clean_rides(spark, tables_dir), target_stations(spark, tables_dir))
    return _stored_series(spark, trips, filled)


def _busiest_series(series: DataFrame) -> DataFrame:
    """The series of the station with most rides (ties to the smaller name)."""
    totals = series.groupBy(STATION).agg(F.sum("demand").alias("rides"))
    top = totals.orderBy(F.desc("rides"), F.asc(STATION)).limit(1).select(F.col(STATION).alias("_top"))
    return series.join(F.broadcast(top), series[STATION] == top["_top"], "left_semi")


def forecast_holdout(
    spark: SparkSession, series: DataFrame, holdout: str = "distinct"
) -> tuple[DataFrame, DataFrame]:
    """Fit on the training samples of a demand series; score the holdout.

    ``holdout`` is ``"distinct"`` (distinct samples equal to no training
    row) or ``"chronological"`` (every later sample).  Returns the stored,
    marked samples and the scored holdout.
    """
    if holdout not in ("distinct", "chronological"):
        raise ValueError(f"holdout must be 'distinct' or 'chronological', not {holdout!r}")
    marked = _stored(spark, demand.mark_train(demand.lag_samples(series)))
    model = forecast.fit_demand_model(demand.train_rows(marked))
    rest = demand.holdout_distinct(marked) if holdout == "distinct" else demand.holdout_chronological(marked)
    return marked, forecast.predict_demand(model, rest)


def station_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-hour demand of the target stations' distinct holdout, from six lags.

    Fails with :class:`~ridewise.operators.forecast.NoTrainingRowsError` when
    the target stations have no training rows.
    """
    _, scored = forecast_holdout(spark, _target_series(spark, tables_dir))
    return scored.select(STATION, *LAG_COLUMNS, "label", "prediction")


def prediction_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 label and prediction pairs of the target stations' holdout forecast."""
    return forecast.prediction_preview(station_demand_forecast(spark, tables_dir), 20)


def forecast_metrics(spark: SparkSession, tables_dir: str, show_preview: bool = True) -> DataFrame:
    """Holdout accuracy of the forecast for the busiest station.

    The busiest station is found on the stored series of all stations, so
    the rides are scanned once.  Prints the first 20 label and prediction
    pairs, as the forecast job's report, when ``show_preview`` is set.
    """
    series = _busiest_series(_stored_series(spark, clean_rides(spark, tables_dir)))
    marked, scored = forecast_holdout(spark, series)
    if show_preview:
        forecast.prediction_preview(scored, 20).show(20, truncate=False)
    return _metrics_per_station(marked, scored).select(STATION, "n_total", "n_train", "n_test", "rmse", "r2")


def _metrics_per_station(marked: DataFrame, scored: DataFrame) -> DataFrame:
    sizes = marked.groupBy(STATION).agg(
        F.count(F.lit(1)).alias("n_total"), F.count_if("is_train").alias("n_train")
    )
    metrics = forecast.regression_metrics(scored, by=[STATION])
    return sizes.join(metrics, STATION, "left").select(
        STATION,
        "n_total",
        "n_train",
        F.coalesce("n_test", F.lit(0).cast("bigint")).alias("n_test"),
        "rmse",
        "r2",
    )


def per_station_forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pooled forest over all stations; holdout accuracy reported per station."""
    series = _stored_series(spark, clean_rides(spark, tables_dir))
    marked, scored = forecast_holdout(spark, series)
    stations = series.select(STATION).distinct()
    per_station = _metrics_per_station(marked, scored)
    zero = F.lit(0).cast("bigint")
    return stations.join(per_station, STATION, "left").select(
        STATION,
        F.coalesce("n_train", zero).alias("n_train"),
        F.coalesce("n_test", zero).alias("n_test"),
        "rmse",
        "r2",
    )


def chosen_station_forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout accuracy for each listed target station, from a forest of its own.

    A listed station without rides has counts of 0.  The stations are named by the
    user, so there are few; their samples are stored once for all forests.
    """
    names = [r[0] for r in target_stations(spark, tables_dir).dropna().distinct().orderBy("station_name").collect()]
    marked = _stored(spark, demand.mark_train(demand.lag_samples(_target_series(spark, tables_dir))))
    result = spark.createDataFrame([], METRICS_SCHEMA)
    for name in names:
        own = marked.where(F.col(STATION) == name)
        rest = demand.holdout_distinct(own)
        try:
            scored = forecast.predict_demand(forecast.fit_demand_model(demand.train_rows(own)), rest)
        except forecast.NoTrainingRowsError:
            scored = rest.select(STATION, F.col("demand").alias("label"), F.lit(None).cast("double").alias("prediction"))
        result = result.unionByName(_metrics_per_station(own, scored))
    chosen = spark.createDataFrame([(n,) for n in names], "name string")
    zero = F.lit(0).cast("bigint")
    return chosen.join(result, F.col("name") == F.col(STATION), "left").select(
        F.col("name").alias(STATION), *(F.coalesce(c, zero).alias(c) for c in ("n_total", "n_train", "n_test")), "rmse", "r2"
    )


def filled_series_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target stations' forecast from clock-hour lags with a plain time split."""
    _, scored = forecast_holdout(spark, _target_series(spark, tables_dir, filled=True), "chronological")
    return scored.select(STATION, "hour_ts", *LAG_COLUMNS, "label", "prediction")


def weather_demand_forecast(spark: SparkSession, tables_dir: str, show_metrics: bool = True) -> DataFrame:
    """Target stations' forecast from clock-hour lags, weather and holidays, with a plain time split.

    Prints the holdout accuracy beside that of a forest of the lags alone, fitted on
    the same samples, when ``show_metrics`` is set.  Fails with
    :class:`~ridewise.operators.forecast.NoTrainingRowsError` without training rows.
    """
    readings, holidays = (spark.read.parquet(table_path(tables_dir, t)) for t in ("weather", "holidays"))
    samples = add_weather(demand.lag_samples(_target_series(spark, tables_dir, filled=True)), readings, holidays)
    marked = _stored(spark, demand.mark_train(samples))

    def scored(features: tuple[str, ...]) -> DataFrame:
        model = forecast.fit_demand_model(demand.train_rows(marked), features=features)
        return forecast.predict_demand(model, demand.holdout_chronological(marked), features)

    with_weather = scored((*LAG_COLUMNS, *WEATHER_COLUMNS))
    if show_metrics:
        both = {"lags, weather, holidays": with_weather, "lags": scored(LAG_COLUMNS)}
        first, second = (forecast.regression_metrics(s).withColumn("features", F.lit(name)) for name, s in both.items())
        first.unionByName(second).select("features", "n_test", "rmse", "r2").show(truncate=False)
    return with_weather.select(STATION, "hour_ts", *LAG_COLUMNS, *WEATHER_COLUMNS, "label", "prediction")


def next_hour_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each target station's predicted demand for the hour after its last observed hour.

    The forest is fitted on all of the target stations' complete samples.
    """
    series = _target_series(spark, tables_dir)
    model = forecast.fit_demand_model(demand.lag_samples(series))
    scored = forecast.predict_demand(model, demand.latest_lags(series))
    return scored.select(STATION, "forecast_hour", *LAG_COLUMNS, "prediction")


def next_day_demand_forecast(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Each target station's predicted demand for the 24 hours after its last ride.

    The forest is fitted on all clock-hour samples of the target stations; beyond the
    first hour it is fed its own predictions.
    """
    series = _target_series(spark, tables_dir, filled=True)
    model = forecast.fit_demand_model(demand.lag_samples(series))
    return forecast.predict_ahead(model, demand.latest_lags(series), hours)


ROLLING_SCHEMA = "week_start timestamp_ntz, n_train bigint, n_test bigint, rmse double, r2 double"


def rolling_forecast_evaluation(spark: SparkSession, tables_dir: str, at_once: int = 4) -> DataFrame:
    """Accuracy of the target stations' forecast week by week, each from the weeks before it.

    There is a forest for each week but the first, so their number depends on the length
    of the history alone; ``at_once`` of them are fitted side by side.
    """
    samples = demand.lag_samples(_target_series(spark, tables_dir, filled=True))
    weekly = _stored(spark, demand.mark_weeks(samples))
    weeks = [r[0] for r in weekly.select("week_start").distinct().orderBy("week_start").collect()]

    def evaluated(week: datetime) -> tuple:
        train = weekly.where(F.col("week_start") < F.lit(week)).drop("week_start")
        scored = forecast.predict_demand(forecast.fit_demand_model(train), weekly.where(F.col("week_start") == F.lit(week)))
        metrics = forecast.regression_metrics(scored).first()
        return week, train.count(), metrics["n_test"], metrics["rmse"], metrics["r2"]

    with ThreadPoolExecutor(at_once) as pool:
        return spark.createDataFrame(list(pool.map(evaluated, weeks[1:])), ROLLING_SCHEMA)


def demand_forecast_intervals(spark: SparkSession, tables_dir: str, show_share: bool = True) -> DataFrame:
    """Target stations' forecast with a range meant to hold the true demand nine times in ten.

    Of each station's samples the first 60 % fit the forest, the next 20 % show how far it
    errs, and the rest is scored.  Prints the share of true demands inside their range when
    ``show_share`` is set.  Fails with :class:`~ridewise.operators.forecast.NoTrainingRowsError`
    without training rows.
    """
    parts = _stored(spark, demand.mark_parts(demand.lag_samples(_target_series(spark, tables_dir, filled=True)), (60, 80)))
    model = forecast.fit_demand_model(parts.where("part = 0"))
    margin = forecast.error_margin(forecast.predict_demand(model, parts.where("part = 1")))
    ranged = forecast.with_range(forecast.predict_demand(model, parts.where("part = 2")), margin)
    if show_share:
        inside = F.avg(F.col("label").between(F.col("lower"), F.col("upper")).cast("double"))
        ranged.agg(F.count(F.lit(1)).alias("forecasts"), inside.alias("share_inside")).show()
    return ranged.select(STATION, "hour_ts", "label", "prediction", "lower", "upper")


def demand_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the forest on all stations' training rows and save it for scoring.

    Returns one row describing the model and where it was saved.
    """
    series = _stored_series(spark, clean_rides(spark, tables_dir))
    marked = _stored(spark, demand.mark_train(demand.lag_samples(series)))
    train = demand.train_rows(marked)
    model = forecast.fit_demand_model(train)
    path = run_dir(spark, "models", "demand_forest")
    model.write().save(path)
    summary = forecast.model_summary(model, train.count(), spark)
    return summary.withColumn("model_path", F.lit(path))
