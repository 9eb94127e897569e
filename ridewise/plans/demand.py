"""Hourly demand series, lag samples and the train/holdout split, for all stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.operators import demand, forecast, ranking
from ridewise.plans.tables import clean_rides, with_rides
from ridewise.schemas import LAG_COLUMNS

STATION = "start_station_name"
_LAGS_SQL = ", ".join(LAG_COLUMNS)


def _lag_columns_sql(order: str) -> str:
    return ",\n  ".join(f"lag(demand, {k}) OVER (PARTITION BY start_station_name ORDER BY {order}) AS lag_{k}" for k in range(1, 7))


def demand_sql(body: str, scope: str = "rides", filled: bool = False) -> str:
    """DuckDB SQL with the demand CTEs: series, lagged, samples, marked, holdout."""
    if filled:
        series = f"""observed AS (SELECT start_station_name, hour_ts, count(*) AS demand FROM {scope}
  WHERE hour_ts IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT start_station_name, unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS hour_ts
  FROM (SELECT start_station_name, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour FROM observed GROUP BY 1)),
series AS (SELECT g.start_station_name, g.hour_ts, coalesce(o.demand, 0) AS demand
  FROM grid g LEFT JOIN observed o USING (start_station_name, hour_ts))"""
    else:
        series = f"series AS (SELECT start_station_name, hour_ts, count(*) AS demand FROM {scope} GROUP BY 1, 2)"
    return with_rides(
        f""", {series},
lagged AS (SELECT *,
  CAST(row_number() OVER (PARTITION BY start_station_name ORDER BY hour_ts NULLS FIRST) AS INTEGER) AS row_id,
  {_lag_columns_sql('hour_ts NULLS FIRST')}
  FROM series),
samples AS (SELECT start_station_name, hour_ts, demand, {_LAGS_SQL} FROM lagged
  WHERE hour_ts IS NOT NULL AND lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL
    AND lag_4 IS NOT NULL AND lag_5 IS NOT NULL AND lag_6 IS NOT NULL),
marked AS (SELECT *,
  row_number() OVER (PARTITION BY start_station_name ORDER BY hour_ts)
    <= floor(0.8 * count(*) OVER (PARTITION BY start_station_name)) AS is_train
  FROM samples),
holdout AS (SELECT start_station_name, {_LAGS_SQL}, demand FROM marked
  GROUP BY start_station_name, {_LAGS_SQL}, demand HAVING NOT bool_or(is_train))
{body}"""
    )


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.hourly_demand(clean_rides(spark, tables_dir))


HOURLY_STATION_DEMAND_SQL = demand_sql("SELECT start_station_name, hour_ts, demand FROM series")


def hourly_station_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly ride starts per station (observed hours, null hour included)."""
    return _series(spark, tables_dir)


HOURLY_STATION_DEMAND_FILLED_SQL = demand_sql(
    "SELECT start_station_name, hour_ts, demand FROM series", filled=True
)


def hourly_station_demand_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly ride starts per station with quiet hours filled in as zero."""
    return demand.fill_gaps(_series(spark, tables_dir))


DEMAND_ROW_NUMBERS_SQL = demand_sql("SELECT start_station_name, hour_ts, demand, row_id FROM lagged")


def demand_row_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's hourly demand rows numbered in time order, null hour first."""
    return demand.number_rows(_series(spark, tables_dir))


DEMAND_LAG_FEATURES_SQL = demand_sql(f"SELECT start_station_name, hour_ts, demand, {_LAGS_SQL} FROM lagged")


def demand_lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly demand rows with the previous six observed hours' demand."""
    return demand.lag_features(_series(spark, tables_dir))


COMPLETE_LAG_SAMPLES_SQL = demand_sql("SELECT * FROM samples")


def complete_lag_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly demand rows that have all six lags: the model's samples."""
    return demand.lag_samples(_series(spark, tables_dir))


FILLED_LAG_SAMPLES_SQL = demand_sql("SELECT * FROM samples", filled=True)


def filled_lag_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-hour lag samples of the gap-filled series: lags are clock hours."""
    return demand.lag_samples(demand.fill_gaps(_series(spark, tables_dir)))


TRAIN_SAMPLES_SQL = demand_sql(
    f"SELECT start_station_name, hour_ts, demand, {_LAGS_SQL} FROM marked WHERE is_train"
)


def train_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest 80 percent of each station's lag samples."""
    return demand.train_rows(demand.mark_train(demand.lag_samples(_series(spark, tables_dir))))


HOLDOUT_CHRONOLOGICAL_SQL = demand_sql(
    f"SELECT start_station_name, hour_ts, demand, {_LAGS_SQL} FROM marked WHERE NOT is_train"
)


def holdout_chronological(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lag sample after each station's training rows."""
    return demand.holdout_chronological(demand.mark_train(demand.lag_samples(_series(spark, tables_dir))))


HOLDOUT_DISTINCT_SQL = demand_sql("SELECT * FROM holdout")


def holdout_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-training lag samples, removing any equal to a training row."""
    return demand.holdout_distinct(demand.mark_train(demand.lag_samples(_series(spark, tables_dir))))


SPLIT_SIZES_SQL = demand_sql(
    """SELECT s.start_station_name,
       coalesce(m.n_total, 0) AS n_total, coalesce(m.n_train, 0) AS n_train, coalesce(h.n_test, 0) AS n_test
FROM (SELECT DISTINCT start_station_name FROM series) s
LEFT JOIN (SELECT start_station_name, count(*) AS n_total, count(*) FILTER (WHERE is_train) AS n_train
           FROM marked GROUP BY 1) m USING (start_station_name)
LEFT JOIN (SELECT start_station_name, count(*) AS n_test FROM holdout GROUP BY 1) h USING (start_station_name)"""
)


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: complete lag samples, training rows and distinct holdout rows."""
    return demand.split_sizes(_series(spark, tables_dir))


DEMAND_GAP_REPORT_SQL = demand_sql(
    """SELECT start_station_name, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour,
       count(*) AS observed_hours,
       CAST((epoch(max(hour_ts)) - epoch(min(hour_ts))) / 3600 + 1 - count(*) AS BIGINT) AS quiet_hours
FROM series WHERE hour_ts IS NOT NULL GROUP BY 1"""
)


def demand_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, the quiet clock hours between its first and last ride."""
    return demand.demand_gap_report(_series(spark, tables_dir))


STATION_DEMAND_STATS_SQL = demand_sql(
    """SELECT start_station_name, count(*) AS observed_hours, sum(demand) AS total_rides,
       sum(demand) / count(*) AS mean_demand, max(demand) AS max_demand
FROM series WHERE hour_ts IS NOT NULL GROUP BY 1"""
)


def station_demand_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: observed hours, total rides, mean and peak hourly demand."""
    return demand.station_demand_stats(_series(spark, tables_dir))


BUSIEST_STATION_HOURLY_SERIES_SQL = demand_sql(
    f"""SELECT start_station_name, hour_ts, demand, row_id, {_LAGS_SQL} FROM lagged
WHERE start_station_name = (SELECT start_station_name FROM rides GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""
)


def busiest_station_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest station's hourly series with row numbers and six lags."""
    trips = ranking.busiest_station_trips(clean_rides(spark, tables_dir), 1)
    series = demand.number_rows(demand.hourly_demand(trips))
    return demand.lag_features(series).select(STATION, "hour_ts", "demand", "row_id", *LAG_COLUMNS)


FEATURE_VECTORS_SQL = demand_sql(
    """SELECT start_station_name, hour_ts,
       [CAST(lag_1 AS DOUBLE), CAST(lag_2 AS DOUBLE), CAST(lag_3 AS DOUBLE),
        CAST(lag_4 AS DOUBLE), CAST(lag_5 AS DOUBLE), CAST(lag_6 AS DOUBLE)] AS features,
       demand AS label
FROM samples"""
)


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lag sample packed into a six-value feature vector with demand as label."""
    return forecast.feature_vectors(demand.lag_samples(_series(spark, tables_dir)))


LAG1_BASELINE_METRICS_SQL = demand_sql(
    """SELECT count(*) AS n_test,
       sqrt(avg((demand - lag_1) * (demand - lag_1))) AS rmse,
       CASE WHEN var_pop(demand) > 0
            THEN 1 - avg((demand - lag_1) * (demand - lag_1)) / var_pop(demand) END AS r2
FROM holdout"""
)


def lag1_baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of 'next hour equals the last observed hour' on the distinct holdout."""
    holdout = demand.holdout_distinct(demand.mark_train(demand.lag_samples(_series(spark, tables_dir))))
    scored = holdout.select(F.col("demand").alias("label"), F.col("lag_1").cast("double").alias("prediction"))
    return forecast.regression_metrics(scored)


DAY_AGO_BASELINE_METRICS_SQL = demand_sql(
    """, day_ago AS (
  SELECT *, lag(demand, 24) OVER (PARTITION BY start_station_name ORDER BY hour_ts) AS prev_day FROM series
), kept AS (SELECT * FROM day_ago WHERE prev_day IS NOT NULL),
split AS (SELECT *,
  row_number() OVER (PARTITION BY start_station_name ORDER BY hour_ts)
    <= floor(0.8 * count(*) OVER (PARTITION BY start_station_name)) AS in_train
  FROM kept)
SELECT count(*) AS n_test,
       sqrt(avg((demand - prev_day) * (demand - prev_day))) AS rmse,
       CASE WHEN var_pop(demand) > 0
            THEN 1 - avg((demand - prev_day) * (demand - prev_day)) / var_pop(demand) END AS r2
FROM split WHERE NOT in_train""",
    filled=True,
)


def day_ago_baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of 'this hour equals the same hour yesterday' on every station's later hours.

    The seasonal counterpart of the last-hour baseline: on the gap-filled
    series, each hour is predicted by the demand 24 clock hours earlier, and
    the last 20 percent of each station's predictable hours are scored.
    """
    filled = demand.fill_gaps(_series(spark, tables_dir))
    later = demand.holdout_chronological(demand.mark_train(demand.day_ago_samples(filled)))
    scored = later.select(F.col("demand").alias("label"), F.col("day_ago").cast("double").alias("prediction"))
    return forecast.regression_metrics(scored)
