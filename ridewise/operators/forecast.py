"""Next-hour demand forecasting with an MLlib regression forest.

The forest predicts an hour's demand from the six previous lags.  Training
input is hash-partitioned by its row count and sorted inside the partitions, so
a fixed seed gives the same forest on every run.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.schemas import LAG_COLUMNS
from ridewise.sources.storage import shared_dir

STATION = "start_station_name"
DEFAULT_TREES = 50
DEFAULT_DEPTH = 10
DEFAULT_SEED = 42
# Training rows to a partition; the number of rows alone decides how many there are.
ROWS_PER_PARTITION = 25_000


class NoTrainingRowsError(ValueError):
    """Raised when a forecast has no training samples to fit on."""


def assemble_features(samples: DataFrame, lag_columns: Sequence[str] = LAG_COLUMNS) -> DataFrame:
    """Add ``features`` (lags, most recent first) and, when there is a demand, ``label``."""
    assembler = VectorAssembler(inputCols=list(lag_columns), outputCol="features", handleInvalid="error")
    if "demand" in samples.columns:
        samples = samples.withColumn("label", F.col("demand"))
    return assembler.transform(samples)


def feature_vectors(samples: DataFrame) -> DataFrame:
    """``(start_station_name, hour_ts, features, label)`` with features as ``array<double>``."""
    assembled = assemble_features(samples)
    return assembled.select(STATION, "hour_ts", vector_to_array("features").alias("features"), "label")


def fit_demand_model(
    train: DataFrame,
    num_trees: int = DEFAULT_TREES,
    max_depth: int = DEFAULT_DEPTH,
    seed: int = DEFAULT_SEED,
    partitions: int | None = None,
    features: Sequence[str] = LAG_COLUMNS,
) -> RandomForestRegressionModel:
    """Fit a regression forest of ``features`` (by default the lags) predicting demand.

    The training rows are hash-partitioned into ``partitions`` parts (by default one
    per 25,000 rows) and sorted within them, whatever the session's shuffle settings,
    so the same input and seed give the same forest on any cluster.  Raises
    :class:`NoTrainingRowsError` when ``train`` is empty.
    """
    rows = train.count()
    if not rows:
        raise NoTrainingRowsError("no training rows: no station in scope has enough complete lag samples")
    order = [STATION, "hour_ts"] if "hour_ts" in train.columns else [STATION]
    order += [c for c in (*LAG_COLUMNS, "demand") if c in train.columns and c not in order]
    stable = train.repartition(partitions or math.ceil(rows / ROWS_PER_PARTITION), *order).sortWithinPartitions(*order)
    # Node ids are cached between levels and up to 512 MB of split
    # statistics are gathered per pass: fewer passes over the samples, same
    # forest.  Cached node ids are checkpointed into the shared folder.
    shared_dir(train.sparkSession)
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        cacheNodeIds=True,
        maxMemoryInMB=512,
    )
    return forest.fit(assemble_features(stable, features))


def predict_demand(
    model: RandomForestRegressionModel, samples: DataFrame, features: Sequence[str] = LAG_COLUMNS
) -> DataFrame:
    """Add ``prediction`` (and ``label`` when there is a demand): one step ahead from the true lags."""
    return model.transform(assemble_features(samples, features)).drop("features")


def _error() -> Column:
    return F.col("label").cast("double") - F.col("prediction")


def rmse() -> Column:
    """Aggregate: root mean squared error of ``prediction`` against ``label``."""
    err = _error()
    return F.sqrt(F.avg(err * err))


def r_squared() -> Column:
    """Aggregate: 1 - SSE / SST about the label mean; null when labels do not vary."""
    err = _error()
    return F.lit(1.0) - F.try_divide(F.avg(err * err), F.var_pop(F.col("label").cast("double")))


def regression_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``n_test``, ``rmse`` and ``r2`` of ``label`` against ``prediction``.

    rmse is null without rows; r2 = 1 - SSE / SST about the label mean, null
    when the labels do not vary.  Matches MLlib's RegressionEvaluator.
    """
    metrics = [F.count(F.lit(1)).alias("n_test"), rmse().alias("rmse"), r_squared().alias("r2")]
    return predictions.groupBy(*by).agg(*metrics) if by else predictions.agg(*metrics)


def predict_ahead(model: RandomForestRegressionModel, latest: DataFrame, steps: int) -> DataFrame:
    """One row per station and hour ahead, 1 to ``steps``: the lags and the prediction.

    ``latest`` has each station's ``forecast_hour`` and last observed demands as lags.
    From the second hour on, earlier predictions stand in for demand not yet known.
    All of a station's hours are predicted in its one row, so nothing is shuffled.
    """
    known = [f"_known_{k}" for k in range(len(LAG_COLUMNS), 0, -1)]  # oldest first
    rows = latest.select(STATION, "forecast_hour", *(F.col(c).cast("double").alias(f"_known_{c[4:]}") for c in LAG_COLUMNS))
    for _ in range(steps):
        lags = VectorAssembler(inputCols=known[: -len(LAG_COLUMNS) - 1 : -1], outputCol="features")
        answer = f"_known_{len(known) + 1}"
        rows = model.transform(lags.transform(rows)).drop("features").withColumnRenamed("prediction", answer)
        known.append(answer)
    first = len(LAG_COLUMNS)
    hours = [
        F.struct(
            F.lit(step).alias("step"),
            *(F.col(known[first + step - 1 - k]).alias(f"lag_{k}") for k in range(1, first + 1)),
            F.col(known[first + step - 1]).alias("prediction"),
        )
        for step in range(1, steps + 1)
    ]
    ahead = rows.select(STATION, "forecast_hour", F.explode(F.array(*hours)).alias("h"))
    hour = F.col("forecast_hour") + F.make_dt_interval(hours=F.col("h.step") - 1)
    return ahead.select(STATION, "h.step", hour.alias("forecast_hour"), *(f"h.{c}" for c in LAG_COLUMNS), "h.prediction")


def error_margin(calibration: DataFrame, tenths: int = 9) -> float | None:
    """The error that ``tenths`` in ten new forecasts should stay within; null with too few rows.

    It is a rank among the absolute errors of ``calibration``, rows the forest was not
    fitted on (split conformal prediction), so it assumes nothing about their distribution.
    """
    rows = calibration.count()
    rank = -(-tenths * (rows + 1) // 10)
    if rank > rows:
        return None
    at = (rank - 0.5) / rows
    return calibration.agg(F.expr(f"percentile_disc({at!r}) WITHIN GROUP (ORDER BY abs(label - prediction))")).first()[0]


def with_range(scored: DataFrame, margin: float | None) -> DataFrame:
    """Add ``lower``, at least 0, and ``upper``: the prediction less and plus ``margin``."""
    width = F.lit(margin).cast("double")
    lower = F.when(width.isNotNull(), F.greatest(F.col("prediction") - width, F.lit(0.0)))
    return scored.withColumn("lower", lower).withColumn("upper", F.col("prediction") + width)


def prediction_preview(predictions: DataFrame, n: int = 20) -> DataFrame:
    """The first n ``(label, prediction)`` pairs by station, lags, then label."""
    order = [STATION, *LAG_COLUMNS, "label"]
    return predictions.orderBy(*order).limit(n).select("label", "prediction")


def model_summary(model: RandomForestRegressionModel, train_rows: int, spark) -> DataFrame:
    """One row describing a fitted forest."""
    importances = [float(x) for x in model.featureImportances.toArray()]
    row = (model.getNumTrees, int(model.totalNumNodes), model.getOrDefault("maxDepth"), train_rows, importances)
    return spark.createDataFrame(
        [row], "num_trees int, total_nodes int, max_depth int, train_rows bigint, feature_importances array<double>"
    )
