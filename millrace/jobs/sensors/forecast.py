"""Forecast a sensor's next water level, to warn before a threshold is crossed.

Levels change at a steady rate over short periods, so the model is a linear regression of the next change on
recent changes and on recent trends extrapolated to the time of the next reading.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import HOUR, MINUTE, is_gap_within_limit
from millrace.jobs.sensors.readings import READING_COLUMNS, SENSOR_KEYS, read_readings
from millrace.operators.ordered import OrderedLog
from millrace.sinks.tables import publish_table
from millrace.storage import SharedPath, materialize

# Levels outside this range are sensor faults.
VALID_LEVEL_RANGE = (0, 200)
_HISTORY_SECONDS = 15
_HOLDOUT_START_SECONDS = 45 * MINUTE
_FEATURE_COLUMNS = ["last_change", "change_before", "short_trend", "long_trend"]


def build_lag_features(readings: DataFrame) -> DataFrame:
    """Return valid readings that have three recent predecessors per sensor, with `previous_level` and lag features."""
    valid_readings = readings.filter(F.col("vc").between(*VALID_LEVEL_RANGE))
    lag_cols = ("previous", "second", "third")
    lagged = (
        OrderedLog.of(valid_readings, SENSOR_KEYS, ["ts", "seq"])
        .with_previous(F.struct("ts", "vc"), *lag_cols)
        .rows
    )
    lag1, lag2, lag3 = map(F.col, lag_cols)

    def extrapolate_trend(start: Column) -> Column:
        return (
            (lag1["vc"] - start["vc"])
            / (lag1["ts"] - start["ts"] + 1)
            * (F.col("ts") - lag1["ts"])
        )

    features = [
        lag1["vc"] - lag2["vc"],
        lag2["vc"] - lag3["vc"],
        extrapolate_trend(lag2),
        extrapolate_trend(lag3),
    ]
    return lagged.filter(
        is_gap_within_limit(F.col("ts"), lag3["ts"], _HISTORY_SECONDS)
    ).select(
        *readings.columns,
        lag1["vc"].alias("previous_level"),
        *(value.alias(name) for name, value in zip(_FEATURE_COLUMNS, features)),
    )


def fit_level_model(training_df: DataFrame) -> PipelineModel | None:
    """Fit a level-change model on `build_lag_features` output in one pass. Return None if no level changes."""
    training_df = training_df.withColumn("label", F.col("vc") - F.col("previous_level"))
    if training_df.filter(F.col("label") != 0).isEmpty():
        return None
    regression = LinearRegression(solver="normal", regParam=1e-4)
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features"),
            regression,
        ]
    ).fit(training_df)


def with_forecast(features_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `predicted_level`, falling back to the previous level if there is no model."""
    predictions = (
        model.transform(features_df)
        if model
        else features_df.withColumn("prediction", F.lit(0.0))
    )
    predicted_level = F.greatest(
        F.col("previous_level") + F.col("prediction"),
        F.lit(float(VALID_LEVEL_RANGE[0])),
    )
    return predictions.select(
        *features_df.columns, predicted_level.alias("predicted_level")
    )


def sensor_level_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None
) -> DataFrame:
    """Train a model and predict each reading's level from the three preceding readings.

    The last 15 minutes of every hour are held out from training. The model is saved under `model` in the output
    folder; pass that path as `model` to score new readings without retraining.
    """
    features_df = build_lag_features(
        read_readings(spark, source, "seq", *READING_COLUMNS)
    )
    features_df = materialize(
        features_df.withColumn(
            "held_out", F.pmod("ts", F.lit(HOUR)) >= _HOLDOUT_START_SECONDS
        )
    )
    fitted_model = (
        PipelineModel.load(model)
        if model
        else fit_level_model(features_df.filter(~F.col("held_out")))
    )
    if output is not None and fitted_model is not None and not model:
        fitted_model.write().overwrite().save(str(SharedPath(spark, output) / "model"))
    return publish_table(
        with_forecast(features_df, fitted_model).drop("ts", *_FEATURE_COLUMNS),
        output,
        "forecasts",
    )
