"""Predict from a user's first clicks on an ad whether they will exceed the daily cap.

Bots click quickly and at regular intervals, so the model is a logistic regression on click timing features.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import DAY, window_end
from millrace.jobs.ads.cap import CAP_KEYS, DAILY_CAP, read_clicks
from millrace.operators.ranking import first_n_by_arrival
from millrace.sinks.tables import publish_table
from millrace.storage import SharedPath, materialize

EARLY_CLICK_COUNT = 10
_FEATURE_COLUMNS = ["typical_gap", "gap_spread", "unevenness", "shortfall"]
_DEFAULT_SCORE = 0.5


def build_early_click_features(clicks: DataFrame, cap: int = DAILY_CAP) -> DataFrame:
    """Return timing features and the `over_cap` label for each user, ad and day.

    Features are computed from the first `EARLY_CLICK_COUNT` clicks. Groups with fewer clicks are dropped.
    """
    ranked = first_n_by_arrival(clicks, CAP_KEYS, max(cap + 1, EARLY_CLICK_COUNT))
    early_times = F.sort_array(
        F.collect_list(F.when(F.col("arrival_no") <= EARLY_CLICK_COUNT, F.col("ts")))
    )
    groups = ranked.groupBy(*CAP_KEYS).agg(
        (F.count("*") > cap).alias("over_cap"), early_times.alias("times")
    )

    times = F.col("times")
    gaps = F.col("gaps")
    last_index = EARLY_CLICK_COUNT - 1
    gaps_df = groups.filter(F.size(times) == EARLY_CLICK_COUNT).withColumn(
        "gaps",
        F.sort_array(F.array(*(times[i + 1] - times[i] for i in range(last_index)))),
    )
    # Exclude the shortest and longest gaps, since a single duplicate or late click distorts them.
    short_gap = gaps[1]
    median_gap = gaps[last_index // 2]
    long_gap = gaps[last_index - 2]
    projected_clicks = EARLY_CLICK_COUNT + (
        window_end(times[last_index], DAY) - times[last_index]
    ) / (median_gap + 1)
    features = [
        F.log1p(median_gap),
        F.log1p(long_gap - short_gap),
        F.log1p(long_gap) - F.log1p(short_gap),
        # How far below the cap the user would stay if they kept clicking at this rate until midnight.
        F.log(F.greatest(cap / projected_clicks, F.lit(1.0))),
    ]
    return gaps_df.select(
        *CAP_KEYS,
        "over_cap",
        *(feature.alias(name) for name, feature in zip(_FEATURE_COLUMNS, features))
    )


def fit_click_model(training_df: DataFrame) -> PipelineModel | None:
    """Fit a model on the output of `build_early_click_features`. Return None unless both classes are present."""
    if training_df.select("over_cap").distinct().count() < 2:
        return None
    stages = [
        VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=25),
    ]
    return Pipeline(stages=stages).fit(
        training_df.withColumn("label", F.col("over_cap").cast("double"))
    )


def with_score(features_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `score`, the estimated probability of exceeding the cap."""
    if model is None:
        return features_df.withColumn("score", F.lit(_DEFAULT_SCORE))
    # Avoid `transform`: it ships the training summary to executors, along with a session that may not be serializable.
    lr_model = model.stages[-1]
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(_FEATURE_COLUMNS, lr_model.coefficients.toArray())
    )
    return features_df.withColumn(
        "score", 1 / (1 + F.exp(-sum(terms, F.lit(lr_model.intercept))))
    )


def click_fraud_early_score(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cap: int = DAILY_CAP,
    model: str | None = None
) -> DataFrame:
    """Estimate the probability of exceeding the daily cap from each user's first ten clicks on an ad.

    The latest day is held out from training. The model is saved to `model` under the output directory; pass
    that path as `model` to score new clicks without retraining.
    """
    features_df = materialize(
        build_early_click_features(read_clicks(spark, source, "seq"), cap)
    )
    latest_day = features_df.agg(F.max("click_day")).first()[0]
    features_df = features_df.withColumn(
        "held_out", F.col("click_day") == F.lit(latest_day)
    )
    fitted_model = (
        PipelineModel.load(model)
        if model
        else fit_click_model(features_df.filter(~F.col("held_out")))
    )
    if output is not None and fitted_model is not None and not model:
        fitted_model.write().overwrite().save(str(SharedPath(spark, output) / "model"))
    return publish_table(
        with_score(features_df, fitted_model).select(
            *CAP_KEYS, "held_out", "over_cap", "score"
        ),
        output,
        "scores",
    )
