"""Forecast a host's CPU utilization one minute ahead."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import (
    DAY,
    MINUTE,
    utc_day_start,
    add_seconds,
    slot,
    floor_timestamp,
)
from fleetgauge.functions.load import busy
from fleetgauge.models.features import with_features
from fleetgauge.plans.scans import with_running_aggregates
from fleetgauge.plans.scratch import pin

# Minimum number of samples for a minute to count as complete.
MIN_SAMPLES_PER_MINUTE = 30

_FEATURES = ("level", "last_5s", "last_15s", "last_30s", "usual")


def forecast_next_minute(series: DataFrame, train_before: date) -> DataFrame:
    """For each complete minute from ``train_before`` onward, forecast the next minute's mean CPU utilization.

    A ridge regression predicts the change from the current minute's mean. The features include the
    minute's trailing averages and the host's historical mean, so the model captures both momentum and
    mean reversion. Without training data, it predicts no change.
    """
    minutes_df = (
        series.select("host_id", "ts", busy().alias("busy"))
        .selectExpr(
            "*",
            "least(greatest(busy, 0), 100) AS share",
            f"{MINUTE} - pmod(unix_seconds(ts), {MINUTE}) age",
        )
        .groupBy("host_id", floor_timestamp("ts", MINUTE).alias("minute_start"))
        .agg(
            F.expr("count(*) AS n_samples"),
            F.expr("avg(busy) AS mean_busy"),
            F.expr("avg(share) AS level"),
            *(
                F.expr(
                    f"coalesce(avg(share) FILTER (WHERE age <= {lookback}) - avg(share), 0) AS last_{lookback}s"
                )
                for lookback in (5, 15, 30)
            ),
        )
        .filter(f"n_samples >= {MIN_SAMPLES_PER_MINUTE}")
    )
    minutes_df = pin(minutes_df)
    next_minute_df = minutes_df.select(
        "host_id",
        add_seconds("minute_start", -MINUTE).alias("minute_start"),
        F.col("mean_busy").alias("next_busy"),
        F.col("level").alias("next_level"),
    )
    history_df = with_running_aggregates(
        minutes_df,
        ["host_id"],
        slot("minute_start", DAY),
        ["minute_start"],
        sums={"n_earlier": F.lit(1), "sum_earlier": F.col("level")},
    )
    examples_df = pin(
        history_df.join(next_minute_df, ["host_id", "minute_start"], "left").selectExpr(
            "*",
            "coalesce((sum_earlier + level) / (n_earlier + 1) - level, 0) AS usual",
            "next_level - level AS change",
        )
    )

    cutoff = utc_day_start(train_before)
    train_df = examples_df.filter(
        F.col("change").isNotNull()
        & (add_seconds("minute_start", 2 * MINUTE) <= cutoff)
    )
    scored_df = examples_df.filter(F.col("minute_start") >= cutoff)
    n_examples = train_df.count()
    if not n_examples:
        scored_df = scored_df.withColumn("prediction", F.lit(0.0))
    else:
        regression = LinearRegression(
            labelCol="change", solver="normal", regParam=100 / n_examples
        )
        scored_df = regression.fit(with_features(train_df, _FEATURES)).transform(
            with_features(scored_df, _FEATURES)
        )
    return scored_df.selectExpr(
        "host_id",
        "minute_start",
        "mean_busy",
        "next_busy",
        "least(greatest(level + prediction, 0), 100) AS forecast",
    )
