"""Incident prediction and classification models trained on operator reports."""

from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions.clock import (
    MINUTE,
    utc_day_start,
    add_seconds,
    floor_timestamp,
)
from fleetgauge.models.features import (
    SEED,
    WINDOW_SECONDS,
    fit_for_scoring,
    scaled_metric_sql,
    compute_window_means,
    with_features,
)
from fleetgauge.plans.intervals import range_join
from fleetgauge.plans.scans import with_trailing_time_window
from fleetgauge.plans.scratch import pin

HORIZON_SECONDS = 30
EVIDENCE_SECONDS = 30

# Metrics that indicate CPU saturation, memory leaks, I/O stalls and CPU steal.
_SYMPTOM_METRICS = (
    "procs_runnable",
    "procs_blocked",
    "mem_free",
    "swap_in",
    "swap_out",
    "blocks_in",
    "cpu_user",
    "cpu_system",
    "cpu_idle",
    "cpu_iowait",
    "cpu_steal",
)
# Lookback ranges that each window is compared against, as (oldest, newest) seconds before the window.
_TREND_WINDOWS = {"recent": (20, 10), "earlier": (60, 30)}


def predict_incident_risk(
    series: DataFrame, incidents: DataFrame, train_before: date
) -> DataFrame:
    """Score each ten-second window from ``train_before`` onward for incident risk within 30 seconds of its end.

    A random forest uses the window's symptom metrics and their changes over the preceding minute. To
    avoid label leakage, it trains only on windows whose outcome was known before ``train_before``.
    """

    def build_trailing_means(window: WindowSpec) -> dict[str, Column]:
        frames = {
            name: window.rangeBetween(-oldest, -newest)
            for name, (oldest, newest) in _TREND_WINDOWS.items()
        }
        return {
            f"{metric}_{name}": F.avg(metric).over(frame)
            for name, frame in frames.items()
            for metric in _SYMPTOM_METRICS
        }

    delta_exprs = {
        f"{m}_{name}": f"coalesce({m} - {m}_{name}, 0)"
        for name in _TREND_WINDOWS
        for m in _SYMPTOM_METRICS
    }
    windows_df = with_trailing_time_window(
        compute_window_means(series, _SYMPTOM_METRICS), MINUTE, build_trailing_means
    ).selectExpr(
        "host_id",
        "ts",
        *_SYMPTOM_METRICS,
        *(f"{expr} AS {name}" for name, expr in delta_exprs.items()),
    )
    positives_df = (
        incidents.select(
            "host_id", floor_timestamp("started_ts", WINDOW_SECONDS).alias("onset")
        )
        .selectExpr(
            "*",
            f"explode(sequence({WINDOW_SECONDS}, {HORIZON_SECONDS}, {WINDOW_SECONDS})) AS lead",
        )
        .selectExpr(
            "host_id",
            "timestamp_seconds(unix_seconds(onset) - lead) AS ts",
            "1D AS label",
        )
        .distinct()
    )
    examples_df = pin(
        windows_df.join(positives_df, ["host_id", "ts"], "left").fillna({"label": 0})
    )

    cutoff = utc_day_start(train_before)
    feature_cols = [*_SYMPTOM_METRICS, *delta_exprs]
    train_df = examples_df.filter(
        add_seconds("ts", WINDOW_SECONDS + HORIZON_SECONDS) <= cutoff
    )
    scored_df = examples_df.filter(F.col("ts") >= cutoff)
    if train_df.filter("label = 1").isEmpty():
        scored_df = scored_df.withColumn("risk", F.lit(0.0))
    else:
        forest = RandomForestClassifier(
            numTrees=40, maxDepth=7, minInstancesPerNode=3, seed=SEED
        )
        scored_df = fit_for_scoring(
            forest, with_features(train_df, feature_cols)
        ).transform(with_features(scored_df, feature_cols))
        scored_df = scored_df.withColumn("risk", vector_to_array("probability")[1])
    return scored_df.selectExpr(
        "host_id", "ts AS window_start", "label = 1 AS is_positive", "risk"
    )


def classify_incidents(
    series: DataFrame, incidents: DataFrame, train_before: date
) -> DataFrame:
    """Classify each incident from ``train_before`` onward using its first 30 seconds of host metrics.

    ``predicted_kind`` is null if there are no samples in that interval or no incidents to train on.
    """
    intervals_df = incidents.select(
        "incident_id",
        "host_id",
        F.col("started_ts").alias("start_ts"),
        add_seconds("started_ts", EVIDENCE_SECONDS).alias("end_ts"),
    )
    features_df = (
        range_join(series, intervals_df, EVIDENCE_SECONDS)
        .groupBy("incident_id")
        .agg(
            F.expr("count(*) AS n_samples"),
            *(F.expr(f"avg({scaled_metric_sql(m)}) AS {m}") for m in _SYMPTOM_METRICS),
        )
    )
    examples_df = pin(
        incidents.select("incident_id", "started_ts", "kind").join(
            features_df, "incident_id", "left"
        )
    )

    is_training = F.col("started_ts") < utc_day_start(train_before)
    train_df = examples_df.filter(is_training).filter(
        "n_samples IS NOT NULL AND kind IS NOT NULL"
    )
    scored_df = examples_df.filter(~is_training).fillna(0)
    if train_df.isEmpty():
        scored_df = scored_df.withColumn("predicted_kind", F.lit(None).cast("string"))
    else:
        label_indexer = StringIndexer(inputCol="kind", outputCol="label").fit(train_df)
        forest = RandomForestClassifier(numTrees=60, maxDepth=4, seed=SEED)
        model = fit_for_scoring(
            forest, with_features(label_indexer.transform(train_df), _SYMPTOM_METRICS)
        )
        label_converter = IndexToString(
            inputCol="prediction",
            outputCol="predicted_kind",
            labels=label_indexer.labels,
        )
        scored_df = label_converter.transform(
            model.transform(with_features(scored_df, _SYMPTOM_METRICS))
        )
    return scored_df.selectExpr(
        "incident_id",
        "n_samples",
        "kind",
        "if(n_samples > 0, predicted_kind, NULL) AS predicted_kind",
    )
