"""Unsupervised anomaly scoring for host metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import utc_day_start
from fleetgauge.models.features import compute_window_means
from fleetgauge.plans.scratch import pin
from fleetgauge.schema import METRIC_COLUMNS

# Lower bound on a metric's spread, in scaled units, so a constant metric cannot dominate the score.
_MIN_SPREAD = 0.25
_QUANTILES = (0.1, 0.5, 0.9)


def anomaly_scores(series: DataFrame, train_before: date) -> DataFrame:
    """Score each host's ten-second windows from ``train_before`` onward; higher is more anomalous.

    The baseline is each metric's median and its lower and upper spread over the earlier windows.
    Quantiles are used so that faults in the training data do not skew the baseline. The score is
    the Euclidean norm of the metrics' deviations from their medians, each divided by its spread.
    """
    windows_df = pin(compute_window_means(series))
    is_training = F.col("ts") < utc_day_start(train_before)
    baselines = windows_df.filter(is_training).approxQuantile(
        list(METRIC_COLUMNS), list(_QUANTILES), 0.005
    )
    squared_distances = []
    for metric, quantiles in zip(METRIC_COLUMNS, baselines):
        low, median, high = quantiles or (0.0, 0.0, 0.0)
        lower_spread = max(median - low, _MIN_SPREAD)
        upper_spread = max(high - median, _MIN_SPREAD)
        squared_distances.append(
            f"pow(greatest(({median}D - {metric}) / {lower_spread}D, ({metric} - {median}D) / {upper_spread}D), 2)"
        )
    return windows_df.filter(~is_training).selectExpr(
        "host_id",
        "ts AS window_start",
        "n_samples",
        f"sqrt({' + '.join(squared_distances)}) AS score",
    )
