"""Feature engineering helpers shared by the models."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import floor_timestamp
from fleetgauge.schema import CPU_COLUMNS, METRIC_COLUMNS

WINDOW_SECONDS = 10
SEED = 7


def scaled_metric_sql(metric: str) -> str:
    """Return SQL that scales a metric so one unit is a notable change and dirty values cannot become extreme."""
    if metric in CPU_COLUMNS:
        return f"least(greatest({metric}, 0), 100) / 10D"
    return f"log1p(greatest({metric}, 0))"


def compute_window_means(
    series: DataFrame, metrics: Sequence[str] = METRIC_COLUMNS
) -> DataFrame:
    """Return ``n_samples`` and the mean of each scaled metric per host and ten-second window starting at ``ts``."""
    return series.groupBy(
        "host_id", floor_timestamp("ts", WINDOW_SECONDS).alias("ts")
    ).agg(
        F.expr("count(*) AS n_samples"),
        *(
            F.expr(f"avg({scaled_metric_sql(metric)}) AS {metric}")
            for metric in metrics
        ),
    )


def with_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble ``columns`` into a ``features`` vector column."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def fit_for_scoring(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit a model and drop its training summary.

    The summary references the SparkSession, which is not serializable once any query has used an ``Observation``.
    """
    model = estimator.fit(train_df)
    model._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
    return model
