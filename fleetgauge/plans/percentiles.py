"""Exact percentiles that sort only the values near each target rank."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.plans.scratch import pin

_BIN_BITS = 16


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``n_values`` and each named percentile of the integer column ``value_col`` per group.

    Percentile p is the value at rank ceil(p * n / 100), so 0 is the minimum and 100 the maximum.
    A coarse histogram locates the bin for each rank, and only those bins are sorted. Both steps
    read materialized counts, so ``df`` is evaluated once. Keys and values must not be null.
    """
    value_counts = pin(df.groupBy(*keys, value_col).count()).withColumn(
        "_bin", F.shiftright(value_col, _BIN_BITS)
    )
    group_window = Window.partitionBy(*keys)
    ranks = {
        name: f"greatest(({percentile} * n_values + 99) DIV 100, 1)"
        for name, percentile in percentiles.items()
    }
    target_bins = (
        value_counts.groupBy(*keys, "_bin")
        .agg(F.sum("count").alias("_size"))
        .withColumns(
            {
                "n_values": F.sum("_size").over(group_window),
                "_below": F.sum("_size").over(group_window.orderBy("_bin"))
                - F.col("_size"),
            }
        )
        .filter(
            " OR ".join(
                f"{rank} BETWEEN _below + 1 AND _below + _size"
                for rank in ranks.values()
            )
        )
    )
    bin_window = Window.partitionBy(*keys, "_bin").orderBy(value_col)
    return (
        value_counts.join(target_bins, [*keys, "_bin"])
        .withColumn("_rank", F.col("_below") + F.sum("count").over(bin_window))
        .groupBy(*keys, "n_values")
        .agg(
            *(
                F.expr(f"min({value_col}) FILTER (WHERE _rank >= {rank}) AS {name}")
                for name, rank in ranks.items()
            )
        )
    )
