"""Derived load metrics computed from a single sample."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A host is considered saturated when its CPU idle percentage is below this threshold.
SATURATION_IDLE_THRESHOLD = 10


def total(*metrics: str) -> Column:
    """Sum the metrics as BIGINT to avoid overflow, since each can span the full 32-bit range."""
    return F.expr(" + ".join(f"CAST({metric} AS BIGINT)" for metric in metrics))


def busy() -> Column:
    """Return the percentage of CPU time spent running user or kernel code."""
    return total("cpu_user", "cpu_system")


def is_saturated() -> Column:
    return F.expr(f"cpu_idle < {SATURATION_IDLE_THRESHOLD}")
