"""Idempotent batch loads of typed samples from log files or a topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.clock import format_utc_timestamp
from fleetgauge.operators.local_times import resolve_local_times
from fleetgauge.operators.parsing import (
    classify_lines,
    get_rejected_lines,
    to_lines,
    get_valid_samples,
)
from fleetgauge.plans.picks import last_row_per_group
from fleetgauge.plans.scratch import cached
from fleetgauge.plans.shaping import repartition_small_input
from fleetgauge.schema import (
    ARRIVAL_ORDER,
    CAPTURE_POSITION,
    METRICS_DDL,
    POSITION_COLUMNS,
)
from fleetgauge.sources.log_files import read_log_files
from fleetgauge.stores.archive import ARCHIVE_KEY, CAPTURE_PRECEDENCE, Archive
from fleetgauge.stores.quarantine import Quarantine
from fleetgauge.stores.table import Table

_LOCAL_SAMPLES = f"""
    capture_id BIGINT, line_no BIGINT, host_id BIGINT, time_zone STRING, local_time STRING, is_ambiguous BOOLEAN,
    ts TIMESTAMP, {METRICS_DDL}
"""


def backfill(
    spark: SparkSession, log_folder: str, path: str, time_zone: Column | str = "UTC"
) -> Archive:
    """Load a folder of captured logs into the archive at ``path``, quarantining rejected lines.

    For each host and second, the last line of the latest capture is kept, so files can be loaded
    in any order and any number of times. Log timestamps are interpreted as local time in ``time_zone``.
    """
    archive = Archive(spark, path, CAPTURE_PRECEDENCE)
    with cached(classify_lines(read_log_files(spark, log_folder))) as lines:
        Quarantine(spark, f"{path}/quarantine").add_unseen(
            get_rejected_lines(lines), ["file", "line_no"]
        )
        samples = get_valid_samples(lines)
        if isinstance(time_zone, Column) or time_zone != "UTC":
            samples = resolve_local_times(samples, time_zone, log=["file"])
        archive.merge(
            last_row_per_group(samples, ARCHIVE_KEY, [*CAPTURE_POSITION, "file"])
        )
    return archive


def load_local_lines(
    lines: DataFrame, path: str, time_zone: Column | str = "UTC"
) -> DataFrame:
    """Convert captured lines from local time to UTC samples, overwrite the table at ``path`` and return its rows.

    ``time_zone`` is a single zone name or a column with each collector's zone. Invalid lines are dropped.
    """
    time_zone_col = (
        F.lit(time_zone)
        if isinstance(time_zone, str)
        else F.coalesce(time_zone, F.lit("UTC"))
    )
    local_samples = get_valid_samples(classify_lines(lines)).withColumns(
        {"time_zone": time_zone_col, "local_time": format_utc_timestamp("ts")}
    )
    return Table(lines.sparkSession, path, _LOCAL_SAMPLES).refresh(
        resolve_local_times(local_samples, F.col("time_zone"))
    )


def merge_messages(
    messages: DataFrame, archive: Archive, quarantine: Quarantine
) -> DataFrame:
    """Upsert a topic's samples into ``archive``, keeping the latest arrival. Returns each key's ``merge_action``."""
    with cached(classify_lines(to_lines(repartition_small_input(messages)))) as lines:
        quarantine.add_unseen(get_rejected_lines(lines), POSITION_COLUMNS)
        return archive.merge(
            last_row_per_group(get_valid_samples(lines), ARCHIVE_KEY, ARRIVAL_ORDER)
        )
