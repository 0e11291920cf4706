"""The quarantine: a dead-letter table of rejected lines, each with its source and rejection reason."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.stores.table import Table, new_write_label

_SCHEMA = """
    host_id BIGINT, line STRING, reason STRING, n_tokens INT, bad_token INT,
    arrival_ts TIMESTAMP, batch_id BIGINT, src_partition INT, src_offset BIGINT,
    file STRING, capture_id BIGINT, line_no BIGINT
"""


class Quarantine(Table):
    """An append-only table. Topic lines are identified by partition and offset, log lines by file and line number."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _SCHEMA)

    def add_unseen(self, rejected_df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append a batch job's rejected lines, skipping those that match an existing row on ``key_columns``."""
        new_df = rejected_df.join(
            self.read().select(*key_columns), list(key_columns), "left_anti"
        )
        if not self.parts() or not new_df.isEmpty():
            self.add(new_write_label(), new_df)
