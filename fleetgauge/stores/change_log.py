"""The keyed table's change log of upserts and withdrawals (tombstones).

Row counts are collected while each part is written and are published with it, so readers can
size and plan their work without scanning the log.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetgauge.filesystem import Location
from fleetgauge.stores.snapshot import ROW_SCHEMA
from fleetgauge.stores.table import Part, Table

# Parquet readers ignore files whose names start with an underscore.
_COUNTS = "_counts"


class ChangeCounts(NamedTuple):
    """Row and withdrawal counts. None means the count is unknown."""

    n_rows: int | None = None
    n_withdrawals: int | None = None


class ChangeLog(Table):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, f"{ROW_SCHEMA}, is_withdrawal BOOLEAN")

    def counts(self, parts: Sequence[Part]) -> ChangeCounts:
        """Return the total counts for ``parts``. They are unknown if any part was written without counts."""
        files = [self.folder / f"{part.name}/{_COUNTS}" for part in parts]
        if not all(file.exists() for file in files):
            return ChangeCounts()
        part_counts = [ChangeCounts(**json.loads(file.read_text())) for file in files]
        return ChangeCounts(
            sum(part.n_rows for part in part_counts),
            sum(part.n_withdrawals for part in part_counts),
        )

    def _stage_part(self, df: DataFrame) -> Location:
        observation = Observation()
        count_exprs = map(
            F.expr, ("count(*) AS n_rows", "count_if(is_withdrawal) AS n_withdrawals")
        )
        staging_dir = super()._stage_part(df.observe(observation, *count_exprs))
        # Spark reports no observed metrics for a plan that it knows is empty.
        if counts := observation.get:
            (staging_dir / _COUNTS).write_text(json.dumps(counts))
        return staging_dir
