"""Tests for processing a backlog in batches bounded by message count. All data is synthetic."""

import random

import pytest

from fleetgauge.sources import offsets
from fleetgauge.sources.offsets import at_or_after_offsets


@pytest.mark.parametrize("starts", [{}, {0: 1}, {-2: 2, 0: 0, 1: 3, 3: 1}])
def test_partitions_without_start_offset_are_read_in_full(spark, starts):
    partition_offsets = [
        (partition, offset)
        for partition in (-(2**31), *range(-3, 5), 2**31 - 1)
        for offset in range(3)
    ]
    rows = (
        spark.createDataFrame(partition_offsets, "src_partition INT, src_offset LONG")
        .filter(at_or_after_offsets(starts))
        .collect()
    )
    assert list(map(tuple, rows)) == [
        (p, offset) for p, offset in partition_offsets if offset >= starts.get(p, 0)
    ]
