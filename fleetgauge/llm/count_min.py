"""A count-min sketch (Cormode and Muthukrishnan, 2005) for finding digests that occur exactly once.

The sketch never underestimates, so an estimate of one guarantees uniqueness. This needs only two
bits per counter: one for "at least once" and one for "at least twice". Digests are 32 uniformly
distributed bytes, and each row of the sketch uses eight of them as its hash.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.documents import ddl_to_arrow_schema, to_record_batch

DIGEST_BYTES = 32
# With a depth of three and four counters per digest in each row, about 1% of digests are overestimated.
_SKETCH_DEPTH = 3
_COUNTERS_PER_DIGEST = 4
_STRIPE_BYTES = 1 << 16
_STRIPE_SCHEMA = "start BIGINT, once BINARY, twice BINARY"


class CountMin:
    """A count-min sketch whose ``once`` and ``twice`` bitmaps hold one bit per counter, in row-major order."""

    def __init__(self, once: np.ndarray, twice: np.ndarray):
        self.once, self.twice = once, twice

    @classmethod
    def empty(cls, n_bytes: int) -> "CountMin":
        return cls(np.zeros(n_bytes, np.uint8), np.zeros(n_bytes, np.uint8))

    def add(self, digests: pa.Array) -> None:
        indices, counts = np.unique(
            _counter_indices(digests, len(self.once)), return_counts=True
        )
        repeated_indices = indices[(counts > 1) | _is_bit_set(self.once, indices)]
        for bitmap, indices_to_set in (
            (self.once, indices),
            (self.twice, repeated_indices),
        ):
            np.bitwise_or.at(
                bitmap,
                indices_to_set >> 3,
                (1 << (indices_to_set & 7)).astype(np.uint8),
            )

    def __add__(self, other: "CountMin") -> "CountMin":
        return CountMin(
            self.once | other.once, self.twice | other.twice | (self.once & other.once)
        )


def build_singleton_predicate(
    df: DataFrame, digest_col: str, max_width: int
) -> Callable[[Column | str], Column]:
    """Build a sketch of ``digest_col`` and return a predicate that matches only those of its values that occur once.

    False negatives are possible, and become more likely as the row count outgrows ``max_width`` counters.
    That limit caps the collected and broadcast data at three bits per unit of width.
    """
    sc = df.sparkSession.sparkContext
    n_bytes = _SKETCH_DEPTH * (
        min(_COUNTERS_PER_DIGEST * df.count(), max_width) // 8 + 1
    )
    schema = ddl_to_arrow_schema(_STRIPE_SCHEMA)

    def build_partition_sketch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sketch = CountMin.empty(n_bytes)
        for batch in batches:
            sketch.add(batch[digest_col])
        for start in range(0, n_bytes, _STRIPE_BYTES):
            stripe = slice(start, start + _STRIPE_BYTES)
            yield to_record_batch(
                [
                    (
                        start,
                        sketch.once[stripe].tobytes(),
                        sketch.twice[stripe].tobytes(),
                    )
                ],
                schema,
            )

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = CountMin.empty(1)
        for row in (row for batch in batches for row in batch.to_pylist()):
            merged += CountMin(
                np.frombuffer(row["once"], np.uint8),
                np.frombuffer(row["twice"], np.uint8),
            )
        yield to_record_batch(
            [(row["start"], merged.once.tobytes(), merged.twice.tobytes())], schema
        )

    # Build one sketch per core and merge by stripe, so that no digests are shuffled and no task merges whole sketches.
    stripes = (
        df.select(digest_col)
        .coalesce(sc.defaultParallelism)
        .mapInArrow(build_partition_sketch, _STRIPE_SCHEMA)
    )
    twice = np.zeros(n_bytes, np.uint8)
    for start, bits in (
        stripes.groupBy("start")
        .applyInArrow(merge_stripes, _STRIPE_SCHEMA)
        .select("start", "twice")
        .collect()
    ):
        twice[start : start + len(bits)] = np.frombuffer(bits, np.uint8)
    twice_broadcast = sc.broadcast(twice)

    @F.arrow_udf("boolean")
    def is_singleton(digests: pa.Array) -> pa.Array:
        return pa.array(
            ~_is_bit_set(twice_broadcast.value, _counter_indices(digests, n_bytes)).all(
                axis=1
            )
        )

    return is_singleton


def _counter_indices(digests: pa.Array, n_bytes: int) -> np.ndarray:
    """Return each digest's counter index in each row of the sketch."""
    width = 8 * n_bytes // _SKETCH_DEPTH
    hashes = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(
        -1, DIGEST_BYTES // 8
    )[:, :_SKETCH_DEPTH]
    return (hashes % width).astype(np.int64) + width * np.arange(_SKETCH_DEPTH)


def _is_bit_set(bitmap: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return bitmap[indices >> 3] >> (indices & 7) & 1 == 1
