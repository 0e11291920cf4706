"""Shard a corpus with a k-d tree over its metadata.

Each node is split at the byte-weighted median of its widest dimension, so shards are nearly equal
in size and hold similar documents, which lets readers prune shards. All nodes at a level are split
together. Medians are found by iteratively refining a distributed histogram, which avoids sorting.
Row sizes and coordinates are computed once and not rewritten between levels: the tree is a list
of split points evaluated by a column expression.

A document's key in each dimension is its quantized value (its cell), followed by a text hash and
a row hash as tiebreakers. Identical texts with identical metadata are therefore co-located, while
a skewed source or duplicate group, even one holding a third of the corpus, can still be split.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fleetgauge.llm.documents import DOC_KEY_COLUMNS, with_doc_key, join_rows, row_hash
from fleetgauge.llm.storage import keeps_only_result, materialize
from fleetgauge.llm.text import hash_to_unit_interval

_CELL_BITS, _TEXT_BITS, _ROW_BITS = 22, 16, 24
_TIEBREAK_BITS = _TEXT_BITS + _ROW_BITS
# Maximum number of histogram bins collected in one pass, in total and per node.
_BINS_PER_PASS, _BINS_PER_NODE = 1 << 19, 1 << 14
# Allowed deviation of a split point from the median, as a fraction of the shard size.
_TOLERANCE = 0.002
_ROWS_PER_RUN = 2_000
_REPEATS_PER_ROW = 1 << 16


@keeps_only_result
def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int | None = None,
    target_bytes: int = 1 << 30,
) -> DataFrame:
    """Return each row's ``size``, ``text_crc32``, ``shard`` and ``slot`` (its consecutive index in the shard).

    Nodes are split until each leaf holds at most ``target_bytes``, or ``1 / n_shards`` of the total
    bytes if ``n_shards`` is given. A node with an odd number of leaves is split in proportion to its
    children's leaf counts. Size is the text's UTF-8 byte length plus 1. Numeric ``dimensions`` preserve
    their order; other types only keep equal values together.

    A null text has size 1, and long texts are never split. Null, NaN and infinite values sort first in
    their dimension. Null ids are allowed, and duplicate rows are assigned independently. With too few
    rows some shards stay empty, and empty input returns no rows.
    """
    df, n_rows, total_bytes, scales = _compute_keys_and_stats(docs, dimensions)
    n_shards = n_shards or math.ceil(total_bytes / target_bytes)
    # Each node is identified by its first shard and maps to its leaf count.
    df, nodes = df.withColumn("shard", F.lit(0)), {0: n_shards}
    while nodes := {
        shard: n_leaves for shard, n_leaves in nodes.items() if n_leaves > 1 and n_rows
    }:
        medians = _find_medians(df, nodes, scales, _TOLERANCE * total_bytes / n_shards)
        splits = {
            shard: [median.dimension, median.cut, nodes[shard] // 2]
            for shard, median in medians.items()
        }
        child_shard = F.expr(
            "shard + int(if(keys[int(node[0])] > node[1], node[2], 0))"
        )
        df = df.withColumn("node", _lookup_by_node(splits)).withColumn(
            "shard", child_shard
        )
        leaf_counts = (
            (shard, n_left, nodes[shard] - n_left)
            for shard, (*_, n_left) in splits.items()
        )
        nodes = dict(
            child
            for shard, left, right in leaf_counts
            for child in ((shard, left), (shard + left, right))
        )
    n_runs = math.ceil((n_rows or 1) / n_shards / _ROWS_PER_RUN)
    return _assign_row_numbers(df, n_runs).select(
        "doc_id", "size", "text_crc32", "shard", "slot", "text_hash", "row_hash"
    )


def write_shards(docs: DataFrame, assignments_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Rows contain ``slot`` and the ``document`` struct."""
    joined_df = join_rows(
        docs, assignments_df.select(*DOC_KEY_COLUMNS, "row_hash", "shard", "slot")
    )
    partitioned_df = joined_df.select("shard", "slot", "document").repartitionByRange(
        "shard", "slot"
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _compute_keys_and_stats(
    docs: DataFrame, dimensions: Sequence[str]
) -> tuple[DataFrame, int, int, list[float]]:
    """Return the rows with ``keys``, the row count, total bytes, and each dimension's standard deviation in cells."""

    def to_coordinate(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            return F.when(
                F.abs(docs[name].cast("double")) < math.inf, docs[name].cast("double")
            )
        return F.when(docs[name].isNotNull(), hash_to_unit_interval(docs[name]))

    coord_names = [f"x{k}" for k in range(len(dimensions))]
    size = (F.octet_length("text").cast("long") + 1).alias("size")
    numbered_df = (
        with_doc_key(
            docs,
            row_hash(),
            *(
                to_coordinate(column).alias(name)
                for column, name in zip(dimensions, coord_names)
            ),
        )
        .groupBy(
            *DOC_KEY_COLUMNS,
            "row_hash",
            *coord_names,
            size,
            F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        )
        .count()
        .selectExpr("*", f"explode(sequence(1, count, {_REPEATS_PER_ROW}L)) AS first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_REPEATS_PER_ROW - 1}, count))) AS repeat",
        )
        .withColumn(
            "lot",
            F.shiftrightunsigned(
                F.xxhash64(*DOC_KEY_COLUMNS, "row_hash", "repeat"), 64 - _ROW_BITS
            ),
        )
    )
    observation = Observation()
    totals = (
        F.count("*").alias("n_rows"),
        F.coalesce(F.sum("size"), F.lit(1)).alias("total"),
    )
    stat_exprs = (
        F.array(F.min(name), F.max(name), F.stddev_pop(name)).alias(name)
        for name in coord_names
    )
    df = materialize(
        numbered_df.drop("count", "first", "repeat").observe(
            observation, *totals, *stat_exprs
        )
    )
    n_rows, total_bytes, *coord_stats = (
        observation.get[name] for name in ("n_rows", "total", *coord_names)
    )
    keys, scales = [], []
    tiebreaker = F.shiftleft(
        F.shiftrightunsigned("text_hash", 64 - _TEXT_BITS), _ROW_BITS
    ) + F.col("lot")
    for name, (low, high, stddev) in zip(coord_names, coord_stats):
        cells_per_unit = (
            ((1 << _CELL_BITS) - 2) / (high - low) if stddev and high > low else 0.0
        )
        cell = F.coalesce(
            F.floor((F.col(name) - (low or 0.0)) * cells_per_unit) + 1, F.lit(0)
        )
        keys.append(F.shiftleft(cell, _TIEBREAK_BITS) + tiebreaker)
        scales.append(max((stddev or 0.0) * cells_per_unit, 1.0))
    return df.withColumn("keys", F.array(*keys)), n_rows, total_bytes, scales


@dataclass
class _Median:
    """Key range ``[low, high]`` containing the split point. Of its ``weight`` bytes, ``wants`` should go left."""

    dimension: int
    wants: float
    low: int = 0
    high: int = (1 << _CELL_BITS + _TIEBREAK_BITS) - 1
    weight: int = 0

    def narrow(self, bins: np.ndarray) -> "_Median":
        bin_index = np.cumsum(bins[:, 2]).searchsorted(self.wants)
        return _Median(
            self.dimension,
            self.wants - bins[:bin_index, 2].sum(),
            *bins[bin_index, :3].tolist(),
        )

    @property
    def cut(self) -> int:
        """The highest key assigned to the left child."""
        return self.high if 2 * self.wants >= self.weight else self.low - 1


def _find_medians(
    df: DataFrame, nodes: Mapping[int, int], scales: Sequence[float], tolerance: float
) -> dict[int, _Median]:
    """Find the median of each non-empty node. The first pass covers all dimensions, so it also picks the widest."""

    def estimate_spread(shard: int, dimension: int) -> float:
        low, high, _, n_rows = histograms[shard, dimension].T
        midpoints = ((low >> _TIEBREAK_BITS) + (high >> _TIEBREAK_BITS)) / 2
        bin_variance = ((high >> _TIEBREAK_BITS) - (low >> _TIEBREAK_BITS)) ** 2 / 12
        variance = np.average(
            (midpoints - np.average(midpoints, weights=n_rows)) ** 2 + bin_variance,
            weights=n_rows,
        )
        return round(math.sqrt(variance) / scales[dimension], 3)

    dimensions = range(len(scales))
    histograms = _compute_histograms(
        df, {shard: [_Median(k, 0) for k in dimensions] for shard in nodes}
    )
    medians = {}
    for shard in {shard for shard, _ in histograms}:
        widest_dim = max(
            dimensions, key=lambda dimension: estimate_spread(shard, dimension)
        )
        bins = histograms[shard, widest_dim]
        medians[shard] = _Median(
            widest_dim, bins[:, 2].sum() / nodes[shard] * (nodes[shard] // 2)
        ).narrow(bins)
    while unconverged := {
        shard: [m]
        for shard, m in medians.items()
        if m.low < m.high and m.weight > tolerance
    }:
        medians |= {
            shard: medians[shard].narrow(bins)
            for (shard, _), bins in _compute_histograms(df, unconverged).items()
        }
    return medians


def _compute_histograms(
    df: DataFrame, ranges: Mapping[int, Sequence[_Median]]
) -> dict[tuple[int, int], np.ndarray]:
    """Return the sorted non-empty bins of each (node, dimension) range as (min key, max key, bytes, row count)."""
    n_bins = min(
        max(_BINS_PER_PASS // sum(map(len, ranges.values())), 2), _BINS_PER_NODE
    )
    flat_ranges = {
        shard: [n for m in medians for n in (m.dimension, m.low, m.high)]
        for shard, medians in ranges.items()
    }
    exploded_df = df.withColumn("node", _lookup_by_node(flat_ranges)).selectExpr(
        "shard",
        "size",
        "keys",
        "inline(transform(sequence(0, size(node) - 1, 3), at ->"
        " struct(int(node[at]) AS dimension, node[at + 1] AS low, node[at + 2] AS high)))",
    )
    bin_table = (
        exploded_df.withColumn("key", F.expr("keys[dimension]"))
        .filter("key BETWEEN low AND high")
        .groupBy(
            "shard",
            "dimension",
            F.expr(f"(key - low) DIV ((high - low) DIV {n_bins} + 1)"),
        )
        .agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
        .toArrow()
    )
    histograms = defaultdict(list)
    for shard, dimension, _, *bin_stats in sorted(
        zip(*(column.to_pylist() for column in bin_table.columns))
    ):
        histograms[shard, dimension].append(bin_stats)
    return {key: np.array(bins) for key, bins in histograms.items()}


def _lookup_by_node(values_by_node: Mapping[int, Sequence[int]]) -> Column:
    """Look up the values for each row's node, or null. The table is a single plan literal indexed by shard."""
    lookup_json = json.dumps(
        [
            values_by_node.get(shard)
            for shard in range(max(values_by_node, default=0) + 1)
        ]
    )
    return F.get(F.from_json(F.lit(lookup_json), "ARRAY<ARRAY<BIGINT>>"), "shard")


def _assign_row_numbers(df: DataFrame, n_runs: int) -> DataFrame:
    """Number each shard's rows in hash order. Each hash range (run) is numbered independently, then offset."""
    run = F.floor(F.col("lot") / float(1 << _ROW_BITS) * n_runs).alias("run")
    runs_df = materialize(
        df.select(
            *DOC_KEY_COLUMNS, "row_hash", "size", "text_crc32", "shard", "lot", run
        )
    )
    run_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("run")
    ) - F.col("count")
    offsets_df = (
        runs_df.groupBy("shard", "run")
        .count()
        .select("shard", "run", run_offset.alias("before"))
    )
    rank_in_run = F.row_number().over(
        Window.partitionBy("shard", "run").orderBy("lot", *DOC_KEY_COLUMNS, "row_hash")
    )
    return runs_df.join(offsets_df, ["shard", "run"]).withColumn(
        "slot", F.col("before") + rank_in_run - 1
    )
