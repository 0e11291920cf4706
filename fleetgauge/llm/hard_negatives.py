"""Mine hard negatives for contrastive training using exact integer inner products.

Anchors and candidates are hash-partitioned into blocks, and each block pair is processed by one task.
The task multiplies them tile by tile with Strassen's algorithm (1969) and keeps only a top-k heap
per query. Heaps are merged by taking the top k of their union, which Spark does both before and
after the shuffle. The first pass finds each anchor's positives. The second finds, for each positive,
the negatives that score within a window below it.

Nothing is broadcast, and blocks are assigned by id, so frequent labels or vectors do not cause skew.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.documents import ddl_to_arrow_schema, to_record_batch
from fleetgauge.llm.storage import keeps_only_result, materialize
from fleetgauge.plans.picks import top_n_per_group

# Tile shape as (anchors, candidates), and the matrix dimension at which Strassen recursion stops.
_TILE = (256, 1024)
_STRASSEN_LEAF_SIZE = 16
_NO_SCORE = np.iinfo(np.int64).min

_POSITIVES_SCHEMA = "anchor_id BIGINT, positive_id BIGINT, positive_score BIGINT"
_NEGATIVES_SCHEMA = f"{_POSITIVES_SCHEMA}, negative_id BIGINT, negative_score BIGINT"


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    A component ``x`` is quantized to ``floor(scale * x)``. ``window`` is in percent of the positive's score.
    """

    scale: int = 256
    n_positives: int = 5
    n_negatives: int = 3
    window: tuple[int, int] = (50, 95)
    block_rows: int = 16_384


@keeps_only_result
def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Candidates are ranked by descending score,
    then ascending id. An anchor's positives are the top-ranked other rows with the same label. Each
    positive's negatives are the top-ranked rows with a different label that score within its window
    (bounds inclusive). A positive that scores below zero has no negatives.

    Rows with a null id, label or vector, or a null or non-finite component, are ignored. Short and
    empty vectors are zero-padded. Rows are deduplicated by id, keeping the lowest by label and vector.
    Empty input returns no rows. Raises ``ValueError`` if scores could overflow 64 bits.
    """
    vectors = materialize(_quantize(embeddings, is_anchor, mining.scale))
    sq_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    n_rows, n_anchors, max_sq_norm = vectors.select(
        F.count("*"), F.count_if("is_anchor"), F.max(sq_norm)
    ).first()
    if n_rows and max_sq_norm >= 2**62:
        raise ValueError(
            f"inner products at scale {mining.scale} may not fit into 64 bits"
        )
    grid_rows = max(1, math.ceil(n_anchors / mining.block_rows))
    grid_cols = math.ceil(
        max(
            n_rows / mining.block_rows,
            2 * vectors.sparkSession.sparkContext.defaultParallelism / grid_rows,
        )
    )

    def search_blocks(anchors: DataFrame, search_fn: Callable, ddl: str) -> DataFrame:
        schema = ddl_to_arrow_schema(ddl)

        def search_pair(anchor_block: pa.Table, candidates: pa.Table) -> pa.Table:
            return pa.table(
                to_record_batch(
                    list(search_fn(anchor_block, candidates.sort_by("vec_id"))), schema
                )
            )

        left = anchors.withColumns(
            {"down": _hash_block_id(grid_rows), "across": _explode_block_ids(grid_cols)}
        )
        right = vectors.withColumns(
            {"down": _explode_block_ids(grid_rows), "across": _hash_block_id(grid_cols)}
        )
        return (
            left.groupBy("down", "across")
            .cogroup(right.groupBy("down", "across"))
            .applyInArrow(search_pair, ddl)
        )

    anchors = vectors.filter("is_anchor")
    block_top_k = search_blocks(
        anchors, partial(_top_k_positives, mining), _POSITIVES_SCHEMA
    )
    positives = top_n_per_group(
        block_top_k,
        ["anchor_id"],
        [F.desc("positive_score"), "positive_id"],
        mining.n_positives,
    )
    positive_lists = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.array("positive_id", "positive_score")).alias("positives")
    )
    block_top_k = search_blocks(
        materialize(anchors.join(positive_lists, "vec_id")),
        partial(_top_k_negatives, mining),
        _NEGATIVES_SCHEMA,
    )
    order_by = [F.desc("negative_score"), "negative_id"]
    return top_n_per_group(
        block_top_k, ["anchor_id", "positive_id"], order_by, mining.n_negatives, "rank"
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def strassen_matmul(
    a: np.ndarray, b: np.ndarray, leaf_size: int = _STRASSEN_LEAF_SIZE
) -> np.ndarray:
    """Compute ``a @ b`` for int64 matrices with Strassen's algorithm. Odd dimensions are zero-padded.

    Arithmetic wraps modulo 2**64, so any result that fits in int64 is exact, even if intermediates overflow.
    """
    if min(*a.shape, *b.shape) <= leaf_size:
        return a @ b
    a11, a12, a21, a22 = _split_quadrants(a)
    b11, b12, b21, b22 = _split_quadrants(b)
    m1 = strassen_matmul(a11 + a22, b11 + b22, leaf_size)
    m2 = strassen_matmul(a21 + a22, b11, leaf_size)
    m3 = strassen_matmul(a11, b12 - b22, leaf_size)
    m4 = strassen_matmul(a22, b21 - b11, leaf_size)
    m5 = strassen_matmul(a11 + a12, b22, leaf_size)
    m6 = strassen_matmul(a21 - a11, b11 + b12, leaf_size)
    m7 = strassen_matmul(a12 - a22, b21 + b22, leaf_size)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[
        : a.shape[0], : b.shape[1]
    ]


class TopKHeaps:
    """Per-key min-heaps that retain the ``k`` highest-scoring candidates."""

    def __init__(self, k: int):
        self._size = k
        self._heaps: dict[tuple, list[tuple[int, int]]] = defaultdict(list)

    def offer(
        self,
        keys: Sequence[tuple],
        scores: np.ndarray,
        mask: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Update the heaps from a score tile with one row per key and one column per id.

        Only scores where ``mask`` is true are considered. ``ids`` must be in ascending order.
        """
        scores = np.where(mask, scores, _NO_SCORE)
        row_indices = np.arange(len(keys))
        for _ in range(self._size):
            best_cols = scores.argmax(axis=1)
            for key, score, vec_id in zip(
                keys, scores[row_indices, best_cols].tolist(), ids[best_cols].tolist()
            ):
                if score != _NO_SCORE:
                    heap = self._heaps[key]
                    (heapq.heappush if len(heap) < self._size else heapq.heappushpop)(
                        heap, (score, -vec_id)
                    )
            scores[row_indices, best_cols] = _NO_SCORE

    def __iter__(self) -> Iterator[tuple]:
        """Yield each entry as ``(*key, id, score)``."""
        return (
            (*key, -negated_id, score)
            for key, heap in self._heaps.items()
            for score, negated_id in heap
        )


def _quantize(embeddings: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    row = F.struct(
        "label",
        F.transform(components, lambda x: F.floor(x * scale)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    valid_rows = embeddings.filter(
        F.isnotnull("vec_id") & F.isnotnull("label") & is_finite
    )
    deduplicated = valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(row).alias("row")
    )
    return deduplicated.select("vec_id", "row.*")


def _hash_block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _top_k_positives(
    mining: MiningConfig, anchors: pa.Table, candidates: pa.Table
) -> Iterable[tuple]:
    heaps = TopKHeaps(mining.n_positives)
    # Sort anchors by label so that each tile only needs the candidates for a few labels.
    for anchor_tile in _slice_table(anchors.sort_by("label"), _TILE[0]):
        matching_candidates = candidates.filter(
            pc.is_in(candidates["label"], anchor_tile["label"])
        )
        anchor_ids = anchor_tile["vec_id"].to_numpy()
        keys = [(anchor_id,) for anchor_id in anchor_ids.tolist()]
        for scores, same_label, ids in _score_tiles(anchor_tile, matching_candidates):
            heaps.offer(keys, scores, same_label & (anchor_ids[:, None] != ids), ids)
    return heaps


def _top_k_negatives(
    mining: MiningConfig, anchors: pa.Table, candidates: pa.Table
) -> Iterable[tuple]:
    heaps = TopKHeaps(mining.n_negatives)
    low_pct, high_pct = mining.window
    for anchor_tile in _slice_table(anchors, _TILE[0]):
        positive_lists = zip(
            anchor_tile["vec_id"].to_pylist(), anchor_tile["positives"].to_pylist()
        )
        keys = [
            (anchor_id, *positive)
            for anchor_id, positives in positive_lists
            for positive in positives
        ]
        anchor_indices = pc.list_parent_indices(anchor_tile["positives"]).to_numpy()
        lower = np.array([[-(-low_pct * score // 100)] for *_, score in keys])
        upper = np.array([[high_pct * score // 100] for *_, score in keys])
        for scores, same_label, ids in _score_tiles(anchor_tile, candidates):
            key_scores = scores[anchor_indices]
            heaps.offer(
                keys,
                key_scores,
                ~same_label[anchor_indices]
                & (lower <= key_scores)
                & (key_scores <= upper),
                ids,
            )
    return heaps


def _score_tiles(
    anchors: pa.Table, candidates: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the anchor-by-candidate scores, same-label mask and candidate ids for each candidate tile."""
    left = _to_matrix(anchors)
    labels = pc.unique(anchors["label"])

    def encode_labels(table: pa.Table) -> np.ndarray:
        return pc.index_in(table["label"], labels).fill_null(-1).to_numpy()

    for tile in _slice_table(candidates, _TILE[1]):
        right = _to_matrix(tile)
        n_dims = min(left.shape[1], right.shape[1])
        same_label = encode_labels(anchors)[:, None] == encode_labels(tile)
        yield strassen_matmul(left[:, :n_dims], right[:, :n_dims].T), same_label, tile[
            "vec_id"
        ].to_numpy()


def _slice_table(table: pa.Table, n_rows: int) -> Iterator[pa.Table]:
    return (table.slice(start, n_rows) for start in range(0, table.num_rows, n_rows))


def _to_matrix(table: pa.Table) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    if any(dim % 2 for dim in matrix.shape):
        matrix = np.pad(matrix, [(0, dim % 2) for dim in matrix.shape])
    n, m = matrix.shape[0] // 2, matrix.shape[1] // 2
    return matrix[:n, :m], matrix[:n, m:], matrix[n:, :m], matrix[n:, m:]
