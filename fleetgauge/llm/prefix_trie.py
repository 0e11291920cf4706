"""Build a trie of conversation turns so that shared prefixes are stored, and trained on, only once.

Most prefixes are singletons: they belong to one conversation. A count-min sketch of all prefix
digests confirms this for nearly all of them, and the nodes below such a prefix (its *tail*) are
emitted without a shuffle. Only potentially shared prefixes are shuffled and grouped exactly.

Subtree aggregates do not need one pass per level. A node's members are exactly the conversations that
pass through its subtree, so each conversation sums its own contributions below each of its nodes.

A digest is a polynomial hash of the turns' SHA-256 values, modulo a 255-bit prime. Unlike a hash
chain it can be computed per partition and combined, so a conversation need not fit in one task.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.count_min import DIGEST_BYTES, build_singleton_predicate
from fleetgauge.llm.documents import (
    SLICE_ROWS,
    ddl_to_arrow_schema,
    to_record_batch,
    slice_batches,
)
from fleetgauge.llm.storage import materialize
from fleetgauge.plans.scans import with_running_aggregates

_HASH_MODULUS = 2**255 - 19
_HASH_BASE = int.from_bytes(hashlib.sha256(b"prefix").digest()) % _HASH_MODULUS
_IDS_PER_RUN_BITS = 16

# ``stretch`` is the id of the range partition in which a prefix ends. The root is its own parent.
_PREFIX_SCHEMA = """
    stretch INT, conv_id BIGINT, depth BIGINT, role STRING, text STRING, digest BINARY, parent BINARY, is_last BOOLEAN
"""
_NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "role",
    "text",
)
_SINGLETON_NODE_EXPRS = (
    "1L AS n_convs",
    "if(is_last, 0L, 1L) AS n_children",
    "1L AS n_leaves",
    "0L AS saved_tokens",
)


class PrefixTrie(NamedTuple):
    """A trie keyed by ``conv_id`` (a node's smallest member) and ``depth``. The root has depth 0 and no text.

    ``nodes`` holds each node's last ``role`` and ``text``, its ``parent_conv_id``, its member count
    (``n_convs``) and ``n_children``. It also holds two aggregates over the subtree, including the node
    itself: the leaf count (``n_leaves``) and the UTF-8 bytes saved by prefix sharing (``saved_tokens``).

    ``ends`` has one row per conversation (``member``), with the node at which it ends and whether
    that node ``is_shared`` with other conversations.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, sketch_width: int = 1 << 27
) -> PrefixTrie:
    """Build the prefix trie from ``turns``, which has ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    ``conv_ids`` may list conversations with no turns; these end at the root. ``sketch_width``
    bounds the sketch size (48 MiB by default). An undersized sketch sends more prefixes to the
    exact grouping but does not change the result.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. Duplicate rows count
    as repeated turns. A null role or text is treated as empty, texts are compared in full, and rows
    with a null ``conv_id`` are dropped. Empty input produces no nodes, not even a root.
    """
    prefixes = list_prefixes(turns, conv_ids)
    tails, non_tails = split_singleton_prefixes(prefixes, sketch_width)
    singletons = non_tails.filter("is_alone")
    candidates = non_tails.filter("NOT is_alone")
    members = materialize(_join_group_members(candidates))
    groups = materialize(
        candidates.groupBy("digest").agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            *(
                F.first(column).alias(column)
                for column in ("depth", "parent", "role", "text")
            ),
        )
    )
    children = (
        groups.filter("depth > 0").select("parent").union(singletons.select("parent"))
    )
    grouped_nodes = groups.join(_aggregate_subtrees(members, children), "digest")
    non_tail_nodes = materialize(
        grouped_nodes.unionByName(
            singletons.selectExpr("*", *_SINGLETON_NODE_EXPRS).select(
                *grouped_nodes.columns
            )
        )
    )
    # Any parent that was not grouped is a confirmed singleton. Spark splits the skewed keys of this plain join.
    parents = groups.selectExpr("digest AS parent", "conv_id AS first_above")
    parent_id_expr = (
        "if(depth = 0, NULL, coalesce(first_above, conv_id)) AS parent_conv_id"
    )
    nodes = (
        non_tail_nodes.join(parents, "parent", "left")
        .selectExpr("*", parent_id_expr)
        .select(*_NODE_COLUMNS)
    )

    singleton_ends = singletons.drop("is_alone").union(tails).filter("is_last")
    return PrefixTrie(
        nodes.union(
            tails.selectExpr(
                "*", "conv_id AS parent_conv_id", *_SINGLETON_NODE_EXPRS
            ).select(*_NODE_COLUMNS)
        ),
        members.filter("is_last")
        .selectExpr("conv_id AS member", "first AS conv_id", "depth", "is_shared")
        .union(
            singleton_ends.selectExpr(
                "conv_id AS member", "conv_id", "depth", "false AS is_shared"
            )
        ),
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the hash of the sorted, comma-joined ids that end at each node.

    SHA-256 cannot be parallelized, so the ids are serialized in bounded runs across many tasks, and
    a single task streams each node's runs through the hash without buffering them.
    """
    node_key = ["conv_id", "depth"]
    schema_ddl = "conv_id BIGINT, depth BIGINT, ends_sha256 STRING"
    schema = ddl_to_arrow_schema(schema_ddl)

    def hash_runs(rows: Iterable[tuple]) -> Iterator[tuple]:
        for key, runs in groupby(rows, itemgetter(0, 1)):
            digest = hashlib.sha256()
            for i, (*_, ids) in enumerate(runs):
                digest.update(f",{ids}".encode() if i else ids.encode())
            yield *key, digest.hexdigest()

    digests = (
        trie.ends.filter("is_shared")
        .groupBy(*node_key, F.shiftright("member", _IDS_PER_RUN_BITS).alias("run"))
        .agg(F.array_join(F.sort_array(F.collect_list("member")), ","))
        .repartition(*node_key)
        .sortWithinPartitions(*node_key, "run")
        .mapInArrow(
            lambda batches: _rows_to_batches(
                hash_runs(_batches_to_rows(batches)), schema
            ),
            schema_ddl,
        )
    )
    shared_nodes = trie.nodes.filter("n_convs > 1").join(digests, node_key, "left")
    singleton_nodes = trie.nodes.filter("n_convs = 1").selectExpr(
        "*", "sha2(if(n_children = 0, string(conv_id), ''), 256)"
    )
    return shared_nodes.fillna({"ends_sha256": hashlib.sha256().hexdigest()}).union(
        singleton_nodes
    )


def list_prefixes(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return one row per conversation and depth, starting at 0, with the digests of the prefix and its parent."""
    conv_id = F.col("conv_id").cast("long")
    rows = turns.select(
        conv_id,
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.select(conv_id), allowMissingColumns=True)
    schema = ddl_to_arrow_schema(_PREFIX_SCHEMA)
    local_prefixes = (
        rows.filter("conv_id IS NOT NULL")
        # Spark samples these keys to pick range boundaries, so truncate the text here. The sort uses the full text.
        .repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(32)))
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .drop("turn")
        .mapInArrow(
            lambda batches: _rows_to_batches(
                _iter_partition_prefixes(_batches_to_rows(batches)), schema
            ),
            _PREFIX_SCHEMA,
        )
    )
    return _fix_cross_partition_prefixes(materialize(local_prefixes))


def split_singleton_prefixes(
    prefixes: DataFrame, sketch_width: int
) -> tuple[DataFrame, DataFrame]:
    """Split prefixes into descendants of a confirmed singleton and the rest, where ``is_alone`` flags singletons.

    One confirmed singleton covers all of its descendants, so even a sketch that overestimates most
    digest counts avoids most of the shuffle.
    """
    is_singleton = build_singleton_predicate(prefixes, "digest", sketch_width)
    flagged = prefixes.withColumn(
        "is_alone", (F.col("depth") > 0) & is_singleton("digest")
    )
    # A partition that starts mid-tail needs its own confirmed singleton. Materialize so these boundaries stay fixed.
    propagated = materialize(
        flagged.mapInArrow(
            _propagate_singleton_flags,
            f"{_PREFIX_SCHEMA}, is_alone BOOLEAN, in_tail BOOLEAN",
        )
    )
    return propagated.filter("in_tail").select(*prefixes.columns), propagated.filter(
        "NOT in_tail"
    ).drop("in_tail")


def _propagate_singleton_flags(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Set ``in_tail`` on the rows after a confirmed singleton, as long as each is the child of the previous row."""
    prev_singleton = None
    for batch in batches:
        in_tail = []
        for conv_id, depth, is_singleton in zip(
            *(batch[name].to_pylist() for name in ("conv_id", "depth", "is_alone"))
        ):
            in_tail.append(prev_singleton == (conv_id, depth - 1))
            prev_singleton = (conv_id, depth) if is_singleton or in_tail[-1] else None
        yield batch.append_column("in_tail", pa.array(in_tail, pa.bool_()))


def _join_group_members(candidates: DataFrame) -> DataFrame:
    """Return each group member with its group's ``first`` member and its contribution to ancestor nodes.

    The join is salted with ``stretch``, so a prefix shared by all conversations is spread across partitions as they are.
    """
    join_keys = ["digest", "stretch"]
    digest_window = Window.partitionBy("digest")
    group_stats = (
        candidates.groupBy(*join_keys)
        .agg(
            F.min("conv_id").alias("first"),
            F.count("*").alias("n_convs"),
            F.every("is_last").alias("is_leaf"),
        )
        .select(
            *join_keys,
            F.min("first").over(digest_window).alias("first"),
            (F.sum("n_convs").over(digest_window) > 1).alias("is_shared"),
            F.every("is_leaf").over(digest_window).alias("is_leaf"),
        )
    )
    member_sizes = candidates.select(
        *join_keys,
        "conv_id",
        "depth",
        "is_last",
        F.octet_length("text").alias("n_bytes"),
    )
    return member_sizes.join(group_stats, join_keys).selectExpr(
        *join_keys,
        *("conv_id", "depth", "is_last", "first", "is_shared"),
        "if(conv_id = first OR depth = 0, 0, n_bytes) AS saved",
        # Each leaf is attributed to its first member, which ends there. Other conversations contribute no leaf.
        "int(is_last AND NOT (is_leaf AND conv_id = first)) AS leafless",
    )


def _aggregate_subtrees(members: DataFrame, children: DataFrame) -> DataFrame:
    """Compute ``n_children``, ``n_leaves`` and ``saved_tokens`` per digest.

    Singleton nodes save nothing, so they need not appear in ``members``.
    """
    sums = {"saved_below": F.col("saved"), "leafless_below": F.col("leafless")}
    with_height = members.withColumn("height", -F.col("depth"))
    with_descendant_sums = with_running_aggregates(
        with_height, ["conv_id"], -F.col("stretch"), ["height"], sums
    )
    return (
        with_descendant_sums.selectExpr(
            "digest",
            "0 AS n_children",
            "1 - leafless - coalesce(leafless_below, 0) AS n_leaves",
            "saved + coalesce(saved_below, 0) AS saved_tokens",
        )
        .union(children.selectExpr("parent", "1", "0", "0"))
        .groupBy("digest")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("n_children", "n_leaves", "saved_tokens")
            )
        )
    )


def _iter_partition_prefixes(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the prefixes of one partition of sorted turns, as if no conversation crossed its boundaries."""
    partition_id = TaskContext.get().partitionId()
    root = bytes(DIGEST_BYTES)
    for conv_id, turns in groupby(rows, itemgetter(0)):
        depth = 0
        turn = (None, None)
        digest = root
        parent = root
        for _, role, text in turns:
            if role is not None:
                yield partition_id, conv_id, depth, *turn, digest, parent, False
                turn_hash = hashlib.sha256(
                    f"{len(role)}:{role}{text}".encode()
                ).digest()
                depth, turn, digest, parent = (
                    depth + 1,
                    (role, text),
                    _combine_digests(digest, turn_hash, 1),
                    digest,
                )
        yield partition_id, conv_id, depth, *turn, digest, parent, True


def _fix_cross_partition_prefixes(prefixes: DataFrame) -> DataFrame:
    """Correct the prefixes of conversations that span partitions. Collects one row per partition to the driver."""
    boundaries = (
        prefixes.groupBy("stretch")
        .agg(F.min("conv_id"), F.max(F.struct("conv_id", "depth", "digest")))
        .collect()
    )
    carry_ins: dict[tuple[int, int], tuple[int, bytes]] = {}
    last_partition_offsets: dict[int, int] = {}
    carry_id, carry = None, (0, b"")
    for partition_id, first_id, (last_id, depth, digest) in sorted(boundaries):
        if first_id == carry_id:
            carry_ins[partition_id, carry_id], last_partition_offsets[carry_id] = (
                carry,
                carry[0],
            )
        if last_id == carry_id:
            depth, digest = carry[0] + depth, _combine_digests(carry[1], digest, depth)
        carry_id, carry = last_id, (depth, bytes(digest))
    if not carry_ins:
        return prefixes
    schema = ddl_to_arrow_schema(_PREFIX_SCHEMA)

    def apply_carry(rows: Iterable[tuple]) -> Iterator[tuple]:
        for partition_id, conv_id, depth, role, text, digest, parent, is_last in rows:
            if (partition_id, conv_id) in carry_ins:
                if depth == 0:
                    continue
                carry_depth, carry_digest = carry_ins[partition_id, conv_id]
                digest = _combine_digests(carry_digest, digest, depth)
                parent = _combine_digests(carry_digest, parent, depth - 1)
                depth += carry_depth
            # Only rows in the conversation's last partition are deeper than that partition's starting offset.
            yield partition_id, conv_id, depth, role, text, digest, parent, is_last and depth > last_partition_offsets[
                conv_id
            ]

    is_split = F.expr(f"conv_id IN ({', '.join(map(str, last_partition_offsets))})")
    corrected = prefixes.filter(is_split).mapInArrow(
        lambda batches: _rows_to_batches(
            apply_carry(_batches_to_rows(batches)), schema
        ),
        _PREFIX_SCHEMA,
    )
    return prefixes.filter(~is_split).union(materialize(corrected))


def _combine_digests(prefix: bytes, suffix: bytes, n_turns: int) -> bytes:
    """Return the digest of the turns of ``prefix`` followed by the ``n_turns`` turns of ``suffix``."""
    value = int.from_bytes(prefix, "little") * pow(
        _HASH_BASE, n_turns, _HASH_MODULUS
    ) + int.from_bytes(suffix, "little")
    return (value % _HASH_MODULUS).to_bytes(DIGEST_BYTES, "little")


def _batches_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in slice_batches(batches)
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )


def _rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, SLICE_ROWS)):
        yield to_record_batch(chunk, schema)
