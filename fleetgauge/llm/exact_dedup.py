"""Find exact duplicate texts using an extendible hash index on the shared file system.

1. Each task normalises its texts and deduplicates them within each batch, so a large duplicate
   group produces only one index entry per batch.
2. The directory starts with one bucket. A bucket that exceeds its capacity splits on the next bit
   of the key, and the directory doubles when that exceeds the global depth (Fagin et al., 1979).
3. Each bucket covers a key range and is written to one file. A single task chains the file's entries
   by key and compares their bytes, so a hash collision never merges different texts.
4. Splitting cannot separate the entries of a hot key. Its bucket overflows into several pages, each
   deduplicated by its own task. The distinct texts of those pages are then merged in one file.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fleetgauge.llm.documents import (
    SLICE_ROWS,
    ddl_to_arrow_schema,
    with_doc_key,
    to_record_batch,
    select_rows,
    slice_batches,
)
from fleetgauge.llm.storage import keeps_only_result, materialize
from fleetgauge.llm.text import WHITESPACE_BYTES
from fleetgauge.plans.scratch import create_scratch_dir

_ENTRY_SCHEMA = "doc_id BIGINT, text_hash BIGINT, n_chars INT, row_id BIGINT, entry_id BIGINT, key BIGINT, body BINARY"
_ENTRY_GROUP_SCHEMA = "entry_id BIGINT, group_id BIGINT, text_sha256 STRING"
# The directory has at most 2**22 slots, which at the default bucket size cover 128 TiB of text.
_MAX_DEPTH = 22


@keeps_only_result
def find_copies(
    docs: DataFrame, bucket_bytes: int = 32 << 20, key_bits: int = 63
) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty.
    Each group keeps its longest text, with ties broken by smallest id (nulls last). Exactly one row
    per group is marked ``kept``, even if that row is repeated. Texts are compared in full regardless
    of length. Empty input returns no rows.
    """
    rows = materialize(_assign_entry_ids(docs, key_bits))
    entries = rows.filter("row_id = entry_id").select("entry_id", "key", "body")
    entry_groups = _group_entries(entries, bucket_bytes, key_bits)

    sort_key = F.struct(
        -F.col("n_chars"), F.isnull("doc_id"), "doc_id", "text_hash", "row_id"
    )
    # Materialize so that Spark can split skewed partitions when joining entries to their group.
    groups = materialize(
        rows.join(entry_groups, "entry_id")
        .groupBy("group_id")
        .agg(F.count("*").alias("group_size"), F.min(sort_key).alias("best"))
    )
    return rows.join(entry_groups.join(groups, "group_id"), "entry_id").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("best.row_id")).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``find_copies`` marks as kept, with all their columns."""
    return select_rows(docs, find_copies(docs).filter("kept"))


def build_directory(prefix_bytes: np.ndarray, capacity: int) -> np.ndarray:
    """Return the bucket id of each directory slot, given the bytes per key prefix at the maximum depth.

    A bucket that still exceeds ``capacity`` at that depth, e.g. due to a hot key, is left oversized.
    """
    max_depth = len(prefix_bytes).bit_length() - 1
    offsets = np.concatenate([[0], np.cumsum(prefix_bytes)])
    global_depth = 0
    local_depths = np.zeros(1, np.int64)
    while True:
        prefixes = np.arange(1 << global_depth) >> (global_depth - local_depths)
        shift = max_depth - local_depths
        needs_split = (
            offsets[(prefixes + 1) << shift] - offsets[prefixes << shift] > capacity
        ) & (shift > 0)
        if not needs_split.any():
            return np.unique(prefixes << shift, return_inverse=True)[1]
        if (local_depths[needs_split] == global_depth).any():
            global_depth = global_depth + 1
            local_depths = local_depths.repeat(2)
            needs_split = needs_split.repeat(2)
        local_depths += needs_split


def count_pages(sizes: np.ndarray, n_entries: np.ndarray, capacity: int) -> np.ndarray:
    """Return the number of pages each bucket needs.

    Each page sends one copy of a frequent text to the merge step, so capping the page count at
    ``sqrt(n_entries)`` balances the per-page work against the merge.
    """
    return (
        np.minimum(np.ceil(sizes / capacity), np.sqrt(n_entries))
        .clip(min=1)
        .astype(np.int64)
    )


def _assign_entry_ids(docs: DataFrame, key_bits: int) -> DataFrame:
    """Assign each row the ``entry_id`` of its normalised text.

    Only the first occurrence in a batch becomes an index entry and has ``key`` and ``body`` set.
    """
    schema = ddl_to_arrow_schema(_ENTRY_SCHEMA)

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_ids = count(TaskContext.get().partitionId() << 33)
        for batch in batches:
            seen: dict[bytes, int] = {}
            for chunk in slice_batches([batch]):
                rows = []
                for *metadata, text in zip(
                    *(column.to_pylist() for column in chunk.columns)
                ):
                    row_id = next(row_ids)
                    body = text.translate(None, WHITESPACE_BYTES)
                    entry_id = seen.setdefault(body, row_id)
                    entry = (
                        (xxh3_64_intdigest(body) >> (64 - key_bits), body)
                        if entry_id == row_id
                        else (None, None)
                    )
                    rows.append((*metadata, row_id, entry_id, *entry))
                yield to_record_batch(rows, schema)

    texts = with_doc_key(docs).select(
        "doc_id", "text_hash", F.length("text"), F.col("text").cast("binary")
    )
    return texts.mapInArrow(index_batches, _ENTRY_SCHEMA)


def _group_entries(entries: DataFrame, bucket_bytes: int, key_bits: int) -> DataFrame:
    """Assign a ``group_id`` that entries share if and only if their bytes are identical."""
    bucketed, n_pages = _place(entries, bucket_bytes, key_bits)
    page_id = F.expr("first_page + pmod(xxhash64(entry_id), n_pages)")
    page_groups = materialize(
        _resolve(_write_files(bucketed, page_id, int(n_pages.sum())))
    )
    if n_pages.max() == 1:
        return page_groups
    representatives = bucketed.filter("n_pages > 1").join(
        page_groups.filter("entry_id = group_id"), "entry_id", "semi"
    )
    bucket_groups = materialize(
        _resolve(
            _write_files(representatives, F.col("overflow"), int((n_pages > 1).sum()))
        )
    )
    group_mapping = bucket_groups.selectExpr(
        "entry_id AS group_id", "group_id AS merged_id"
    )
    merged = page_groups.join(group_mapping, "group_id", "left")
    return materialize(
        merged.selectExpr(
            "entry_id", "coalesce(merged_id, group_id) AS group_id", "text_sha256"
        )
    )


def _place(
    entries: DataFrame, bucket_bytes: int, key_bits: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the entries joined to their bucket's metadata, and the page count of every bucket.

    The metadata is ``first_page``, ``n_pages`` and ``overflow``, the bucket's index among multi-page buckets.
    """

    def key_prefix(depth: int) -> Column:
        return F.shiftright("key", key_bits - depth)

    max_depth = min(_MAX_DEPTH, key_bits)
    aggregations = F.sum(F.length("body") + 16).alias("size"), F.count("*").alias(
        "n_entries"
    )
    prefix_stats = materialize(
        entries.groupBy(key_prefix(max_depth).alias("prefix")).agg(*aggregations)
    )
    n_buckets = math.ceil(
        (prefix_stats.select(F.sum("size")).first()[0] or 1) / bucket_bytes
    )
    # Use a few more bits than a uniform distribution needs, so that skewed buckets can split further.
    depth = min(max_depth, n_buckets.bit_length() + 4)
    histogram = (
        prefix_stats.groupBy(F.shiftright("prefix", max_depth - depth))
        .sum("size", "n_entries")
        .toArrow()
    )
    prefixes, sizes, counts = (column.to_numpy() for column in histogram.columns)
    buckets = build_directory(
        np.bincount(prefixes, sizes, minlength=1 << depth), bucket_bytes
    )
    global_depth = len(buckets).bit_length() - 1

    bucket_ids = buckets[prefixes >> (depth - global_depth)]
    n_pages = count_pages(
        *(np.bincount(bucket_ids, stat, buckets[-1] + 1) for stat in (sizes, counts)),
        bucket_bytes,
    )
    metadata = {
        "first_page": n_pages.cumsum() - n_pages,
        "n_pages": n_pages,
        "overflow": (n_pages > 1).cumsum() - 1,
    }
    directory = (
        pa.table(metadata)
        .take(buckets)
        .append_column("slot", pa.array(np.arange(len(buckets))))
    )
    directory_df = F.broadcast(entries.sparkSession.createDataFrame(directory))
    return (
        entries.withColumn("slot", key_prefix(global_depth)).join(directory_df, "slot"),
        n_pages,
    )


def _write_files(entries: DataFrame, file_id: Column, n_files: int) -> DataFrame:
    """Write the entries to one file per ``file_id`` and return each file's binary content as one row."""
    spark = entries.sparkSession
    path = f"{create_scratch_dir(spark, 'hash-index')}/buckets"
    materialize(
        entries.repartitionById(n_files, file_id.cast("int")).select(
            "entry_id", "key", "body"
        ),
        path,
    )
    return spark.read.load(path, "binaryFile", pathGlobFilter="*.parquet").select(
        "content"
    )


def _resolve(bucket_files: DataFrame) -> DataFrame:
    """Set each entry's ``group_id`` to the id of the first entry in its file with identical bytes."""
    schema = ddl_to_arrow_schema(_ENTRY_GROUP_SCHEMA)

    def resolve_file(content: pa.Buffer) -> Iterator[pa.RecordBatch]:
        chains: dict[int, list[tuple[bytes, int, str]]] = defaultdict(list)
        for batch in pq.ParquetFile(pa.BufferReader(content)).iter_batches(
            SLICE_ROWS, use_threads=False
        ):
            resolved = []
            for entry_id, key, body in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                group = next(
                    (candidate for candidate in chains[key] if candidate[0] == body),
                    None,
                )
                if group is None:
                    chains[key].append(
                        group := (body, entry_id, hashlib.sha256(body).hexdigest())
                    )
                resolved.append((entry_id, *group[1:]))
            yield to_record_batch(resolved, schema)

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield from resolve_file(content.as_buffer())

    return bucket_files.mapInArrow(resolve_partition, _ENTRY_GROUP_SCHEMA)
