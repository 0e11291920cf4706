"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the sum-of-squares algorithm for bin packing") tracks the number
of partially filled bins at each fill level and places each item to minimize the sum of the squared
counts. This keeps bins spread across fill levels, so later items tend to find an exact fit.

Documents are hash-partitioned into lanes of roughly equal size. Each task tokenizes and packs one
lane as a stream, so there is a single shuffle and task retries produce the same sequences.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.documents import (
    DOC_KEY_COLUMNS,
    SLICE_ROWS,
    ddl_to_arrow_schema,
    with_doc_key,
    to_record_batch,
)
from fleetgauge.llm.tokens import ID_BYTES, Encoder, ids_to_bytes

_PIECE_SCHEMA = """
    doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, token_ids BINARY
"""


class SumOfSquaresPacker:
    """Online bin packer. ``counts[level]`` is the number of open bins filled to ``level``."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._windows: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item of ``length`` to a bin and return the bin id and the item's offset in it."""
        level = self._best_level(length)
        if level:
            self.counts[level] -= 1
            bin_id = self._windows[level].pop()
        else:
            bin_id, self._opened = self._opened, self._opened + 1
        if level + length < self.capacity:
            self.counts[level + length] += 1
            self._windows[level + length].append(bin_id)
        return bin_id, level

    def _best_level(self, length: int) -> int:
        """Return the fill level minimizing the sum of squares, the highest on ties. Level 0 opens a new bin."""
        levels = np.append(
            np.flatnonzero(self.counts[: self.capacity - length + 1])[::-1], 0
        )
        removal_delta = np.where(levels > 0, 1 - 2 * self.counts[levels], 0)
        insertion_delta = np.where(
            levels + length < self.capacity, 1 + 2 * self.counts[levels + length], 0
        )
        return int(levels[np.argmin(removal_delta + insertion_delta)])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    lane_bytes: int = 32 << 20,
) -> DataFrame:
    """Return one row per document piece, with its ``token_ids`` and its position in a sequence.

    Each document is tokenized and terminated with ``eos_id``. Only documents longer than ``capacity``
    are split, into full sequences and a remainder. ``start`` is the piece's token offset in the document
    and ``offset`` its offset in the sequence. ``token_ids`` holds little-endian unsigned 32-bit integers.

    Null or empty text produces only ``eos_id``. Every row is packed, including duplicates and rows
    with a null id. Empty input produces no pieces. Larger lanes reduce padding.
    """
    total_bytes = docs.select(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ID_BYTES)
    ).first()[0]
    n_lanes = math.ceil((total_bytes or 1) / lane_bytes)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    schema = ddl_to_arrow_schema(_PIECE_SCHEMA)
    eos_bytes = ids_to_bytes([eos_id])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        packer = SumOfSquaresPacker(capacity)
        pieces = []
        for batch in batches:
            rows = zip(
                batch["lane"].to_pylist(),
                batch["doc_id"].to_pylist(),
                encoder.encode(batch["text"]),
            )
            for lane, doc_id, token_bytes in rows:
                token_bytes += eos_bytes
                n_tokens = len(token_bytes) // ID_BYTES
                for start in range(0, n_tokens, capacity):
                    length = min(capacity, n_tokens - start)
                    bin_id, offset = packer.place(length)
                    piece = token_bytes[start * ID_BYTES : (start + length) * ID_BYTES]
                    pieces.append(
                        (
                            doc_id,
                            start,
                            length,
                            n_tokens,
                            lane << 32 | bin_id,
                            offset,
                            piece,
                        )
                    )
                if len(pieces) >= SLICE_ROWS:
                    yield to_record_batch(pieces, schema)
                    pieces.clear()
        yield to_record_batch(pieces, schema)

    doc_hash = F.xxhash64(*DOC_KEY_COLUMNS)
    docs_with_lane = with_doc_key(docs).withColumn(
        "lane", F.pmod(doc_hash, F.lit(n_lanes)).cast("int")
    )
    partitioned = docs_with_lane.repartitionById(n_lanes, "lane").sortWithinPartitions(
        doc_hash, *DOC_KEY_COLUMNS
    )
    return partitioned.select(
        "lane", "doc_id", F.make_valid_utf8("text").alias("text")
    ).mapInArrow(pack_partition, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence, with its ``token_ids`` and the start ``offsets`` of its pieces.

    Sequences are padded to ``capacity``, except those whose ``length`` is a power of two, which
    can be batched with others of that length.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias("pieces"),
    )
    padded_length = (
        F.when(F.bit_count("length") == 1, F.col("length"))
        .otherwise(capacity)
        .cast("int")
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded = F.rpad(token_ids, padded_length * ID_BYTES, F.lit(ids_to_bytes([pad_id])))
    return sequences.select(
        "sequence_id",
        "length",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("token_ids"),
    )
