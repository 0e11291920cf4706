"""SentencePiece encoding with chunk-level deduplication, and decoding.

If no piece in a model contains a whitespace marker after another character, no piece can cross a word
boundary. A *chunk* (a run of markers plus the following word) then encodes to the same ids in any
context, so each distinct chunk in the corpus only needs to be tokenized once:

1. Each task groups its texts into blocks and dictionary-encodes them. A block is stored as its distinct
   chunks plus the dictionary index of the chunk at each position.
2. Chunks are hash-partitioned into shards (the ``share`` column). Each block sends one request per shard,
   so even the most frequent word is sent only once per block. A shard only tokenizes cache misses.
3. Responses are joined back to their block, and each dictionary index is resolved to token ids. Blocks
   are bucketed on the join key, so neither texts nor positions are ever shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from xxhash import xxh3_64_intdigest

from fleetgauge.llm.documents import (
    DOC_KEY_COLUMNS,
    SLICE_ROWS,
    ddl_to_arrow_schema,
    with_doc_key,
    to_record_batch,
    slice_batches,
)
from fleetgauge.llm.storage import materialize_in_buckets

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_TEXT_BYTES_PER_TASK = 16 << 20
_MAX_BUCKETS = 100_000
# With more shards, each request would hold too few chunks to justify the per-row overhead.
_MAX_SHARDS = 1 << 14
# A shard clears its cache after tokenizing this many bytes. This bounds memory without affecting results.
_SHARE_BYTES = 16 << 20
_CHUNK_BATCH_SIZE = 1 << 16
# This byte never occurs in valid UTF-8, so it can safely delimit the chunks in a request.
_SEPARATOR = b"\xff"
# Chunks already include their markers. Appending this protobuf to a serialized model overrides two settings:
# normalizer_spec {add_dummy_prefix: false, remove_extra_whitespaces: false}
_KEEP_MARKERS_PROTO = b"\x1a\x04\x18\x00\x20\x00"

# Each row is either a block's request to one shard, or the block's own data.
_BLOCK_SCHEMA = """
    block BIGINT, share INT, chunks BINARY, doc_id ARRAY<BIGINT>, text_hash ARRAY<BIGINT>, n_chunks ARRAY<INT>,
    slice_rows ARRAY<INT>, codes ARRAY<BINARY>, n_repeated INT, owners BINARY
"""
_RESPONSE_SCHEMA = (
    "block BIGINT, share INT, lengths BINARY, ids BINARY, n_segmented INT"
)
_ENCODED_SCHEMA = "doc_id BIGINT, text_hash BIGINT, ids ARRAY<INT>"


def encode_documents(
    docs: DataFrame,
    model_path: str,
    add_bos: bool = False,
    add_eos: bool = True,
    block_bytes: int = 48 << 20,
    round_trip: bool = False,
) -> DataFrame:
    """Return one row per row of ``docs`` with the token ``ids`` of its full text, encoded without sampling.

    ``round_trip`` adds a ``decoded`` column, which uses less memory than calling ``decode_ids`` afterwards.

    A null or empty text yields only the requested BOS and EOS ids. Texts are never truncated, even
    if they exceed the block size. Null and duplicate document ids pass through, duplicate rows get
    identical results, and empty input returns no rows. Raises ``ValueError`` if the model has a
    piece that crosses a word boundary.
    """
    model = _read_model(model_path)
    processor = SentencePieceProcessor(model_proto=model)
    _validate_word_boundaries(processor)
    prefix_ids = [processor.bos_id()] * add_bos
    suffix_ids = [processor.eos_id()] * add_eos
    if -1 in prefix_ids + suffix_ids:
        raise ValueError(f"{model_path} lacks the begin or end id that was asked for")

    n_bytes = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    n_tasks = max(
        math.ceil(n_bytes / _TEXT_BYTES_PER_TASK),
        4 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    n_shards = min(n_tasks, _MAX_SHARDS)
    n_buckets = min(n_tasks, _MAX_BUCKETS)
    bucketed_df = materialize_in_buckets(
        split_into_blocks(docs, model, block_bytes, n_shards), "block", n_buckets
    )
    responses_df = (
        encode_chunk_requests(bucketed_df.filter("share IS NOT NULL"), model)
        .repartition(n_buckets, "block")
        .groupBy("block")
        .agg(
            F.sort_array(F.collect_list(F.struct("share", "lengths", "ids"))).alias(
                "answers"
            )
        )
    )

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decoder = SentencePieceProcessor(model_proto=model)
        for batch in _assemble_documents(batches, prefix_ids, suffix_ids):
            yield (
                batch.append_column("decoded", _decode(decoder, batch["ids"]))
                if round_trip
                else batch
            )

    blocks_df = (
        bucketed_df.filter("share IS NULL")
        .drop("share", "chunks")
        .join(responses_df, "block", "left")
    )
    return blocks_df.mapInArrow(
        assemble_partition, _ENCODED_SCHEMA + ", decoded STRING" * round_trip
    )


def decode_ids(ids: Column | str, model_path: str) -> Column:
    """Decode each array of token ids to text. Control ids are dropped, and null input returns null."""
    model = _read_model(model_path)

    @F.arrow_udf("string")
    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        for array in arrays:
            yield from (
                _decode(processor, array.slice(start, SLICE_ROWS))
                for start in range(0, len(array), SLICE_ROWS)
            )

    return decode(ids)


def split_chunks(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split normalized texts into chunks. Return a flat array of chunks and the chunk count per text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    first_byte, second_byte, third_byte = WORD_BOUNDARY_MARKER.encode()
    marker_offsets = np.flatnonzero(data[:-2] == first_byte)
    marker_offsets = marker_offsets[
        (data[marker_offsets + 1] == second_byte)
        & (data[marker_offsets + 2] == third_byte)
    ]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[marker_offsets] = True
    is_start[marker_offsets + 3] = False
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]
    )
    return chunks, np.diff(starts.searchsorted(text_offsets))


def split_into_blocks(
    docs: DataFrame, model: bytes, block_bytes: int, n_shards: int
) -> DataFrame:
    """Return one data row per block (with a null ``share``) and one row per request from a block to a shard."""
    schema = ddl_to_arrow_schema(_BLOCK_SCHEMA)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalize = SentencePieceProcessor(model_proto=model).normalize
        block_id = TaskContext.get().partitionId() << 32
        slices = []
        buffered_bytes = 0
        for batch in slice_batches(batches):
            chunks, counts = split_chunks(
                [normalize(text) for text in batch["text"].to_pylist()]
            )
            metadata = batch.drop_columns("text").append_column(
                "n_chunks", pa.array(counts, pa.int32())
            )
            slices.append((metadata, chunks.dictionary_encode()))
            buffered_bytes += batch.nbytes
            if buffered_bytes >= block_bytes:
                yield pa.RecordBatch.from_pylist(
                    _build_block_rows(block_id, slices, n_shards), schema
                )
                block_id = block_id + 1
                slices = []
                buffered_bytes = 0
        if slices:
            yield pa.RecordBatch.from_pylist(
                _build_block_rows(block_id, slices, n_shards), schema
            )

    return (
        with_doc_key(docs)
        .withColumn("text", F.col("text").cast("binary"))
        .mapInArrow(split_partition, _BLOCK_SCHEMA)
    )


def encode_chunk_requests(requests_df: DataFrame, model: bytes) -> DataFrame:
    """Return the token ``ids`` of each request's chunks, with the number of cache misses in ``n_segmented``."""
    schema = ddl_to_arrow_schema(_RESPONSE_SCHEMA)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model + _KEEP_MARKERS_PROTO)
        cache: dict[bytes, bytes] = {}
        cached_bytes = 0
        for request in (
            row for batch in slice_batches(batches) for row in batch.to_pylist()
        ):
            if cached_bytes > _SHARE_BYTES:
                cache, cached_bytes = {}, 0
            chunks = zstandard.decompress(request["chunks"]).split(_SEPARATOR)
            misses = [chunk for chunk in chunks if chunk not in cache]
            for chunk, ids in zip(misses, processor.encode(misses, num_threads=1)):
                cache[chunk] = np.array(ids, np.int32).tobytes()
            cached_bytes += sum(map(len, misses))
            packed_ids = [cache[chunk] for chunk in chunks]
            lengths = [len(packed) // 4 for packed in packed_ids]
            ids = np.frombuffer(b"".join(packed_ids), np.int32)
            response = (
                request["block"],
                request["share"],
                _compress_varints(lengths),
                _compress_varints(ids),
                len(misses),
            )
            yield to_record_batch([response], schema)

    return (
        requests_df.select("block", "share", "chunks")
        .groupBy("share")
        .applyInArrow(encode_shard, _RESPONSE_SCHEMA)
    )


def _read_model(path: str) -> bytes:
    """Read the serialized model. Tasks receive it in their closure, so only the driver needs the file."""
    return Path(path).read_bytes()


def _decode(processor: SentencePieceProcessor, ids: pa.Array) -> pa.Array:
    texts = (
        processor.decode(row.values.to_numpy().tolist()) if row.is_valid else None
        for row in ids
    )
    return pa.array(texts, pa.string())


def _validate_word_boundaries(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(processor.piece_size())))
    cross_word_pieces = list(
        filter(
            re.compile(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}").search,
            pieces,
        )
    )
    if cross_word_pieces or WORD_BOUNDARY_MARKER not in pieces:
        raise ValueError(
            f"the model's pieces do not end where words do: {cross_word_pieces[:5]}"
        )


def _build_block_rows(
    block: int, slices: Sequence[tuple[pa.RecordBatch, pa.Array]], n_shards: int
) -> list[dict]:
    """Build a block's data row and request rows from its slices of document metadata and chunks.

    Dictionary indices are assigned by descending frequency, with singletons (chunks that occur once) in
    order of appearance. A singleton can therefore be stored as code 0, meaning "the next singleton"; any
    other chunk is stored as its index plus 1. ``owners`` maps each index to its shard, and each request
    lists its chunks in index order.
    """
    dict_arrays = (
        pa.chunked_array([chunks for _, chunks in slices]).unify_dictionaries().chunks
    )
    counts = np.zeros(len(dict_arrays[0].dictionary), np.int64)
    for dict_array in dict_arrays:
        np.add.at(counts, dict_array.indices.to_numpy(), 1)
    frequency_order = np.argsort(-counts, kind="stable")
    codes = np.where(counts > 1, np.argsort(frequency_order) + 1, 0)

    shard_ids = []
    chunks_by_shard = defaultdict(bytearray)
    for start in range(0, len(counts), _CHUNK_BATCH_SIZE):
        for chunk in (
            dict_arrays[0]
            .dictionary.take(frequency_order[start : start + _CHUNK_BATCH_SIZE])
            .to_pylist()
        ):
            shard_ids.append(xxh3_64_intdigest(chunk) % n_shards)
            chunks_by_shard[shard_ids[-1]] += _SEPARATOR + chunk
    data_row = {
        **pa.Table.from_batches([metadata for metadata, _ in slices]).to_pydict(),
        "codes": [
            _compress_varints(codes[dict_array.indices.to_numpy()])
            for dict_array in dict_arrays
        ],
        "n_repeated": int(codes.max(initial=0)),
        "slice_rows": [metadata.num_rows for metadata, _ in slices],
        "owners": _compress_varints(shard_ids),
    }
    requests = (
        {"share": shard, "chunks": zstandard.compress(chunks[1:])}
        for shard, chunks in chunks_by_shard.items()
    )
    return [{"block": block, **row} for row in (data_row, *requests)]


def _assemble_documents(
    batches: Iterator[pa.RecordBatch], before: list[int], after: list[int]
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    ):
        special_ids = pa.array([before, after], pa.list_(pa.int32()))
        lookup = pa.concat_arrays(
            [*map(_unpack_id_lists, block["answers"] or []), special_ids]
        )
        # The lookup table is ordered by shard, so map each dictionary index to its entry.
        index_to_entry = np.argsort(
            np.argsort(_decompress_varints(block["owners"]), kind="stable")
        )
        lengths, next_singleton, start = (
            lookup.value_lengths().to_numpy(),
            block["n_repeated"],
            0,
        )
        for n_rows, codes in zip(block["slice_rows"], block["codes"]):
            indices = _decompress_varints(codes) - 1
            singletons = np.flatnonzero(indices < 0)
            indices[singletons] = next_singleton + np.arange(len(singletons))
            doc_entries = np.split(
                index_to_entry[indices],
                np.cumsum(block["n_chunks"][start : start + n_rows - 1], dtype=int),
            )
            with_special = [
                np.concatenate([[len(lookup) - 2], entries, [len(lookup) - 1]])
                for entries in doc_entries
            ]
            offsets = np.cumsum(
                [0, *(lengths[entries].sum() for entries in with_special)]
            )
            ids = pa.ListArray.from_arrays(
                offsets, lookup.take(np.concatenate(with_special)).flatten()
            )
            key_columns = {
                name: pa.array(block[name][start : start + n_rows], pa.int64())
                for name in DOC_KEY_COLUMNS
            }
            yield pa.record_batch({**key_columns, "ids": ids})
            next_singleton, start = next_singleton + len(singletons), start + n_rows


def _unpack_id_lists(answer: dict) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(_decompress_varints(answer["lengths"]))],
        _decompress_varints(answer["ids"]),
    )


def _compress_varints(values: Iterable[int]) -> bytes:
    """Compress mostly small integers as varints, with one zstd frame per 7-bit group, lowest bits first."""
    remaining = np.asarray(values, np.int32)
    frames = []
    while len(remaining):
        frames.append(
            zstandard.compress(
                (remaining & 127 | (remaining > 127) << 7).astype(np.uint8).tobytes(), 1
            )
        )
        remaining = remaining[remaining > 127] >> 7
    return b"".join(frames)


def _decompress_varints(compressed: bytes) -> np.ndarray:
    if not compressed:
        return np.zeros(0, np.int32)
    decompressor = zstandard.ZstdDecompressor().decompressobj()
    low_bytes = np.frombuffer(decompressor.decompress(compressed), np.uint8)
    values = (low_bytes & 127).astype(np.int32)
    values[low_bytes > 127] |= _decompress_varints(decompressor.unused_data) << 7
    return values
