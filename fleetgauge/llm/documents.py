"""Shared helpers for reading, keying and looking up documents."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.plans.shaping import repartition_small_input

# Composite key of a document. Rows that match on both columns are duplicates.
DOC_KEY_COLUMNS = ("doc_id", "text_hash")
# Maximum number of rows that a task materializes as Python objects at a time.
SLICE_ROWS = 256
_PREFILTER_WORDS = 1 << 20


def with_doc_key(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, ``text`` (with nulls replaced by empty strings) and ``extra_cols``."""
    return repartition_small_input(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_cols,
    )


def metadata_json() -> Column:
    """Serialize all columns except ``text`` to JSON."""
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    json_options = {
        "timestampFormat": timestamp_format,
        "timestampNTZFormat": timestamp_format,
        "timeZone": "UTC",
    }
    return F.to_json(F.struct("*").dropFields("text"), json_options)


def row_hash() -> Column:
    """Hash all columns except ``text``, to distinguish rows with the same ID and text but different metadata."""
    return F.xxhash64(metadata_json()).alias("row_hash")


def _composite_key(*parts: Column | str) -> Column:
    # Use a non-null string as the join key. Structs that differ in nullability would need a cast, causing an extra shuffle.
    return F.concat_ws(":", *parts).alias("identity")


def _deduplicate_by_key(docs: DataFrame, *extra_key_cols: Column) -> DataFrame:
    """Return one ``document`` struct per key. Duplicates are dropped before the shuffle, which a later join reuses."""
    key = _composite_key(
        F.col("doc_id").cast("long"), F.xxhash64("text"), *extra_key_cols
    )
    keyed_docs = docs.select(
        key, F.struct("*").alias("document"), metadata_json().alias("spelled")
    )
    return keyed_docs.groupBy("identity").agg(
        F.min_by("document", "spelled").alias("document")
    )


def join_rows(docs: DataFrame, facts: DataFrame) -> DataFrame:
    """Join each row of ``facts`` to its source document, added as the struct column ``document``.

    If ``facts`` has a ``row_hash`` column, each row matches its exact source row. Otherwise, ties are broken as in ``select_rows``.
    """
    has_row_hash = "row_hash" in facts.columns
    keyed_facts = facts.select(
        "*", _composite_key(*DOC_KEY_COLUMNS, *["row_hash"] * has_row_hash)
    )
    return (
        _deduplicate_by_key(docs, *[row_hash()] * has_row_hash)
        .join(keyed_facts, "identity")
        .drop("identity")
    )


def select_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return the deduplicated rows of ``docs`` that match ``chosen`` on ``doc_id`` and ``text_hash``, with all columns.

    Among rows with the same ID and text, the one whose ``metadata_json`` sorts first is kept.
    """
    return (
        _deduplicate_by_key(docs)
        .join(chosen.select(_composite_key(*DOC_KEY_COLUMNS)), "identity", "semi")
        .select("document.*")
    )


def prefilter_documents(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` of the rows matching ``chosen``, plus a few false positives, without shuffling ``docs``.

    This saves ``select_rows`` from shuffling text that it would discard. The broadcast bitmap has at
    most ``_PREFILTER_WORDS`` rows, and its false positive rate rises as it fills up.
    """

    def hash_to_word_and_bit(
        doc_id: Column, text_hash: Column
    ) -> tuple[Column, Column]:
        position = F.pmod(
            F.xxhash64(doc_id.cast("long"), text_hash), F.lit(64 * _PREFILTER_WORDS)
        )
        return F.shiftright(position, 6).alias("word"), (position % 64).cast(
            "int"
        ).alias("bit")

    bit_positions = chosen.select(*hash_to_word_and_bit(*map(F.col, DOC_KEY_COLUMNS)))
    bitmap = bit_positions.groupBy("word").agg(
        F.expr("bit_or(shiftleft(1L, bit)) AS bits")
    )
    hashed_docs = docs.select(
        "doc_id", "text", *hash_to_word_and_bit(F.col("doc_id"), F.xxhash64("text"))
    )
    return (
        hashed_docs.join(F.broadcast(bitmap), "word")
        .where("getbit(bits, bit) = 1")
        .select("doc_id", "text")
    )


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_texts(
    df: DataFrame, func: Callable[[bytes], tuple], result_ddl: str
) -> DataFrame:
    """Apply ``func`` to the UTF-8 bytes of ``text``, replacing that column with those defined in ``result_ddl``."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    passthrough_names = [field.name for field in passthrough_fields]
    result_schema = ddl_to_arrow_schema(result_ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            results = to_record_batch(
                [func(text) for text in batch["text"].to_pylist()], result_schema
            )
            yield pa.record_batch(
                [*batch.select(passthrough_names).columns, *results.columns],
                names=[*passthrough_names, *result_schema.names],
            )

    output_schema = StructType([*passthrough_fields, *StructType.fromDDL(result_ddl)])
    return df.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        map_batches, output_schema
    )
