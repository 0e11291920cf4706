import hashlib
import os
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetgauge.llm import jobs, sentence_pieces
from fleetgauge.llm.sentence_pieces import (
    encode_chunk_requests,
    split_into_blocks,
    decode_ids,
    encode_documents,
    split_chunks,
)
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


def make_edge_case_texts() -> list[str]:
    """Generate texts with repeated spaces, literal whitespace markers, control tokens and byte-fallback characters."""
    rng = random.Random(1)
    fragments = [
        " ",
        "  ",
        " " * 17,
        "▁",
        "▂",
        "\n",
        "\r",
        "\t",
        "the",
        "ing",
        ";",
        "😀",
        "<s>",
        "\0",
    ]
    return [
        " ",
        "▁",
        "a ",
        " a",
        *("".join(rng.choices(fragments, k=n % 25)) for n in range(700)),
    ]


@pytest.mark.parametrize(
    ("block_bytes", "add_bos", "add_eos"), [(1 << 30, False, True), (3000, True, False)]
)
def test_ids_and_decoded_texts_match_sentencepiece(
    spark, model_path, library, block_bytes, add_bos, add_eos
):
    rows = [*make_documents(make_edge_case_texts()), *make_edge_case_rows()]
    encoded_df = encode_documents(
        make_documents_df(spark, rows, 2), model_path, add_bos, add_eos, block_bytes
    )
    expected_ids = [
        library.encode(row["text"] or "", add_bos=add_bos, add_eos=add_eos)
        for row in rows
    ]
    expected = sort_rows(
        (row["doc_id"], ids, library.decode(ids))
        for row, ids in zip(rows, expected_ids)
    )
    assert (
        collect_sorted_rows(encoded_df, "doc_id", "ids", decode_ids("ids", model_path))
        == expected
    )


def test_each_distinct_chunk_is_segmented_once_across_blocks(
    spark, model_path, library
):
    texts = [generate_text(n % 40, 100) for n in range(200)]
    model_bytes = Path(model_path).read_bytes()
    requests_df = split_into_blocks(
        make_documents_df(spark, make_documents(texts), 21), model_bytes, 5000, 7
    ).filter("share IS NOT NULL")
    responses_df = encode_chunk_requests(requests_df, model_bytes)
    n_blocks, n_segmented = responses_df.agg(
        F.count_distinct("block"), F.sum("n_segmented")
    ).first()
    assert n_blocks > 20
    assert n_segmented == len(
        {
            chunk
            for text in texts
            for chunk in re.findall("▁+[^▁]*", library.normalize(text))
        }
    )


def test_chunk_cache_reset_does_not_change_ids(spark, model_path, library, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "_SHARE_BYTES", 10)
    texts = [generate_text(n % 5, 30) for n in range(20)]
    encoded_df = encode_documents(
        make_documents_df(spark, make_documents(texts)), model_path, block_bytes=1
    )
    assert collect_sorted_rows(encoded_df, "doc_id", "ids") == sort_rows(
        enumerate(library.encode(texts, add_eos=True))
    )


def test_consecutive_markers_do_not_cross_text_boundaries():
    chunks, counts = split_chunks(
        [text.encode() for text in ("▁a▁▁▁b▁", "", "▁▁c", "d")]
    )
    assert [chunk.decode() for chunk in chunks.to_pylist()] == [
        "▁a",
        "▁▁▁b",
        "▁",
        "▁▁c",
        "d",
    ]
    assert counts.tolist() == [3, 0, 1, 1]


def test_encode_and_decode_handle_null_and_empty_inputs(spark, model_path):
    encoded_df = encode_documents(
        make_documents_df(spark, make_documents([None, ""])), model_path
    )
    assert collect_sorted_rows(encoded_df, "doc_id", "ids") == [(0, [2]), (1, [2])]
    ids_df = spark.createDataFrame([(None,), ([],)], "ids ARRAY<INT>")
    assert collect_sorted_rows(ids_df, decode_ids("ids", model_path)) == [
        ("",),
        (None,),
    ]


def test_rejects_model_with_pieces_that_cross_word_boundaries(
    spark, model_path, tmp_path
):
    # Patch one vocabulary piece so that it crosses a word boundary.
    patched_model = (
        Path(model_path)
        .read_bytes()
        .replace("\n\x06▁the".encode(), "\n\x06e▁th".encode())
    )
    (tmp_path / "altered.model").write_bytes(patched_model)
    with pytest.raises(ValueError, match="e▁th"):
        encode_documents(
            make_documents_df(spark, make_documents(["a"])),
            str(tmp_path / "altered.model"),
        )


def test_job_digests_match_sentencepiece(spark, small_data, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode(text, add_eos=True)
        digest_inputs = (" ".join(map(str, ids)), library.decode(ids))
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in digest_inputs),
        )

    expected = sort_rows(
        build_expected_row(*row)
        for row in collect_sorted_rows(jobs.read(spark, small_data), "doc_id", "text")
    )
    assert (
        collect_sorted_rows(jobs.encode_and_decode(spark, small_data), "*") == expected
    )
