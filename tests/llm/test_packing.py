import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetgauge.llm.jobs import EOS_TOKEN_ID, TOKENIZER_FILE, pack_sequences
from fleetgauge.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from fleetgauge.llm.tokens import Encoder
from tests.llm.support import (
    make_documents_df,
    make_documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_of(packed: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(packed, "<u4").tolist())


def test_per_word_encoding_matches_full_text_encoding():
    encoder = Encoder(Path(tokenizer_path()).read_text())
    tokenizer = Tokenizer.from_file(tokenizer_path())
    fragments = ["it", "Ünïß", "'s", "!?", "<|endoftext|>", *"'.7 \n\xa0\x1c\u0301İΣ"]
    assert encoder.by_word

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments) | st.text(max_size=2), max_size=20).map(
                "".join
            ),
            max_size=9,
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            tuple(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert (
            list(map(ids_of, encoder.encode(pa.array(texts, pa.string())))) == expected
        )

    assert_matches_tokenizer()


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(1)
    packer = SumOfSquaresPacker(20)
    fill_levels = {}

    def compute_sum_of_squares(bin_id: int, length: int) -> int:
        new_levels = {**fill_levels, bin_id: fill_levels.get(bin_id, 0) + length}
        return sum(
            n * n for level, n in Counter(new_levels.values()).items() if level < 20
        )

    for length in (rng.randint(1, 20) for _ in range(400)):
        candidate_bins = [
            bin_id for bin_id, level in fill_levels.items() if level + length <= 20
        ]
        min_cost = min(
            compute_sum_of_squares(bin_id, length)
            for bin_id in (*candidate_bins, len(fill_levels))
        )
        bin_id, offset = packer.place(length)
        assert (
            offset == fill_levels.get(bin_id, 0)
            and compute_sum_of_squares(bin_id, length) == min_cost
        )
        fill_levels[bin_id] = offset + length


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_every_token_is_packed_exactly_once_without_gaps(spark, name):
    rows = (
        make_documents(generate_text(n, 5 + n) for n in range(60))
        + make_edge_case_rows()
    )
    pieces = pack_documents(
        make_documents_df(spark, rows),
        tokenizer_path(name),
        EOS_TOKEN_ID,
        256,
        lane_bytes=80_000,
    ).collect()

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = Counter()
    for row in rows:
        ids = (
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        )
        expected.update(
            (row["doc_id"], start, len(ids), ids[start : start + 256])
            for start in range(0, len(ids), 256)
        )
    assert (
        Counter((p.doc_id, p.start, p.doc_tokens, ids_of(p.token_ids)) for p in pieces)
        == expected
    )

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        max(sequence_lengths.values()) == 256
        and len({sequence_id >> 32 for sequence_id in sequence_lengths}) > 1
    )


def test_packing_is_independent_of_input_partitioning(spark):
    rows = make_documents(generate_text(n, 5 + n) for n in range(40))
    first_df, second_df = (
        pack_documents(
            make_documents_df(spark, rows, n), tokenizer_path(), EOS_TOKEN_ID, 128, 3000
        )
        for n in (1, 5)
    )
    assert collect_sorted_rows(first_df, "*") == collect_sorted_rows(second_df, "*")


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    def build_sequence(text: str) -> tuple[int, ...]:
        pieces = pack_documents(
            make_documents_df(spark, make_documents([text])),
            tokenizer_path(),
            EOS_TOKEN_ID,
            8,
        )
        return ids_of(
            assemble_sequences(pieces, pad_id=7, capacity=8).first().token_ids
        )

    assert build_sequence("a a")[2:] == (EOS_TOKEN_ID, 7, 7, 7, 7, 7)
    assert build_sequence("a a a")[3:] == (EOS_TOKEN_ID,)


def test_packed_corpus_has_low_padding_overhead(spark, small_data):
    pieces = pack_sequences(spark, small_data)
    n_tokens, n_sequences = pieces.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert n_tokens / (4096 * n_sequences) > 0.97
