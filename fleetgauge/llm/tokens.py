"""Encode batches of text to token ids, packed as little-endian unsigned 32-bit integers."""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetgauge.llm.documents import SLICE_ROWS

ID_BYTES = 4

# Matches a stem of Latin-1 letters, optionally followed by a suffix that starts with ASCII punctuation.
_STEM_SUFFIX_PATTERN = r"\A(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[[:punct:]].*|)\z"
_STEMS_PER_STRING = 100
_PROBE_TEXTS = ["It's  Größe,\n\t not-so... 12a élan<b> ", ""]


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class Encoder:
    """Encode text with a tokenizer loaded from its JSON definition, without adding special tokens.

    Many tokenizers drop whitespace, split letters from punctuation and use an end-of-word suffix. If
    the probe texts confirm this behavior, ``by_word`` is true and each distinct stem in a batch is
    encoded only once, which produces the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        probe = pa.array(_PROBE_TEXTS)
        self.by_word = (
            bool(suffix) and list(self._by_word(probe)) == self._each(probe).to_pylist()
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token ids of each text. ``texts`` must not contain nulls."""
        if self.by_word:
            return self._by_word(texts)
        return (self._each(texts.slice(i, 1))[0].as_py() for i in range(len(texts)))

    def _by_word(self, texts: pa.Array) -> Iterator[bytes]:
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.values.dictionary_encode()
        words = pa.ListArray.from_arrays(words.offsets, dict_array.indices)
        parts = pc.extract_regex(dict_array.dictionary, _STEM_SUFFIX_PATTERN)
        stem_ids = _encode_distinct(
            self._stems, pc.struct_field(parts, "stem")
        ).fill_null(b"")
        suffix_ids = _encode_distinct(
            self._each,
            pc.coalesce(pc.struct_field(parts, "rest"), dict_array.dictionary),
        )
        word_ids = pc.binary_join_element_wise(stem_ids, suffix_ids, b"")
        for start in range(0, len(words), SLICE_ROWS):
            batch = words.slice(start, SLICE_ROWS)
            ids = pa.ListArray.from_arrays(
                pc.subtract(batch.offsets, batch.offsets[0]),
                word_ids.take(batch.flatten()),
            )
            yield from pc.binary_join(ids, b"").to_pylist()

    def _stems(self, stems: pa.Array) -> pa.Array:
        """Encode stems in space-joined batches, then split the ids after each end-of-word token."""
        batches = (
            stems.slice(i, _STEMS_PER_STRING).to_pylist()
            for i in range(0, len(stems), _STEMS_PER_STRING)
        )
        ids = np.fromiter(
            chain.from_iterable(self._ids(" ".join(batch)) for batch in batches), "<u4"
        )
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(stems):
            return self._each(stems)
        offsets = pa.py_buffer((np.r_[0, word_ends] * ID_BYTES).astype(np.int32))
        return pa.Array.from_buffers(
            pa.binary(), len(stems), [None, offsets, pa.py_buffer(ids)]
        )

    def _each(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [ids_to_bytes(self._ids(text)) for text in texts.to_pylist()], pa.binary()
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _encode_distinct(
    encode: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.Array:
    dict_array = values.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)
