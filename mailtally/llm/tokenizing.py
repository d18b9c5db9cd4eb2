"""Batch encoding of texts into token ids, using a ``tokenizers`` definition file."""

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from mailtally.llm.arrays import sizes_to_offsets
from mailtally.llm.batches import binary_array, flatten_bytes

# Size limit of an encoder's word cache. When it is exceeded, the newer half is evicted.
MEMORY_BYTES = 48 << 20

_WORDS_PER_CALL = 256

# Byte lookup tables: lead bytes that never start whitespace, ASCII letters, and clause punctuation.
_VISIBLE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
_IS_PUNCTUATION = bytes(code in b".,;:!?" for code in range(256))


class Encoder:
    """Produces the same ids as tokenizing each full text, without adding special tokens.

    A byte-level tokenizer never merges a word with the previous one, or a letter with trailing
    punctuation. Texts are split at those boundaries, so each distinct word is tokenized once and
    cached. Any other type of tokenizer receives the texts unsplit.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_words(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = self._word_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text within it."""
        if not self._by_word:
            return self._tokenize(texts.to_pylist(), is_pretokenized=False)
        data, text_offsets = flatten_bytes(texts)
        is_boundary = _word_starts(data)
        is_boundary[text_offsets] = True
        splits = np.flatnonzero(is_boundary)
        ids, byte_offsets = flatten_bytes(self._ids_of(binary_array(data, splits)))
        return (
            np.frombuffer(ids, "<u4"),
            byte_offsets[np.searchsorted(splits, text_offsets)] // 4,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._word_ids.nbytes > MEMORY_BYTES:
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        misses = encoded.dictionary[num_cached:]
        inputs = misses.cast(pa.large_string()).to_pylist()
        batches = [
            inputs[i : i + _WORDS_PER_CALL]
            for i in range(0, len(inputs), _WORDS_PER_CALL)
        ]
        ids, _ = self._tokenize(batches, is_pretokenized=True)
        bounds = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), flatten_bytes(misses)[1]
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids, binary_array(ids, 4 * bounds)]
        )
        self._words = encoded.dictionary
        return self._word_ids.take(encoded.indices[num_cached:])

    def _tokenize(
        self, inputs: list, is_pretokenized: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        # Encode one input per call so the tokenizer only uses the core Spark allocated to the task.
        encode = self._tokenizer.encode_batch_fast
        rows = [
            encode([item], is_pretokenized, add_special_tokens=False)[0].ids
            for item in inputs
        ]
        return np.fromiter(chain.from_iterable(rows), "<u4"), sizes_to_offsets(
            list(map(len, rows))
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, so its word cache is reused across tasks."""
    return Encoder(definition)


def _word_starts(data: bytes) -> np.ndarray:
    """Flag spaces before a word and punctuation after a letter, with an extra slot for the end."""
    codes = np.frombuffer(data, np.uint8)
    is_start = np.zeros(len(codes) + 1, bool)
    spaces = np.flatnonzero(codes[:-1] == ord(" "))
    is_start[spaces] = _VISIBLE[codes[spaces + 1]]
    before_punctuation = np.flatnonzero(
        np.frombuffer(data.translate(_IS_PUNCTUATION), bool)[1:]
    )
    is_start[before_punctuation + 1] = _LETTER[codes[before_punctuation]]
    return is_start


def _splits_at_words(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("continuing_subword_prefix")
        and not definition["model"].get("end_of_word_suffix")
        and all(
            token["content"].isascii()
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            and not _word_starts(token["content"].encode() + b"a").any()
            for token in definition["added_tokens"]
        )
    )
