"""Word tokenization for batches of texts, dictionary-encoded with a per-batch vocabulary."""

import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from mailtally.llm.arrays import sizes_to_offsets, row_indices, row_means
from mailtally.llm.batches import binary_array, flatten_bytes

# Word separator sets: ASCII whitespace, and all non-alphanumeric ASCII characters.
WHITE_SPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWER_CASE = bytes(range(256)).lower()

# Character class bit flags. Non-ASCII characters are classified by their UTF-8 lead byte.
LOWER, UPPER, FOREIGN, DIGIT, SYMBOL, EXCLAMATION, STOP, PUNCTUATION = (
    1 << n for n in range(8)
)
LETTER = LOWER | UPPER | FOREIGN
_BYTE_KINDS = np.zeros(256, np.uint8)
for _kind, _members in (
    (LOWER, string.ascii_lowercase.encode()),
    (UPPER, string.ascii_uppercase.encode()),
    (FOREIGN, range(0xC3, 0xF0)),
    (DIGIT, string.digits.encode()),
    (PUNCTUATION, string.punctuation.encode() + b"\xc2\xe2\xf0"),
    (SYMBOL, b"#*$%&|<>"),
    (EXCLAMATION, b"!"),
    (STOP, b".?"),
):
    _BYTE_KINDS[list(_members)] = _kind

# The most common function words in English, German, French and Spanish, one language per line.
FUNCTION_WORDS = """
    the of and to a in is that it for on with as was be by at this are from or an
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par au sur avec ou
    el y los del se las por con no una su para es al lo o
""".split()


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of text ``i`` are ``vocabulary[codes[bounds[i] : bounds[i + 1]]]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return row_indices(self.bounds)

    @cached_property
    def kinds(self) -> np.ndarray:
        """A bitmask of the character classes present in each word."""
        data, offsets = flatten_bytes(self.vocabulary)
        char_classes = _BYTE_KINDS[np.frombuffer(data, np.uint8)]
        return np.bitwise_or.reduceat(char_classes, offsets[:-1])[self.codes]

    @cached_property
    def echoes(self) -> np.ndarray:
        """Whether each word repeats the previous word in the same text."""
        return (np.diff(self.codes, prepend=-1) == 0) & (
            np.diff(self.texts, prepend=-1) == 0
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))[self.codes]

    def places_in(self, terms: Iterable[str | bytes]) -> np.ndarray:
        """Return the index of each word in ``terms``, or -1 if it is absent."""
        indices = pc.index_in(self.vocabulary, pa.array(terms, pa.large_binary()))
        return indices.fill_null(-1).to_numpy()[self.codes]

    def having(self, any_of: int, without: int = 0) -> np.ndarray:
        """Flag words that contain a character class in ``any_of`` and none in ``without``."""
        return (self.kinds & any_of != 0) & (self.kinds & without == 0)

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of flagged words in each text, or 0 for a text with no words."""
        return row_means(mask, self.bounds)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> TokenizedTexts:
    """Split texts on runs of ASCII separators. ``lower`` only lowercases the letters A to Z."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()), b"", separators[:1]
    )
    data, text_offsets = flatten_bytes(terminated)
    in_word = bytes(code not in separators for code in range(256))
    edges = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(in_word), bool), prepend=False)
    )
    starts, ends = edges[::2], edges[1::2]
    word_bytes = data.translate(_LOWER_CASE if lower else None, separators)
    encoded = binary_array(
        word_bytes, sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.searchsorted(starts, text_offsets),
    )
