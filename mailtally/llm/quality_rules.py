"""Filter documents by their ratio of content to boilerplate.

A linear-chain conditional random field (CRF) labels each line, and Viterbi decoding finds the most
likely label sequence for a document. A short line therefore takes its neighbours' label: content
between paragraphs, boilerplate in a menu. The CRF is trained on the lines that a few strict rules
can label, marginalising over all other lines.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from mailtally.llm.arrays import sizes_to_offsets, row_indices, row_sums, splitmix64_mix
from mailtally.llm.batches import Columns, flatten_bytes, apply_text_udf
from mailtally.llm.fields import UNLABELLED, Field, Forest
from mailtally.llm.sampling import SampleLimit, training_sample
from mailtally.llm.words import (
    EXCLAMATION,
    FUNCTION_WORDS,
    LETTER,
    LOWER,
    STOP,
    SYMBOL,
    UPPER,
    TokenizedTexts,
    split_words,
)

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.6

TRAINING_BOUND = SampleLimit(rows=2_000, text_bytes=4 << 20)

# Split training chains at this many lines so they can all be processed in a few vectorised steps.
_TRAINING_CHAIN_LENGTH = 32

_NOTICE = (
    r"(?i)©|rights reserved|cookies|privacy policy|terms of (use|service)|javascript|subscribe"
    r"|newsletter|(sign|log) (in|up|out)\b|click here|read more|share (this|on)|follow us"
)

# Prior feature weights, as log odds in favour of content.
_PRIOR_WEIGHTS = {
    "bias": -1.0,
    "length": 3.0,
    "ends_sentence": 1.5,
    "function_words": 1.0,
    "capitalised": -1.0,
    "letterless": -4.0,
    "symbols": -12.0,
    "shouted": -3.0,
    "exclaimed": -6.0,
    "echoes": -12.0,
    "repeated_windows": -2.0,
    "repeated_line": -4.0,
    "notice": -4.0,
    "at_edge": -0.2,
}
PRIOR = Field(
    np.array(list(_PRIOR_WEIGHTS.values())), np.array([[[0.5, -0.5], [-0.5, 0.5]]])
)

_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
)


def fit_line_model(
    docs: DataFrame, sample_limit: SampleLimit = TRAINING_BOUND
) -> Field:
    """Train the CRF on a bounded sample of documents. Empty input leaves the model at ``PRIOR``."""
    lines = _LineBatch(
        training_sample(docs.select("text"), "text", sample_limit)[
            "text"
        ].combine_chunks()
    )
    line_indices = np.arange(lines.bounds[-1])
    depths = (
        line_indices - lines.bounds[row_indices(lines.bounds)]
    ) % _TRAINING_CHAIN_LENGTH
    chains = Forest(line_indices - 1, depths, np.zeros_like(line_indices))
    return PRIOR.fitted(chains, lines.matrix(), lines.rule_labels(), firmness=5.0)


def evaluate_text(
    text: Column | str, model: Field, min_share: float = MIN_CONTENT_SHARE
) -> Column:
    """Return a struct of quality metrics and the filter result. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts those in ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier one, and ``n_repeat_words`` counts
    words in any eight-word window repeated within the text. ``base_failed`` means too few words or
    too many repeated ones. ``boilerplate_lines`` lists the zero-based indices of lines decoded as
    boilerplate, and ``content_share`` is the fraction of word characters outside them. A text is
    ``kept`` if it passes the base checks and its content share is at least ``min_share``. Null or
    empty text has all-zero metrics and fails.
    """

    def evaluate_batch(texts: pa.Array) -> Columns:
        lines = _LineBatch(texts)
        words = lines.by_text
        is_content = model.viterbi(lines.matrix(), lines.bounds)
        line_chars = row_sums(
            _count_bytes(words, _STARTS_CHARACTER), lines.by_line.bounds
        )
        word_chars = row_sums(line_chars, lines.bounds)
        content_share = row_sums(line_chars * is_content, lines.bounds) / np.maximum(
            word_chars, 1
        )
        n_repeat_words = row_sums(lines.in_repeated_window, words.bounds)
        base_failed = (words.counts < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * words.counts
        )
        return {
            "n_words": words.counts,
            "word_chars": word_chars,
            "n_symbols": row_sums(_count_bytes(words, _IS_SYMBOL), words.bounds),
            "n_dup_lines": row_sums(lines.is_repeated, lines.bounds),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= min_share),
            "content_share": content_share,
            "boilerplate_lines": pa.ListArray.from_arrays(
                sizes_to_offsets(~is_content)[lines.bounds], lines.numbers[~is_content]
            ),
        }

    return apply_text_udf(text, evaluate_batch, _FIELDS)


def evaluate_documents(
    docs: DataFrame, model: Field, min_share: float = MIN_CONTENT_SHARE
) -> DataFrame:
    """Return ``doc_id`` and the ``evaluate_text`` fields for every row, including duplicates."""
    evaluated = docs.select(
        "doc_id", evaluate_text("text", model, min_share).alias("verdict")
    )
    return evaluated.select("doc_id", "verdict.*")


def filter_documents(
    docs: DataFrame, model: Field, min_share: float = MIN_CONTENT_SHARE
) -> DataFrame:
    """Return the rows that pass the quality filter, with all columns unchanged."""
    return docs.filter(evaluate_text(col("text"), model, min_share)["kept"])


_STARTS_CHARACTER = np.arange(256) >> 6 != 2
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _count_bytes(words: TokenizedTexts, byte_mask: np.ndarray) -> np.ndarray:
    data, offsets = flatten_bytes(words.vocabulary)
    return row_sums(byte_mask[np.frombuffer(data, np.uint8)], offsets)[words.codes]


class _LineBatch:
    """The non-blank lines of a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array) -> None:
        lines_by_text = pc.split_pattern(texts, "\n")
        line_offsets = sizes_to_offsets(lines_by_text.value_lengths().to_numpy())
        words = split_words(lines_by_text.flatten())
        nonblank_indices = np.flatnonzero(words.counts)
        self.lines = lines_by_text.flatten().take(nonblank_indices)
        self.bounds = np.searchsorted(nonblank_indices, line_offsets)
        self.numbers = nonblank_indices - line_offsets[row_indices(self.bounds)]
        self.by_line = TokenizedTexts(
            words.codes,
            words.vocabulary,
            sizes_to_offsets(words.counts[nonblank_indices]),
        )
        self.by_text = TokenizedTexts(
            words.codes, words.vocabulary, words.bounds[line_offsets]
        )

    @cached_property
    def is_repeated(self) -> np.ndarray:
        """Whether each line duplicates an earlier line in the same text."""
        keys = (
            row_indices(self.bounds) << 32
        ) + self.lines.dictionary_encode().indices.to_numpy()
        is_duplicate = np.ones(len(keys), bool)
        is_duplicate[np.unique(keys, return_index=True)[1]] = False
        return is_duplicate

    @cached_property
    def in_repeated_window(self) -> np.ndarray:
        """Whether each word is in a window that occurs more than once in the same text."""
        codes = self.by_text.codes
        text_indices = self.by_text.texts
        hashes = splitmix64_mix((text_indices << 32) + codes)
        width = 1
        while width < REPEAT_WINDOW:
            step = min(width, REPEAT_WINDOW - width)
            hashes = splitmix64_mix(hashes[:-step] + np.uint64(width)) + hashes[step:]
            width += step
        starts = np.flatnonzero(
            text_indices[: len(hashes)] == text_indices[REPEAT_WINDOW - 1 :]
        )
        window_ids = pa.array(hashes[starts]).dictionary_encode().indices.to_numpy()
        starts = starts[np.bincount(window_ids)[window_ids] > 1]
        covered = np.zeros(len(codes), bool)
        for offset in range(REPEAT_WINDOW):
            covered[starts + offset] = True
        return covered

    @cached_property
    def features(self) -> dict[str, np.ndarray]:
        """Per-line CRF features, each in the range [0, 1]."""
        words = self.by_line
        text_indices = row_indices(self.bounds)
        byte_lengths = pc.binary_length(self.lines).to_numpy()
        is_notice = pc.match_substring_regex(self.lines, _NOTICE).to_numpy(
            zero_copy_only=False
        )
        return {
            "bias": np.ones(len(byte_lengths)),
            "length": np.minimum(byte_lengths / 80, 1),
            "ends_sentence": words.having(STOP)[words.bounds[1:] - 1],
            "function_words": words.share(words.places_in(FUNCTION_WORDS) >= 0),
            "capitalised": words.share(words.having(UPPER)),
            "letterless": words.share(~words.having(LETTER)),
            "symbols": words.share(words.having(SYMBOL)),
            "shouted": words.share(words.having(UPPER, without=LOWER)),
            "exclaimed": words.share(words.having(EXCLAMATION)),
            "echoes": words.share(words.echoes),
            "repeated_windows": words.share(self.in_repeated_window),
            "repeated_line": self.is_repeated,
            "notice": is_notice & (byte_lengths < 160),
            "at_edge": (np.diff(text_indices, prepend=-1) != 0)
            | (np.diff(text_indices, append=-1) != 0),
        }

    def matrix(self) -> np.ndarray:
        """Return the feature matrix, with one row per line."""
        return np.column_stack([self.features[name] for name in _PRIOR_WEIGHTS])

    def rule_labels(self) -> np.ndarray:
        """Return 1 for clear prose, 0 for clear noise, duplicates and notices, else ``UNLABELLED``."""
        features = self.features
        word_counts = self.by_line.counts
        noise = np.max(
            [features[name] for name in ("symbols", "exclaimed", "echoes")], axis=0
        )
        is_boilerplate = (
            (noise >= 0.35) & (word_counts >= 3)
            | features["repeated_line"]
            | features["notice"]
        )
        anomaly_score = np.max(
            [noise, features["shouted"], features["letterless"]], axis=0
        )
        return np.select(
            [is_boilerplate, (word_counts >= 10) & (anomaly_score <= 0.15)],
            [0, 1],
            UNLABELLED,
        )
