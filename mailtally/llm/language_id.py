"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language is modelled by a suffix automaton built from a sample of labelled text. A document is
greedily parsed into the longest phrases the automaton recognizes. Phrases per byte multiplied by
bits per phrase estimates the cross-entropy, and the language with the lowest value is predicted.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    regexp_like,
    sort_array,
    struct,
    when,
    xxhash64,
)

from mailtally.llm.arrays import sizes_to_offsets, row_indices, row_sums
from mailtally.llm.batches import Columns, flatten_bytes, map_slices, apply_text_udf
from mailtally.llm.groups import prepare_join_keys
from mailtally.llm.suffix_automaton import ROOT, SuffixAutomaton
from mailtally.operators.ranking import top_per_group

UNDETERMINED = "und"

# Per-language training limits: documents sampled, and passages taken from those documents.
TRAINING_DOCUMENTS = 500
TRAINING_PASSAGES = 500
MAX_LANGUAGES = 200

# Passage size for training and parsing. Parsing is vectorized across thousands of passages.
PASSAGE_BYTES = 256

_SLICE_BYTES = 8 << 20
_KEEP_LETTERS = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


@dataclass(frozen=True)
class Language:
    """A language's automaton transitions, as (source, byte, target), and training size in bytes."""

    name: str
    moves: np.ndarray
    size: int

    @classmethod
    def learned(cls, name: str, passages: Sequence[bytes]) -> "Language":
        automaton = SuffixAutomaton()
        for passage in passages:
            automaton.add(passage)
        transitions = [
            (state, *edge)
            for state, edges in enumerate(automaton.moves)
            for edge in edges.items()
        ]
        return cls(name, np.array(transitions, np.int32), sum(map(len, passages)))

    @property
    def bits_per_phrase(self) -> float:
        """Bits needed to encode a phrase as a position in the training text or a literal byte."""
        return math.log2(self.size + 256)

    def count_phrases(self, columns: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of bytes, ignoring zero padding.

        Transitions are stored in a dense table, where a missing transition starts a new phrase.
        Missing transitions point to dedicated rows at the top of the table, so a single lookup both
        advances the state and detects a phrase boundary.
        """
        sources, labels, targets = self.moves.T
        alphabet = np.flatnonzero(np.bincount(labels))
        symbols = np.ones(256, np.uint8)
        symbols[0], symbols[alphabet] = 0, np.arange(len(alphabet)) + 2
        width = len(alphabet) + 2
        table = np.tile(
            np.arange(width, dtype=np.int32) * width, (width + targets.max() + 1, 1)
        )
        table[sources + width, symbols[labels]] = (targets + width) * width
        table[symbols[labels[sources == ROOT]]] = table[
            targets[sources == ROOT] + width
        ]
        table[:, 0] = root_state = (ROOT + width) * width

        states, phrase_counts = np.zeros((2, columns.shape[1]), np.int32)
        for row in columns:
            states = table.take(states + symbols.take(row))
            phrase_counts += states < root_state
        return phrase_counts


def fit_language_models(
    labelled: DataFrame,
    max_docs: int = TRAINING_DOCUMENTS,
    max_passages: int = TRAINING_PASSAGES,
) -> list[Language]:
    """Fit one model per ``lang`` on a bounded, hash-based sample of its ``text``.

    Rows with a null label or no letters are dropped, and duplicates count once.
    """
    non_null = labelled.select(col("lang").cast("string"), "text").dropna()
    keyed = non_null.filter(_has_letter("text")).withColumn(
        "key", xxhash64("lang", "text")
    )
    sample_keys = keyed.groupBy("lang", pmod("key", lit(max_docs))).agg(
        F.min("key").alias("key")
    )

    def split_batch(batch: pa.RecordBatch) -> list[Columns]:
        rows, offsets = _split_passages(batch["text"])
        trimmed = rows.view(f"S{PASSAGE_BYTES}")[:, 0]
        return [{"lang": batch["lang"].take(row_indices(offsets)), "passage": trimmed}]

    sample = keyed.join(prepare_join_keys(sample_keys.select("key")), "key", "semi")
    passages = map_slices(sample, split_batch, "lang string, passage binary").distinct()
    passages = top_per_group(passages, max_passages, ["lang"], [xxhash64("passage")])
    by_language = passages.groupBy("lang").agg(sort_array(collect_list("passage")))
    rows = by_language.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    return [Language.learned(*row) for row in rows]


def identify_text(text: Column | str, languages: Sequence[Language]) -> Column:
    """Return a struct of the full text's predicted language, ``lang_pred``, and a 0-1 ``score``.

    The score is the predicted language's softmax weight, with evidence scaling as the square root
    of the text length. Ties go to the first language. Returns ``und`` with score 0 if the text is
    null or has no letters, or if ``languages`` is empty.
    """

    def predict_batch(texts: pa.Array) -> Columns:
        rows, offsets = _split_passages(texts)
        sizes = row_sums(np.count_nonzero(rows, axis=1), offsets)
        columns = np.ascontiguousarray(rows.T)
        n_phrases = np.array(
            [row_sums(lang.count_phrases(columns), offsets) for lang in languages]
        )
        bits = n_phrases * [[lang.bits_per_phrase] for lang in languages]
        weights = np.exp2((bits.min(axis=0) - bits) / np.sqrt(np.maximum(sizes, 1)))
        names = pa.array([lang.name for lang in languages])
        return {
            "lang_pred": names.take(bits.argmin(axis=0)),
            "score": 1 / weights.sum(axis=0),
        }

    unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not languages:
        return unknown
    prediction = apply_text_udf(
        text, predict_batch, "lang_pred string, score double", _SLICE_BYTES
    )
    return when(_has_letter(text), prediction).otherwise(unknown)


def identify_languages(docs: DataFrame, languages: Sequence[Language]) -> DataFrame:
    """Return each row's ``doc_id`` and ``identify_text`` fields. Other columns are not read."""
    identified = docs.select(
        "doc_id", identify_text("text", languages).alias("language")
    )
    return identified.select("doc_id", "language.*")


def _has_letter(text: Column | str) -> Column:
    return regexp_like(text, lit(r"\p{L}"))


def _split_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into zero-padded rows of ``PASSAGE_BYTES``; return the rows and per-text offsets.

    Letters are lower-cased, and each run of other ASCII characters is collapsed to one space.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    codes = np.frombuffer(data.translate(_KEEP_LETTERS), np.uint8)
    keep_mask = np.ones(len(codes) + 1, bool)
    keep_mask[1:-1] = (codes[1:] != 32) | (codes[:-1] != 32)
    keep_mask[offsets] = True
    sizes = row_sums(keep_mask[:-1], offsets)
    passage_counts = -(-sizes // PASSAGE_BYTES)
    run_lengths = np.column_stack(
        [sizes, passage_counts * PASSAGE_BYTES - sizes]
    ).ravel()
    rows = np.zeros(passage_counts.sum() * PASSAGE_BYTES, np.uint8)
    rows[np.repeat(np.tile([True, False], len(sizes)), run_lengths)] = codes[
        keep_mask[:-1]
    ]
    return rows.reshape(-1, PASSAGE_BYTES), sizes_to_offsets(passage_counts)
