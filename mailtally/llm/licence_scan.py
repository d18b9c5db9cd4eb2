"""Detection of licence names and notices in documents, including modified notices.

All templates are indexed in one word-level suffix automaton. A single pass over a document yields
the longest template substring ending at each word. Sufficiently long matches are then chained in
both document and template order, and chains that cover enough of their template are reported.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mailtally.llm.batches import Columns, apply_text_udf
from mailtally.llm.licence_texts import NAMES, NOTICES, Template
from mailtally.llm.suffix_automaton import SuffixAutomaton
from mailtally.llm.words import NON_ALPHANUMERIC, split_words

# Minimum match length in words. Shorter templates must match in full.
MIN_MATCH_WORDS = 5
# Maximum gap between consecutive matches in a chain, in either the document or the template.
MAX_GAP_WORDS = 15
MIN_COVERAGE = 0.5

_FIELDS = "finds array<struct<label:string,is_name:boolean,start:long,end:long,coverage:double>>"


def scan_licences(
    docs: DataFrame,
    names: Sequence[Template] = NAMES,
    notices: Sequence[Template] = NOTICES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and licence detections (``finds``) in text order.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Each
    detection has a ``label``, a word span ``[start, end)`` and its template ``coverage``. Names
    (``is_name``) must match in full. Among overlapping notices, the one with the highest coverage
    is kept, with ties going to the longer one. Null or empty text yields no detections. Duplicate
    rows are preserved, and other columns are ignored.
    """
    scanned = apply_text_udf(
        "text", _Scanner(names, notices).scan, f"n_words long, {_FIELDS}"
    )
    return docs.select("doc_id", scanned.alias("scan")).select("doc_id", "scan.*")


class _MatchChain(NamedTuple):
    """A chain of matches against one template, spanning document words ``[start, end)``."""

    covered: int
    start: int
    end: int
    template_end: int


class _Detection(NamedTuple):
    label: str
    is_name: bool
    start: int
    end: int
    coverage: float


class _Scanner:
    def __init__(self, names: Sequence[Template], notices: Sequence[Template]) -> None:
        self.templates = [*names, *notices]
        self.names = len(names)
        texts = pa.array([template.text for template in self.templates], pa.string())
        words = split_words(texts, NON_ALPHANUMERIC, lower=True)
        self.vocabulary = words.vocabulary.to_pylist()
        self.sizes = words.counts.tolist()
        self.needed = [
            size if template_id < self.names else min(size, MIN_MATCH_WORDS)
            for template_id, size in enumerate(self.sizes)
        ]
        self.pairs = np.unique(self._pair_keys(words.codes))
        self.automaton = SuffixAutomaton()
        template_codes = np.split(words.codes, words.bounds[1:-1])
        prefix_states = [self.automaton.add(codes.tolist()) for codes in template_codes]

        # Map each state to its end positions in templates whose minimum match length it can reach.
        self.ends: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template_id, states in enumerate(prefix_states):
            for end, prefix in enumerate(states, 1):
                for state in self.automaton.suffix_states(prefix):
                    if self.automaton.lengths[state] >= self.needed[template_id]:
                        self.ends[state].append((template_id, end))

    def scan(self, texts: pa.Array) -> Columns:
        words = split_words(texts, NON_ALPHANUMERIC, lower=True)
        symbols = words.places_in(self.vocabulary)
        matches = defaultdict(dict)
        for start, end in self._stretches(symbols, words.texts):
            row = words.texts[start]
            self._match(
                symbols[start:end].tolist(),
                int(start - words.bounds[row]),
                matches[row],
            )
        detections = [
            self._finds(matches[row]) if row in matches else []
            for row in range(len(texts))
        ]
        return {"n_words": words.counts, "finds": detections}

    def _pair_keys(self, symbols: np.ndarray) -> np.ndarray:
        return (
            (symbols[:-1].astype(np.int64) + 1) * (len(self.vocabulary) + 1)
            + symbols[1:]
            + 1
        )

    def _stretches(
        self, symbols: np.ndarray, row_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return candidate word spans. No match can cross a bigram absent from all templates."""
        is_known_bigram = np.isin(self._pair_keys(symbols), self.pairs) & (
            np.diff(row_ids) == 0
        )
        offsets = np.r_[0, np.flatnonzero(~is_known_bigram) + 1, len(symbols)]
        candidates = np.flatnonzero(
            np.diff(offsets) >= min(filter(None, self.needed), default=1)
        )
        return zip(offsets[candidates], offsets[candidates + 1])

    def _match(
        self, symbols: list[int], offset: int, matches: dict[tuple, int]
    ) -> None:
        """Record each qualifying match's length, keyed by template, text and template start."""
        statistics = self.automaton.matching_statistics(symbols)
        for end, (state, length) in enumerate(statistics, offset + 1):
            seen = set()
            for suffix in self.automaton.suffix_states(state):
                size = min(length, self.automaton.lengths[suffix])
                for template_id, template_end in self.ends.get(suffix, ()):
                    if (
                        size >= self.needed[template_id]
                        and (template_id, template_end) not in seen
                    ):
                        seen.add((template_id, template_end))
                        matches[template_id, end - size, template_end - size] = size

    def _finds(self, matches: dict[tuple, int]) -> list[_Detection]:
        detections, by_notice = [], defaultdict(list)
        for (template_id, start, template_start), size in sorted(matches.items()):
            if template_id < self.names:
                detections.append(
                    _Detection(
                        self.templates[template_id].label,
                        True,
                        start,
                        start + size,
                        1.0,
                    )
                )
            else:
                by_notice[template_id].append(
                    _MatchChain(size, start, start + size, template_start + size)
                )
        chains = [
            (
                chain.covered / self.sizes[template_id],
                chain,
                self.templates[template_id].label,
            )
            for template_id, notice_matches in by_notice.items()
            for chain in _best_chains(notice_matches)
        ]
        used_positions = set()
        for coverage, chain, label in sorted(chains, reverse=True):
            span = range(chain.start, chain.end)
            if coverage >= MIN_COVERAGE and used_positions.isdisjoint(span):
                used_positions.update(span)
                detections.append(
                    _Detection(label, False, chain.start, chain.end, coverage)
                )
        return sorted(detections, key=lambda detection: (detection.start, detection))


def _best_chains(matches: list[_MatchChain]) -> Iterator[_MatchChain]:
    """Yield the highest-coverage chain ending at each match. Matches must be sorted by start."""
    active_chains: list[_MatchChain] = []
    for match in matches:
        active_chains = [
            chain for chain in active_chains if match.start - chain.end <= MAX_GAP_WORDS
        ]
        best = match
        for chain in active_chains:
            template_advance = match.template_end - chain.template_end
            gain = min(match.covered, template_advance, match.end - chain.end)
            if gain > 0 and template_advance - match.covered <= MAX_GAP_WORDS:
                best = max(
                    best,
                    match._replace(covered=chain.covered + gain, start=chain.start),
                )
        active_chains.append(best)
        yield best
