"""A weakly supervised document quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document. Expectation-maximisation estimates their
reliability from their agreement alone (Dawid and Skene, 1979). The posterior labels then train a
linear scorer on hashed words and word shapes, which generalises beyond the heuristics.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mailtally.llm.arrays import row_means, splitmix64_mix, sigmoid
from mailtally.llm.batches import Columns, apply_text_udf
from mailtally.llm.descent import minimise
from mailtally.llm.sampling import SampleLimit, training_sample
from mailtally.llm.words import (
    EXCLAMATION,
    FOREIGN,
    FUNCTION_WORDS,
    LETTER,
    LOWER,
    STOP,
    SYMBOL,
    UPPER,
    TokenizedTexts,
    split_words,
)

TRAINING_BOUND = SampleLimit(rows=5_000, text_bytes=6 << 20)
HASHED_FEATURES = 1 << 18

BAD, ABSTAIN, GOOD = range(3)


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that votes on the fraction of flagged words and abstains between two thresholds."""

    name: str
    flags: Callable[[TokenizedTexts], np.ndarray]
    good_from: float
    bad_from: float
    min_words: int = 1

    def votes(self, words: TokenizedTexts) -> np.ndarray:
        """Return ``GOOD``, ``BAD`` or ``ABSTAIN`` for each text."""
        flagged_fraction = words.share(self.flags(words))
        scaled = (flagged_fraction - self.bad_from) / (self.good_from - self.bad_from)
        conditions = [words.counts < self.min_words, scaled >= 1, scaled <= 0]
        return np.select(conditions, [ABSTAIN, GOOD, BAD], ABSTAIN)


def _is_plain(words: TokenizedTexts) -> np.ndarray:
    return words.having(LOWER | FOREIGN, without=SYMBOL | EXCLAMATION) & ~words.echoes


def _is_function_word(words: TokenizedTexts) -> np.ndarray:
    return (words.places_in(FUNCTION_WORDS) >= 0) & ~words.echoes


def _opens_sentence(words: TokenizedTexts) -> np.ndarray:
    follows_stop = np.roll(words.having(STOP, without=SYMBOL | EXCLAMATION), 1)
    is_first = np.diff(words.texts, prepend=-1) != 0
    return (follows_stop | is_first) & words.having(UPPER | FOREIGN) & _is_plain(words)


LABELLING_FUNCTIONS = (
    LabellingFunction("plain_words", _is_plain, good_from=0.85, bad_from=0.7),
    LabellingFunction(
        "function_words", _is_function_word, good_from=0.15, bad_from=0.08, min_words=20
    ),
    LabellingFunction(
        "sentences", _opens_sentence, good_from=0.035, bad_from=0.02, min_words=20
    ),
    LabellingFunction(
        "symbols", lambda words: words.having(SYMBOL), good_from=0.02, bad_from=0.1
    ),
    LabellingFunction(
        "letterless", lambda words: ~words.having(LETTER), good_from=0.1, bad_from=0.25
    ),
    LabellingFunction(
        "shouting",
        lambda words: words.having(UPPER, LOWER),
        good_from=0.1,
        bad_from=0.3,
    ),
    LabellingFunction(
        "echoes", lambda words: words.echoes, good_from=0.05, bad_from=0.2
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene label model.

    ``vote_chances[labeller, label, vote]`` is the probability of a vote given the true label, where
    label 1 is good. ``good_share`` is the prior probability of that label.
    """

    vote_chances: np.ndarray
    good_share: float

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, for each row of votes."""
        log_ratios = np.log(self.vote_chances[:, 1] / self.vote_chances[:, 0])
        prior_logit = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_logit + log_ratios[np.arange(len(log_ratios)), votes].sum(axis=1)
        )

    def accuracies(self) -> np.ndarray:
        """Return each labelling function's estimated accuracy, excluding abstentions."""
        joint = self.vote_chances * np.array([[1 - self.good_share], [self.good_share]])
        return (joint[:, 0, BAD] + joint[:, 1, GOOD]) / joint[:, :, [BAD, GOOD]].sum(
            axis=(1, 2)
        )


@dataclass(frozen=True)
class QualityModel:
    """The label model and the scorer's hashed-feature ``weights``, with the bias term last."""

    labels: LabelModel
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame, sample_limit: SampleLimit = TRAINING_BOUND
) -> QualityModel:
    """Fit the label model on all documents and train the scorer on a bounded sample.

    Spark counts documents per combination of votes. With ``n`` labelling functions there are at most
    ``3 ** n`` counts, and they are sufficient statistics for expectation-maximisation.
    """

    def compute_votes(texts: pa.Array) -> Columns:
        votes = _vote_matrix(split_words(texts)).ravel()
        return {
            "votes": pa.FixedSizeListArray.from_arrays(votes, len(LABELLING_FUNCTIONS))
        }

    votes_df = docs.select(
        apply_text_udf("text", compute_votes, "votes array<byte>")["votes"].alias(
            "votes"
        )
    )
    vote_counts = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([votes for votes, _ in vote_counts], int).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    counts = np.array([count for _, count in vote_counts]) * (votes != ABSTAIN).any(
        axis=1
    )
    label_model = fit_label_model(votes, counts)

    sample = training_sample(docs.select("text"), "text", sample_limit)
    words = split_words(sample["text"].combine_chunks())
    return QualityModel(
        label_model, _train_scorer(words, label_model.posterior(_vote_matrix(words)))
    )


def score_documents(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``weak_label``, ``score`` and ``kept`` for each row.

    ``weak_label`` is the label model's posterior and ``score`` is the scorer's probability of good
    quality. Both are 0 for text that is null or has no words, which is never kept. Duplicate rows
    get the same score, other columns are ignored, and empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> Columns:
        words = split_words(texts)
        logits = row_means(
            model.weights[_hashed_features(words)].sum(axis=0), words.bounds
        )
        scores = sigmoid(logits + model.weights[-1]) * (words.counts > 0)
        return {
            "n_words": words.counts,
            "weak_label": model.labels.posterior(_vote_matrix(words))
            * (words.counts > 0),
            "score": scores,
            "kept": (scores >= min_score) & (words.counts > 0),
        }

    schema = "n_words long, weak_label double, score double, kept boolean"
    scored = docs.select(
        "doc_id", apply_text_udf("text", score_batch, schema).alias("quality")
    )
    return scored.select("doc_id", "quality.*")


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by expectation-maximisation over distinct vote rows and their counts.

    Pseudocounts assume that labelling functions beat chance, which prevents label switching.
    """
    pseudocounts = np.tile([[3.0, 1.0, 1.0], [1.0, 1.0, 3.0]], (votes.shape[1], 1, 1))
    model = LabelModel(pseudocounts / pseudocounts.sum(axis=2, keepdims=True), 0.5)
    for _ in range(500):
        p_good = model.posterior(votes)
        class_counts = np.stack([1 - p_good, p_good]) * counts
        vote_counts = pseudocounts + np.einsum(
            "cr,rlv->lcv", class_counts, np.eye(3)[votes]
        )
        previous_probs = model.vote_chances
        good_prior = (class_counts[1].sum() + 1) / (class_counts.sum() + 2)
        model = LabelModel(
            vote_counts / vote_counts.sum(axis=2, keepdims=True), good_prior
        )
        if np.abs(model.vote_chances - previous_probs).max() < 1e-9:
            break
    return model


def _vote_matrix(words: TokenizedTexts) -> np.ndarray:
    return np.column_stack([labeller.votes(words) for labeller in LABELLING_FUNCTIONS])


def _hashed_features(words: TokenizedTexts) -> np.ndarray:
    """Hash three features per word: the word, its shape, and its shape paired with the previous one."""
    shapes = words.kinds.astype(np.int64) + 256 * words.echoes + 1
    previous_shapes = np.where(
        np.diff(words.texts, prepend=-1) == 0, np.roll(shapes, 1), 0
    )
    hashes = np.stack(
        [
            words.hashes(),
            splitmix64_mix(shapes),
            splitmix64_mix(((previous_shapes + 1) << 10) + shapes),
        ]
    )
    return (hashes & np.uint64(HASHED_FEATURES - 1)).astype(np.int32)


def _train_scorer(words: TokenizedTexts, targets: np.ndarray) -> np.ndarray:
    """Fit a logistic regression to soft labels, using feature counts normalised by word count."""
    flat_indices, counts = np.unique(
        words.texts * HASHED_FEATURES + _hashed_features(words), return_counts=True
    )
    text_indices, feature_indices = np.divmod(flat_indices, HASHED_FEATURES)
    frequencies = counts / words.counts[text_indices]

    def gradient(weights: np.ndarray) -> np.ndarray:
        logits = (
            np.bincount(
                text_indices, frequencies * weights[feature_indices], len(targets)
            )
            + weights[-1]
        )
        errors = (sigmoid(logits) - targets) * (words.counts > 0)
        weight_grads = np.bincount(
            feature_indices, frequencies * errors[text_indices], HASHED_FEATURES
        )
        return np.append(weight_grads, errors.sum()) + 0.01 * weights

    return minimise(gradient, np.zeros(HASHED_FEATURES + 1), steps=80, rate=0.3)
