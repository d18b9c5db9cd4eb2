"""URL filtering: allow or block pages by explicit rules, falling back to a word-based classifier.

Host names concatenate words, so a unigram model and Viterbi decoding first segment ``cheappills``
into ``cheap pills``. Multinomial naive Bayes then scores the words of the host and of the path.
"""

import math
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    isnotnull,
    left,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from mailtally.llm.arrays import sigmoid
from mailtally.llm.batches import Columns, map_batches, map_slices, apply_text_udf
from mailtally.llm.url_words import ORDINARY, SUSPECT, UNWANTED
from mailtally.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Number of feature hash buckets. Keeps the naive Bayes model size independent of the URL count.
HASHED_TOKENS = 1 << 18

_MIN_LEARNED_CHARS, _MAX_WORD_CHARS = 3, 24
# The fixed and per-character cost, in nats, of an out-of-vocabulary segment.
_UNKNOWN_COST, _CHARACTER_COST = 10.0, 1.5
# Each built-in word counts as if it had been seen on this many hosts.
_SEED_HOSTS = 20
_SEED_WORDS = (*UNWANTED, *SUSPECT, *ORDINARY)
_SMOOTHING = 3
_LETTERS = re.compile(r"[^\W\d_]+")


class Rule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class Segmenter:
    """Unigram word segmenter. ``costs`` maps each known word to its negative log probability."""

    costs: dict[str, float]

    def split(self, text: str) -> list[str]:
        """Return the most likely segmentation. Unknown segments of any length are kept whole."""
        best_costs, starts = [0.0], [0]
        best_unknown = (math.inf, 0)
        for end in range(1, len(text) + 1):
            cost, start = min(
                best_unknown, (best_costs[end - 1] + _UNKNOWN_COST, end - 1)
            )
            best = best_unknown = (cost + _CHARACTER_COST, start)
            for start in range(max(0, end - _MAX_WORD_CHARS), end):
                if (word := text[start:end]) in self.costs:
                    best = min(best, (best_costs[start] + self.costs[word], start))
            best_costs.append(best[0])
            starts.append(best[1])
        words, end = [], len(text)
        while end:
            words.append(text[starts[end] : end])
            end = starts[end]
        return words[::-1]


@dataclass(frozen=True)
class UrlModel:
    """Naive Bayes model: prior log odds of blocking and a log-likelihood ratio per hashed token.

    ``vocabulary`` is a working table of every known ``word`` and its ``cost`` for the segmenter.
    """

    vocabulary: DataFrame
    prior: float
    evidence: np.ndarray


def fit_url_model(pages: DataFrame, label_col: str | None = None) -> UrlModel:
    """Fit the vocabulary and classifier on the ``url`` column, seeded with the built-in word lists.

    ``label_col`` optionally names a column of ``allow`` or ``block`` labels. If the label is absent
    or null, a URL is labelled as blocked when its host contains an unwanted word. Counts are
    deduplicated per host, so large sites do not outweigh small ones.
    """
    verdict = col(label_col) if label_col else lit(None).cast("string")
    urls = pages.select(*_host_and_path(), verdict.alias("verdict")).filter(
        "host != ''"
    )
    vocabulary = _fit_vocabulary(urls)

    def extract_features(batch: pa.RecordBatch) -> list[Columns]:
        seen, unwanted = set(), set(UNWANTED)
        rows = zip(batch["site"].to_pylist(), batch["verdict"].to_pylist())
        for (site, label), (host, path) in zip(rows, _parse_word_lists(batch["text"])):
            blocked = label == BLOCK if label else not unwanted.isdisjoint(host)
            seen.update(
                (site, blocked, idx)
                for idx in [*_hash_tokens(host, path), HASHED_TOKENS]
            )
        return [dict(zip(("site", "blocked", "cell"), zip(*seen)))]

    segmented = _with_words(urls.distinct(), vocabulary)
    sites = segmented.selectExpr("xxhash64(host) AS site", "verdict", "words AS text")
    buckets = map_slices(
        sites, extract_features, "site long, blocked boolean, cell int"
    ).distinct()
    bucket_counts = (
        buckets.groupBy(col("blocked").cast("int"), "cell").count().toArrow()
    )
    counts = np.zeros((2, HASHED_TOKENS + 1))
    counts[bucket_counts[0].to_numpy(), bucket_counts[1].to_numpy()] = bucket_counts[
        2
    ].to_numpy()
    return _fit_naive_bayes(vocabulary, hosts=counts[:, -1], counts=counts[:, :-1])


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and model output.

    The longest matching rule applies, with ties going to the first listed. If none matches, a
    ``block_score`` above 0.5 blocks the URL. ``host_words`` is the segmented host. A URL that is
    null or lacks ``://`` has an empty host and path and is allowed. Duplicate rows get the same
    result, and other input columns are ignored.
    """
    prior, weights = model.prior, model.evidence

    def score_batch(texts: pa.Array) -> Columns:
        words = _parse_word_lists(texts)
        log_ratios = np.array(
            [weights[_hash_tokens(host, path)].sum() for host, path in words]
        )
        has_words = np.array([bool(host or path) for host, path in words])
        return {
            "block_score": sigmoid(prior + log_ratios) * has_words,
            "host_words": [" ".join(host) for host, _ in words],
        }

    prediction = apply_text_udf(
        "words", score_batch, "block_score double, host_words string"
    )
    model_verdict = when(col("view.block_score") > 0.5, BLOCK).otherwise(ALLOW)
    verdict = coalesce("ruling.verdict", model_verdict).alias("verdict")
    return (
        _with_words(pages.select("page_id", *_host_and_path()), model.vocabulary)
        .withColumns({"ruling": _longest_matching_rule(rules), "view": prediction})
        .select("page_id", "host", "path", "ruling.rule", verdict, "view.*")
    )


def _host_and_path() -> tuple[Column, Column]:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    lowercase_host = translate(
        host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return lowercase_host.alias("host"), path.alias("path")


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    rule_matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return coalesce(*rule_matches, lit(None).cast("struct<rule:string,verdict:string>"))


def _fit_vocabulary(urls: DataFrame) -> DataFrame:
    """Fit costs for the seed words and for words delimited by ``-`` or ``_`` on multiple hosts."""
    word_regex = rf"\p{{L}}{{{_MIN_LEARNED_CHARS},{_MAX_WORD_CHARS}}}+"
    delimited_regex = (
        rf"(?<=[-_]){word_regex}(?!\p{{L}})|(?<!\p{{L}}){word_regex}(?=[-_])"
    )
    words = regexp_extract_all(lower(concat("host", "path")), lit(delimited_regex), 0)
    site_words = urls.select(xxhash64("host"), explode(words).alias("word")).distinct()
    learned = site_words.groupBy("word").count().filter("count > 1")
    seeds = urls.sparkSession.range(1, numPartitions=1).select(
        explode(F.split(lit(" ".join(_SEED_WORDS)), " ")), lit(_SEED_HOSTS)
    )
    counts = materialize(
        learned.union(seeds).groupBy("word").agg(F.sum("count").alias("hosts"))
    )
    total = counts.agg(F.sum("hosts")).first()[0]
    return counts.select("word", log(total / col("hosts")).alias("cost"))


def _with_words(urls: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add the segmented ``host`` and ``path`` as ``words``, e.g. ``cheap pills com/buy now``."""

    def extract_runs(locations: pa.Array) -> Columns:
        parts = [
            [
                _LETTERS.findall(unquote(part).lower())
                for part in location.partition("/")[::2]
            ]
            for location in locations.to_pylist()
        ]
        return {
            "host": [host for host, _ in parts],
            "path": [path for _, path in parts],
        }

    def join_splits(start: Column, count: Column) -> Column:
        return concat_ws(" ", F.slice("splits", start, count))

    runs = apply_text_udf(
        concat("host", "path"), extract_runs, "host array<string>, path array<string>"
    )
    indexed = materialize(
        urls.withColumns({"runs": runs, "row": monotonically_increasing_id()})
    )
    exploded = indexed.select(
        "row", posexplode(concat("runs.host", "runs.path")).alias("at", "run")
    )
    splits = (
        exploded.join(
            _segment_letter_runs(exploded.select("run").distinct(), vocabulary),
            "run",
            "left",
        )
        .groupBy("row")
        .agg(sort_array(collect_list(struct("at", "split")))["split"].alias("splits"))
    )
    host_len = size("runs.host")
    path_len = size("runs.path")
    words = concat_ws(
        "/", join_splits(lit(1), host_len), join_splits(host_len + 1, path_len)
    )
    return indexed.join(splits, "row", "left").select(
        *urls.columns, words.alias("words")
    )


def _segment_letter_runs(runs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Segment each distinct ``run`` of letters into space-separated words, returned as ``split``.

    A run's substrings are joined to the vocabulary, so a task holds only the words that occur in
    its runs. They are keyed by run id to avoid shuffling a copy of a long run with each substring.
    """

    def segment_batch(batch: pa.RecordBatch) -> list[Columns]:
        rows = zip(batch["run"].to_pylist(), batch["costs"])
        splits = [
            " ".join(Segmenter(dict(costs.as_py() or ())).split(run))
            for run, costs in rows
        ]
        return [{"run": batch["run"], "split": splits}]

    runs = materialize(runs.withColumn("number", monotonically_increasing_id()))
    min_len = min(_MIN_LEARNED_CHARS, *map(len, _SEED_WORDS))
    substrings = regexp_extract_all(
        "run", lit(f"(?=(.{{{min_len},{_MAX_WORD_CHARS}}}))."), 1
    )
    prefix_lengths = sequence(lit(min_len), length("stretch"))
    word_costs = (
        runs.select("number", explode(substrings).alias("stretch"))
        .select("number", "stretch", explode(prefix_lengths).alias("size"))
        .select("number", left("stretch", "size").alias("word"))
        # The planner estimates only one substring per run; a left join stops it broadcasting them.
        .join(vocabulary, "word", "left")
        .groupBy("number")
        .agg(
            collect_set(when(isnotnull("cost"), struct("word", "cost"))).alias("costs")
        )
    )
    joined = runs.join(word_costs, "number", "left").withColumn(
        "costs", map_from_entries("costs")
    )
    return materialize(map_batches(joined, segment_batch, "run string, split string"))


def _parse_word_lists(texts: pa.Array) -> list[list[list[str]]]:
    return [[part.split() for part in text.split("/")] for text in texts.to_pylist()]


def _hash_tokens(host_words: list[str], path_words: list[str]) -> list[int]:
    tokens = [*host_words, *(f"/{word}" for word in path_words)]
    return [zlib.crc32(token.encode()) % HASHED_TOKENS for token in tokens]


def _fit_naive_bayes(
    vocabulary: DataFrame, hosts: np.ndarray, counts: np.ndarray
) -> UrlModel:
    """Fit naive Bayes, balancing the classes before smoothing so that unseen tokens are neutral."""
    totals = counts.sum(axis=1, keepdims=True)
    if totals.all():
        counts = counts * (totals.sum() / totals)
    else:
        counts = np.zeros_like(counts)
    counts[1, _hash_tokens(UNWANTED, [])] += 50 * _SEED_HOSTS
    counts[1, _hash_tokens([], UNWANTED)] += _SEED_HOSTS
    counts[:, _hash_tokens(SUSPECT + ORDINARY, SUSPECT + ORDINARY)] += _SEED_HOSTS
    weights = np.diff(np.log(counts + _SMOOTHING), axis=0)[0]
    prior_odds = (hosts[1] + _SEED_HOSTS / 10) / (hosts[0] + _SEED_HOSTS)
    return UrlModel(vocabulary, math.log(prior_odds), weights.astype(np.float32))
