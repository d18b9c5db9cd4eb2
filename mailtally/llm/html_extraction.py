"""Main text extraction from web pages, using a graphical model over the DOM tree.

Each node is classified as content or boilerplate. Its features come from its text, markup and
position, and a pairwise potential links it to its parent. Upward and downward sum-product passes
give the exact marginal probability of content at each node, so a one-word paragraph scores higher
inside an article and a long teaser scores lower inside a list of links.
"""

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from mailtally.llm import dom
from mailtally.llm.arrays import row_indices, row_sums
from mailtally.llm.batches import Columns, apply_text_udf
from mailtally.llm.fields import UNLABELLED, Field, Forest
from mailtally.llm.sampling import SampleLimit, training_sample

TRAINING_BOUND = SampleLimit(rows=300, text_bytes=2 << 20)

# Prior feature weights, as log odds in favour of content.
_PRIOR_WEIGHTS = {
    "is_text": -1.0,
    "length": 1.5,
    "ends_sentence": 0.5,
    "link_share": -5.0,
    "links_below": -1.5,
    "in_paragraph": 1.0,
    "in_title": 3.0,
    "in_core": 2.5,
    "outside_core": -2.0,
    "in_article": 2.5,
    "outside_article": -4.0,
    "in_thread": -12.0,
    "in_furniture": -12.0,
    "notice": -7.0,
}
# Pairwise potentials by parent and child label: element-to-element edges, then element-to-text.
_PRIOR_POTENTIALS = [[[0.3, -0.3], [-0.6, 0.6]], [[1.0, -1.0], [-1.0, 1.0]]]
PRIOR = Field(np.array(list(_PRIOR_WEIGHTS.values())), np.array(_PRIOR_POTENTIALS))

_INFORMATIVE_FLAGS = dom.ARTICLE | dom.MAIN | dom.FURNITURE | dom.LANDMARK

# Maximum lengths of a short label (such as a name or date) and of a notice.
_LABEL_CHARS, _NOTICE_CHARS = 40, 200
_SENTENCE_TERMINATORS = (".", "!", "?", "。")
_THREAD_HEADING = re.compile(
    r"\W*(\d+ |reader |user |leave an? )?(comments?|repl(y|ies)|responses|advertisement)[\W\d]*",
    re.IGNORECASE,
)
_NOTICE = re.compile(
    "©|rights reserved|uses? cookies|newsletter|privacy policy", re.IGNORECASE
)


def fit_page_model(
    pages: DataFrame, label_col: str | None = None, limit: SampleLimit = TRAINING_BOUND
) -> Field:
    """Fit the model on a bounded sample of labelled pages, falling back to ``PRIOR`` if none exist.

    ``label_col`` optionally names a column with the ground-truth main text. If it is omitted or the
    value is null, labels are derived from the page's semantic markup, where present. Each page is
    also duplicated with that markup masked, so the model generalizes to pages without it.
    """
    ground_truth = col(label_col) if label_col else lit(None).cast("string")
    sample = training_sample(
        pages.select("html", ground_truth.alias("truth")), "html", limit
    )
    trees = _parse(sample["html"].to_pylist() * 2)
    midpoint = len(trees.marks) // 2
    labels = _PageBatch(trees).labels(sample["truth"].to_pylist() * 2)
    trees.marks[midpoint:] = [
        flags & ~_INFORMATIVE_FLAGS for flags in trees.marks[midpoint:]
    ]
    augmented = _PageBatch(trees)
    return PRIOR.fitted(augmented.forest, augmented.matrix(), labels, firmness=20.0)


def extract_main_text(html: Column | str, model: Field) -> Column:
    """Return a struct of the page's main ``text``, ``n_chars`` and mean block ``confidence``.

    Blocks with a content probability above 0.5 are joined in page order with single spaces. Null,
    empty and content-free pages yield empty text and confidence 0. Malformed markup and arbitrarily
    deep nesting are supported.
    """

    def extract_batch(documents: pa.Array) -> Columns:
        pages = _PageBatch(_parse(documents.to_pylist()))
        probs = model.marginals(pages.forest, pages.matrix())
        is_content = pages.is_text & (probs > 0.5)
        block_counts = row_sums(is_content, pages.bounds)
        nodes_by_page = np.split(
            np.flatnonzero(is_content), np.cumsum(block_counts)[:-1]
        )
        texts = [
            " ".join([pages.texts[node] for node in nodes.tolist()])
            for nodes in nodes_by_page
        ]
        return {
            "text": texts,
            "n_chars": list(map(len, texts)),
            "confidence": row_sums(probs * is_content, pages.bounds)
            / np.maximum(block_counts, 1),
        }

    return apply_text_udf(
        html, extract_batch, "text string, n_chars long, confidence double"
    )


def extract_pages(pages: DataFrame, model: Field) -> DataFrame:
    """Return ``page_id``, ``url`` and the ``extract_main_text`` fields, keeping duplicate rows."""
    extracted = pages.select(
        "page_id", "url", extract_main_text("html", model).alias("main")
    )
    return extracted.select("page_id", "url", "main.*")


def _parse(documents: list[str]) -> dom.Trees:
    trees = dom.Trees()
    for html in documents:
        trees.add_page(html)
    return trees


class _PageBatch:
    """DOM nodes for a batch of pages. Page ``i`` spans nodes ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, trees: dom.Trees) -> None:
        self.texts = trees.texts
        self.marks = np.array(trees.marks, int)
        depths = np.array(trees.depths, int)
        lengths = np.array(list(map(len, trees.texts)), int)
        parents = np.where(
            depths > 0, np.array(trees.parents, int), np.arange(len(depths))
        )
        self.forest = Forest(parents, depths, (lengths > 0).astype(int))
        self.bounds = np.append(np.flatnonzero(depths == 0), len(depths))
        self.pages = row_indices(self.bounds)
        self.chars = lengths * ~self.forest.any_above(self._marked(dom.HIDDEN))
        self.is_text = self.chars > 0
        self.link_chars = np.array(trees.link_chars, int) * self.is_text
        self.ends_sentence = np.array(
            [text.endswith(_SENTENCE_TERMINATORS) for text in self.texts], bool
        )
        self.blocks_below = self.forest.sum_below(self.is_text).astype(int)
        self.in_furniture = self._furniture()
        self.in_thread = self._threads()
        self.prose = (self.chars - self.link_chars) * ~(
            self.in_furniture | self.in_thread
        )
        self.in_article = self._article()
        self.outside_article = self._on_page(self.in_article) & ~self.in_article

    def matrix(self) -> np.ndarray:
        """Build the node feature matrix. An element's only feature is its subtree link density."""
        in_core = self._core()
        parent_flags = self.marks[self.forest.parents]
        subtree_sum = self.forest.sum_below
        text_features = {
            "is_text": 1,
            "length": np.minimum(self.chars / 200, 1),
            "ends_sentence": self.ends_sentence,
            "link_share": self.link_chars / np.maximum(self.chars, 1),
            "in_paragraph": parent_flags & dom.PARAGRAPH != 0,
            "in_title": parent_flags & dom.TITLE != 0,
            "in_core": in_core,
            "outside_core": ~in_core & ~self.in_article,
            "in_article": self.in_article,
            "outside_article": self.outside_article,
            "in_thread": self.in_thread,
            "in_furniture": self.in_furniture,
            "notice": self._saying(_NOTICE.search, _NOTICE_CHARS) & (parent_flags == 0),
        }
        features = {
            name: values * self.is_text for name, values in text_features.items()
        }
        features["links_below"] = subtree_sum(self.link_chars) / np.maximum(
            subtree_sum(self.chars), 1
        )
        return np.column_stack([features[name] for name in _PRIOR_WEIGHTS])

    def labels(self, ground_truths: list[str | None]) -> np.ndarray:
        """Label text nodes by presence in the page's ground truth, or by markup if it has none."""
        is_boilerplate = self.in_furniture | self.outside_article
        labels = np.select(
            [is_boilerplate, self.in_article & (self.prose > 0)], [0, 1], UNLABELLED
        )
        for page, ground_truth in enumerate(ground_truths):
            if ground_truth is not None:
                nodes = slice(self.bounds[page], self.bounds[page + 1])
                padded_truth = f" {' '.join(ground_truth.split())} "
                labels[nodes] = [
                    f" {text} " in padded_truth for text in self.texts[nodes]
                ]
        return np.where(self.is_text, labels, UNLABELLED)

    def _marked(self, flags: int) -> np.ndarray:
        return self.marks & flags != 0

    def _on_page(self, mask: np.ndarray) -> np.ndarray:
        return (row_sums(mask, self.bounds) > 0)[self.pages]

    def _share_of_page(self, values: np.ndarray) -> np.ndarray:
        subtree_sums = self.forest.sum_below(values)
        return subtree_sums / np.maximum(subtree_sums[self.bounds[self.pages]], 1)

    def _furniture(self) -> np.ndarray:
        """Flag nodes in boilerplate markup, excluding forms or containers that wrap the article."""
        is_boilerplate = self._marked(dom.FURNITURE)
        is_title = self._marked(dom.TITLE)
        is_content_tag = (
            is_title | self._marked(dom.ARTICLE | dom.MAIN) & ~is_boilerplate
        )
        is_wrapper = (
            ~self._marked(dom.LANDMARK)
            & (self._share_of_page(self.chars - self.link_chars) > 0.5)
            & (
                (self._share_of_page(is_content_tag) == 1)
                | (self._share_of_page(is_title) > 0)
            )
            & (self.blocks_below > 1)
        )
        in_boilerplate = self.forest.any_above(is_boilerplate & ~is_wrapper)
        in_article = self.forest.any_above(self._marked(dom.ARTICLE) & ~in_boilerplate)
        return in_boilerplate & ~self.forest.any_above(is_title & in_article)

    def _threads(self) -> np.ndarray:
        """Flag nodes in likely comment threads, even without explicit markup.

        A thread is a container with a heading such as "3 comments", or several sibling containers
        that each start with a name or date followed by prose. Containers that hold the page's first
        prose are excluded.
        """
        parents = self.forest.parents
        leaves = np.append(np.flatnonzero(self.is_text), 0)
        first_leaf = leaves[np.cumsum(self.is_text) - self.is_text]
        prose_before = np.cumsum((self.chars > _LABEL_CHARS) & ~self.in_furniture)
        is_candidate = (
            (self.blocks_below > 1)
            & ~self.in_furniture
            & (prose_before > prose_before[self.bounds[self.pages]])
            & (self.forest.sum_below(self._marked(dom.TITLE)) == 0)
        )
        is_label = (self.chars <= _LABEL_CHARS) & ~self.ends_sentence
        is_comment = (
            is_candidate
            & ~self._marked(dom.ROW)
            & (is_label & ~self._marked(dom.HEADING)[parents])[first_leaf]
            & (self.forest.sum_below(self.is_text & ~is_label) > 0)
        )
        has_sibling_comments = (
            np.bincount(parents[is_comment], minlength=len(parents))[parents] > 1
        )
        has_heading = (
            is_candidate
            & self._saying(_THREAD_HEADING.fullmatch, _LABEL_CHARS)[first_leaf]
        )
        return self.forest.any_above(is_comment & has_sibling_comments | has_heading)

    def _saying(self, predicate: Callable[[str], object], max_chars: int) -> np.ndarray:
        """Flag text nodes of at most ``max_chars`` characters that satisfy ``predicate``."""
        short_nodes = np.flatnonzero(self.is_text & (self.chars <= max_chars))
        is_match = np.zeros(len(self.chars), bool)
        is_match[short_nodes] = [
            bool(predicate(self.texts[node])) for node in short_nodes.tolist()
        ]
        return is_match

    def _article(self) -> np.ndarray:
        """Flag nodes in article elements, or in the main element if those contain little prose."""
        in_article = np.zeros(len(self.marks), bool)
        is_eligible = ~(self.in_furniture | self.in_thread)
        for flag in (dom.MAIN, dom.ARTICLE):
            in_section = self.forest.any_above(self._marked(flag) & is_eligible)
            prose_chars = row_sums(self.prose * in_section, self.bounds)
            has_enough_prose = 3 * prose_chars > row_sums(self.prose, self.bounds)
            has_title = self._on_page(in_section & self._marked(dom.TITLE))
            in_article = np.where(
                has_enough_prose[self.pages] | has_title, in_section, in_article
            )
        return in_article

    def _core(self) -> np.ndarray:
        """Flag nodes in the element with the highest depth-discounted prose score on each page."""
        parents = self.forest.parents
        is_block = self._marked(dom.PARAGRAPH | dom.ITEM)
        has_single_block = ~self.is_text & (self.blocks_below == 1)
        scores = (self.prose * ~self.outside_article).astype(float)
        scores *= np.where(is_block[parents], 1.0, 0.6)
        decay = np.select([self.is_text | is_block, has_single_block], [1.0, 0.8], 0.6)
        for nodes in reversed(self.forest.levels):
            np.add.at(scores, parents[nodes], scores[nodes] * decay[nodes])
        scores[parents[self._marked(dom.TITLE) & (scores > 0)]] *= 2
        best_nodes = np.lexsort((-scores, self.pages))[self.bounds[:-1]]
        is_core = np.zeros(len(scores), bool)
        is_core[best_nodes] = scores[best_nodes] > 0
        return self.forest.any_above(is_core)
