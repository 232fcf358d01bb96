"""Extract the main text of web pages using maximum subsequence segmentation.

Words get positive scores and tags get negative scores, and a single pass finds the contiguous span
with the highest sum (Pasternack and Roth, *Extracting Article Text from the Web with Maximum
Subsequence Segmentation*, 2009). Scores are learned from labelled pages: a word's score is the
probability that words of its zone and kind are content, and a tag's penalty is proportional to the
probability that it is not content.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.llm.batches import with_kernel_columns, sanitize_text
from rankfactor.llm.markup import (
    ARTICLE,
    BLOCK_TAGS,
    FURNITURE,
    INSET,
    LINK_WORDS,
    MAIN,
    OUTSIDE,
    UNMARKED,
    WORDS,
    Token,
    tokenize,
)
from rankfactor.llm.tables import bounded_sample
from rankfactor.options import require_positive

# Penalty for a tag that is never content, measured in words.
_TAG_COST = 3.25
# Prior probability of being content, per zone, for (words, link words, tags).
_PRIORS = {
    ARTICLE: (0.99, 0.9, 0.99),
    INSET: (0.001, 0.001, 0.99),
    MAIN: (0.95, 0.05, 0.9),
    UNMARKED: (0.9, 0.05, 0.3),
    OUTSIDE: (0.001, 0.001, 0.001),
    FURNITURE: (0.001, 0.001, 0.001),
}
# Smoothing pseudo-count: the weight of a prior, in labelled tokens.
_PRIOR_TOKENS = 20
# Maximum number of (zone, kind) pairs in the model. The most frequent are kept.
_MAX_KINDS = 10_000
_EXCLUDED_ZONES = (FURNITURE, INSET)


@dataclass(frozen=True)
class TokenWeights:
    """Token scoring model that maps each (zone, kind) to its (content, total) labelled counts."""

    counts: dict[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def score(self, token: Token) -> float:
        n_content, n_total = self.counts.get(token[:2], (0, 0))
        word_prior, link_prior, tag_prior = _PRIORS[token.zone]
        prior = {WORDS: word_prior, LINK_WORDS: link_prior}.get(token.kind, tag_prior)
        p_content = (n_content + _PRIOR_TOKENS * prior) / (n_total + _PRIOR_TOKENS)
        return (
            p_content * len(token.text.split())
            if token.text
            else _TAG_COST * (p_content - 1)
        )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks overlapping the best span, one per line.

    Boilerplate inside the span is dropped, character references are decoded, and whitespace within
    a block is collapsed to single spaces. Null pages and pages without content yield an empty
    string. Rows are processed independently. An existing ``text`` column is overwritten, and all
    other columns pass through.
    """

    def extract_batch(htmls: pa.Array) -> dict:
        return {
            "text": [_extract_page_text(html, weights) for html in htmls.to_pylist()]
        }

    return with_kernel_columns(
        pages, sanitize_text("html"), extract_batch, "text STRING"
    )


def fit_token_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights, counting an ``html`` token as content if its block is a line of ``text``.

    Each page is also counted with all zones set to ``UNMARKED``, to support pages whose markup
    defines no zones.
    """

    @F.arrow_udf(
        "ARRAY<STRUCT<zone: STRING, kind: STRING, content: BOOLEAN, n: BIGINT>>"
    )
    def count_tokens(htmls: pa.Array, texts: pa.Array) -> pa.Array:
        page_counts = map(_count_labelled_tokens, htmls.to_pylist(), texts.to_pylist())
        fields = {
            "zone": pa.string(),
            "kind": pa.string(),
            "content": pa.bool_(),
            "n": pa.int64(),
        }
        rows = [[(*token, n) for token, n in counts.items()] for counts in page_counts]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    counts = (
        labelled_pages.select(
            F.inline(count_tokens(sanitize_text("html"), sanitize_text("text")))
        )
        .groupBy("zone", "kind")
        .agg(F.expr("sum(if(content, n, 0)) AS n_content"), F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "zone", "kind")
        .take(_MAX_KINDS)
    )
    return TokenWeights(
        {(zone, kind): (n_content, n) for zone, kind, n_content, n in counts}
    )


def build_weak_labels(pages: DataFrame, max_pages: int = 2_000) -> DataFrame:
    """Sample up to ``max_pages`` pages and return ``html, text`` for those with article markup.

    Pages whose main section outweighs their article are skipped, as they would be mislabelled.
    """

    def get_article_text(tokens: list[Token]) -> str | None:
        if any(token.zone == MAIN and token.text.strip() for token in tokens):
            return None
        return "\n".join(
            text for _, text in _blocks([t for t in tokens if t.zone == ARTICLE])
        )

    def label_batch(htmls: pa.Array) -> dict:
        return {
            "text": [get_article_text(tokenize(html)) for html in htmls.to_pylist()]
        }

    require_positive(max_pages=max_pages)
    article_pages = bounded_sample(pages, "page_id", max_pages).filter(
        F.col("html").contains("<article")
    )
    labelled_pages = with_kernel_columns(
        article_pages, sanitize_text("html"), label_batch, "text STRING"
    )
    return labelled_pages.filter("text IS NOT NULL").select("html", "text")


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the index range of the first maximum-sum subarray (Kadane's algorithm).

    The range is empty if no score is positive.
    """
    best_span = range(0)
    max_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > max_sum:
            best_span = range(start, end)
            max_sum = running_sum
    return best_span


def _extract_page_text(html: str, weights: TokenWeights) -> str:
    tokens = tokenize(html)
    # Score only the first token of a boilerplate region, so its penalty is independent of its size.
    best = find_max_subarray(
        (
            0.0
            if token.zone in _EXCLUDED_ZONES and token.zone == prev.zone
            else weights.score(token)
        )
        for prev, token in pairwise([Token(UNMARKED, ""), *tokens])
    )
    blocks = _blocks(tokens)
    return "\n".join(
        text
        for span, text in blocks
        if span.start < best.stop and best.start < span.stop
    )


def _blocks(tokens: list[Token]) -> Iterator[tuple[range, str]]:
    """Yield the token range and normalized text of each block that has non-boilerplate text."""
    boundaries = [i for i, token in enumerate(tokens) if token.kind in BLOCK_TAGS]
    for start, end in pairwise([-1, *boundaries, len(tokens)]):
        parts = [
            token.text
            for token in tokens[start + 1 : end]
            if token.zone not in _EXCLUDED_ZONES
        ]
        if text := " ".join("".join(parts).split()):
            yield range(start + 1, end), text


def _count_labelled_tokens(html: str, text: str) -> Counter:
    """Count words and tags by zone, kind and label.

    Opening tags take the label of the following text, and closing tags that of the preceding text.
    """
    tokens = tokenize(html)
    lines = set(text.split("\n"))
    content_indices = {
        i for span, line in _blocks(tokens) if line in lines for i in span
    }
    labels = [
        i in content_indices if token.text.strip() else None
        for i, token in enumerate(tokens)
    ]

    def fill_null(prev_label: bool | None, label: bool | None) -> bool | None:
        return prev_label if label is None else label

    prev_labels = list(accumulate(labels, fill_null))
    next_labels = list(accumulate(labels[::-1], fill_null))[::-1]
    counts = Counter()
    for i, token in enumerate(tokens):
        label = bool(prev_labels[i] if token.closes else next_labels[i])
        if token.zone != INSET:
            for zone in {token.zone, UNMARKED}:
                counts[zone, token.kind, label] += (
                    len(token.text.split()) if token.text else 1
                )
    return counts
