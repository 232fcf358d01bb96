"""Detect PII with regex patterns and a skip-chain conditional random field (CRF).

Patterns detect email addresses, IP addresses, card numbers and phone numbers. The CRF adds names,
ID numbers and secrets, which can only be recognised from context. A name is often introduced once
and then repeated without a cue, so mentions of the same word share their potentials and are made
consistent by message passing
(Sutton and McCallum, *Collective Segmentation and Labeling of Distant Entities*, 2004).
"""

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.llm.batches import with_kernel_columns, sanitize_text
from rankfactor.llm.crf import Graph, Potentials
from rankfactor.llm.pii_graph import CHAIN, LABELS, PRIOR, Mentions, build_mention_graph
from rankfactor.llm.pii_patterns import (
    PATTERN_KINDS,
    Span,
    find_pattern_spans,
    seed_spans,
)
from rankfactor.llm.tables import bounded_sample
from rankfactor.options import require_positive
from rankfactor.plans.lineage import materialize, temporary_tables

KINDS = PATTERN_KINDS + LABELS[1:]

_SPANS_SCHEMA = "spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"


def find_pii(docs: DataFrame, model: Potentials) -> DataFrame:
    """Add a ``spans`` column of ``kind, start, end`` (in code points), sorted by start, then kind.

    Spans from different patterns may overlap, but CRF spans never overlap pattern spans. Null or
    empty text yields no spans. Rows are processed independently. Other columns pass through; an
    existing ``spans`` column is replaced.
    """

    def detect_spans(texts: pa.Array) -> dict:
        spans = _find_batch_pattern_spans(texts)
        mentions = build_mention_graph(texts)
        labels = model.marginals(mentions.graph)[0].argmax(axis=0)
        for text_index, text_spans in enumerate(spans):
            for _, start, end in text_spans:
                labels[mentions.overlapping(text_index, start, end)] = 0
        for text_index, span in _extract_entities(mentions, labels):
            spans[text_index].append(span)
        return {
            "spans": [sorted(text_spans, key=_span_sort_key) for text_spans in spans]
        }

    return with_kernel_columns(docs, sanitize_text("text"), detect_spans, _SPANS_SCHEMA)


def fit_pii_model(
    docs: DataFrame,
    annotated: bool = False,
    max_docs: int = 1_000,
    max_bytes: int = 2_000_000,
) -> Potentials:
    """Train the CRF on up to ``max_docs`` whole documents, capped at ``max_bytes`` of text.

    If ``annotated`` is true, the ``spans`` column (see :func:`find_pii`) is the ground truth.
    Otherwise training is weakly supervised: high-precision seed patterns label entities, words
    that also occur in lowercase are labelled plain, and the rest are left unlabelled. Weights
    with no evidence in the sample stay close to the built-in prior.
    """
    require_positive(max_docs=max_docs, max_bytes=max_bytes)
    texts = docs.select(
        "doc_id", sanitize_text("text").alias("text"), *["spans"] * annotated
    )
    with temporary_tables(docs.sparkSession):
        sample = materialize(bounded_sample(texts, "doc_id", max_docs))
        sample = bounded_sample(
            sample, "doc_id", max_docs, F.octet_length("text"), max_bytes
        )
        sample_table = sample.toArrow().sort_by("doc_id")
    spans = sample_table["spans"].to_pylist() if annotated else None
    return PRIOR.fitted(
        *_build_training_graph(sample_table["text"].combine_chunks(), spans)
    )


def _build_training_graph(
    texts: pa.Array, annotations: list | None
) -> tuple[Graph, np.ndarray]:
    """Build the mention graph and a mask of candidate labels for each node."""
    mentions = build_mention_graph(texts)
    if annotations is None:
        training_spans = map(seed_spans, texts.to_pylist())
    else:
        training_spans = (
            [Span(**span) for span in spans or ()] for spans in annotations
        )
    labels = np.zeros(len(mentions.text), int)
    for text_index, spans in enumerate(training_spans):
        for kind, start, end in spans:
            if kind in LABELS:
                labels[mentions.overlapping(text_index, start, end)] = LABELS.index(
                    kind
                )
    labels *= mentions.graph.allowed[labels, np.arange(len(labels))]
    label_mask = np.arange(len(LABELS))[:, None] == labels
    if annotations is None:
        label_mask |= (labels == 0) & ~mentions.ordinary
    return mentions.graph, label_mask


def _find_batch_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    may_match = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    for text_index in compress(range(len(texts)), may_match):
        spans[text_index] = find_pattern_spans(texts[text_index].as_py())
    return spans


def _extract_entities(mentions: Mentions, labels: np.ndarray) -> list[tuple[int, Span]]:
    """Merge adjacent nodes with the same entity label into ``(text_index, span)`` pairs."""
    src, dst, edge_type = mentions.graph.edges
    same_entity = (edge_type == CHAIN) & (labels[src] == labels[dst])
    entity_nodes = np.flatnonzero(labels)
    first_nodes, last_nodes = (
        entity_nodes[~np.isin(entity_nodes, endpoints[same_entity])]
        for endpoints in (dst, src)
    )
    return [
        (
            mentions.text[first],
            Span(LABELS[labels[first]], mentions.start[first], mentions.end[last]),
        )
        for first, last in zip(first_nodes, last_nodes, strict=True)
    ]


def _span_sort_key(span: Span) -> tuple[int, int]:
    return span.start, KINDS.index(span.kind)
