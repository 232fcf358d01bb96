"""Score toxicity with multiple-instance learning and locate the toxic sentences.

A document is toxic if any of its sentences is. Each sentence gets a logistic score from its words,
and the document score is their noisy-OR: one minus the probability that no sentence is toxic. This
lets the sentence model learn which words are predictive from document-level labels alone.

A word's features are its lowercase form and stems. Spark counts features by label and selects those
strongly associated with toxic documents. The model is fitted only on their sparse occurrences.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.llm.batches import (
    with_kernel_columns,
    sizes_to_offsets,
    list_column,
    slices,
    struct_column,
    sanitize_text,
)
from rankfactor.llm.tables import bounded_sample
from rankfactor.llm.words import Words
from rankfactor.options import require_positive
from rankfactor.plans.lineage import materialize, store_and_measure, temporary_tables

THRESHOLD = 0.5

_SCORE_SCHEMA = (
    "score DOUBLE, sentences ARRAY<STRUCT<start: INT, end: INT, score: DOUBLE>>"
)
_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Minimum likelihood-ratio (G-test) statistic for a feature to be selected.
_MIN_EVIDENCE = 15.0
# Repeated occurrences within a document count as evidence, up to this cap.
_MAX_USES = 3
# Prior on the weights of selected features. Its mean is positive because a noisy-OR needs only one
# cause per document, and would otherwise ignore toxic terms that only co-occur with others.
_PRIOR_WEIGHT, _PRIOR_STRENGTH = 2.0, 0.3
_START_BIAS, _START_LEAK = -9.0, -4.0
_STEPS, _LEARN_RATE = 400, 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights and a sentence-level ``bias``, in log-odds.

    ``leak`` is the log-odds that a document is toxic even though none of its sentences is.
    """

    features: pa.Array
    weights: np.ndarray
    bias: float
    leak: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 20_000,
    max_bytes: int = 100_000_000,
    max_features: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the documents labeled 0 or 1 in ``labels`` (``doc_id, toxic``).

    The training sample is capped at ``max_docs`` whole documents and ``max_bytes`` of text. Null
    labels are skipped, texts are deduplicated, and conflicting labels resolve to toxic. Unless both
    classes are present, no features are learned and all texts get about the same score.
    """
    require_positive(max_docs=max_docs, max_bytes=max_bytes, max_features=max_features)
    with temporary_tables(docs.sparkSession):
        examples = _sample_training_examples(docs, labels, max_docs, max_bytes)
        features = _select_features(examples, max_features)
        schema = "n_sentences INT, hits ARRAY<STRUCT<sentence: INT, feature: INT>>"
        bags = with_kernel_columns(
            examples,
            F.col("text"),
            partial(_build_feature_bags, features=features),
            schema,
        )
        return _fit_noisy_or(bags.drop("text").toArrow().sort_by("doc_id"), features)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each text's toxicity ``score`` (0 to 1) and its toxic ``sentences``.

    Sentences scoring at least ``THRESHOLD`` are reported as code point spans from their first word
    to their last. Null texts and texts without words are scored on the leak term alone. Rows are
    scored independently. Other columns pass through unless an added column replaces them.
    """

    def score_batch(texts: pa.Array) -> dict:
        words = Words(texts)
        first_word, sentence_idx, feature_idx = _extract_sentence_features(
            words, model.features
        )
        logits = model.bias + np.bincount(
            sentence_idx, model.weights[feature_idx], len(first_word)
        )
        doc_idx = words.text_numbers[first_word]
        risks = np.logaddexp(0, logits)
        doc_risk = np.bincount(doc_idx, risks, len(texts)) + np.logaddexp(0, model.leak)

        probabilities = -np.expm1(-risks)
        is_toxic = probabilities >= THRESHOLD
        last_word = np.append(first_word, len(words))[1:] - 1
        spans = struct_column(
            start=words.code_points(
                words.starts[first_word[is_toxic]], doc_idx[is_toxic]
            ),
            end=words.code_points(words.ends[last_word[is_toxic]], doc_idx[is_toxic]),
            score=probabilities[is_toxic],
        )
        sizes = np.bincount(doc_idx[is_toxic], minlength=len(texts))
        return {"score": -np.expm1(-doc_risk), "sentences": list_column(spans, sizes)}

    return with_kernel_columns(docs, sanitize_text("text"), score_batch, _SCORE_SCHEMA)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> DataFrame:
    valid_labels = labels.filter("toxic IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.expr("max(int(toxic)) > 0 AS toxic"))
    )
    sampled_labels = F.broadcast(bounded_sample(valid_labels, "doc_id", max_docs))
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy(sanitize_text("text").alias("text"))
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    return bounded_sample(
        materialize(examples), "doc_id", max_docs, F.octet_length("text"), max_bytes
    )


def _extract_sentence_features(
    words: Words, features: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return each sentence's first word index, and the sentence and feature index of each hit.

    Repeated words are counted once per sentence.
    """
    vocabulary, codes = words.vocabulary()
    first_word = _find_sentence_starts(words)
    feature_ids = _lookup_feature_indices(vocabulary, features)
    matched_words = np.flatnonzero((feature_ids >= 0).any(axis=1)[codes])
    pair_keys = (np.searchsorted(first_word, matched_words, "right") - 1) * len(
        vocabulary
    ) + codes[matched_words]
    sentence_idx, code = np.divmod(np.unique(pair_keys), len(vocabulary))
    row, col = np.nonzero(feature_ids[code] >= 0)
    return first_word, sentence_idx[row], feature_ids[code[row], col]


def _find_sentence_starts(words: Words) -> np.ndarray:
    """Find the first word after each newline, or after ``.``, ``!`` or ``?`` plus a space."""
    data = np.frombuffer(words.data, np.uint8)
    prev_byte = np.roll(data, 1)
    after_terminator = (
        (prev_byte == ord(".")) | (prev_byte == ord("!")) | (prev_byte == ord("?"))
    )
    breaks = np.flatnonzero((data == ord("\n")) | after_terminator & (data == ord(" ")))
    next_word = np.searchsorted(words.starts, breaks)
    return next_word[np.diff(next_word, append=len(words)) > 0]


def _extract_word_features(vocabulary: pa.Array) -> pa.Array:
    """Return the lowercased words, then their stems by length, with nulls for too-short words."""
    lower = pc.utf8_lower(vocabulary.cast(pa.string()))
    lengths = pc.utf8_length(lower)
    stems = (
        pc.if_else(
            pc.greater_equal(lengths, n),
            pc.utf8_replace_slice(lower, n, 2**31, "*"),
            None,
        )
        for n in _STEM_LENGTHS
    )
    return pa.concat_arrays([lower, *stems])


def _lookup_feature_indices(vocabulary: pa.Array, features: pa.Array) -> np.ndarray:
    """Return one row per word with its features' indices in ``features``, or -1 if absent."""
    indices = (
        pc.index_in(_extract_word_features(vocabulary), features)
        .fill_null(-1)
        .to_numpy()
    )
    return indices.reshape(1 + len(_STEM_LENGTHS), -1).T


def _select_features(examples: DataFrame, max_features: int) -> pa.Array:
    """Select features that occur in toxic documents at a far higher rate than the average one."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                is_toxic = batch["toxic"][part].to_numpy(zero_copy_only=False)
                yield _count_features(batch["text"][part], is_toxic)

    counts, totals = store_and_measure(
        examples.mapInArrow(count_partition, "feature STRING, n BIGINT, n_toxic BIGINT")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")),
        F.expr("sum(n_toxic) / sum(n) AS share"),
    )
    base_rate = totals["share"]
    if base_rate in (None, 0, 1):
        return pa.array([], pa.string())
    n, n_toxic = F.col("n"), F.col("n_toxic")
    outcomes = (n_toxic, n * base_rate), (n - n_toxic, n * (1 - base_rate))
    g_statistic = 2 * sum(
        F.zeroifnull(observed * F.log(observed / expected))
        for observed, expected in outcomes
    )
    significant = counts.filter(
        (n_toxic > n * base_rate) & (g_statistic >= _MIN_EVIDENCE)
    )
    top_features = significant.orderBy(g_statistic.desc(), "feature").limit(
        max_features
    )
    return top_features.toArrow()["feature"].combine_chunks().cast(pa.string())


def _count_features(texts: pa.Array, is_toxic: np.ndarray) -> pa.RecordBatch:
    """Count each feature's occurrences in all texts and in the toxic ones."""
    words = Words(texts)
    vocabulary, codes = words.vocabulary()
    features = _extract_word_features(vocabulary).drop_null().unique()
    feature_ids = _lookup_feature_indices(vocabulary, features)[codes].astype(np.int64)
    pair_keys = np.sort(
        (feature_ids * len(texts) + words.text_numbers[:, None])[feature_ids >= 0]
    )
    within_cap = pair_keys != np.append([-1] * _MAX_USES, pair_keys)[: len(pair_keys)]
    feature_idx, doc_idx = np.divmod(pair_keys[within_cap], len(texts))
    n, n_toxic = (
        np.bincount(f, minlength=len(features))
        for f in (feature_idx, feature_idx[is_toxic[doc_idx]])
    )
    return pa.record_batch({"feature": features, "n": n, "n_toxic": n_toxic})


def _build_feature_bags(texts: pa.Array, features: pa.Array) -> dict:
    """Encode each text as its sentence count and a list of (sentence, feature) hits."""
    words = Words(texts)
    first_word, sentence_idx, feature_idx = _extract_sentence_features(words, features)
    n_sentences = np.bincount(words.text_numbers[first_word], minlength=len(texts))
    doc_idx = words.text_numbers[first_word[sentence_idx]]
    hits = struct_column(
        sentence=sentence_idx - sizes_to_offsets(n_sentences)[doc_idx],
        feature=feature_idx,
    )
    sizes = np.bincount(doc_idx, minlength=len(texts))
    return {"n_sentences": n_sentences, "hits": list_column(hits, sizes)}


def _fit_noisy_or(bags: pa.Table, features: pa.Array) -> ToxicityModel:
    """Maximize the label likelihood with Adam, constraining weights to be non-negative.

    A sentence's risk is ``-log(1 - score)``, so the noisy-OR reduces to a sum of risks. Sentences
    without features all have the same risk, so only their count is needed.
    """
    is_toxic = bags["toxic"].to_numpy()
    n_sentences = bags["n_sentences"].to_numpy()
    hits = bags["hits"].combine_chunks()
    feature_idx = hits.flatten().field("feature").to_numpy()
    hit_doc_idx = hits.value_parent_indices().to_numpy()
    sentence_keys = (
        sizes_to_offsets(n_sentences)[hit_doc_idx]
        + hits.flatten().field("sentence").to_numpy()
    )
    _, first_hit, sentence_idx = np.unique(
        sentence_keys, return_index=True, return_inverse=True
    )
    doc_idx = hit_doc_idx[first_hit]
    n_featureless = n_sentences - np.bincount(doc_idx, minlength=len(is_toxic))

    def compute_gradient(weights: np.ndarray, bias: float, leak: float) -> np.ndarray:
        risks = np.logaddexp(
            0, bias + np.bincount(sentence_idx, weights[feature_idx], len(doc_idx))
        )
        base_risk, leak_risk = np.logaddexp(0, [bias, leak])
        doc_risk = (
            np.bincount(doc_idx, risks, len(is_toxic))
            + n_featureless * base_risk
            + leak_risk
        )
        doc_grad = np.where(is_toxic, np.exp(-doc_risk) / np.expm1(-doc_risk), 1.0)
        sentence_grad = doc_grad[doc_idx] * -np.expm1(-risks)
        weight_grad = np.bincount(
            feature_idx, sentence_grad[sentence_idx], len(weights)
        )
        weight_grad = weight_grad + _PRIOR_STRENGTH * (weights - _PRIOR_WEIGHT)
        bias_grad = sentence_grad.sum() - doc_grad @ n_featureless * np.expm1(
            -base_risk
        )
        return np.append(
            weight_grad, [bias_grad, -doc_grad.sum() * np.expm1(-leak_risk)]
        )

    params = np.append(
        np.full(len(features), _PRIOR_WEIGHT), [_START_BIAS, _START_LEAK]
    )
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        grad = compute_gradient(params[:-2], *params[-2:])
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        scale = np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8
        params -= _LEARN_RATE * (1 - step / _STEPS) * moment1 / (1 - 0.9**step) / scale
        params[:-2] = np.maximum(params[:-2], 0)
    is_active = params[:-2] > 0
    return ToxicityModel(
        features.filter(is_active), params[:-2][is_active], *params[-2:].tolist()
    )
