"""Graph construction and prior weights for the skip-chain CRF used in PII detection.

Only capitalised words and words with digits can be entities, so only they become nodes. All other
words are fixed as plain and contribute through their neighbours' features. Chain edges connect
adjacent nodes with the same shape. Skip edges connect each repeated mention of a word
(case-insensitive) to its first mention in the document.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankfactor.llm.crf import Graph, Potentials
from rankfactor.llm.words import Words

LABELS = ("plain", "name", "number", "secret")
CHAIN, SKIP = 0, 1

# Word shapes and their allowed labels. The first matching shape takes precedence.
_SHAPES = {
    "capitalised": (r"^\p{Lu}.*\p{Ll}$", {"name"}),
    "long digits": (r"^[0-9]{12,}$", {"number", "secret"}),
    "digits": (r"^[0-9]{2,}$", {"number"}),
    "long code": (r"^[A-Za-z0-9]{16,}$", {"number", "secret"}),
    "code": (r"^[A-Za-z0-9]{6,}$", {"number", "secret"}),
    "capitals": (r"^\p{Lu}{2,}$", {"name"}),
}
_SHAPES_WITH_DIGITS = ("long digits", "digits", "long code", "code")

# Cue words that precede an entity, and filler words allowed between the cue and the entity.
_CUES = {
    "title": "mr mrs ms miss dr prof sir herr frau monsieur madame mme señor señora sra",
    "address": "dear hello name named contact regards sincerely signed author patient",
    "register": "account iban passport ssn id card phone tel fax konto compte cuenta",
    "credential": "key apikey token secret password passwd pwd bearer",
}
_FILLER_WORDS = "is was number no nr"

# Prior weights: each feature's contribution to the log-odds of name, number and secret.
_FEATURE_WEIGHTS = {
    "capitalised": (-3, 0, 0),
    "long digits": (0, -1, -3),
    "digits": (0, -4, 0),
    "long code": (0, -3, -1),
    "code": (0, -3, -4),
    "capitals": (-4, 0, 0),
    "title": (7, 0, 0),
    "address": (5, 0, 0),
    "register": (0, 7, 0),
    "credential": (0, 0, 7),
    "after its like": (2.5, 3.5, 0),
    "also in lower case": (-6, 0, 0),
    "also in an email address": (2.5, 0, 0),
}
_FEATURE_INDEX = {feature: index for index, feature in enumerate(_FEATURE_WEIGHTS)}
_NO_CUE, _FILLER = -1, -2

# Penalise label disagreement between adjacent nodes, and more heavily between mentions of a word.
# Agreement has zero weight; otherwise repetition alone would turn a word into an entity.
_TRANSITION_WEIGHTS = [[0, -1, -3, 0], [-3, 0, -3, -3], [-3, -3, 0, -3], [0, -3, -3, 0]]
_SKIP_EDGE_WEIGHTS = -8 * (1 - np.eye(len(LABELS)))
PRIOR = Potentials(
    np.array([(0, *weights) for weights in _FEATURE_WEIGHTS.values()], float).T,
    np.stack([_TRANSITION_WEIGHTS, _SKIP_EDGE_WEIGHTS], axis=2),
)

# Non-ASCII spaces, dashes and quotation marks, which delimit words like their ASCII equivalents.
_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]"


class Mentions(NamedTuple):
    """A mention graph with each node's text index and code point offsets.

    A node is ``ordinary`` if its word also occurs in lowercase in the same text.
    """

    graph: Graph
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    ordinary: np.ndarray

    def overlapping(self, text_index: int, start: int, end: int) -> slice:
        """Return the slice of nodes that overlap ``[start, end)`` in the given text."""
        low, high = np.searchsorted(self.text, [text_index, text_index + 1])
        n_preceding = np.searchsorted(self.end[low:high], start, "right")
        return slice(
            low + n_preceding, low + np.searchsorted(self.start[low:high], end)
        )


def build_mention_graph(texts: pa.Array) -> Mentions:
    """Build the skip-chain graph for a batch of texts. Edges never cross text boundaries."""
    words = Words(pc.replace_substring_regex(texts, _PUNCTUATION, '"'))
    vocabulary, word_ids = words.vocabulary(lower=False)
    lower_vocab = pc.utf8_lower(vocabulary)
    group_keys = (
        words.text_numbers * len(lower_vocab)
        + lower_vocab.dictionary_encode().indices.to_numpy()[word_ids]
    )
    shapes = _extract_shape_features(vocabulary)[word_ids]
    node_positions = np.flatnonzero(shapes >= 0)
    groups = np.unique_all(group_keys[node_positions])
    first_mentions = groups.indices[groups.inverse_indices]

    # The separator byte between each word and the next, or 0 if the separator is longer.
    separators = np.frombuffer(words.data, np.uint8)[words.ends]
    separators *= np.append(words.starts, 0)[1:] == words.ends + 1
    adjacent_same_shape = (np.diff(node_positions) == 1) & (
        np.diff(shapes[node_positions]) == 0
    )
    chain_src = np.flatnonzero(
        adjacent_same_shape & np.isin(separators[node_positions[:-1]], list(b" -"))
    )
    skip_dst = np.flatnonzero(first_mentions != np.arange(len(node_positions)))
    edges = (
        [chain_src, chain_src + 1, np.full_like(chain_src, CHAIN)],
        [first_mentions[skip_dst], skip_dst, np.full_like(skip_dst, SKIP)],
    )

    def occurs_in(selection: np.ndarray) -> np.ndarray:
        matched_groups = (
            pc.index_in(group_keys[selection], pa.array(groups.values))
            .drop_null()
            .to_numpy()
        )
        return (np.bincount(matched_groups, minlength=len(groups.values)) > 0)[
            groups.inverse_indices
        ]

    is_lowercase = pc.utf8_is_lower(vocabulary).to_numpy(zero_copy_only=False)[word_ids]
    in_email = separators == ord("@")
    in_email[:-1] |= in_email[1:] & np.isin(separators[:-1], list(b"._-"))
    # Word-level features, unlike positional ones, are split evenly across the word's mentions.
    mention_weights = 1 / groups.counts[groups.inverse_indices]
    cues = _extract_cue_features(words, lower_vocab, word_ids, node_positions)
    has_lowercase_form = occurs_in(is_lowercase & ~in_email)
    feature_slots = [
        (shapes[node_positions], mention_weights),
        (np.maximum(cues, 0), cues >= 0),
        (
            _FEATURE_INDEX["after its like"],
            mention_weights * occurs_in(node_positions[chain_src + 1]),
        ),
        (_FEATURE_INDEX["also in lower case"], mention_weights * has_lowercase_form),
        (
            _FEATURE_INDEX["also in an email address"],
            mention_weights * occurs_in(in_email),
        ),
    ]
    features, values = (
        np.array(np.broadcast_arrays(*part))
        for part in zip(*feature_slots, strict=True)
    )
    allowed_by_shape = [
        [label in {"plain", *kinds} for _, kinds in _SHAPES.values()]
        for label in LABELS
    ]
    graph = Graph(
        features,
        values,
        np.take(allowed_by_shape, shapes[node_positions], axis=1),
        np.hstack(edges),
    )
    text_indices = words.text_numbers[node_positions]
    offsets = words.code_points(
        np.array([words.starts[node_positions], words.ends[node_positions]]),
        text_indices,
    )
    return Mentions(graph, text_indices, *offsets, has_lowercase_form)


def _extract_shape_features(vocabulary: pa.Array) -> np.ndarray:
    """Return each word's shape feature index, or -1 if the word cannot be an entity."""

    def matches(strings: pa.Array, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)

    shapes = np.full(len(vocabulary), -1)
    has_digit = matches(vocabulary, "[0-9]")
    has_capital = ~pc.utf8_is_lower(vocabulary).to_numpy(zero_copy_only=False)
    for shape, (pattern, _) in _SHAPES.items():
        eligible = (
            has_digit if shape in _SHAPES_WITH_DIGITS else has_capital & ~has_digit
        )
        unassigned = np.flatnonzero(eligible & (shapes < 0))
        shapes[unassigned[matches(vocabulary.take(unassigned), pattern)]] = (
            _FEATURE_INDEX[shape]
        )
    return shapes


def _extract_cue_features(
    words: Words,
    lower_vocab: pa.Array,
    word_ids: np.ndarray,
    node_positions: np.ndarray,
) -> np.ndarray:
    """Return the feature index of the cue before each node, or a negative value if there is none.

    Up to two filler words may separate the cue from the node.
    """
    cue_lookup = {
        word: _FEATURE_INDEX[cue]
        for cue, cue_words in _CUES.items()
        for word in cue_words.split()
    }
    cue_lookup |= dict.fromkeys(_FILLER_WORDS.split(), _FILLER)
    lookup_indices = (
        pc.index_in(lower_vocab, pa.array(cue_lookup, pa.large_string()))
        .fill_null(-1)
        .to_numpy()
    )
    cue_by_word_id = np.array([*cue_lookup.values(), _NO_CUE])[lookup_indices]
    text_starts = words.bounds[words.text_numbers[node_positions]]
    cues = np.full(len(node_positions), _FILLER)
    for lookback in (1, 2, 3):
        unresolved = (cues == _FILLER) & (node_positions - lookback >= text_starts)
        cues[unresolved] = cue_by_word_id[
            word_ids[node_positions[unresolved] - lookback]
        ]
    return cues
