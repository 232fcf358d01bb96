import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankfactor.llm import queries
from rankfactor.llm.decontamination import decontaminate, find_contamination
from rankfactor.llm.suffix_automaton import WindowAutomaton
from rankfactor.sources.tables import small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    doc_table,
    reference_words,
    random_text,
    rows_by,
    sha256,
    stored,
    with_conflicting_columns,
)

sequences = st.lists(st.integers(0, 2), max_size=12)


def item_table(spark, items):
    return small_table(spark, list(items), "item_id BIGINT, text STRING")


def find_window_matches(words, items, window):
    """Return ``(start, end, item_id)`` for every occurrence of an item's n-grams in ``words``."""
    matches = set()
    for item_id, item in items:
        n = min(window, len(item))
        ngrams = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} - {()}
        matches |= {
            (i, i + n, item_id)
            for i in range(len(words))
            if tuple(words[i : i + n]) in ngrams
        }
    return matches


def expected_row(text, items, window):
    words = reference_words(text)
    matches = find_window_matches(
        words, [(item_id, reference_words(item)) for item_id, item in items], window
    )
    matched_positions = {pos for start, end, _ in matches for pos in range(start, end)}
    return (
        len(words),
        len(matched_positions),
        sorted({str(item_id) for *_, item_id in matches if item_id is not None}),
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(sequences, max_size=5), sequences, st.integers(1, 5))
def test_automaton_finds_every_window_and_longest_match(items, words, window):
    automaton = WindowAutomaton(list(enumerate(items)), window)
    matches = list(automaton.scan(words))
    actual = {
        (start, end, item_id)
        for start, end, state, _ in matches
        for item_id in automaton.items[state]
    }
    assert actual == find_window_matches(words, enumerate(items), window)
    substrings = {
        tuple(item[a:b]) for item in items for a in range(13) for b in range(13)
    }
    for _, end, _, length in matches:
        assert length == max(
            end - a for a in range(end) if tuple(words[a:end]) in substrings
        )


def test_query_matches_brute_force(spark, sample_dir):
    items = stored(sample_dir, "benchmark", "item_id", "text").items()
    actual = rows_by(queries.benchmark_contamination(spark, sample_dir))
    texts = stored(sample_dir, "documents", "doc_id", "text")
    assert actual.keys() == texts.keys() and any(
        row["contaminated"] for row in actual.values()
    )
    for doc_id, text in texts.items():
        n_words, n_hit, item_ids = expected_row(text, items, 10)
        expected = [
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids)),
            n_hit > 0,
        ]
        assert list(actual[doc_id].values()) == expected


@pytest.mark.parametrize("shard_bytes", [10**6, 150])
def test_handles_short_items_and_edge_cases_at_any_shard_size(spark, shard_bytes):
    rng = random.Random(7)
    items = [(i, random_text(rng, rng.randint(2, 9), 5)) for i in range(15)]
    items += [(20, None), (21, "..."), (None, "ONE"), (22, "İki, 三"), items[0]]
    texts = EDGE_CASE_TEXTS + [
        random_text(rng, rng.randint(1, 60), 6).title() for _ in range(40)
    ]
    docs = with_conflicting_columns(
        doc_table(spark, enumerate(texts)), "digest", "n_hit", "spans", "item_id"
    )
    actual = rows_by(find_contamination(docs, item_table(spark, items), 4, shard_bytes))
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == expected_row(
            text, items, 4
        )
        assert row["digest"] == "extra"


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(spark):
    long_text = random_text(random.Random(8), 500_000)
    contaminated_text = "Ünï a b: RED green, blue! c d 🙂 red green blue"
    texts = [contaminated_text, "red green blue x", None, "red green"]
    rows = [*enumerate(texts), (3, texts[3]), (None, f"{long_text} green blue pink.")]
    items = item_table(spark, [(1, "red green blue pink")])
    cleaned = (
        decontaminate(doc_table(spark, rows), items, window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.longest_match) for row in cleaned] == [
        (f"{long_text} .", 3),
        ("Ünï a b: ! c d 🙂 ", 3),
        (None, 0),
        ("red green", 0),
        ("red green", 0),
    ]
