import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from rankfactor.llm import jaccard, queries
from rankfactor.llm.jaccard import jaccard_components, jaccard_links
from rankfactor.plans import sizing
from rankfactor.plans.sessions import clone_session
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    doc_table,
    connected_components,
    random_text,
    rows_by,
    stored,
    with_conflicting_columns,
)
from tests.support import SMALL_TASK_CONF


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} - {()}


def similar_pairs(texts, n, threshold):
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in texts.items()}
    return {
        (a, b): similarity
        for (a, x), (b, y) in combinations(sorted(shingle_sets.items()), 2)
        if x
        and y
        and (similarity := Fraction(len(x & y), len(x | y))) >= Fraction(str(threshold))
    }


def expected_rows(texts, n, threshold):
    component_ids = connected_components(texts, similar_pairs(texts, n, threshold))
    return {
        doc_id: {
            "n_shingles": len(shingles(text, n)),
            "component_id": component_ids[doc_id],
        }
        for doc_id, text in texts.items()
    }


def make_near_duplicate_texts(seed):
    """Generate near-duplicate texts that share a common passage.

    Successive small edits ensure that many pairs fall near any similarity threshold.
    """
    rng = random.Random(seed)
    texts = list(EDGE_CASE_TEXTS)
    passage = random_text(rng, 6).split()
    for _ in range(12):
        words = random_text(rng, rng.randint(1, 70), vocabulary=30).split() + passage
        for _ in range(10):
            texts.append(" ".join(words))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = (
                random_text(rng, rng.randint(0, 1)).upper().split()
            )
    rng.shuffle(texts)
    return {(i - 9) * 2**40: text for i, text in enumerate(texts)}


def small_task_session(spark):
    limits = {sizing.MAX_TASK_ROWS: "400", sizing.MAX_TASK_VALUES: "100000"}
    return clone_session(spark, SMALL_TASK_CONF | limits)


def test_query_matches_brute_force(spark, sample_dir):
    texts = stored(sample_dir, "documents", "doc_id", "text")
    assert rows_by(queries.jaccard_join(spark, sample_dir)) == expected_rows(
        texts, 3, 0.9
    )


def test_components_match_brute_force_with_hot_shingles(spark):
    texts = make_near_duplicate_texts(1)
    docs = with_conflicting_columns(
        doc_table(small_task_session(spark), texts.items()), "id", "n_shingles", "key"
    )
    assert rows_by(jaccard_components(docs, 5, 0.8)) == expected_rows(texts, 5, 0.8)


def test_finds_all_links_between_distinct_shingle_sets(spark):
    texts = make_near_duplicate_texts(2) | {
        1 + i: f"a b c d e f g h x{i}" for i in range(45)
    }
    actual = jaccard_links(doc_table(small_task_session(spark), texts.items()), 2, 0.6)
    representatives = dict(actual.members.select("doc_id", "representative").collect())
    expected = {}
    for pair, similarity in similar_pairs(texts, 2, 0.6).items():
        left_id, right_id = sorted(representatives[doc_id] for doc_id in pair)
        assert (left_id == right_id) == (similarity == 1)
        if left_id != right_id:
            expected[left_id, right_id] = pytest.approx(float(similarity))
    links = actual.links.collect()
    assert len(links) == len(expected)
    assert {(src, dst): similarity for src, dst, similarity in links} == expected


def test_large_cluster_verifies_few_pairs_without_duplicates(spark, monkeypatch):
    rng = random.Random(3)
    words = random_text(rng, 200).split()
    texts = [
        " ".join([*words[: i % 200], f"v{i}", *words[i % 200 + 1 :]])
        for i in range(600)
    ]
    verified_pairs = []
    original_verify = jaccard._verify

    def verify_spy(pairs, **kwargs):
        verified_pairs.extend(pairs.collect())
        return original_verify(pairs, **kwargs)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    components = jaccard_components(
        doc_table(spark, enumerate(texts)), 3, 0.9
    ).collect()
    assert {row.component_id for row in components} == {0}
    assert len(set(verified_pairs)) == len(verified_pairs) < 3 * len(texts)


def test_handles_threshold_ties_long_texts_duplicate_rows_and_null_ids(spark):
    long_text = random_text(random.Random(4), 400_000, vocabulary=10**9)
    nine_words = "a b c d e f g h i"
    ten_words = "a b c d e f g h i j"
    rows = [
        (1, nine_words),
        (2, ten_words),
        (2, ten_words),
        (None, ten_words),
        (3, long_text),
        (4, long_text + " more"),
        (5, "z"),
    ]
    actual = jaccard_components(doc_table(spark, rows + [(5, "z")]), 1, 0.9).collect()
    pairs = sorted((row.doc_id or 0, row.component_id or 0) for row in actual)
    assert pairs == [(0, 0), (1, 1), (2, 1), (2, 1), (3, 3), (4, 3), (5, 5), (5, 5)]
