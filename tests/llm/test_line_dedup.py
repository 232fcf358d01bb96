import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankfactor.llm import line_dedup, segment_index
from rankfactor.llm.edit_distance import are_within, banded_distance, is_within_distance
from rankfactor.llm.line_dedup import dedup_lines
from rankfactor.llm.segment_index import Segmentation, SegmentIndex
from rankfactor.plans.sizing import MAX_TASK_VALUES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    doc_table,
    connected_components,
    random_text,
    rows_by,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, session_settings

short_lines = st.text("abé", max_size=14)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def is_similar(left, right, max_edits, chars_per_edit):
    limit = min(len(left), len(right)) // chars_per_edit
    limit = limit if max_edits is None else min(limit, max_edits)
    return abs(len(left) - len(right)) <= limit and levenshtein(left, right) <= limit


def find_similar_pairs(lines, segmentation):
    line_ids = np.arange(len(lines))
    return list(SegmentIndex(pa.array(lines), line_ids, segmentation).links(line_ids))


def expected_texts(texts, max_edits, chars_per_edit):
    lines = {
        line
        for text in texts.values()
        for line in (text or "").split("\n")
        if line.strip()
    }
    links = [
        pair
        for pair in combinations(lines, 2)
        if is_similar(*pair, max_edits, chars_per_edit)
    ]
    cluster_by_line = connected_components(lines, links)
    seen = set()
    deduped = {}
    for doc_id, text in sorted(texts.items()):
        retained_lines = []
        for line in (text or "").split("\n"):
            if line not in lines or cluster_by_line[line] not in seen:
                retained_lines.append(line)
            seen.add(cluster_by_line.get(line))
        deduped[doc_id] = None if text is None else "\n".join(retained_lines)
    return deduped


def add_typos(rng, line, edits):
    """Return a synthetic copy of ``line`` with up to ``edits`` random character edits."""
    for _ in range(edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "x", "é", "🙂"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@settings(max_examples=1500, deadline=None)
@given(short_lines, short_lines, st.integers(0, 5))
def test_banded_distance_matches_capped_levenshtein(left, right, limit):
    assert banded_distance(left, right, limit) == min(
        levenshtein(left, right), limit + 1
    )


@settings(max_examples=500, deadline=None)
@given(st.randoms(use_true_random=True), st.integers(2, 26), st.integers(1, 4))
def test_segment_index_finds_similar_lines(rng, length, max_edits):
    segmentation = Segmentation(max_edits, 3)
    line = "abcdefghijklmnopqrstuvwxyz"[:length]
    shorter, longer = sorted([line, add_typos(rng, line, max_edits)], key=len)
    if 0 < levenshtein(shorter, longer) <= segmentation.edits(len(shorter)):
        assert find_similar_pairs([shorter, longer], segmentation)


@pytest.mark.parametrize("edits", [1, 128, 129, 600])
def test_band_widens_up_to_edit_limit(edits):
    assert is_within_distance("ab" * edits, "ac" * edits, edits)
    assert not is_within_distance("ab" * edits, "ac" * edits, edits - 1)


@settings(max_examples=300, deadline=None)
@given(
    st.randoms(use_true_random=True),
    st.integers(11, 900),
    st.sampled_from([1, 5, 9, 10]),
)
def test_lines_match_at_edit_limit_but_not_above(rng, length, stride):
    line = rng.choices("abcdefghé🙂", k=length)
    edits = length // 10
    start = rng.randint(0, length - edits * stride)
    edit_types = rng.choice([[0], [1], [0, 1]])
    # Each "#" is a substitution or an insertion, and costs exactly one edit.
    edited = list(line)
    for pos in range(start, start + edits * stride, stride):
        edited[pos] = "#" + edited[pos] * rng.choice(edit_types)
    line, edited = "".join(line), "".join(edited)
    assert find_similar_pairs([line, edited], Segmentation(None, 10))
    assert not find_similar_pairs([line, edited + "#"], Segmentation(None, 10))


@pytest.mark.parametrize("crowded", [1, 32])
@pytest.mark.parametrize("chars_per_edit", [2, 5, 10])
def test_small_alphabet_clusters_match_brute_force(
    monkeypatch, crowded, chars_per_edit
):
    monkeypatch.setattr("rankfactor.llm.segment_index._CROWDED", crowded)
    rng = random.Random(7)
    base_lines = ["".join(rng.choices("aaab", k=length)) for length in (20, 40, 41, 60)]
    lines = sorted(
        {add_typos(rng, rng.choice(base_lines), rng.randint(0, 7)) for _ in range(60)}
    )
    line_ids = range(len(lines))
    segmentation = Segmentation(None, chars_per_edit)
    expected_pairs = [
        (a, b)
        for a, b in combinations(line_ids, 2)
        if is_similar(lines[a], lines[b], *segmentation)
    ]
    assert connected_components(
        line_ids, find_similar_pairs(lines, segmentation)
    ) == connected_components(line_ids, expected_pairs)


def test_near_duplicate_cluster_emits_no_redundant_links():
    line = random_text(random.Random(8), 40)
    lines = [f"{line[:100]}{number}{line[100:]}" for number in range(5000)]
    assert len(find_similar_pairs(lines, Segmentation(None, 10))) == len(lines) - 1


@settings(max_examples=60, deadline=None)
@given(st.randoms(use_true_random=True), st.sampled_from([5, 30, 31, 62, 63, 90]))
def test_batched_pairs_are_verified_independently(rng, edits):
    lines = ["".join(rng.choices("abé", k=rng.randint(0, 110))) for _ in range(6)]
    pairs = [(line, add_typos(rng, line, rng.randint(1, edits))) for line in lines]
    pairs += [(lines[0], "#" * edits + lines[0]), (lines[1], lines[2])]
    distances = np.array([levenshtein(*pair) for pair in pairs])
    assert are_within(pairs, distances).all()
    assert list(are_within(pairs, np.maximum(distances - 1, 0))) == list(distances == 0)


def test_common_prefix_alone_does_not_trigger_comparison(monkeypatch):
    rng, compared_pairs = random.Random(3), []
    lines = ["-" * 27 + "".join(rng.choices("abcdefgh", k=873)) for _ in range(300)]
    index = SegmentIndex(pa.array(lines), np.arange(300), Segmentation(None, 10))
    monkeypatch.setattr(
        index, "_join", lambda pairs: compared_pairs.extend(pairs.T.tolist()) or []
    )
    assert not list(index.links(np.arange(300)))
    assert sum(left != right for left, right in compared_pairs) < 10
    assert np.diff(index._bounds).max() < 10


@pytest.mark.parametrize("crowded", [1, 1000])
def test_small_batches_match_brute_force(monkeypatch, crowded):
    for name, value in {"_STEP": 7, "_FEW_ENTRIES": 2, "_CROWDED": crowded}.items():
        monkeypatch.setattr(segment_index, name, value)
    rng = random.Random(11)
    base_lines = [random_text(rng, 30)[:60] for _ in range(2)]
    lines = sorted(
        {add_typos(rng, rng.choice(base_lines), rng.randint(1, 8)) for _ in range(70)}
    )
    line_ids = range(len(lines))
    segmentation = Segmentation(None, 10)
    expected_pairs = [
        (a, b)
        for a, b in combinations(line_ids, 2)
        if is_similar(lines[a], lines[b], *segmentation)
    ]
    assert connected_components(
        line_ids, find_similar_pairs(lines, segmentation)
    ) == connected_components(line_ids, expected_pairs)


def test_each_tile_batch_reads_only_its_length_range(spark, monkeypatch):
    rng = random.Random(10)
    row_counts = []
    original_tiled = line_dedup._tiled
    monkeypatch.setattr(
        line_dedup,
        "_tiled",
        lambda df: row_counts.append(df.count()) or original_tiled(df),
    )
    lines = [random_text(rng, 200)[: int(20 * 1.02**step)] for step in range(160)]
    with session_settings(spark, {MAX_TASK_VALUES: "1000"}):
        actual = rows_by(dedup_lines(doc_table(spark, enumerate(lines))))
    assert [actual[doc_id]["text"] for doc_id in range(len(lines))] == lines
    assert (
        len(row_counts) > 1
        and min(row_counts) < len(lines)
        and sum(row_counts) < 2.5 * len(lines)
    )


@pytest.mark.parametrize("task_values", ["32000000", "600"])
def test_edit_limit_scales_with_line_length(spark, task_values):
    rng = random.Random(9)
    lines = [random_text(rng, 200)[:length] for length in (30, 200, *[535] * 6)]
    # Synthetic corrupted copies: one set at the edit limit, and one just over it.
    within_limit = ["#" * (len(line) // 10) + line for line in lines]
    over_limit = [
        line[: -(len(line) // 10 + 1)].ljust(len(line), "#") for line in lines
    ]
    texts = ["\n".join(doc_lines) for doc_lines in (lines, within_limit, over_limit)]
    with session_settings(spark, {MAX_TASK_VALUES: task_values}):
        actual = rows_by(dedup_lines(doc_table(spark, enumerate(texts))))
    assert [actual[doc_id]["text"] for doc_id in range(3)] == [texts[0], "", texts[2]]


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("max_edits", [2, None])
def test_matches_brute_force(spark, max_edits):
    rng = random.Random(5)
    base_lines = [
        rng.choice(["common start ", "art "]) + random_text(rng, n % 5)
        for n in range(25)
    ]
    texts = EDGE_CASE_TEXTS + [
        "\n".join(
            add_typos(rng, rng.choice(base_lines + [""]), rng.randint(0, 3))
            for _ in range(4)
        )
        for _ in range(50)
    ]
    texts = dict(zip(rng.sample(range(-99, 99), len(texts)), texts))
    docs = with_conflicting_columns(
        doc_table(spark, texts.items()), "id", "first", "line_no", "n_removed"
    )
    actual = rows_by(dedup_lines(docs, max_edits))
    expected = expected_texts(texts, max_edits, 10)
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == expected
    assert {(row["first"], row["a.b"]) for row in actual.values()} == {
        ("extra", "extra")
    }


def test_downstream_filter_stays_linear_in_line_count(spark):
    long_text = "\n".join(str(number % 150_000) for number in range(200_000))
    result = dedup_lines(doc_table(spark, [(1, long_text)])).filter(
        "text RLIKE '149999$'"
    )
    assert result.select("n_lines", "n_removed").collect() == [(200_000, 50_000)]


def test_handles_long_lines_duplicate_rows_and_null_ids(spark):
    long_line = random_text(random.Random(6), 100_000)
    rows = [
        (1, f"{long_line}\nTo.\nTo."),
        (2, f"x{long_line}y\nTa."),
        (2, f"x{long_line}y\nTa."),
        (None, "To."),
    ]
    result = dedup_lines(doc_table(spark, [*rows, (3, None), (4, "To.")])).orderBy(
        "doc_id"
    )
    assert [
        tuple(row) for row in result.select("text", "n_lines", "n_removed").collect()
    ] == [
        ("To.", 1, 0),
        (f"{long_line}\nTo.", 3, 1),
        ("Ta.", 2, 1),
        ("Ta.", 2, 1),
        (None, 0, 0),
        ("", 1, 1),
    ]


def test_short_lines_with_one_sixth_overlap_skip_verification(monkeypatch):
    rng, verified_pairs = random.Random(0), []
    prefixes = ["".join(rng.choices("abcdefghijklmnopé", k=50)) for _ in range(20)]
    suffixes = ["".join(rng.choices("abcdefghijklmnopé", k=250)) for _ in range(2)]
    texts = pa.array([prefix + suffix for prefix in prefixes for suffix in suffixes])
    line_ids = np.arange(40)

    def spy_are_within(pairs, limits):
        verified_pairs.extend(pairs)
        return are_within(pairs, limits)

    monkeypatch.setattr(segment_index, "are_within", spy_are_within)
    assert not list(
        SegmentIndex(texts, line_ids, Segmentation(None, 10)).links(line_ids)
    )
    assert all(left[50:] == right[50:] for left, right in verified_pairs)


def test_distinguishes_characters_with_same_last_utf8_byte():
    texts = pa.array(
        ["unused", "é" * 30, "ĩ" * 30, "利" * 30, "😩" * 30, "😩" * 28 + "ab"]
    )[1:]
    line_ids = np.arange(len(texts))
    links = SegmentIndex(texts, line_ids, Segmentation(None, 10)).links(line_ids)
    assert [sorted(link) for link in links] == [[3, 4]]


def test_length_filter_runs_before_position_filter(monkeypatch):
    rng = random.Random(12)
    length_diffs = []
    original_in_place = Segmentation.in_place
    shared_text = "".join(rng.choices("abcdefgh", k=200))
    lines = ["-" * padding + shared_text + "-" * padding for padding in (0, 1, 24)]

    def spy_in_place(segmentation, shorter, longer, *position_args):
        length_diffs.extend((longer - shorter).tolist())
        return original_in_place(segmentation, shorter, longer, *position_args)

    monkeypatch.setattr(Segmentation, "in_place", spy_in_place)
    assert find_similar_pairs(lines, Segmentation(None, 10)) == [(1, 0)]
    assert set(length_diffs) == {0, 2}


def test_lines_are_sorted_by_length_and_length_filter_is_pushed_down(
    spark, monkeypatch
):
    rng = random.Random(13)
    batches = []
    original_tiled = line_dedup._tiled

    def spy_tiled(df):
        batches.append(
            (get_executed_plan(df), sorted(df.select("id", "length").collect()))
        )
        return original_tiled(df)

    monkeypatch.setattr(line_dedup, "_tiled", spy_tiled)
    text = "\n".join(random_text(rng, rng.randint(10, 40)) for _ in range(50))
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        dedup_lines(doc_table(spark, [(0, text)]))
    ((plan, lines),) = batches
    assert "GreaterThanOrEqual(length" in plan and "LessThanOrEqual(length" in plan
    assert all(a.length <= b.length for a, b in pairwise(lines) if b.id == a.id + 1)
