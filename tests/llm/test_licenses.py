import random

import pytest

from rankfactor.llm import queries
from rankfactor.llm.license_templates import NOTICES, PHRASES, Template
from rankfactor.llm.licenses import find_license_spans, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    doc_table,
    reference_words,
    random_text,
    rows_by,
    stored,
    with_conflicting_columns,
    write_tables,
)

PHRASE_TEXTS = [
    "CC BY cc-by, cc by",
    "cc",
    "by all rights",
    "reserved; General\nPublic   LICENSE all rights reserved cc_by",
    "écc by, general public licenses, all the rights reserved",
]


def expected_base(text):
    words = reference_words(text)
    matches = [
        (start, label)
        for label, phrase, _ in PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return [
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    ]


def test_query_matches_brute_force(spark, sample_dir, tmp_path):
    texts = [
        *stored(sample_dir, "documents", "doc_id", "text").values(),
        *EDGE_CASE_TEXTS,
        *PHRASE_TEXTS,
    ]
    documents = [{"doc_id": i, "text": text} for i, text in enumerate(texts)]
    actual = rows_by(
        queries.license_scan(spark, write_tables(tmp_path, documents=documents))
    )
    assert len(actual) == len(texts)
    for doc_id, row in actual.items():
        assert list(row.values())[:5] == expected_base(texts[doc_id])
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert row["score"] == (1 if row["labels"] else 0)


def test_detects_every_notice_at_correct_offsets(spark):
    docs = doc_table(spark, enumerate(f"x y {notice.text} z" for notice in NOTICES))
    actual = {tuple(row) for row in find_license_spans(docs).drop("exact").collect()}
    for doc_id, (label, text, _) in enumerate(NOTICES):
        assert (doc_id, label, 2, 2 + len(reference_words(text)), 1.0) in actual


@pytest.mark.usefixtures("tiny_tasks")
def test_merges_nearby_alignment_diagonals_but_not_scattered_fragments(spark):
    words = [f"t{i}" for i in range(40)]
    edited = words[:10] + ["new", "words"] + words[10:25] + words[26:]
    texts = [
        edited,
        words[20:] + words[:20],
        words[:20] + ["far"] * 50 + words[20:],
        words * 2,
    ]
    docs = doc_table(spark, enumerate(" ".join(text) for text in texts))
    actual = find_license_spans(
        docs, [Template("own", " ".join(words)), Template("empty", "")]
    )
    assert sorted(tuple(row) for row in actual.drop("label", "exact").collect()) == [
        (0, 0, 41, 39 / 41),
        (3, 0, 40, 1.0),
        (3, 40, 80, 1.0),
    ]


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    long_text = random_text(random.Random(12), 500_000) + " MIT License"
    docs = doc_table(
        spark, [(None, "cc by"), (1, "cc by"), (1, "cc by"), (2, long_text)]
    )
    actual = (
        scan_licenses(with_conflicting_columns(docs, "spans", "gram", "n_words"))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_words, [span[:3] for span in row.spans]) for row in actual] == [
        (2, [(0, 2, "cc-by")]),
        (2, [(0, 2, "cc-by")]),
        (2, [(0, 2, "cc-by")]),
        (500_002, [(500_000, 500_002, "mit")]),
    ]


def test_texts_with_same_doc_id_are_matched_independently(spark):
    words = [f"t{i}" for i in range(20)]
    texts = [words[:10], ["other"] * 11 + words[10:], words]
    docs = with_conflicting_columns(
        doc_table(spark, [(1, " ".join(text)) for text in texts]), "document"
    )
    actual = scan_licenses(docs, [Template("own", " ".join(words))]).collect()
    assert {row.n_words: len(row.spans) for row in actual} == {10: 0, 21: 0, 20: 1}
