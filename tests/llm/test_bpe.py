import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rankfactor.llm import bpe, queries
from rankfactor.sources.tables import small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    doc_table,
    random_text,
    rows_by,
    sha256,
    stored,
    with_conflicting_columns,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def whole_text_ids(vocabulary):
    options = {"mergeable_ranks": vocabulary.ranks, "special_tokens": {}}
    return tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, **options).encode_ordinary


@settings(max_examples=1500, deadline=None)
@given(st.text("'srel1! \n𐐀𝟘🙂", min_size=20, max_size=80), st.integers(1, 12))
def test_chunked_pre_tokenization_matches_whole_text(vocabulary, text, chunk_chars):
    merged, overlap = [], []
    for chunk in bpe._iter_chunks(vocabulary.pre_token, text, chunk_chars):
        pre_tokens, next_overlap = bpe._pre_tokenize_to_boundary(
            vocabulary.pre_token, *chunk
        )
        assert pre_tokens[: len(overlap)] == overlap
        merged += pre_tokens[len(overlap) :]
        overlap = next_overlap
    assert merged == vocabulary.pre_token.findall(text)


def encode_pretokenized(vocabulary, text):
    return vocabulary.encoded.ids(vocabulary.pre_token.findall(text)).tolist()


@settings(max_examples=1500, deadline=None)
@given(st.text("'srel1! \n\x1c\x85\xa0é三𐐀𝟘🙂", max_size=30))
def test_encoding_matches_tiktoken_across_unicode_planes(
    vocabulary, whole_text_ids, text
):
    assert encode_pretokenized(vocabulary, text) == whole_text_ids(text)


def test_character_classes_match_tiktoken(vocabulary, whole_text_ids):
    # An apostrophe joins the preceding character only if that is not a letter, digit or whitespace.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0x40000, 0x110000, 257),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert encode_pretokenized(vocabulary, text) == whole_text_ids(text)


def test_query_matches_whole_text_encoding(spark, sample_dir, whole_text_ids):
    expected = {}
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text").items():
        ids = whole_text_ids(text or "")
        expected[doc_id] = {
            "n_tokens": len(ids),
            "ids_sha256": sha256(",".join(map(str, ids))),
            "decoded_sha256": sha256(text or ""),
        }
    assert rows_by(queries.bpe_round_trip(spark, sample_dir)) == expected


def in_two_steps(docs, vocabulary, chunk_chars):
    return bpe.decode(bpe.encode(docs, vocabulary, chunk_chars), vocabulary)


@pytest.mark.parametrize("round_trip", [bpe.round_trip, in_two_steps])
@pytest.mark.parametrize(("chunk_chars", "n_words"), [(7, 300), (32_768, 400_000)])
def test_round_trip_at_any_chunk_size(
    spark, vocabulary, whole_text_ids, chunk_chars, n_words, round_trip
):
    long_text = random_text(random.Random(9), n_words)
    repetitive_text = (
        "a" * 500
        + " " * 300
        + "it's'll " * 40
        + "<|endoftext|>"
        + "🙂" * 90
        + "1" * 70
        + "\n"
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, repetitive_text]),
        (50, long_text),
        (50, long_text),
        (None, repetitive_text),
        (None, long_text),
    ]
    docs = with_conflicting_columns(
        doc_table(spark, rows), "token_ids", "chunks", "number"
    )
    actual = round_trip(docs, vocabulary, chunk_chars).toArrow().to_pylist()
    actual = [(row["doc_id"] or 0, row["decoded"], row["token_ids"]) for row in actual]
    assert sorted(actual) == sorted(
        (doc_id or 0, (text or "").encode(), whole_text_ids(text or ""))
        for doc_id, text in rows
    )


def test_decode_keeps_partial_utf8_and_returns_null_for_invalid_ids(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    rows = [
        (0, [lead_byte_id]),
        (1, []),
        (2, None),
        (3, [lead_byte_id, 10**6]),
        (4, [None]),
        (5, [-1]),
    ]
    decoded = bpe.decode(
        small_table(spark, rows, "doc_id INT, token_ids ARRAY<INT>"), vocabulary
    )
    actual = [row.decoded for row in decoded.orderBy("doc_id").collect()]
    assert actual == [b"\xc3", b"", None, None, None, None]
