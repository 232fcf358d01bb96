"""PII detection tests. All names, addresses, numbers and credentials are synthetic."""

import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rankfactor.llm import queries
from rankfactor.llm.crf import Graph, Potentials
from rankfactor.llm.pii import find_pii, fit_pii_model
from rankfactor.llm.pii_graph import PRIOR, SKIP, build_mention_graph
from rankfactor.llm.pii_patterns import find_pattern_spans
from rankfactor.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    doc_table,
    rows_by,
    sha256,
    stored,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    "a",
    "é",
    "@",
    "b.c",
    ".",
    "_",
    "-",
    " ",
    "+",
    "(",
    "0",
    "1.2",
    "255",
    "256",
    "0000000",
]


def is_valid_match(kind, matched_text):
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    luhn_sum = sum(
        doubled[digit] if i % 2 else digit for i, digit in enumerate(digits[::-1])
    )
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]


def detect_entities(spark, texts, model=PRIOR):
    rows_by_id = rows_by(find_pii(doc_table(spark, enumerate(texts)), model))
    return [
        [
            (span["kind"], text[span["start"] : span["end"]])
            for span in rows_by_id[i]["spans"]
        ]
        for i, text in enumerate(texts)
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5, max_size=25).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_query_includes_pattern_spans_and_does_not_flag_prose(spark, sample_dir):
    actual = rows_by(queries.pii_spans(spark, sample_dir))
    texts = stored(sample_dir, "documents", "doc_id", "text")
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans, row = (
            sorted(reference_spans(text or ""), key=lambda span: span[1]),
            actual[doc_id],
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == sha256(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row["spans"].split(","))
        for kind in REFERENCE_PATTERNS:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
        assert not row["spans"] or re.search("[0-9]", text)


def test_marginals_are_exact_on_tree_and_approximate_on_cyclic_graph():
    rng = np.random.default_rng(13)
    model = Potentials(rng.normal(size=(3, 4)), rng.normal(size=(3, 3, 2)) / 2)
    tree = [(0, 1, 0), (1, 2, 0), (0, 3, 1)]
    for edges, tolerance in [(tree, 1e-3), ([*tree, (2, 3, 1)], 2e-2)]:
        exact = np.zeros((3, 4))
        for labels in product(range(3), repeat=4):
            score = sum(
                model.pairwise[labels[a], labels[b], kind] for a, b, kind in edges
            )
            exact[labels, range(4)] += np.exp(
                score + model.unary[labels, range(4)].sum()
            )
        graph = Graph(
            np.arange(4)[None],
            np.ones((1, 4)),
            np.ones((3, 4), bool),
            np.array(edges).T,
        )
        assert (
            np.abs(model.marginals(graph)[0] - exact / exact.sum(axis=0)).max()
            < tolerance
        )


def test_context_cue_labels_all_mentions_in_same_document_only(spark, sample_dir):
    model = fit_pii_model(read_table(spark, sample_dir, "documents"))
    filler = "and then nothing much happened. " * 50
    repeated_mentions = " Quorlan." * 30
    texts = [
        f"Quorlan left. {filler} “Dr. Émile Quorlan” spoke. {filler} QUORLAN sat.{repeated_mentions}",
        "Quorlan left. Dear Sir, the sir is out. It was 1999."
        + " New Town, Ha Ha" * 40,
        'account no. 48213377, paid into 48213377; password = "x9Tq77Lm" for a.b@c.test',
    ]
    names = ["Quorlan", "Émile Quorlan", "QUORLAN"] + ["Quorlan"] * 30
    assert detect_entities(spark, texts, model) == [
        [("name", name) for name in names],
        [],
        [("number", "48213377")] * 2
        + [("secret", "x9Tq77Lm"), ("email", "a.b@c.test")],
    ]


def test_mention_without_context_cue_requires_skip_edges():
    graph = build_mention_graph(
        pa.array(["ask mr Quorlan, and later Quorlan again"])
    ).graph
    chain_only = replace(graph, edges=graph.edges[:, graph.edges[2] != SKIP])
    assert PRIOR.marginals(graph)[0].argmax(axis=0).tolist() == [1, 1]
    assert PRIOR.marginals(chain_only)[0].argmax(axis=0).tolist() == [1, 0]


def test_annotations_override_prior_on_held_out_texts(spark):
    rng = random.Random(14)

    def make_example(doc_id):
        code = f"kx{rng.randrange(10**5, 10**6)}"
        company = "".join(rng.sample("abcdefgh", 6)).title()
        return doc_id, f"{code} asked us to contact {company} soon", [("number", 0, 8)]

    schema = "doc_id BIGINT, text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    model = fit_pii_model(
        spark.createDataFrame(map(make_example, range(200)), schema), annotated=True
    )
    held_out = [make_example(i)[1] for i in range(10)]
    assert detect_entities(spark, held_out, model) == [
        [("number", text[:8])] for text in held_out
    ]
    assert detect_entities(spark, held_out) == [
        [("name", text[29:35])] for text in held_out
    ]


def test_handles_edge_case_rows_and_long_character_runs(spark):
    long_text = (
        "a" * 1_000_000 + " " + "7" * 1_000_000 + " @ 🙂 " + "0" * 5000 + ".1.2.3"
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    docs = with_conflicting_columns(doc_table(spark, rows), "spans", "draw", "size")
    actual = find_pii(docs, fit_pii_model(docs)).orderBy("doc_id").collect()
    assert [row.spans for row in actual] == [
        [("ip", 2_000_006, len(long_text))]
    ] * 2 + [[]] * 8
