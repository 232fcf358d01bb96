import random

import pytest

import corpus_pipeline
from rankfactor.llm import queries
from rankfactor.llm.tables import DOCUMENT_COLUMNS, read_table
from rankfactor.plans.lineage import materialize
from tests.llm.corpus import (
    SCHEMAS,
    random_text,
    sha256,
    with_conflicting_columns,
    write_tables,
)

# The full pipeline, plus the queries for operators it does not cover.
JOBS = [
    corpus_pipeline.run,
    queries.html_extraction,
    queries.embedding_dedup,
    queries.pii_spans,
    queries.license_scan,
    queries.url_filter,
]


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(18)
    texts = {i: f"{random_text(rng, 60)}\n{random_text(rng, 60)}" for i in range(100)}
    benchmark_text = random_text(rng, 30)
    footer = "Thank you for reading this page"
    # "grolk" is a synthetic toxic term.
    texts |= {i: f"{random_text(rng, 40)} grolk" for i in range(100, 130)}
    texts |= {
        200: texts[0],
        201: f"{random_text(rng, 20)}\n{footer}",
        202: f"{random_text(rng, 20)}\n{footer}!",
        203: texts[1].replace("\n", " ") + " end",
        204: f"{random_text(rng, 50)} ({benchmark_text})",
        205: f"{benchmark_text} and little else",
        206: None,
        207: "",
    }
    data_dir = write_tables(
        tmp_path,
        documents=[
            {"doc_id": i, "text": text, "n_chars": len(text or "")}
            for i, text in [*texts.items(), (5, texts[5])]
        ],
        labels=[{"doc_id": i, "toxic": int(i >= 100)} for i in range(125)],
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )
    expected_changes = {
        "toxicity": (range(100, 130), {}),
        "line_dedup": ([200], {202: texts[202].split("\n")[0]}),
        "jaccard_join": ([203], {}),
        "decontamination": ([205], {204: texts[204].replace(benchmark_text, "")}),
    }

    docs = read_table(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(
            stage(
                spark,
                with_conflicting_columns(docs, "score", "n_removed", "spans", "id"),
                data_dir,
            )
        )
        rows = docs.collect()
        if name in expected_changes:
            dropped_ids, updated_texts = expected_changes[name]
            texts = {
                i: text for i, text in texts.items() if i not in dropped_ids
            } | updated_texts
            assert tuple(docs.columns) == DOCUMENT_COLUMNS
            assert {row.doc_id: row.text for row in rows} == texts
            assert all(row.n_chars == len(row.text or "") for row in rows)
        assert len(rows) == len(texts) + 1
    digests = {row.doc_id: row.decoded_sha256 for row in rows}
    assert digests == {i: sha256(text or "") for i, text in texts.items()}


def test_near_duplicate_document_is_dropped_before_encoding(spark, tmp_path):
    rng = random.Random(19)
    paragraphs = [random_text(rng, 60).split() for _ in range(6)]
    # The near-duplicate document and the toxic term "grolk" are synthetic.
    edited = [[*words[:30], "otherwise", *words[31:]] for words in paragraphs[:3]]
    texts = [
        "\n".join(map(" ".join, doc)) for doc in (paragraphs, edited + paragraphs[3:])
    ]
    texts += [random_text(rng, 60) + " grolk" * (i >= 100) for i in range(2, 130)]
    data_dir = write_tables(
        tmp_path,
        documents=[{"doc_id": i, "text": text} for i, text in enumerate(texts)],
        labels=[{"doc_id": i, "toxic": int(i >= 100)} for i in range(130)],
    )
    encoded = corpus_pipeline.run(spark, data_dir).filter("doc_id < 100").collect()
    digests = {row.doc_id: row.decoded_sha256 for row in encoded}
    assert digests == {i: sha256(texts[i]) for i in range(100) if i != 1}


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("job", JOBS)
def test_preserves_all_null_rows(spark, tmp_path, job):
    tables = {name: [{}, {next(iter(columns)): 1}] for name, columns in SCHEMAS.items()}
    assert len(job(spark, write_tables(tmp_path, **tables)).collect()) == 2
