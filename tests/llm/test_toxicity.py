"""Toxicity scoring tests. All toxic terms are synthetic nonsense words."""

import random
import zlib

import pyarrow.parquet as pq
import pytest

from rankfactor.llm import queries
from rankfactor.llm.tables import bounded_sample
from rankfactor.llm.toxicity import fit_toxicity, score_toxicity
from rankfactor.sources.tables import small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    doc_table,
    random_text,
    rows_by,
    with_conflicting_columns,
    write_tables,
)


def label_table(spark, rows):
    return small_table(spark, list(rows), "doc_id BIGINT, toxic INT")


def document(rng, toxic):
    """Return random document text and a list of its toxic sentences (zero or one)."""
    sentences = [
        f"É {random_text(rng, rng.randint(3, 12), 300)}"
        for _ in range(rng.randint(1, 25))
    ]
    index = rng.randrange(len(sentences))
    if toxic:
        sentences[index] += " " + rng.choice(
            ["grolk", "Znarf", f"blurg{rng.randrange(10**6)}"]
        )
    return rng.choice([". ", "!\n"]).join(sentences), [sentences[index]] * toxic


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(15)
    labels = [(i, int(i % 5 == 0)) for i in range(400)]
    docs = doc_table(
        spark, [(i, document(rng, toxic)[0]) for i, toxic in labels] + [(900, None)]
    )
    labels += [(900, 1), (901, 1), (1, None), (None, 1), labels[0]]
    return fit_toxicity(
        with_conflicting_columns(docs, "toxic", "hits"), label_table(spark, labels)
    )


def test_model_trained_on_document_labels_locates_toxic_sentences(spark, model):
    rng = random.Random(16)
    held_out = [document(rng, i % 3 == 0) for i in range(150)]
    actual = rows_by(
        score_toxicity(doc_table(spark, enumerate(t for t, _ in held_out)), model)
    )
    for doc_id, (text, toxic_sentences) in enumerate(held_out):
        assert (actual[doc_id]["score"] >= 0.5) == bool(toxic_sentences)
        assert [
            text[s["start"] : s["end"]] for s in actual[doc_id]["sentences"]
        ] == toxic_sentences


def test_long_documents_are_flagged_only_with_toxic_sentence(spark, model):
    long_text = "Calm words only. " * 2000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, long_text * 99 + "grolk"),
        (20, long_text),
        (None, "x"),
    ]
    scored = score_toxicity(
        with_conflicting_columns(doc_table(spark, rows), "score", "sentences"), model
    )
    actual = scored.drop("text").collect()
    assert len(actual) == len(rows) and all(0 < row.score <= 1 for row in actual)
    assert [(row.doc_id, len(row.sentences)) for row in actual if row.score >= 0.5] == [
        (21, 1)
    ]


def test_model_trained_on_only_negative_labels_flags_nothing(spark):
    docs = doc_table(spark, enumerate(["grolk", "calm"]))
    single_class_model = fit_toxicity(docs, label_table(spark, [(0, 0), (1, 0)]))
    assert all(
        row.score < 0.5 for row in score_toxicity(docs, single_class_model).collect()
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    documents, labels = (
        pq.read_table(f"{sample_dir}/../sf0.01/{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    )
    ground_truth = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    }
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in ground_truth)}
        for row in labels
    ]
    actual = rows_by(queries.toxicity_scores(spark, f"{sample_dir}/../sf0.01"))
    assert all(actual[doc_id]["held_out"] for doc_id in ground_truth)
    assert sum(
        actual[i]["predicted"] == toxic for i, toxic in ground_truth.items()
    ) >= 0.95 * len(ground_truth)
    assert 2 * sum(
        actual[i]["predicted"] for i in ground_truth if ground_truth[i]
    ) > sum(ground_truth.values())
    data_dir = write_tables(tmp_path, documents=documents, labels=flipped_labels)
    assert rows_by(queries.toxicity_scores(spark, data_dir)) == actual


def test_bounded_sample_respects_row_and_size_limits(spark):
    df = spark.range(1000)
    assert bounded_sample(df, "id", 50).count() == 50
    assert bounded_sample(df, "id", 50, df.id * 0 + 10, 205).count() == 20
    assert bounded_sample(df, "id", 5000).count() == 1000
