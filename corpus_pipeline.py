"""From raw documents to token ids for training: filter, deduplicate, decontaminate, encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All but the last return the ``documents`` schema, with ``n_chars`` updated to match the text; other
input columns are dropped. A null or empty text passes every filter and produces no token ids.
Duplicate rows are kept or dropped together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.llm import bpe
from rankfactor.llm.decontamination import decontaminate
from rankfactor.llm.jaccard import jaccard_components
from rankfactor.llm.line_dedup import dedup_lines
from rankfactor.llm.queries import toxicity_model
from rankfactor.llm.tables import DOCUMENT_COLUMNS, read_table, read_texts
from rankfactor.llm.toxicity import THRESHOLD, score_toxicity
from rankfactor.plans.lineage import materialize, materialize_and_release_shuffles


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents."""
    scored = score_toxicity(docs, toxicity_model(spark, sf_dir))
    return scored.filter(F.col("score") < THRESHOLD).select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents left empty.

    The allowed edit distance grows with line length, so a copied paragraph is removed even if a
    word was changed.
    """
    deduplicated = dedup_lines(docs)
    all_lines_removed = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"\S")
    return _recompute_n_chars(deduplicated.filter(~all_lines_removed), "n_removed > 0")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest id in each connected component.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles.
    """
    components = jaccard_components(docs, n=5, threshold=0.8)
    duplicate_ids = materialize(
        components.filter("doc_id != component_id").select("doc_id")
    )
    return docs.select(*DOCUMENT_COLUMNS).join(duplicate_ids, "doc_id", "left_anti")


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop mostly contaminated documents."""
    cleaned = decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    return _recompute_n_chars(cleaned, "n_hit > 0")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and SHA-256 of the decoded bytes."""
    return bpe.round_trip(docs, bpe.Vocabulary.load()).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each reads the previous stage's Parquet output."""
    docs = read_texts(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release_shuffles(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame, changed_sql: str) -> DataFrame:
    n_chars = F.when(F.expr(changed_sql), F.length("text")).otherwise(F.col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)
