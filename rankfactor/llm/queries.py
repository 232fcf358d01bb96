"""Queries that run each corpus operator with production settings on full tables in ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.llm import bpe
from rankfactor.llm.decontamination import find_contamination
from rankfactor.llm.embedding_dedup import embedding_components
from rankfactor.llm.extraction import (
    extract_main_text,
    fit_token_weights,
    build_weak_labels,
)
from rankfactor.llm.jaccard import jaccard_components
from rankfactor.llm.licenses import scan_licenses
from rankfactor.llm.line_dedup import dedup_lines
from rankfactor.llm.pii import find_pii, fit_pii_model
from rankfactor.llm.pii_patterns import PATTERN_KINDS
from rankfactor.llm.tables import read_table, read_texts
from rankfactor.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from rankfactor.llm.urls import filter_urls, build_rule_table

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# Predicate selecting the 20% of documents held out for classifier evaluation.
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, using weights trained on pages with article markup."""
    weights = fit_token_weights(build_weak_labels(read_table(spark, data_dir, "pages")))
    extracted = extract_main_text(read_texts(spark, data_dir, "pages"), weights)
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    docs = read_texts(spark, data_dir, "documents")
    return bpe.round_trip(docs, bpe.Vocabulary.load()).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with the same label at cosine similarity >= 0.93.

    Returns each vector's link count, its component and whether it is the representative to keep.
    """
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the pattern-based spans."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    model = fit_pii_model(read_table(spark, data_dir, "documents"))
    return find_pii(read_texts(spark, data_dir, "documents"), model).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, allowing up to one edit per ten characters."""
    deduplicated = dedup_lines(read_texts(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs = read_texts(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard_components(
        read_texts(spark, data_dir, "documents"), n=3, threshold=0.9
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's exact licence phrases, their positions and any licence notices."""
    scanned = scan_licenses(read_texts(spark, data_dir, "documents"))
    return scanned.withColumn(
        "phrases", F.filter("spans", lambda span: span.exact)
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.first_word) AS first_word",
        "array_max(phrases.first_word) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(spans.label)), ',') AS labels",
        "nvl(array_max(spans.score), 0D) AS score",
    )


def url_filter(
    spark: SparkSession, data_dir: str, blocklist: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to a ``url`` blocklist."""
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(pages, build_rule_table(spark, URL_RULES), blocklist).drop("url")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({HELD_OUT})")
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the offsets of its toxic sentences."""
    docs = read_texts(spark, data_dir, "documents")
    model = toxicity_model(spark, data_dir)
    return score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}) AS predicted",
        "array_join(transform(sentences, s -> concat_ws(':', s.start, s.end)), ',') AS sentences",
    )
