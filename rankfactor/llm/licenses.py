"""Detect license texts in documents by diagonal voting.

Each word k-gram of a document is joined to its positions in the templates. A match votes for a
diagonal: its document position minus its template position. An exact copy of a template puts all
its votes on one diagonal, and each inserted or deleted word shifts the remaining matches to an
adjacent one. Nearby diagonals are therefore merged into bands, whose matches are aligned to verify
the span.

Words are runs of ASCII letters, ASCII digits and any non-ASCII characters, with A-Z lowercased. A
null text has no words. Each row is evaluated on its own text, even if its ``doc_id`` is null or
duplicated. Other input columns are ignored.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfactor.llm.batches import with_kernel_columns, list_column, sanitize_text
from rankfactor.llm.license_templates import TEMPLATES, Template
from rankfactor.llm.words import Words
from rankfactor.options import require_probability
from rankfactor.plans.skew import lookup_join
from rankfactor.sources.tables import small_table

# Words per k-gram. A shorter template is treated as a single k-gram.
_KGRAM_SIZE = 3
# Each gap in a span may insert or delete one word per this many template words.
_WORDS_PER_SHIFT = 8
# Shorter templates must match exactly, since every word matters (e.g. a version number).
_MIN_FUZZY_WORDS = 10

# Grouping key for votes. The text hash keeps different texts with the same id separate.
_DOCUMENT_KEY_SQL = "struct(doc_id, xxhash64(text) AS digest) AS document"

# Number of words covered by a band's matches that are in order in both document and template.
_ALIGNED_WORDS_SQL = """
    aggregate(matches, named_struct('word', 0, 'place', 0, 'n', 0), (done, next) -> CASE
        WHEN next.word + k > done.word AND next.place + k > done.place THEN named_struct(
            'word', next.word + k, 'place', next.place + k,
            'n', done.n + least(k, next.word + k - done.word, next.place + k - done.place))
        ELSE done END).n
"""


class _KGramHasher:
    """Rolling hash of word k-grams that is collision-free for template k-grams.

    Each digit is an index into the template vocabulary, with one extra value for out-of-vocabulary
    words. A hash match thus guarantees equal words, so spans are verified without rereading text.
    """

    def __init__(self, templates: Sequence[Template]):
        self.words = Words(
            pa.array([template.text for template in templates], pa.string())
        )
        self.known, _ = self.words.vocabulary()
        self.base = len(self.known) + 2
        if self.base**_KGRAM_SIZE >= 2**64:
            raise ValueError(
                f"the templates have too many different words: {len(self.known)}"
            )
        self.lengths = sorted(
            {min(_KGRAM_SIZE, n) for n in self.words.counts.tolist() if n}
        ) or [_KGRAM_SIZE]

    def __call__(self, words: Words) -> np.ndarray:
        """Return k-gram hashes, with one row per starting word and one column per k-gram length."""
        vocabulary, codes = words.vocabulary()
        digits = (
            pc.index_in(vocabulary, self.known).fill_null(len(self.known)).to_numpy()
            + 1
        )
        hashes = [words.rolling(digits[codes], k, self.base) for k in self.lengths]
        return np.stack(hashes, axis=1).view(np.int64)


def find_license_spans(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.75
) -> DataFrame:
    """Return ``doc_id, label, exact, first_word, end_word, score`` for each verified span.

    Word offsets are zero-based and the end is exclusive. ``score`` is the number of aligned words
    divided by the template length or span length, whichever is greater. It must be at least
    ``min_score``, or 1 for exact templates and those under ten words. Spans from duplicate rows
    are reported once.
    """
    spans = _find_verified_spans(docs, templates, min_score)
    return spans.selectExpr("document.doc_id", "* EXCEPT (document)")


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.75
) -> DataFrame:
    """Return ``doc_id, n_words, spans`` per row, with sorted :func:`find_license_spans` results."""
    span = F.struct("first_word", "end_word", "label", "exact", "score")
    spans = _find_verified_spans(docs, templates, min_score)
    spans_by_doc = spans.groupBy("document").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    word_counts = with_kernel_columns(
        docs, sanitize_text("text"), _count_words, "n_words BIGINT"
    )
    return (
        word_counts.selectExpr(_DOCUMENT_KEY_SQL, "n_words")
        .join(spans_by_doc, "document", "left")
        .select(
            "document.doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
        )
    )


def _find_verified_spans(
    docs: DataFrame, templates: Sequence[Template], min_score: float
) -> DataFrame:
    require_probability(min_score=min_score)
    spark = docs.sparkSession
    hasher = _KGramHasher(templates)
    grams_per_word = len(hasher.lengths)

    def hash_grams(texts: pa.Array) -> dict:
        words = Words(texts)
        return {
            "grams": list_column(hasher(words).ravel(), words.counts * grams_per_word)
        }

    texts = docs.selectExpr(_DOCUMENT_KEY_SQL, "text")
    grams = with_kernel_columns(
        texts, sanitize_text("text"), hash_grams, "grams ARRAY<BIGINT>"
    ).selectExpr("document", "posexplode(grams) AS (at, gram)")
    diagonals = (
        lookup_join(grams, {"gram": _build_template_index(spark, hasher)})
        .withColumn("word", F.expr(f"int(at DIV {grams_per_word})"))
        .groupBy("document", "template", F.expr("word - place AS diagonal"))
        .agg(F.collect_set(F.struct("word", "place")).alias("matches"))
    )
    with_metadata = lookup_join(
        diagonals,
        {"template": _build_template_metadata(spark, templates, hasher, min_score)},
    )

    window = Window.partitionBy("document", "template").orderBy("diagonal")
    is_band_start = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "max_shift"
    )
    return (
        with_metadata.withColumn("band", F.count_if(is_band_start).over(window))
        .groupBy(
            "document", "template", "band", "label", "exact", "length", "k", "min_score"
        )
        .agg(F.sort_array(F.flatten(F.collect_list("matches"))).alias("matches"))
        .filter("size(matches) * k >= min_score * length")
        .withColumn("first_word", F.expr("bigint(matches[0].word)"))
        .withColumn("end_word", F.expr("bigint(element_at(matches, -1).word + k)"))
        .withColumn(
            "score",
            F.expr(f"{_ALIGNED_WORDS_SQL} / greatest(length, end_word - first_word)"),
        )
        .filter("score >= min_score")
        .select("document", "label", "exact", "first_word", "end_word", "score")
    )


def _count_words(texts: pa.Array) -> dict:
    return {"n_words": Words(texts).counts}


def _build_template_index(spark: SparkSession, hasher: _KGramHasher) -> DataFrame:
    rows = []
    hashes_by_template = np.split(hasher(hasher.words), hasher.words.bounds[1:-1])
    for template_id, hashes in enumerate(hashes_by_template):
        if k := min(_KGRAM_SIZE, len(hashes)):
            grams = hashes[: len(hashes) - k + 1, hasher.lengths.index(k)].tolist()
            rows += [
                (gram, template_id, position) for position, gram in enumerate(grams)
            ]
    return small_table(spark, rows, "gram BIGINT, template INT, place INT")


def _build_template_metadata(
    spark: SparkSession,
    templates: Sequence[Template],
    hasher: _KGramHasher,
    min_score: float,
) -> DataFrame:
    rows = []
    for template_id, (template, length) in enumerate(
        zip(templates, hasher.words.counts.tolist())
    ):
        is_fuzzy = not template.exact and length >= _MIN_FUZZY_WORDS
        limits = (length // _WORDS_PER_SHIFT, min_score) if is_fuzzy else (0, 1.0)
        rows.append(
            (
                template_id,
                template.label,
                template.exact,
                length,
                min(_KGRAM_SIZE, length),
                *limits,
            )
        )
    schema = (
        "template INT, label STRING, exact BOOLEAN, length INT, k INT, max_shift INT"
    )
    return small_table(spark, rows, f"{schema}, min_score DOUBLE")
