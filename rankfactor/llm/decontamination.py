"""Detect and remove benchmark contamination in training documents.

Each document's words are streamed through a suffix automaton built from the benchmark items, which
does not require shuffling the corpus. A benchmark too large for one automaton is split into
shards, with one pass over the corpus per shard.

Words are runs of ASCII letters, ASCII digits and any non-ASCII characters, with A-Z lowercased.
Null text has no words, in both documents and items. Rows are evaluated independently, so duplicate
rows get the same result. Other columns pass through unless an output column replaces them.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.llm.batches import with_kernel_columns, sanitize_text
from rankfactor.llm.suffix_automaton import WindowAutomaton
from rankfactor.llm.words import Words
from rankfactor.options import require_positive, require_probability
from rankfactor.plans.lineage import materialize

_SCAN_SCHEMA = (
    "n_words BIGINT, longest_match BIGINT, item_ids ARRAY<STRING>,"
    " spans ARRAY<STRUCT<first_word: INT, end_word: INT, start: INT, end: INT>>"
)

# Sort the spans and merge those that are overlapping or adjacent.
_MERGED_SPANS_SQL = """
    aggregate(sort_array(spans), slice(spans, 1, 0), (merged, span) -> CASE
        WHEN size(merged) = 0 OR span.first_word > element_at(merged, -1).end_word
            THEN array_append(merged, span)
        WHEN span.end_word > element_at(merged, -1).end_word
            THEN array_append(slice(merged, 1, size(merged) - 1), named_struct(
                'first_word', element_at(merged, -1).first_word, 'end_word', span.end_word,
                'start', element_at(merged, -1).start, 'end', span.end))
        ELSE merged END)
"""

_TEXT_WITHOUT_SPANS_SQL = """
    CASE WHEN size(spans) = 0 THEN text ELSE concat(
        array_join(transform(spans, (span, i) -> substring(
            left(text, span.start), 1 + nvl(get(spans, i - 1).end, 0))), ''),
        substring(text, 1 + element_at(spans, -1).end)) END
"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shard_bytes: int = 1 << 21
) -> DataFrame:
    """Annotate each document with its matches against ``benchmark`` items (``item_id, text``).

    A word is matched if it is part of a sequence equal to ``window`` consecutive words of an item,
    or to an entire shorter item. ``spans`` holds the end-exclusive ranges of matched words, as word
    and code point offsets. ``n_words`` and ``n_hit`` are the total and matched word counts, and
    ``longest_match`` is the length of the longest match against a single item. ``item_ids`` holds
    the matched item ids as sorted strings, excluding nulls.

    Each automaton covers about ``shard_bytes`` of item text and uses about 100x that in memory.
    """
    require_positive(window=window, shard_bytes=shard_bytes)
    first_shard, *other_shards = _shard_benchmark(benchmark, shard_bytes)
    scanned_docs = _scan_documents(docs, first_shard, window)
    if other_shards:
        scanned_docs = _merge_shard_matches(
            scanned_docs,
            [_find_shard_matches(docs, shard, window) for shard in other_shards],
        )
    n_hit_sql = (
        "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    )
    return scanned_docs.withColumn("n_hit", F.expr(n_hit_sql))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5
) -> DataFrame:
    """Remove matched spans from ``text``, keeping the columns added by :func:`find_contamination`.

    Documents whose fraction of matched words exceeds ``max_coverage`` are dropped.
    """
    require_probability(max_coverage=max_coverage)
    scanned_docs = find_contamination(docs, benchmark, window)
    filtered_docs = scanned_docs.filter(
        F.col("n_hit") <= max_coverage * F.col("n_words")
    )
    return filtered_docs.withColumn("text", F.expr(_TEXT_WITHOUT_SPANS_SQL))


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)
    return [
        items.filter(f"pmod(xxhash64(item_id, text), {n_shards}) = {i}").distinct()
        for i in range(n_shards)
    ]


def _scan_documents(docs: DataFrame, shard: DataFrame, window: int) -> DataFrame:
    items = shard.toArrow()
    item_words = Words(items["text"].combine_chunks())
    item_vocabulary, codes = item_words.vocabulary()
    sequences = (
        item_codes.tolist() for item_codes in np.split(codes, item_words.bounds[1:-1])
    )
    automaton = WindowAutomaton(
        list(zip(items["item_id"].to_pylist(), sequences)), window
    )

    def scan_batch(texts: pa.Array) -> dict:
        words = Words(texts)
        longest_match = [0] * len(texts)
        spans: list[list[list[int]]] = [[] for _ in longest_match]
        states: list[set[int]] = [set() for _ in longest_match]
        for text_index, offset, run in _iter_in_vocabulary_runs(
            words, item_vocabulary, automaton.shortest_window
        ):
            for start, end, state, length in automaton.scan(run):
                start += offset
                while spans[text_index] and spans[text_index][-1][1] >= start:
                    start = min(start, spans[text_index].pop()[0])
                spans[text_index].append([start, end + offset])
                states[text_index].add(state)
                longest_match[text_index] = max(longest_match[text_index], length)
        matched_ids = (
            set().union(*map(automaton.items.get, text_states)) - {None}
            for text_states in states
        )
        return {
            "n_words": words.counts,
            "longest_match": longest_match,
            "item_ids": [sorted(ids) for ids in matched_ids],
            "spans": [
                _add_span_offsets(words, text_index, text_spans)
                for text_index, text_spans in enumerate(spans)
            ],
        }

    return with_kernel_columns(docs, sanitize_text("text"), scan_batch, _SCAN_SCHEMA)


def _iter_in_vocabulary_runs(
    words: Words, item_vocabulary: pa.Array, least: int
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield (text index, word offset, codes) for each run of ``least`` or more in-vocabulary words.

    An out-of-vocabulary word resets the automaton, so shorter runs cannot contain a match.
    """
    vocabulary, word_indices = words.vocabulary()
    codes = (
        pc.index_in(vocabulary, item_vocabulary).fill_null(-1).to_numpy()[word_indices]
    )
    oov_positions = np.flatnonzero(codes < 0)
    starts = np.sort(
        np.concatenate([oov_positions + 1, words.bounds[:-1]]), kind="stable"
    )
    ends = np.sort(np.concatenate([oov_positions, words.bounds[1:]]), kind="stable")
    is_long_enough = ends - starts >= least
    for start, end in zip(
        starts[is_long_enough].tolist(), ends[is_long_enough].tolist(), strict=True
    ):
        yield words.text_numbers[start], start, codes[start:end].tolist()


def _add_span_offsets(
    words: Words, text_index: int, spans: list[list[int]]
) -> list[tuple[int, ...]]:
    if not spans:
        return []
    starts, ends = np.array(spans).T
    word_offsets = starts - words.bounds[text_index], ends - words.bounds[text_index]
    code_point_offsets = words.code_points(
        np.array([words.starts[starts], words.ends[ends - 1]]), text_index
    )
    return list(zip(*word_offsets, *code_point_offsets, strict=True))


def _find_shard_matches(docs: DataFrame, shard: DataFrame, window: int) -> DataFrame:
    """Return the matches against one shard, deduplicated by text digest."""
    matched_docs = _scan_documents(docs.select("text"), shard, window).filter(
        "size(spans) > 0"
    )
    matches = matched_docs.selectExpr(
        "sha2(text, 256) AS digest", "longest_match", "item_ids", "spans"
    )
    return materialize(matches.dropDuplicates(["digest"]))


def _merge_shard_matches(
    scanned_docs: DataFrame, shard_matches: list[DataFrame]
) -> DataFrame:
    match_agg = F.expr(
        "struct(digest, max(longest_match) AS longest_match,"
        " flatten(collect_list(item_ids)) AS item_ids, flatten(collect_list(spans)) AS spans)"
    )
    # ``n_hit`` is computed last, so use it as a temporary column for the other shards' matches.
    other_matches = (
        reduce(DataFrame.union, shard_matches)
        .groupBy("digest")
        .agg(match_agg.alias("n_hit"))
    )
    joined = scanned_docs.drop("n_hit").join(
        materialize(other_matches.select("n_hit")),
        F.expr("sha2(text, 256) = n_hit.digest"),
        "left",
    )
    item_ids_sql = "sort_array(array_union(item_ids, nvl(n_hit.item_ids, array())))"
    return joined.withColumns(
        {
            "longest_match": F.greatest("longest_match", "n_hit.longest_match"),
            "item_ids": F.expr(item_ids_sql),
            "spans": F.expr("concat(spans, nvl(n_hit.spans, array()))"),
        }
    ).withColumn("spans", F.expr(_MERGED_SPANS_SQL))
