"""Byte-level byte-pair encoding (BPE) of documents of any length, and decoding back to bytes.

Long texts are split into overlapping chunks that are pre-tokenized by different tasks. A chunk may
start in the middle of a pre-token, so its first pre-tokens can be wrong. It resynchronizes with
the previous chunk within the overlap, and matches a scan of the full text from their first common
boundary onward. Chunks are concatenated at that boundary. BPE merges never cross pre-token
boundaries, so the token ids are identical to those from encoding the full text.
"""

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.llm.batches import (
    with_kernel_columns,
    sizes_to_offsets,
    list_column,
    sanitize_text,
)
from rankfactor.llm.pre_tokens import pre_token_pattern
from rankfactor.options import require_positive

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 32_768

# A scan from any offset resynchronizes within two pre-tokens. The overlap is measured in
# pre-tokens rather than characters, so it is sufficient even for very long pre-tokens.
_CHUNK_OVERLAP = 6
_PRE_TOKEN_CACHE_SIZE = 80_000

_MERGE_CHUNKS_SQL = """
    flatten(transform(chunks, (chunk, i) -> slice(
        chunk.token_ids, 1 + nvl(get(chunks, i - 1).n_overlap, 0), size(chunk.token_ids))))
"""


class Vocabulary:
    """A tokenizer's mapping from token bytes to ranks. A token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pre_token = pre_token_pattern()

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a rank file, defaulting to ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``.

        The file only needs to exist on the submitting machine.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        lines = map(bytes.split, file.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @cached_property
    def encoded(self) -> "_EncodedPieces":
        return _EncodedPieces(self.ranks)

    @cached_property
    def tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )


class _EncodedPieces(dict[str, bytes]):
    """A bounded cache from pre-tokens to their token ids, packed as 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        piece_encoding = tiktoken.Encoding(
            "pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._merge = piece_encoding.encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _PRE_TOKEN_CACHE_SIZE:
            self.clear()
        packed = self[piece] = array("i", self._merge(piece)).tobytes()
        return packed

    def ids(self, pieces: list[str]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int32)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokenize each row and return ``doc_id, token_ids``, without special tokens.

    Null or empty text yields an empty array. Duplicate rows and rows with a null ``doc_id`` are
    preserved. Other columns are ignored. Only texts longer than one chunk are shuffled.
    """

    def encode_batch(texts: pa.Array) -> dict:
        return {"token_ids": _encode_texts(texts, vocabulary)}

    short_docs, long_docs = _split_by_length(docs, chunk_chars)
    short_docs = with_kernel_columns(
        short_docs, F.col("text"), encode_batch, "token_ids ARRAY<INT>"
    )
    return short_docs.drop("text").union(
        _encode_in_chunks(long_docs, vocabulary, chunk_chars)
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the concatenated bytes of the tokens in ``token_ids``.

    A token may contain a partial character, so the result is binary. It is null if the array is
    null or contains an out-of-vocabulary id.
    """

    def decode_batch(id_lists: pa.Array) -> dict:
        return {"decoded": _decode_to_bytes(id_lists, vocabulary)}

    return with_kernel_columns(
        encoded, F.col("token_ids"), decode_batch, "decoded BINARY"
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""

    def round_trip_batch(texts: pa.Array) -> dict:
        ids = _encode_texts(texts, vocabulary)
        return {"token_ids": ids, "decoded": _decode_to_bytes(ids, vocabulary)}

    short_docs, long_docs = _split_by_length(docs, chunk_chars)
    short_docs = with_kernel_columns(
        short_docs,
        F.col("text"),
        round_trip_batch,
        "token_ids ARRAY<INT>, decoded BINARY",
    )
    encoded_long_docs = _encode_in_chunks(long_docs, vocabulary, chunk_chars)
    return short_docs.drop("text").union(decode(encoded_long_docs, vocabulary))


def _split_by_length(docs: DataFrame, chunk_chars: int) -> tuple[DataFrame, DataFrame]:
    require_positive(chunk_chars=chunk_chars)
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    is_short = F.octet_length("text") <= chunk_chars
    return texts.filter(is_short), texts.filter(~is_short)


def _encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    pieces = map(vocabulary.pre_token.findall, texts.to_pylist())
    return _build_id_column(list(map(vocabulary.encoded.ids, pieces)))


def _decode_to_bytes(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    offsets = pa.array(
        sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()), pa.int32()
    )
    token_bytes = pa.ListArray.from_arrays(
        offsets, vocabulary.tokens.take(masked_ids), mask=id_lists.is_null()
    )
    return pc.binary_join(token_bytes, b"")


def _encode_in_chunks(
    texts: DataFrame, vocabulary: Vocabulary, chunk_chars: int
) -> DataFrame:
    def split_into_chunks(batch: pa.Array) -> dict:
        chunks = (
            _iter_chunks(vocabulary.pre_token, text, chunk_chars)
            for text in batch.to_pylist()
        )
        return {"chunks": list(map(list, chunks))}

    @F.arrow_udf("token_ids ARRAY<INT>, n_overlap INT")
    def encode_chunks(chunks: pa.Array, next_starts: pa.Array) -> pa.Array:
        ids, n_overlap = [], []
        for chunk, next_start in zip(
            chunks.to_pylist(), next_starts.to_pylist(), strict=True
        ):
            pieces, overlap = _pre_tokenize_to_boundary(
                vocabulary.pre_token, chunk, next_start
            )
            ids.append(vocabulary.encoded.ids(pieces))
            n_overlap.append(len(vocabulary.encoded.ids(overlap)))
        columns = [_build_id_column(ids), pa.array(n_overlap, pa.int32())]
        return pa.StructArray.from_arrays(columns, ["token_ids", "n_overlap"])

    return (
        with_kernel_columns(
            texts,
            F.col("text"),
            split_into_chunks,
            "chunks ARRAY<STRUCT<text: STRING, next_start: INT>>",
        )
        .selectExpr("doc_id", "md5(text) AS digest", "chunks")
        .selectExpr("doc_id", "digest", "posexplode(chunks) AS (number, chunk)")
        .repartition("doc_id", "number")
        .withColumn("encoded", encode_chunks("chunk.text", "chunk.next_start"))
        .groupBy("doc_id", "digest")
        .agg(
            F.expr("sort_array(collect_set(struct(number, encoded.*))) AS chunks"),
            F.expr("count_if(number = 0) AS copies"),
        )
        .selectExpr(
            "doc_id",
            f"explode(array_repeat({_MERGE_CHUNKS_SQL}, int(copies))) AS token_ids",
        )
    )


def _iter_chunks(
    pattern: re.Pattern, text: str, chunk_chars: int
) -> Iterator[tuple[str, int]]:
    """Yield each chunk and the offset within it where the next chunk starts."""
    start = end = 0
    while True:
        next_start = max(start + chunk_chars, end)
        overlap = islice(pattern.finditer(text, next_start), _CHUNK_OVERLAP)
        end = max((piece.end() for piece in overlap), default=len(text))
        if end == len(text):
            yield text[start:], end - start
            return
        yield text[start:end], next_start - start
        start = next_start


def _pre_tokenize_to_boundary(
    pattern: re.Pattern, chunk: str, next_start: int
) -> tuple[list[str], list[str]]:
    """Return the pre-tokens of this chunk and of the next, up to their first common boundary."""
    pieces = pattern.findall(chunk)
    next_pieces = pattern.findall(chunk, next_start)
    boundaries = accumulate(map(len, next_pieces), initial=next_start)
    next_count_by_boundary = {boundary: n for n, boundary in enumerate(boundaries)}
    ends = enumerate(accumulate(map(len, pieces)), 1)
    n_pieces, common_boundary = next(
        (n, end) for n, end in ends if end in next_count_by_boundary
    )
    return pieces[:n_pieces], next_pieces[: next_count_by_boundary[common_boundary]]


def _build_id_column(ids: list[np.ndarray]) -> pa.Array:
    values = np.concatenate([np.zeros(0, np.int32), *ids])
    return list_column(values, [len(row) for row in ids])
