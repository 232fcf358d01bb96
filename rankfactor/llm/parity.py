"""Parity signatures, which give a lower bound on the size of a symmetric difference.

Each element flips one bit of its collection's signature. Shared elements cancel out, so each bit
that differs between two signatures implies an element present in only one of the collections.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rankfactor.llm.batches import list_column

_SIGNATURE_WORDS = 4


def compute_parity_signatures(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compute a signature for each consecutive group of 64-bit hashes, as a list of int64 words."""
    word_indices = np.repeat(np.arange(len(sizes)) * _SIGNATURE_WORDS, sizes) + (
        hashes // 64 % _SIGNATURE_WORDS
    ).astype(int)
    signatures = np.zeros(len(sizes) * _SIGNATURE_WORDS, np.uint64)
    np.bitwise_xor.at(signatures, word_indices, np.uint64(1) << hashes % 64)
    return list_column(signatures.view(np.int64), np.full(len(sizes), _SIGNATURE_WORDS))


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the bits that differ between two signatures."""
    return sum(
        F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(_SIGNATURE_WORDS)
    )
