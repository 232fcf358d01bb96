"""Apply NumPy and Arrow kernels to a column in slices of bounded size."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays use tens of bytes per byte of text, so this keeps task memory near 100 MB.
SLICE_BYTES = 1 << 21

Kernel = Callable[[pa.Array], Mapping[str, Any]]


def sanitize_text(column: str) -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def slices(values: pa.Array) -> Iterator[slice]:
    """Split a string or list array into slices of about ``SLICE_BYTES``, keeping values intact."""
    if isinstance(values, pa.ListArray):
        sizes = pc.list_value_length(values).fill_null(0).to_numpy() * 8
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def release_memory() -> None:
    """Release unused Arrow memory to the operating system.

    Spark reuses Python workers across tasks, so each would otherwise stay at its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_kernel_columns(
    df: DataFrame, input_col: Column, kernel: Kernel, schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to slices of ``input_col``.

    Only ``input_col`` is sent to the Python workers. Columns with the same names are replaced.
    """
    return_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slices(batch):
                outputs = kernel(batch[batch_slice])
                columns = [
                    pa.array(outputs[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)
            release_memory()

    # Mark the UDF nondeterministic so the optimiser does not rerun it for a filter on its result.
    kernel_udf = F.arrow_udf(apply_kernel, return_type).asNondeterministic()
    struct_col = return_type.names[0]
    return df.withColumn(struct_col, kernel_udf(input_col)).withColumns(
        {name: F.col(struct_col)[name] for name in return_type.names}
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_column(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build a list array from flat ``values`` and the size of each list."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def struct_column(**fields: Any) -> pa.StructArray:
    """Build a struct array from equal-length sequences."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
