"""Connected components of the edges within one task."""

import numpy as np
import pyarrow as pa

from rankfactor.functions.arrays import register_module_by_value

LOCAL_ROOTS_SCHEMA = "id BIGINT, root BIGINT, priority BIGINT"

# Any odd multiplier keeps the id hash bijective.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def local_roots(edges: pa.Table) -> pa.Table:
    """Return the ``root`` of each vertex in ``id, neighbor`` edges, with the root's ``priority``.

    A component's root is the member with the lowest priority, which is a hash of the id. Unlike
    choosing the lowest id, this also contracts chains of sequentially numbered vertices.
    """
    endpoints = np.concatenate([edges["id"].to_numpy(), edges["neighbor"].to_numpy()])
    priorities, first, inverse = np.unique(
        _hash_ids(endpoints), return_index=True, return_inverse=True
    )
    parent = np.arange(len(priorities))
    left, right = inverse.reshape(2, -1)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    ids = endpoints[first]
    return pa.table({"id": ids, "root": ids[parent], "priority": priorities[parent]})


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    mixed = ids.view(np.uint64) * _HASH_MULTIPLIER
    return ((mixed ^ (mixed >> np.uint64(32))) * _HASH_MULTIPLIER).view(np.int64)


register_module_by_value(__name__)
