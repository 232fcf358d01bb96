"""Strongly connected components of small subgraphs, computed within one task."""

import numpy as np
import pyarrow as pa

from rankfactor.functions.arrays import register_module_by_value

LOCAL_CYCLES_SCHEMA = "id BIGINT, label BIGINT"


def local_cycles(edges: pa.Table) -> pa.Table:
    """Label each vertex of the ``src, dst`` edges with a representative of its component.

    Uses an iterative version of path-based depth-first search (Gabow, 2000).
    """
    ids, inverse = np.unique(
        [edges["src"].to_numpy(), edges["dst"].to_numpy()], return_inverse=True
    )
    src, dst = inverse.reshape(2, -1)
    adjacency = np.split(
        dst[np.argsort(src)], np.cumsum(np.bincount(src, minlength=len(ids)))
    )
    successors = [iter(targets.tolist()) for targets in adjacency]
    stack_index = [-1] * len(ids)
    label = [-1] * len(ids)
    # ``unassigned`` is the stack of visited vertices without a label; ``boundaries`` holds the
    # index in that stack at which each candidate component starts.
    unassigned, boundaries, path = [], [], []

    def visit(vertex: int) -> None:
        stack_index[vertex] = len(unassigned)
        for stack, value in (
            (boundaries, len(unassigned)),
            (unassigned, vertex),
            (path, vertex),
        ):
            stack.append(value)

    for root in range(len(ids)):
        if stack_index[root] < 0:
            visit(root)
        while path:
            target = next(successors[path[-1]], None)
            if target is None:
                vertex = path.pop()
                if boundaries[-1] == stack_index[vertex]:
                    for _ in range(len(unassigned) - boundaries.pop()):
                        label[unassigned.pop()] = vertex
            elif stack_index[target] < 0:
                visit(target)
            elif label[target] < 0:
                while boundaries[-1] > stack_index[target]:
                    boundaries.pop()
    return pa.table({"id": ids, "label": ids[label]})


register_module_by_value(__name__)
