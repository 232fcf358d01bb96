"""Single-machine reference implementations used to validate the Spark results."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np


def gradient_descent(entries, rows, columns, iterations, learn_rate=0.01, reg=0.1):
    """Train two dicts of factor vectors in place; pass the same dict twice for shared factors."""
    adjacency = [defaultdict(list), defaultdict(list)]
    for src, dst, weight in entries:
        adjacency[0][src].append((dst, weight))
        adjacency[1][dst].append((src, weight))
    for _ in range(iterations):
        for factors, fixed, groups in (
            (rows, columns, adjacency[0]),
            (columns, rows, adjacency[1]),
        ):
            updated = {}
            for key, group in groups.items():
                fixed_factors = np.array([fixed[neighbour] for neighbour, _ in group])
                errors = (
                    np.array([weight for _, weight in group])
                    - fixed_factors @ factors[key]
                )
                decayed = (1 - learn_rate * reg) * np.asarray(factors[key])
                updated[key] = np.maximum(
                    decayed + learn_rate * (errors @ fixed_factors), 0
                )
            factors.update(updated)


def loss_lower_bound(fixed_factors, weights, vector, reg):
    """Return a strong-convexity lower bound on the regularised loss of any non-negative vector."""
    errors = weights - fixed_factors @ vector
    gradient = 2 * (reg * vector - errors @ fixed_factors)
    step = np.maximum(-gradient / (2 * reg), -vector)
    return errors @ errors + reg * vector @ vector + gradient @ step + reg * step @ step


def bfs_distances(edges, anchors):
    """Return ``{id: (hops, nearest anchor)}`` using multi-source breadth-first search."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    frontier = visited = {anchor: (0, anchor) for anchor in anchors}
    while frontier:
        candidates = defaultdict(list)
        for src, (hops, anchor) in frontier.items():
            for dst in adjacency[src] - visited.keys():
                candidates[dst].append((hops + 1, anchor))
        frontier = {dst: min(paths) for dst, paths in candidates.items()}
        visited = visited | frontier
    return visited


def components(edges):
    """Return ``{id: (min id, size)}`` for each vertex's weakly connected component."""
    undirected_edges = [*edges, *((dst, src) for src, dst in edges)]
    assigned = {}
    for vertex in sorted({src for src, _ in undirected_edges}):
        if vertex not in assigned:
            members = bfs_distances(undirected_edges, [vertex])
            assigned |= dict.fromkeys(members, (vertex, len(members)))
    return assigned


def strong_components(edges):
    """Return ``{id: (min id, size, region)}`` using the forward-backward SCC algorithm."""
    assigned, regions, max_size = {}, {}, 0
    for vertex in sorted({endpoint for edge in edges for endpoint in edge}):
        if vertex not in assigned:
            remaining = [
                edge
                for edge in edges
                if edge[0] not in assigned and edge[1] not in assigned
            ]
            forward, backward = _forward_backward_reachable(remaining, vertex)
            assigned |= dict.fromkeys(
                forward & backward, (vertex, len(forward & backward))
            )
            if assigned[vertex][1] > max_size:
                max_size, (forward, backward) = assigned[vertex][
                    1
                ], _forward_backward_reachable(edges, vertex)
                regions = dict.fromkeys(forward, "out") | dict.fromkeys(backward, "in")
                regions |= dict.fromkeys(forward & backward, "core")
    return {
        vertex: (*scc, regions.get(vertex, "other")) for vertex, scc in assigned.items()
    }


def _forward_backward_reachable(edges, vertex):
    return (
        bfs_distances(graph, [vertex]).keys()
        for graph in (edges, [edge[::-1] for edge in edges])
    )


def popular_suggestions(edges, n):
    """Suggest ``n`` new edges per vertex, ranking targets by in-degree and skipping self-loops."""
    edges = set(edges)
    popular = [dst for dst, _ in Counter(dst for _, dst in sorted(edges)).most_common()]
    return {
        (src, dst)
        for src in {endpoint for edge in edges for endpoint in edge}
        for dst in islice(
            (dst for dst in popular if dst != src and (src, dst) not in edges), n
        )
    }


def walk_endpoint_probabilities(edges, anchors, reset_prob=0.15):
    """Yield each anchor with its random walk endpoint distribution as ``{id: probability}``."""
    ids, endpoints = np.unique(
        np.array(edges, np.int64).reshape(-1, 2), return_inverse=True
    )
    src, dst = endpoints.reshape(-1, 2).T
    transition_probs = (1 - reset_prob) / np.bincount(src, minlength=len(ids))[src]
    for anchor in set(anchors) & set(ids.tolist()):
        mass = (ids == anchor).astype(float)
        end_probs = np.zeros(len(ids))
        while mass.sum() > 1e-5:
            end_probs += reset_prob * mass
            mass = np.bincount(dst, mass[src] * transition_probs, len(ids))
        yield anchor, dict(zip(ids[end_probs > 0].tolist(), end_probs[end_probs > 0]))


def top_inner_products(queries, candidates, n, excluded_pairs=()):
    """Return the top ``n`` candidates by inner product as ``{query: [(candidate, score), ...]}``.

    Scores are sorted in descending order at nine decimal places, with ties broken by the lower ID.
    """
    excluded_pairs = set(excluded_pairs)
    rankings = {}
    for query, query_vector in queries.items():
        scored = [
            (candidate, float(np.dot(query_vector, candidate_vector)))
            for candidate, candidate_vector in candidates.items()
            if (query, candidate) not in excluded_pairs
        ]
        rankings[query] = sorted(
            scored, key=lambda pair: (-round(pair[1], 9), pair[0])
        )[:n]
    return {query: top_n for query, top_n in rankings.items() if top_n}
