"""DuckDB SQL for the results of :mod:`rankfactor.queries.graph`."""

from rankfactor.queries.inputs_sql import (
    EDGES,
    IS_EDGE,
    NEWER_SCORES,
    STORED_SCORES,
    VERTICES,
)

_GRAPH = f"{EDGES}, {VERTICES}"

GRAPH_VERTICES = f"WITH {_GRAPH} SELECT id, 1.0::DOUBLE AS score FROM vertices"

OUT_DEGREES = f"WITH {_GRAPH} SELECT id, out_degree FROM vertices"

VERTEX_DEGREES = f"WITH {_GRAPH} SELECT id, out_degree, in_degree FROM vertices"

TRANSITION_WEIGHTS = f"""
WITH {EDGES} SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS weight FROM edges"""

EDGE_TRIPLETS = """
SELECT src, dst, weight, s.score AS src_score, d.score AS dst_score
FROM links JOIN vertex_scores s ON s.id = src JOIN vertex_scores d ON d.id = dst"""

AGGREGATE_NEIGHBORS = f"""
WITH {STORED_SCORES},
triplets AS (
    SELECT src, dst, weight * s.score AS forward, weight * d.score AS backward
    FROM links JOIN stored s ON s.id = src JOIN stored d ON d.id = dst
    WHERE isfinite(weight))
SELECT id, direction, count(*) AS n_messages, sum(message) AS total, min(message) AS smallest,
       max(message) AS largest
FROM (SELECT dst AS id, 'in' AS direction, forward AS message FROM triplets
      UNION ALL SELECT src, 'out', backward FROM triplets)
GROUP BY ALL"""

UPDATE_VERTICES = f"""
WITH {NEWER_SCORES}
SELECT id, newer.score IS NOT NULL AS updated, coalesce(newer.score, v.score) AS score_or_old,
       coalesce(newer.score, 0) AS score_or_zero
FROM vertex_scores v LEFT JOIN newer USING (id)"""

GRAPH_PROFILE = f"""
WITH {_GRAPH}
SELECT (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(*) FROM links WHERE NOT ({IS_EDGE})) AS n_skipped,
       (SELECT count(DISTINCT (src, dst)) FROM edges) AS n_pairs,
       (SELECT count(*) FROM edges WHERE src = dst) AS n_self_loops,
       count(*) AS n_vertices,
       count(*) FILTER (out_degree = 0) AS n_dead_ends,
       count(*) FILTER (in_degree = 0) AS n_unlinked,
       coalesce(max(out_degree), 0) AS max_out_degree,
       coalesce(max(in_degree), 0) AS max_in_degree
FROM vertices"""

DEGREE_DISTRIBUTION = f"""
WITH {_GRAPH}
SELECT direction, degree, count(*) AS n_vertices,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
           / (SELECT count(*) FROM vertices) AS share_at_least
FROM (SELECT 'out' AS direction, out_degree AS degree FROM vertices
      UNION ALL SELECT 'in', in_degree FROM vertices)
GROUP BY direction, degree"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {_GRAPH},
neighbors AS (
    SELECT src, dst FROM edges UNION SELECT dst, src FROM edges UNION SELECT id, id FROM vertices),
labels AS (
    SELECT id, id AS label, true AS changed FROM vertices
    UNION ALL
    SELECT dst, min(label), min(label) < min(label) FILTER (src = dst)
    FROM labels JOIN neighbors ON id = src
    WHERE (SELECT bool_or(changed) FROM labels)
    GROUP BY dst)
SELECT id, min(label) AS component, count(*) OVER (PARTITION BY min(label)) AS component_size
FROM labels GROUP BY id"""

RANK_TRAPS = f"""
WITH RECURSIVE {_GRAPH},
leaking AS (
    SELECT id FROM vertices WHERE out_degree = 0
    UNION
    SELECT src FROM edges JOIN leaking ON dst = id)
SELECT id, out_degree,
       (SELECT count(*) FROM edges WHERE dst = id AND src IN (FROM leaking)) AS n_feeding
FROM vertices WHERE id NOT IN (FROM leaking)"""

ANCHOR_DISTANCES = f"""
WITH RECURSIVE {_GRAPH},
search AS (
    SELECT DISTINCT 0 AS step, topic, id, 0 AS hops, id AS anchor
    FROM topic_anchors SEMI JOIN vertices USING (id) WHERE topic IS NOT NULL
    UNION ALL
    SELECT step + 1, topic, id, min(hops), arg_min(anchor, (hops, anchor))
    FROM (FROM search
          UNION ALL
          SELECT step, topic, dst, hops + 1, anchor FROM search JOIN edges ON id = src
          WHERE hops = step)
    WHERE (SELECT bool_or(hops = step) FROM search)
    GROUP BY step, topic, id)
SELECT topic, id, hops, anchor FROM search WHERE step = (SELECT max(step) FROM search)"""
