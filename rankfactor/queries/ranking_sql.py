"""DuckDB SQL for the results of :mod:`rankfactor.queries.ranking`."""

from rankfactor.queries.inputs_sql import (
    EDGES,
    IS_EDGE,
    IS_ENTRY,
    PARSED_LINKS,
    STORED_SCORES,
    VERTICES,
)

_TRANSITION_PROBS = """
shares AS MATERIALIZED (
    SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS part FROM edges)"""

_UNIFORM_SCORES = "SELECT id, 1.0::DOUBLE AS score FROM vertices"
_STORED_OR_ONE = (
    "SELECT id, coalesce(score, 1) AS score FROM vertices LEFT JOIN stored USING (id)"
)


def _power_iteration(
    edges_cte: str = EDGES,
    max_iter: int = 10,
    tol: float = 0.0001,
    reset_prob: float = 0.15,
    start: str = _UNIFORM_SCORES,
    recycled: str = "0",
) -> str:
    """Build a WITH clause: ``steps`` (per-iteration scores) and ``ranked`` (final, normalized)."""
    return f"""
WITH RECURSIVE {edges_cte}, {VERTICES}, {_TRANSITION_PROBS}, {STORED_SCORES},
steps AS (
    SELECT 0 AS step, id, score, 'inf'::DOUBLE AS change FROM ({start})
    UNION ALL
    SELECT step + 1, id, next_score, abs(next_score - score)
    FROM (SELECT step, id, score,
                 (1 - {reset_prob}) * (coalesce(inflow, 0) + {recycled})
                     + {reset_prob} * avg(score) OVER () AS next_score
          FROM steps JOIN vertices USING (id)
          LEFT JOIN (SELECT dst AS id, sum(score * part) AS inflow
                     FROM steps JOIN shares ON steps.id = src GROUP BY dst) USING (id)
          WHERE step < {max_iter} AND (SELECT sum(change) FROM steps) >= {tol})),
ranked AS (
    SELECT id, score / sum(score) OVER () AS score, step AS iterations
    FROM steps WHERE step = (SELECT max(step) FROM steps))"""


PAGERANK = f"{_power_iteration(max_iter=100)} SELECT id, score FROM ranked"

TEN_STEP_PAGERANK = f"{_power_iteration()} SELECT id, score FROM ranked"

_TEXT_EDGES = f"""{PARSED_LINKS},
edges AS (SELECT src, dst, 1.0::DOUBLE AS weight FROM parsed_links WHERE well_formed)"""

PAGERANK_JOB = f"{_power_iteration(_TEXT_EDGES, max_iter=100)} FROM ranked"

PAGERANK_RESTART = f"{_power_iteration(max_iter=20, tol=0.001)} FROM ranked"

PAGERANK_STEP = f"""{_power_iteration(max_iter=1, start=_STORED_OR_ONE)}
SELECT id, arg_min(score, step) AS old_score, arg_max(score, step) AS score
FROM steps GROUP BY id"""

_POSITIVE_OR_ONE = (
    f"SELECT id, if(score > 0, score, 1) AS score FROM ({_STORED_OR_ONE})"
)

PAGERANK_WARM_START = f"""{_power_iteration(start=_POSITIVE_OR_ONE)}
SELECT id, id IN (SELECT id FROM stored WHERE score > 0) AS warm, score FROM ranked"""

TOP_RANKED_VERTICES = f"""{_power_iteration()}
SELECT row_number() OVER (ORDER BY round(score, 12) DESC, id)::INT AS place, id, score,
       in_degree, out_degree
FROM ranked JOIN vertices USING (id) QUALIFY place <= 100"""

_POSITIVE_EDGES = (
    f"edges AS (SELECT src, dst, weight FROM links WHERE {IS_ENTRY} AND weight > 0)"
)

WEIGHTED_PAGERANK = f"{_power_iteration(_POSITIVE_EDGES)} SELECT id, score FROM ranked"

_REVERSED_EDGES = f"""
edges AS (SELECT dst AS src, src AS dst, 1.0::DOUBLE AS weight FROM links WHERE {IS_EDGE})"""

REVERSE_PAGERANK = f"{_power_iteration(_REVERSED_EDGES)} SELECT id, score FROM ranked"

TOPIC_PAGERANK = f"""
WITH RECURSIVE {EDGES}, {VERTICES}, {_TRANSITION_PROBS},
anchors AS (
    SELECT topic, id, count(*) OVER (PARTITION BY topic) AS n_anchors
    FROM (SELECT DISTINCT topic, id FROM topic_anchors SEMI JOIN vertices USING (id))
    WHERE topic IS NOT NULL),
steps AS (
    SELECT 0 AS step, topic, id, 1.0::DOUBLE AS score FROM anchors
    UNION ALL
    SELECT step + 1, topic, id, sum(score)
    FROM (SELECT step, topic, dst AS id, 0.85 * score * part AS score
          FROM steps JOIN shares ON steps.id = src
          UNION ALL
          SELECT step, topic, id, 0.15 * total / n_anchors
          FROM anchors
          JOIN (SELECT step, topic, sum(score) AS total FROM steps GROUP BY ALL) USING (topic))
    WHERE step < 10 GROUP BY step, topic, id)
SELECT topic, id, score / sum(score) OVER (PARTITION BY topic) AS score
FROM steps WHERE step = 10"""

PAGERANK_RESET_SWEEP = " UNION ALL ".join(
    f"""SELECT {percent} AS reset_percent, id, score
    FROM ({_power_iteration(reset_prob=percent / 100)} FROM ranked)"""
    for percent in (5, 15, 30, 50)
)

PAGERANK_CONVERGENCE_TRACE = f"""{_power_iteration(max_iter=100)}
SELECT step AS iteration, sum(change) AS l1_change, sum(score) AS total,
       sum(if(out_degree = 0, score, 0)) / sum(score) AS dead_end_share
FROM steps JOIN vertices USING (id) WHERE step > 0 GROUP BY step"""

_DEAD_END_MEAN = "avg(if(out_degree = 0, score, 0)) OVER ()"

PAGERANK_DEAD_END_EFFECT = f"""
SELECT id, out_degree = 0 AS dead_end, losing.score, recycling.score AS textbook_score
FROM ({_power_iteration(tol=0)} FROM ranked JOIN vertices USING (id)) losing
JOIN ({_power_iteration(tol=0, recycled=_DEAD_END_MEAN)} FROM ranked) recycling USING (id)"""

PROPAGATE = f"""
WITH RECURSIVE edges AS (SELECT src, dst, weight FROM links WHERE {IS_ENTRY}),
{VERTICES}, {STORED_SCORES},
channels AS MATERIALIZED (
    SELECT src AS sender, dst AS receiver, weight FROM edges
    UNION ALL SELECT dst, src, weight FROM edges WHERE weight > 0.5),
steps AS (
    SELECT 0 AS step, id, score, 'inf'::DOUBLE AS change FROM ({_STORED_OR_ONE})
    UNION ALL
    SELECT step + 1, id, next_score, abs(next_score - score)
    FROM (SELECT step, id, score,
                 0.85 * (score + coalesce(message, 0)) / 2 + 0.15 * avg(score) OVER () AS next_score
          FROM steps
          LEFT JOIN (SELECT receiver AS id, max(weight * score) AS message
                     FROM steps JOIN channels ON steps.id = sender GROUP BY receiver) USING (id)
          WHERE step < 10 AND (SELECT sum(change) FROM steps) >= 0.0001))
SELECT id, score, step AS iterations FROM steps WHERE step = (SELECT max(step) FROM steps)"""

HUBS_AND_AUTHORITIES = f"""
WITH RECURSIVE {EDGES}, {VERTICES},
channels AS MATERIALIZED (
    SELECT 0 AS turn, src AS sender, dst AS receiver FROM edges
    UNION ALL SELECT 1, dst, src FROM edges),
steps AS (
    SELECT 0 AS step, id, 1.0::DOUBLE AS score FROM vertices
    UNION ALL
    SELECT step + 1, receiver, sum(score) / sum(sum(score)) OVER ()
    FROM steps JOIN channels ON id = sender AND turn = step % 2
    WHERE step < 20 GROUP BY step, receiver)
SELECT id, sum(if(step = 20, score, 0)) AS hub, sum(if(step = 19, score, 0)) AS authority
FROM steps GROUP BY id"""

_RATING_EDGES = f"""
rated AS (
    SELECT {{side: 'W', id: src}} AS rater, {{side: 'H', id: dst}} AS item, weight
    FROM ratings WHERE {IS_ENTRY} AND weight > 0),
edges AS (
    SELECT rater AS src, item AS dst, weight FROM rated
    UNION ALL SELECT item, rater, weight FROM rated)"""

RATING_GRAPH_RANK = f"""{_power_iteration(_RATING_EDGES, tol=0)}
SELECT vertex.side, vertex.id, score / sum(score) OVER (PARTITION BY vertex.side) AS score
FROM (SELECT id AS vertex, score FROM ranked)"""
