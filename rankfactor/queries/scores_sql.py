"""DuckDB SQL for the results of :mod:`rankfactor.queries.scores`."""

from rankfactor.queries.inputs_sql import EDGES, NEWER_SCORES, STORED_SCORES, VERTICES

NORMALIZE_SCORES = f"""
WITH {STORED_SCORES} SELECT id, score / nullif(sum(score) OVER (), 0) AS score FROM stored"""

SCORE_SUMMARY = f"""
WITH {STORED_SCORES}
SELECT count(*) AS n, (SELECT count(*) FROM vertex_scores) - count(*) AS n_skipped,
       sum(score) AS total, avg(score) AS mean, max(score) AS largest,
       sum(score) FILTER (is_top) / nullif(sum(score), 0) AS top_share
FROM (SELECT score,
             row_number() OVER (ORDER BY score DESC) <= ceil(count(*) OVER () / 100) AS is_top
      FROM stored)"""

L1_DISTANCE = f"""
WITH {STORED_SCORES}, {NEWER_SCORES}
SELECT count(stored.score + newer.score) AS n_shared,
       count(*) FILTER (newer.score IS NULL) AS n_old_only,
       count(*) FILTER (stored.score IS NULL) AS n_new_only,
       coalesce(sum(abs(newer.score - stored.score)), 0) AS l1, l1 < 0.0001 AS converged
FROM stored FULL JOIN newer USING (id)"""

RANK_MOVERS = f"""
WITH {STORED_SCORES}, {NEWER_SCORES}
SELECT id, rank() OVER (ORDER BY stored.score DESC) AS old_place,
       rank() OVER (ORDER BY newer.score DESC) AS new_place, old_place - new_place AS gain
FROM stored JOIN newer USING (id)"""

RANK_CONTRIBUTORS = f"""
WITH {EDGES}, {VERTICES}, {STORED_SCORES},
flows AS (
    SELECT dst, src, 0.85 * score * (count(*) / out_degree) AS contribution
    FROM edges JOIN stored ON stored.id = src JOIN vertices ON vertices.id = src
    GROUP BY dst, src, score, out_degree)
SELECT dst,
       row_number() OVER (PARTITION BY dst ORDER BY round(contribution, 9) DESC, src)::INT AS place,
       src, contribution, sum(contribution) OVER (PARTITION BY dst) AS inflow
FROM flows QUALIFY place <= 3"""
