"""DuckDB SQL for the results of :mod:`rankfactor.queries.training` that have no random start."""

from rankfactor.queries.inputs_sql import (
    IS_ENTRY,
    PARSED_MATRIX,
    PREDICTION,
    RATING_ENTRIES,
    STORED_MODEL,
    TEXT_MODEL,
)

CAPPED_RATE = "least(0.01, 1 / n)"
BY_DIMENSION = "unnest(range(20))::INT AS dim, unnest(factors) AS factor"


def gradient_descent(
    input_ctes: str, iterations: str, rate: str = "0.01", entry_filter: str = "true"
) -> str:
    """Build a WITH clause whose recursive CTE ``steps`` holds the vectors after each half-step.

    ``input_ctes`` defines ``entries`` and ``vectors``. ``entry_filter`` is a predicate that
    selects the entries used in each half-step.
    """
    gradient_sums = ", ".join(f"sum(miss * opposite[{dim}])" for dim in range(1, 21))
    updated_factors = ", ".join(
        f"greatest((1 - 0.1 * rate) * factors[{dim}] + rate * gradient[{dim}], 0)"
        for dim in range(1, 21)
    )
    return f"""
WITH RECURSIVE {input_ctes},
steps AS (
    SELECT 0 AS step, side, id, factors, false AS moved FROM vectors
    UNION ALL
    SELECT step + 1, side, id, if(n IS NULL, factors, [{updated_factors}]), moved OR n IS NOT NULL
    FROM steps LEFT JOIN (
        SELECT side, id, [{gradient_sums}] AS gradient, count(*) AS n, ({rate})::DOUBLE AS rate
        FROM (SELECT if(w.step % 2 = 0, 'W', 'H') AS side, if(w.step % 2 = 0, src, dst) AS id,
                     if(w.step % 2 = 0, h.factors, w.factors) AS opposite,
                     weight - {PREDICTION} AS miss
              FROM entries
              JOIN steps w ON w.side = 'W' AND w.id = src
              JOIN steps h ON h.side = 'H' AND h.id = dst
              WHERE {entry_filter})
        GROUP BY side, id) USING (side, id)
    WHERE step < 2 * {iterations})"""


def _rmse_by_iteration(entries: str) -> str:
    return f"""
    SELECT (w.step // 2)::INT AS iteration, sqrt(avg(pow(weight - {PREDICTION}, 2))) AS rmse
    FROM {entries}
    JOIN steps w ON w.side = 'W' AND w.id = src
    JOIN steps h ON h.side = 'H' AND h.id = dst AND h.step = w.step
    WHERE w.step % 2 = 0 GROUP BY w.step"""


_RATINGS_AND_MODEL = f"{RATING_ENTRIES}, {STORED_MODEL}"

_RESIDUALS = f"""{_RATINGS_AND_MODEL},
misses AS (
    SELECT src, dst, w.factors AS row_vector, h.factors AS column_vector,
           weight - {PREDICTION} AS miss
    FROM entries JOIN w ON w.id = src JOIN h ON h.id = dst)"""

MATRIX_PROFILE = f"""
WITH {RATING_ENTRIES}
SELECT count(*) AS n_entries, (SELECT count(*) FROM ratings) - count(*) AS n_skipped,
       count(DISTINCT (src, dst)) AS n_cells, count(DISTINCT src) AS n_src,
       count(DISTINCT dst) AS n_dst, n_cells / nullif(n_src * n_dst, 0) AS density,
       count(*) FILTER (src <= 0 OR dst >= 0) AS n_wrong_sign,
       (SELECT count(*) FROM (SELECT src FROM entries INTERSECT SELECT dst FROM entries))
           AS n_both_roles,
       count(*) FILTER (weight < 0 OR weight > 1) AS n_out_of_range,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM entries GROUP BY src))
           AS max_src_entries,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM entries GROUP BY dst))
           AS max_dst_entries,
       avg(weight) AS mean_weight
FROM entries"""

NMF_GRADIENT = f"""
WITH {_RESIDUALS}
SELECT side, id, dim, sum(miss * factor) AS gradient, count(*) AS n_entries
FROM (SELECT side, id, miss, {BY_DIMENSION}
      FROM (SELECT 'W' AS side, src AS id, miss, column_vector AS factors FROM misses
            UNION ALL SELECT 'H', dst, miss, row_vector FROM misses))
GROUP BY ALL"""

NMF_OBJECTIVE = f"""
WITH {_RESIDUALS},
used AS (
    SELECT factors FROM w WHERE id IN (SELECT src FROM misses)
    UNION ALL SELECT factors FROM h WHERE id IN (SELECT dst FROM misses))
SELECT *, squared_error / 2 + penalty / 2 AS objective
FROM (SELECT count(*) AS n_matched, coalesce(sum(miss * miss), 0) AS squared_error,
             (SELECT 0.1 * coalesce(sum(list_sum([x * x FOR x IN factors])), 0) FROM used)
                 AS penalty
      FROM misses)"""

NMF_UPDATE = f"""{gradient_descent(_RATINGS_AND_MODEL, "1")}
SELECT side, id, {BY_DIMENSION}, moved FROM steps WHERE step = 2"""

_TEXT_INPUTS = f"""{TEXT_MODEL}, {PARSED_MATRIX},
entries AS MATERIALIZED (FROM parsed_matrix WHERE well_formed AND split = 'train')"""

NMF_RESUME_FROM_SAVED = f"""{gradient_descent(_TEXT_INPUTS, "10")}
SELECT side, id, {BY_DIMENSION} FROM steps WHERE step = 20"""

NMF_LEARN_RATE_SWEEP = " UNION ALL ".join(
    f"""SELECT {exponent} AS rate_exponent, iteration::INT AS iteration, rmse AS train_rmse
    FROM range(6) every(iteration)
    LEFT JOIN ({gradient_descent(_RATINGS_AND_MODEL, "5", f"1e{exponent}")}
               {_rmse_by_iteration("entries")}) USING (iteration)"""
    for exponent in range(-6, -1)
)

_VALIDATION = f"(FROM held_out WHERE {IS_ENTRY} AND split = 'validation')"

NMF_EARLY_STOPPING = f"""{gradient_descent(_RATINGS_AND_MODEL, "40", CAPPED_RATE)},
curve AS (
    SELECT iteration, t.rmse AS train_rmse, v.rmse AS validation_rmse,
           lag(v.rmse) OVER (ORDER BY iteration) - v.rmse < 0.001 AS stalls
    FROM ({_rmse_by_iteration("entries")}) t
    JOIN ({_rmse_by_iteration(_VALIDATION)}) v USING (iteration))
SELECT iteration, train_rmse, validation_rmse,
       row_number() OVER (ORDER BY validation_rmse, iteration) = 1 AS best
FROM curve WHERE iteration <= (SELECT coalesce(min(iteration), 40) FROM curve WHERE stalls)"""
