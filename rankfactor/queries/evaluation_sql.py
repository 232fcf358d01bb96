"""DuckDB SQL for the exact results of :mod:`rankfactor.queries.evaluation`."""

from rankfactor.queries.inputs_sql import (
    PARSED_MATRIX,
    RATING_ENTRIES,
    SCORED_HELD_OUT,
    TEXT_MODEL,
    scored,
)
from rankfactor.queries.models_sql import UNRATED

_RMSE = "sqrt(avg(residual * residual))"

_ERROR_IN_STARS = f"""
SELECT split, count(residual) AS n_matched, count(weight) - count(residual) AS n_unmatched,
       5 * {_RMSE} AS rmse_stars,
       5 * sqrt(if(sum(residual) < 0, NULL, sum(residual)) / 2000010) AS signed_root_error,
       max(residual) AS max_residual, min(residual) AS min_residual
FROM (VALUES ('validation'), ('test')) wanted(split) LEFT JOIN scored USING (split)
GROUP BY split"""

MODEL_EVALUATION_JOB = f"""
WITH {TEXT_MODEL}, {PARSED_MATRIX}, {scored("FROM parsed_matrix WHERE well_formed")}
{_ERROR_IN_STARS}"""

EVALUATE_MODEL = f"WITH {SCORED_HELD_OUT} {_ERROR_IN_STARS}"

RESIDUALS = f"""
WITH {SCORED_HELD_OUT} SELECT split, src, dst, weight, prediction, residual FROM matched"""

RESIDUAL_SUMMARY = f"""
WITH {SCORED_HELD_OUT}
SELECT count(*) AS n, sum(residual) AS total, max(residual) AS max_residual,
       min(residual) AS min_residual
FROM matched"""

PREDICTION_ERROR = f"""
WITH {SCORED_HELD_OUT}
SELECT split, count(residual) AS n_matched,
       count(*) FILTER (has_dst AND NOT has_src) AS n_no_src,
       count(*) FILTER (has_src AND NOT has_dst) AS n_no_dst,
       count(*) FILTER (NOT has_src AND NOT has_dst) AS n_no_both,
       sum(residual) AS residual_sum, max(residual) AS max_residual, min(residual) AS min_residual,
       {_RMSE} AS rmse, sqrt(if(sum(residual) < 0, NULL, avg(residual))) AS signed_root_error
FROM scored GROUP BY split"""

_BAND = "pow(10, floor(log10(count(*) + 0.5)))::BIGINT"

ERROR_BY_ACTIVITY = f"""
WITH {SCORED_HELD_OUT}, {RATING_ENTRIES}
SELECT split, coalesce(s.band, 0) AS src_band, coalesce(d.band, 0) AS dst_band,
       count(*) AS n_matched, avg(residual) AS mean_residual, {_RMSE} AS rmse
FROM matched
LEFT JOIN (SELECT src, {_BAND} AS band FROM entries GROUP BY src) s USING (src)
LEFT JOIN (SELECT dst, {_BAND} AS band FROM entries GROUP BY dst) d USING (dst)
GROUP BY ALL"""

ERROR_BY_COLUMN = f"""
WITH {SCORED_HELD_OUT}
SELECT dst, count(*) AS n_matched, avg(residual) AS mean_residual, {_RMSE} AS rmse,
       sum(residual * residual) / nullif(sum(sum(residual * residual)) OVER (), 0) AS error_share
FROM matched GROUP BY dst"""

STAR_CONFUSION = f"""
WITH {SCORED_HELD_OUT}
SELECT split, actual_stars, predicted_stars, count(*) AS n_entries,
       count(*) / sum(count(*)) OVER (PARTITION BY split, actual_stars) AS share
FROM (SELECT split, least(greatest(floor(5 * weight + 0.5), 1), 5)::INT AS actual_stars,
             least(greatest(floor(5 * prediction + 0.5), 1), 5)::INT AS predicted_stars
      FROM matched)
GROUP BY split, actual_stars, predicted_stars"""

BASELINE_COMPARISON = f"""
WITH {SCORED_HELD_OUT}, {RATING_ENTRIES},
guesses AS (
    SELECT split, weight, prediction, s.mean AS src_mean, d.mean AS dst_mean,
           (SELECT coalesce(avg(weight), 0) FROM entries) AS overall
    FROM matched
    LEFT JOIN (SELECT src, avg(weight) AS mean FROM entries GROUP BY src) s USING (src)
    LEFT JOIN (SELECT dst, avg(weight) AS mean FROM entries GROUP BY dst) d USING (dst))
SELECT split, predictor, count(*) AS n_matched, {_RMSE} AS rmse, avg(abs(residual)) AS mae
FROM (SELECT split, unnest(['model', 'global_mean', 'src_mean', 'dst_mean']) AS predictor,
             unnest([prediction, overall, coalesce(src_mean, overall), coalesce(dst_mean, overall)])
                 - weight AS residual
      FROM guesses)
GROUP BY ALL"""

RANKING_QUALITY = f"""
WITH {UNRATED},
placed AS (
    SELECT src, dst,
           row_number() OVER (PARTITION BY src ORDER BY round(prediction, 9) DESC, dst) AS place
    FROM unrated),
liked AS (FROM held_out WHERE split = 'test' AND isfinite(weight) AND weight >= 0.8::DOUBLE),
counted AS (
    SELECT src, count(*) AS n_liked, count(*) FILTER (place <= 10) AS n_hits,
           sum(if(place <= 10, 1 / log2(place + 1), 0)) AS gain
    FROM placed SEMI JOIN liked USING (src, dst) GROUP BY src)
SELECT src, n_liked, n_hits, n_hits / n_liked AS recall,
       gain / list_sum([1 / log2(place + 2) FOR place IN range(least(10, n_liked))]) AS ndcg
FROM counted"""
