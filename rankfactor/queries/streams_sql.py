"""DuckDB SQL for the final results of :mod:`rankfactor.queries.streams`."""

from rankfactor.queries.inputs_sql import (
    IS_EDGE,
    IS_ENTRY,
    PARSED_LINKS,
    SCORED_HELD_OUT,
    STORED_MODEL,
)
from rankfactor.queries.ranking_sql import TEN_STEP_PAGERANK
from rankfactor.queries.training_sql import BY_DIMENSION, CAPPED_RATE, gradient_descent

STREAM_LINK_INGEST = f"""
WITH {PARSED_LINKS}
SELECT src, dst, count(*) AS n_lines, min(line_id) AS first_line_id
FROM parsed_links WHERE well_formed GROUP BY ALL"""

STREAM_DEGREES = f"""
SELECT id, sum(leaves)::BIGINT AS out_degree, sum(1 - leaves)::BIGINT AS in_degree,
       max(seen_at) AS last_seen_at
FROM (SELECT unnest([src, dst]) AS id, unnest([1, 0]) AS leaves, seen_at FROM links WHERE {IS_EDGE})
GROUP BY id"""

STREAM_DAILY_TOP_TARGETS = f"""
SELECT seen_day,
       row_number() OVER (PARTITION BY seen_day ORDER BY n_sources DESC, dst)::INT AS place,
       dst, n_sources
FROM (SELECT make_timestamp(epoch_us(seen_at))::DATE AS seen_day, dst,
             count(DISTINCT src) AS n_sources
      FROM links WHERE {IS_EDGE} AND seen_at IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10"""

STREAM_RERANK = TEN_STEP_PAGERANK

STREAM_RATING_UPSERT = f"""
SELECT src, dst, weight, rated_at FROM ratings WHERE {IS_ENTRY}
QUALIFY row_number() OVER (
    PARTITION BY src, dst ORDER BY rated_at DESC NULLS LAST, loaded_at DESC, weight DESC) = 1"""

STREAM_HOURLY_ERROR = f"""
WITH {SCORED_HELD_OUT}
SELECT split, to_timestamp(floor(epoch(rated_at) / 3600) * 3600) AS hour_start,
       count(residual) AS n_matched, count(*) - count(residual) AS n_unmatched,
       sqrt(avg(residual * residual)) AS rmse, max(residual) AS max_residual,
       min(residual) AS min_residual
FROM scored WHERE rated_at IS NOT NULL GROUP BY ALL"""

_ENTRIES_BY_DAY = f"""{STORED_MODEL},
entries AS MATERIALIZED (
    SELECT src, dst, weight,
           dense_rank() OVER (ORDER BY make_timestamp(epoch_us(loaded_at))::DATE) AS nth_day
    FROM ratings WHERE {IS_ENTRY})"""

_DAILY_DESCENT = gradient_descent(
    _ENTRIES_BY_DAY,
    "(SELECT max(nth_day) FROM entries)",
    CAPPED_RATE,
    "nth_day = w.step // 2 + 1",
)

STREAM_ONLINE_NMF = f"""{_DAILY_DESCENT}
SELECT side, id, {BY_DIMENSION} FROM steps WHERE step = (SELECT max(step) FROM steps)"""
