"""DuckDB SQL for the exact results of :mod:`rankfactor.queries.models`."""

from rankfactor.queries.inputs_sql import IS_VALID_VECTOR, PREDICTION, STORED_MODEL
from rankfactor.queries.training_sql import BY_DIMENSION

_PRODUCT = f"product AS (SELECT w.id AS src, h.id AS dst, {PREDICTION} AS prediction FROM w, h)"

UNRATED = f"""{STORED_MODEL}, {_PRODUCT},
unrated AS (FROM product ANTI JOIN ratings USING (src, dst))"""

PREDICT_ALL = f"WITH {STORED_MODEL}, {_PRODUCT} FROM product"

RECOMMEND_TOP_COLUMNS = f"""
WITH {UNRATED}
SELECT src,
       row_number() OVER (PARTITION BY src ORDER BY round(prediction, 9) DESC, dst)::INT AS place,
       dst, prediction
FROM unrated QUALIFY place <= 10"""

AUDIENCE_TOP_ROWS = f"""
WITH {UNRATED}
SELECT dst,
       row_number() OVER (PARTITION BY dst ORDER BY round(prediction, 9) DESC, src)::INT AS place,
       src, prediction
FROM unrated QUALIFY place <= 100"""

SIMILAR_COLUMNS = f"""
WITH {STORED_MODEL},
items AS (SELECT *, sqrt(list_sum([x * x FOR x IN factors])) AS length FROM h WHERE length > 0),
pairs AS (
    SELECT w.id, h.id AS neighbor, {PREDICTION} / (w.length * h.length) AS similarity
    FROM items w JOIN items h ON w.id != h.id)
SELECT id,
       row_number() OVER (PARTITION BY id ORDER BY round(similarity, 9) DESC, neighbor)::INT
           AS place,
       neighbor, similarity
FROM pairs QUALIFY place <= 10"""

_VALUES = f"{STORED_MODEL}, cells AS (SELECT side, id, {BY_DIMENSION} FROM vectors)"

FACTOR_TOP_MEMBERS = f"""
WITH {_VALUES}
SELECT side, dim, row_number() OVER (PARTITION BY side, dim ORDER BY factor DESC, id)::INT AS place,
       id, factor, factor / sum(factor) OVER (PARTITION BY side, dim) AS share
FROM cells WHERE factor > 0 QUALIFY place <= 10"""

DOMINANT_FACTOR = f"""
WITH {_VALUES},
totals AS (
    SELECT if(side = 'W', 'H', 'W') AS facing, dim, sum(factor) AS total FROM cells GROUP BY ALL),
loads AS (
    SELECT side, id, cells.dim, factor * total AS amount
    FROM cells LEFT JOIN totals ON side = facing AND cells.dim = totals.dim)
SELECT side, id, arg_min(dim, (-amount, dim)) FILTER (amount > 0) AS segment,
       max(amount) / sum(amount) FILTER (amount > 0) AS share
FROM loads GROUP BY side, id"""

FACTOR_HEALTH = " UNION ALL ".join(
    f"""
    SELECT '{side}' AS side, count(*) AS n_usable,
           (SELECT count(*) FROM {table}) - count(*) AS n_broken,
           count(*) FILTER (len(alive) = 0) AS n_all_zero,
           count(*) FILTER (list_min(factors) < 0) AS n_negative,
           (20 - coalesce(len(list_distinct(flatten(list(alive)))), 0))::INT AS n_dead_dims,
           1 - avg(len(alive)) / 20 AS zero_share, avg(length) AS mean_length,
           max(length) AS max_length
    FROM (SELECT factors, [dim FOR dim IN range(20) IF factors[dim + 1] != 0] AS alive,
                 sqrt(list_sum([x * x FOR x IN factors])) AS length
          FROM {table} WHERE {IS_VALID_VECTOR})"""
    for side, table in (("W", "row_factors"), ("H", "col_factors"))
)
