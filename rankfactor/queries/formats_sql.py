"""DuckDB SQL for the results of :mod:`rankfactor.queries.formats`."""

from rankfactor.queries.inputs_sql import (
    PARSED_FACTORS,
    PARSED_LINKS,
    PARSED_MATRIX,
    PREDICTION,
    SCORED_HELD_OUT,
    STORED_MODEL,
    STORED_SCORES,
)

READ_EDGES = f"""
WITH {PARSED_LINKS}
SELECT line_id, well_formed, if(well_formed, src, NULL) AS src, if(well_formed, dst, NULL) AS dst,
       if(well_formed, 1.0::DOUBLE, NULL) AS weight
FROM parsed_links"""

READ_WEIGHTED_EDGES = f"""
WITH {PARSED_MATRIX}
SELECT line_id, split, well_formed, if(well_formed, src, NULL) AS src,
       if(well_formed, dst, NULL) AS dst, if(well_formed, weight, NULL) AS weight
FROM parsed_matrix"""

READ_FACTORS = f"""
WITH {PARSED_FACTORS}
SELECT line_id, folder, well_formed, if(well_formed, id, NULL) AS id,
       if(well_formed, factors, NULL) AS factors
FROM parsed_factors"""

ORDER_RANKS = (
    f"WITH {STORED_SCORES} SELECT id, score FROM stored ORDER BY score DESC, id"
)

WRITE_RANKS = f"""
WITH {STORED_SCORES}
SELECT row_number() OVER (ORDER BY score DESC, id) AS line_no, id, score FROM stored"""

SPLIT_FACTORS = f"""
WITH {STORED_MODEL}
SELECT if(id > 0, 'W', 'H') AS side, id, factors FROM vectors WHERE id != 0"""

_IS_SAVED = "if(side = 'W', id > 0, id < 0)"

ORDER_FACTORS = f"""
WITH {STORED_MODEL}
SELECT side, id, factors FROM vectors WHERE {_IS_SAVED} ORDER BY side DESC, abs(id::HUGEINT)"""

WRITE_FACTORS = f"""
WITH {STORED_MODEL}
SELECT side, row_number() OVER (PARTITION BY side ORDER BY abs(id::HUGEINT)) AS line_no, id, factors
FROM vectors WHERE {_IS_SAVED}"""

WRITE_PREDICTIONS = f"WITH {SCORED_HELD_OUT} SELECT src, dst, prediction FROM matched"

DENSE_PRODUCT_EXPORT = f"""
WITH {STORED_MODEL}
SELECT w.id AS src, h.id AS dst, {PREDICTION} AS prediction FROM w, h WHERE w.id > 0 AND h.id < 0"""
