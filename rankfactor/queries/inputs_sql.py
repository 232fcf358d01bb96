"""DuckDB common table expressions (CTEs) for the cleaned input views shared across queries."""

# Regex patterns and a trim expression for parsing text lines.
_ID = r"[+-]?[0-9]+"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_SPACE = r"[\t-\r ]"
_TRIMMED = r"regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

PARSED_LINKS = f"""
parsed_links AS (
    SELECT line_id, try_cast(fields[1] AS BIGINT) AS src, try_cast(fields[2] AS BIGINT) AS dst,
           fits AND src IS NOT NULL AND dst IS NOT NULL AS well_formed
    FROM (SELECT line_id, regexp_split_to_array({_TRIMMED}, '{_SPACE}+') AS fields,
                 regexp_full_match({_TRIMMED}, '{_ID}{_SPACE}+{_ID}') AS fits
          FROM link_lines))"""

PARSED_MATRIX = f"""
parsed_matrix AS (
    SELECT line_id, split, try_cast(fields[1] AS BIGINT) AS src,
           try_cast(fields[2] AS BIGINT) AS dst, try_cast(fields[3] AS DOUBLE) AS weight,
           (fits AND src IS NOT NULL AND dst IS NOT NULL AND isfinite(weight)) IS TRUE
               AS well_formed
    FROM (SELECT line_id, split, regexp_split_to_array({_TRIMMED}, '{_SPACE}+') AS fields,
                 regexp_full_match({_TRIMMED}, '{_ID}{_SPACE}+{_ID}{_SPACE}+{_NUMBER}') AS fits
          FROM matrix_lines))"""

_FACTOR_LINE = rf"\({_SPACE}*{_ID}{_SPACE}*(,{_SPACE}*{_NUMBER}{_SPACE}*)+\)"

PARSED_FACTORS = f"""
parsed_factors AS (
    SELECT line_id, folder, try_cast(fields[1] AS BIGINT) AS id,
           [try_cast(field AS DOUBLE) FOR field IN fields[2:]] AS factors,
           fits AND id IS NOT NULL
               AND len([1 FOR field IN fields[2:] IF isfinite(try_cast(field AS DOUBLE))])
                   = len(fields) - 1 AS well_formed
    FROM (SELECT line_id, folder, regexp_full_match({_TRIMMED}, '{_FACTOR_LINE}') AS fits,
                 string_split(regexp_replace({_TRIMMED}, '[()]|{_SPACE}', '', 'g'), ',') AS fields
          FROM factor_lines))"""

TEXT_MODEL = f"""{PARSED_FACTORS},
vectors AS (
    SELECT folder AS side, id, arg_max(factors, line_id) AS factors
    FROM parsed_factors
    WHERE well_formed AND len(factors) = 20 AND folder IN ('W', 'H')
    GROUP BY ALL),
w AS (SELECT id, factors FROM vectors WHERE side = 'W'),
h AS (SELECT id, factors FROM vectors WHERE side = 'H')"""

IS_VALID_VECTOR = "len(factors) = 20 AND len([x FOR x IN factors IF isfinite(x)]) = 20"

STORED_MODEL = f"""
w AS MATERIALIZED (SELECT id, factors FROM row_factors WHERE {IS_VALID_VECTOR}),
h AS MATERIALIZED (SELECT id, factors FROM col_factors WHERE {IS_VALID_VECTOR}),
vectors AS (SELECT 'W' AS side, * FROM w UNION ALL SELECT 'H', * FROM h)"""

IS_EDGE = "src IS NOT NULL AND dst IS NOT NULL"
IS_ENTRY = f"{IS_EDGE} AND isfinite(weight)"

EDGES = f"edges AS (SELECT src, dst, 1.0::DOUBLE AS weight FROM links WHERE {IS_EDGE})"

VERTICES = """
vertices AS (
    SELECT id, sum(leaves)::BIGINT AS out_degree, sum(1 - leaves)::BIGINT AS in_degree
    FROM (SELECT src AS id, 1 AS leaves FROM edges UNION ALL SELECT dst, 0 FROM edges)
    GROUP BY id)"""

STORED_SCORES = "stored AS (SELECT id, score FROM vertex_scores WHERE isfinite(score))"
NEWER_SCORES = "newer AS (SELECT id, score FROM score_updates WHERE isfinite(score))"

RATING_ENTRIES = f"entries AS (SELECT * FROM ratings WHERE {IS_ENTRY})"

# Dot product of the factor vectors; requires tables or aliases named w and h.
PREDICTION = (
    "(" + " + ".join(f"w.factors[{i}] * h.factors[{i}]" for i in range(1, 21)) + ")"
)


def scored(entries_sql: str) -> str:
    """Build the ``scored`` CTE, which adds predictions from tables w and h to the entries."""
    return f"""
scored AS (
    SELECT e.*, w.id IS NOT NULL AS has_src, h.id IS NOT NULL AS has_dst,
           {PREDICTION} AS prediction, prediction - weight AS residual
    FROM ({entries_sql}) e LEFT JOIN w ON w.id = src LEFT JOIN h ON h.id = dst)"""


SCORED_HELD_OUT = f"""{STORED_MODEL}, {scored(f"SELECT * FROM held_out WHERE {IS_ENTRY}")},
matched AS (SELECT * FROM scored WHERE has_src AND has_dst)"""
