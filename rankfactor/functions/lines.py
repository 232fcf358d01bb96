"""Text line formats: parse a ``line`` column into typed fields, and format rows as lines.

Parsers keep every input row and add ``well_formed``; a malformed line has null fields. With
``strict`` it fails the job instead, and the error message includes the line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfactor.functions.scalars import is_finite_sql

# Line grammar. Possessive quantifiers keep matching linear on very long lines.
_PADDING_PATTERN = r"[\x00-\x20]*+"
_ID_PATTERN = r"[+-]?+[0-9]++"
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_FIELD_PATTERN = r"[^\x00-\x20(),]++"

_ENDPOINT_EXPRS = {
    "src": "try_cast(_fields[0] AS BIGINT)",
    "dst": "try_cast(_fields[1] AS BIGINT)",
}
_ENDPOINTS_IN_RANGE_SQL = "_typed.src IS NOT NULL AND _typed.dst IS NOT NULL"


def parse_edges(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``src dst`` lines into ``src``, ``dst`` and a ``weight`` of 1."""
    return _parse_lines(
        lines,
        _whitespace_fields_sql(_ID_PATTERN, _ID_PATTERN),
        {**_ENDPOINT_EXPRS, "weight": "1D"},
        _ENDPOINTS_IN_RANGE_SQL,
        strict,
    )


def parse_weighted_edges(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``src dst weight`` lines."""
    columns = {**_ENDPOINT_EXPRS, "weight": "double(_fields[2])"}
    in_range = f"{_ENDPOINTS_IN_RANGE_SQL} AND {is_finite_sql('_typed.weight')}"
    return _parse_lines(
        lines,
        _whitespace_fields_sql(_ID_PATTERN, _ID_PATTERN, _NUMBER_PATTERN),
        columns,
        in_range,
        strict,
    )


def parse_ranks(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``(id,score)`` lines."""
    columns = {"id": "try_cast(_fields[0] AS BIGINT)", "score": "double(_fields[1])"}
    in_range = f"_typed.id IS NOT NULL AND {is_finite_sql('_typed.score')}"
    return _parse_lines(
        lines, _tuple_fields_sql(numbers="{1}"), columns, in_range, strict
    )


def parse_factors(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``(id,v1,...,vK)`` lines into ``id`` and ``factors``, for any K."""
    columns = {
        "id": "try_cast(_fields[0] AS BIGINT)",
        "factors": "CAST(slice(_fields, 2, array_size(_fields) - 1) AS ARRAY<DOUBLE>)",
    }
    finite_checks = (
        is_finite_sql(f"array_{agg}(_typed.factors)") for agg in ("min", "max")
    )
    in_range = " AND ".join(["_typed.id IS NOT NULL", *finite_checks])
    return _parse_lines(
        lines, _tuple_fields_sql(numbers="++"), columns, in_range, strict
    )


def format_rank_line() -> Column:
    """Format ``id`` and ``score`` as ``(id,score)``; the score round-trips exactly."""
    return F.expr("concat('(', id, ',', score, ')')")


def format_factor_line() -> Column:
    """Format ``id`` and ``factors`` as ``(id,v1,...,vK)``."""
    return F.expr(
        "concat('(', id, ',', array_join(CAST(factors AS ARRAY<STRING>), ','), ')')"
    )


def format_prediction_line() -> Column:
    """Format ``src``, ``dst`` and ``prediction`` as a weighted edge line."""
    return F.expr("concat(src, ' ', dst, ' ', prediction)")


def _whitespace_fields_sql(*patterns: str) -> str:
    """Return SQL that extracts the fields of a whitespace-delimited line."""
    return _fields(" ".join(patterns), "split(line, ' ')", r"\s++".join(patterns))


def _tuple_fields_sql(numbers: str) -> str:
    """Return SQL that extracts the fields of an ``(id,number,...)`` line.

    ``numbers`` is the regex quantifier for the fields after the id.
    """
    canonical = rf"\({_ID_PATTERN}(?:,{_NUMBER_PATTERN}){numbers}\)"
    lenient = rf"\(\s*+{_ID_PATTERN}\s*+(?:,\s*+{_NUMBER_PATTERN}\s*+){numbers}\)"
    return _fields(canonical, "split(btrim(line, '()'), ',')", lenient)


def _fields(canonical: str, split_sql: str, lenient: str) -> str:
    """Return SQL that extracts a line's fields, or null if neither pattern matches.

    Most lines match the canonical pattern and use a plain split as a fast path.
    """
    extract_sql = f"regexp_extract_all(line, r'{_FIELD_PATTERN}', 0)"
    return (
        rf"CASE WHEN line RLIKE r'\A{canonical}\z' THEN {split_sql}"
        rf" WHEN line RLIKE r'\A{_PADDING_PATTERN}{lenient}{_PADDING_PATTERN}\z' THEN {extract_sql} END"
    )


def _parse_lines(
    lines: DataFrame,
    fields_sql: str,
    columns: dict[str, str],
    in_range: str,
    strict: bool,
) -> DataFrame:
    """Extract fields with ``fields_sql``, cast them with ``columns``, and validate their range."""
    on_malformed = (
        "raise_error(concat('malformed line: [', line, ']'))" if strict else "NULL"
    )
    stages = {
        "_fields": fields_sql,
        "_typed": f"struct({', '.join(f'{sql} AS {name}' for name, sql in columns.items())})",
        "_record": f"IF({in_range}, _typed, {on_malformed})",
    }
    parsed = lines
    for name, sql in stages.items():
        # Filters are not pushed through a generator, so each stage is evaluated once per line.
        parsed = parsed.selectExpr("*", f"explode(array({sql})) AS {name}")
    return parsed.selectExpr(
        "* EXCEPT (_fields, _typed, _record)",
        "_record IS NOT NULL AS well_formed",
        "_record.*",
    )
