"""Small synthetic tables covering edge cases: nulls, NaN, extreme ids, duplicates and hot keys."""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from rankfactor.sources.tables import SCHEMAS

LOWEST, HIGHEST = -(2**63), 2**63 - 1
FIRST_INEXACT_DOUBLE_INT = 2**53 + 1
MIN_POSITIVE_DOUBLE = 5e-324
EXTREME_TIMESTAMPS = [
    datetime(1, 1, 1, tzinfo=UTC),
    datetime(9999, 12, 31, 23, 59, tzinfo=UTC),
]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

# Start just before the Unix epoch to cover both negative and positive timestamps.
_START = datetime(1969, 12, 30, 20, tzinfo=UTC)
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}


def write(data_dir, tables):
    """Write every table to ``data_dir`` as Parquet; those missing from ``tables`` are empty."""
    for name, schema in SCHEMAS.items():
        fields = [field.split() for field in schema.split(", ")]
        columns = {
            column: pa.array(
                [row[i] for row in tables.get(name, [])], _ARROW_TYPES[sql_type]
            )
            for i, (column, sql_type) in enumerate(fields)
        }
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def build_tables():
    rng = random.Random(7)
    return _graph_tables(rng) | _matrix_tables(rng) | _text_tables(rng)


def _random_timestamps(rng):
    ingest_time = _START + timedelta(hours=rng.randrange(60))
    event_time = ingest_time - timedelta(minutes=rng.choice([5, 50, 50, 4000]))
    return None if rng.random() < 0.05 else event_time, ingest_time


def _graph_tables(rng):
    core_ids = [*range(-5, 75), LOWEST, HIGHEST, FIRST_INEXACT_DOUBLE_INT]
    edges = [(rng.choice(core_ids[:55]), rng.choice(core_ids)) for _ in range(120)]
    edges += [(3, rng.choice(core_ids)) for _ in range(90)] + [(3, 70)] * 80
    edges += [(rng.choice(core_ids[:55]), 70) for _ in range(90)]
    edges += [(1, 100), *((i, i + 1) for i in range(100, 112))]
    edges += [
        (2, 200),
        (2, 200),
        (200, 201),
        (201, 202),
        (202, 200),
        (300, 300),
        (400, 401),
    ]
    edges += [(None, 5), (500, None), (None, None), (LOWEST, HIGHEST)]
    weights = [0.1, 0.25, 0.5, 0.7, 1.0] * 8 + [0.0, -0.5, *NON_FINITE_VALUES]
    scores = [
        0.0,
        -0.0,
        -1.5,
        0.15,
        0.15,
        0.15,
        1.0,
        2.5,
        40.0,
        1e-7,
    ] * 3 + NON_FINITE_VALUES
    return {
        "links": [
            (*edge, rng.choice(weights), *_random_timestamps(rng)) for edge in edges
        ]
        + [(600, 1, MIN_POSITIVE_DOUBLE, ts, _START) for ts in EXTREME_TIMESTAMPS],
        "vertex_scores": [(3, 2.0), (70, 0.5), (999, 1.0)]
        + [(key, rng.choice(scores)) for key in core_ids[4:] if key not in (3, 70)],
        "score_updates": [(key, rng.choice(scores)) for key in [*core_ids[::2], 998]],
        "topic_anchors": [
            (1, "news"),
            (1, "news"),
            (3, "news"),
            (2, "News"),
            (400, "it's é"),
        ]
        + [
            (70, ""),
            (4, None),
            (999, "news"),
            (998, "nowhere"),
            (201, "farm"),
            (202, "farm"),
        ],
    }


def _matrix_tables(rng):
    users = [*range(0, 70), HIGHEST]
    items = [*range(-45, 0), LOWEST]

    def make_entries(n):
        cells = [(rng.choice(users), rng.choice(items)) for _ in range(n)]
        cells += [(0, rng.choice(items)) for _ in range(n // 3)] + [(0, -1)] * (n // 4)
        cells += [(rng.choice(users), -1) for _ in range(n // 3)]
        cells += [
            (-2, 5),
            (5, 5),
            (7, 0),
            (None, -1),
            (1, None),
            (90, -90),
            (91, -1),
            (1, -91),
        ]
        weights = [0.2, 0.4, 0.6, 0.8, 1.0] * 10 + [
            0.0,
            -0.2,
            0.3,
            0.5,
            1.6,
            *NON_FINITE_VALUES,
        ]
        return [(*cell, rng.choice(weights)) for cell in cells]

    def make_vectors(ids):
        typical = [_random_vector(rng) for _ in ids]
        invalid = [
            None,
            [],
            [0.1] * 8,
            [0.1] * 21,
            *([0.1] * 19 + [value] for value in NON_FINITE_VALUES),
        ]
        edge_cases = [
            [0.0] * 20,
            [-0.25] + [0.125] * 19,
            [-0.5] * 20,
            *[typical[0]] * 13,
            *invalid,
        ]
        return list(zip(ids, typical[:3] + edge_cases + typical[3:]))

    splits = ["validation"] * 4 + ["test"] * 4 + ["Test"]
    return {
        "ratings": [(*entry, *_random_timestamps(rng)) for entry in make_entries(240)]
        + [(92, -2, MIN_POSITIVE_DOUBLE, ts, _START) for ts in EXTREME_TIMESTAMPS],
        "held_out": [
            (*entry, rng.choice(splits), *_random_timestamps(rng))
            for entry in make_entries(150)
        ]
        + [(90, -90, 0.4, "unmatched", *_random_timestamps(rng))]
        + [(1, -1, 0.4, "test", ts, _START) for ts in EXTREME_TIMESTAMPS],
        "row_factors": make_vectors([*users, -2, 80]),
        "col_factors": make_vectors([*reversed(items), 5, 0]),
    }


def _random_vector(rng, k=20):
    return [max(0.0, rng.uniform(-0.1, 0.4)) for _ in range(k)]


def _text_tables(rng):
    # All irregularly formatted and malformed lines below are synthetic.
    irregular = [
        "\t+7   0008 ",
        "\x017\x0b\x0c8\x1f",
        f"{LOWEST} {HIGHEST}",
        "-0 3" + " " * 5000,
    ]
    malformed = [
        "",
        "  ",
        "# 1 2",
        "1",
        "1 2 3 4",
        "1.0 2",
        "1,2",
        "1\xa02",
        "1\x012",
        "١ 2",
        "+ 2",
    ]
    malformed += [
        f"{HIGHEST + 1} 2",
        f"1 {LOWEST - 1}",
        "1 2 ",
        "1 2\x85",
        "1 2 " * 900,
    ]
    links = [f"{rng.randrange(12)} {rng.randrange(60)}" for _ in range(120)] + [
        "1 40"
    ] * 60

    numbers = ["1", "1.", ".8", "8.0E-1", "+8e-1", "1e-999"]
    numbers += [
        "NaN",
        "Infinity",
        "1e999",
        "0,8",
        "1d",
        "0x1p3",
        ".",
        "e5",
        "1e",
        "1_0",
        "1 1",
    ]
    cells = [(rng.randrange(1, 25), -rng.randrange(1, 20)) for _ in range(200)]
    cells += [(1, -1)] * 40 + [
        (0, -1),
        (-2, 3),
        (4, 4),
        (FIRST_INEXACT_DOUBLE_INT, -1),
        (2**53, -1),
    ] * 3
    matrix = [f"{src} {dst} {rng.randrange(1, 6) / 5}" for src, dst in cells]
    matrix += [f"2\t-3 {number}" for number in numbers] + malformed

    def make_factor_line(key, k=20):
        return f"({key},{','.join(map(repr, _random_vector(rng, k)))})"

    factors = [
        ("W", make_factor_line(key))
        for key in [*range(22), 1, -2, FIRST_INEXACT_DOUBLE_INT]
    ]
    factors += [("H", make_factor_line(key)) for key in [*range(-17, 0), -1, 3]]
    factors += [
        ("W", make_factor_line(2, 8)),
        ("H", make_factor_line(-2, 3000)),
        ("H", "\t( -30 , 0.5,1.0E-5 ) "),
    ]
    factors += [("W", f"(5,{number})") for number in numbers]
    factors += [
        ("H", bad_line)
        for bad_line in ["", "(5)", "(5,)", "(5,,1)", "(5,1", "(5.0,1)", "(5,(1,2))"]
    ]
    factors += [("W", f"({HIGHEST + 1},1)"), ("other", make_factor_line(1))]
    splits = ["train"] * 6 + ["validation", "test", "other"]
    return {
        "link_lines": _number_and_shuffle(
            rng, [(text,) for text in links + irregular + malformed]
        ),
        "matrix_lines": _number_and_shuffle(
            rng, [(rng.choice(splits), text) for text in matrix]
        ),
        "factor_lines": _number_and_shuffle(rng, factors),
    }


def _number_and_shuffle(rng, rows):
    """Assign increasing line ids to the rows and return them in random order."""
    numbered = [(3 * i, *row) for i, row in enumerate(rows)]
    rng.shuffle(numbered)
    return numbered
