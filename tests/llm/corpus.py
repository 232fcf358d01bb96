"""Small test corpora and helpers. All text is synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from rankfactor.sources.tables import small_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n",
    "one",
    "Één İki 三 🙂  x\x00y",
    "one",
    "\n\n",
    "-- !!",
]

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
}


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def doc_table(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return small_table(spark, list(rows), "doc_id BIGINT, text STRING")


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in (*names, "a.b")))


def write_tables(output_dir, **tables):
    """Write all corpus tables to Parquet from lists of dicts; omitted tables are written empty."""
    for name, fields in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(fields))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def stored(data_dir, table_name, key_col, value_col):
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return {row[key_col]: row[value_col] for row in rows}


def rows_by(df, key_col="doc_id"):
    rows = df.toArrow().to_pylist()
    by_key = {row.pop(key_col): row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def connected_components(ids, edges):
    component_ids = {vertex: vertex for vertex in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
