"""Tests for the text format readers and writers. The malformed lines are synthetic test data."""

from ast import literal_eval
from pathlib import Path

import numpy as np
import pytest

from rankfactor.sources import text
from tests.support import (
    collect_by_id,
    make_model,
    read_output_lines,
    score_table,
    session_settings,
    write_lines,
)

MULTI_FILE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "500",
}


@pytest.mark.parametrize(
    ("read", "good", "bad"),
    [
        (text.read_edges, "1 2", "1.0 2"),
        (text.read_edges, "1 2", "9223372036854775808 2"),
        (text.read_weighted_edges, "1 -2 .5", "# comment"),
        (text.read_weighted_edges, "1 -2 .5", "1 -2 1e999"),
        (text.read_ranks, "(1,0.5)", ""),
    ],
)
def test_strict_reader_reports_malformed_line(spark, tmp_path, read, good, bad):
    path = write_lines(tmp_path / "lines", [good, bad])
    permissive_df = read(spark, path).select("line", "well_formed")
    assert dict(permissive_df.collect()) == {good: True, bad: False}
    strict_df = read(spark, path, strict=True)
    with pytest.raises(Exception, match=rf"malformed line: \[{bad}\]"):
        strict_df.select(strict_df.columns[-1]).collect()


def test_ranks_round_trip_preserves_order_and_precision_across_files(spark, tmp_path):
    bits = np.random.default_rng(0).integers(0, 2**63 - 2**52, 300)
    values = [
        *bits.view(np.float64).tolist(),
        *[0.25] * 200,
        5e-324,
        -1.7976931348623157e308,
    ]
    scores = dict(enumerate(values, 2**53))
    path = str(tmp_path / "ranks")
    expected = sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))
    with session_settings(spark, MULTI_FILE_CONF):
        text.write_ranks(score_table(spark, scores), path)
        saved = text.with_line_numbers(text.read_ranks(spark, path))
    assert len(list(Path(path).glob("part-*"))) > 4
    assert [literal_eval(line) for line in read_output_lines(path)] == expected
    numbered = [(line_no, *pair) for line_no, pair in enumerate(expected, 1)]
    assert sorted(saved.select("line_no", "id", "score").collect()) == numbered


def test_write_factors_filters_ids_by_sign_and_sorts_by_magnitude(spark, tmp_path):
    vectors = {key: [key, 1e-5] for key in (10, -1, 0, 2, -10)}
    text.write_factors(make_model(spark, vectors, vectors), f"{tmp_path}/model")
    assert read_output_lines(tmp_path / "modelW") == [
        "(2,2.0,1.0E-5)",
        "(10,10.0,1.0E-5)",
    ]
    assert read_output_lines(tmp_path / "modelH") == [
        "(-1,-1.0,1.0E-5)",
        "(-10,-10.0,1.0E-5)",
    ]


def test_write_factors_writes_nothing_if_an_output_directory_exists(spark, tmp_path):
    (tmp_path / "modelH").mkdir()
    with pytest.raises(FileExistsError, match="modelH"):
        text.write_factors(make_model(spark, {1: [1]}, {-1: [1]}), f"{tmp_path}/model")
    assert not (tmp_path / "modelW").exists()


def test_read_model_keeps_last_valid_line_per_id(spark, tmp_path):
    write_lines(
        tmp_path / "W" / "part-0",
        ["(1,1,1)", "(2,2,2)", "(2,3,3)", "(2,9)", "(2,"] * 40,
    )
    write_lines(tmp_path / "W" / "part-1", ["(1,4,4)"])
    write_lines(tmp_path / "H" / "part-0", ["(9007199254740993,0.5, 1.0E-5)"])
    with session_settings(spark, MULTI_FILE_CONF):
        model = text.read_model(
            spark, f"{tmp_path}/", k=2, rejects=f"{tmp_path}/rejects"
        )
    assert collect_by_id(model.rows, "factors") == {1: [4, 4], 2: [3, 3]}
    assert collect_by_id(model.columns, "factors") == {9007199254740993: [0.5, 1e-5]}
    rejected = sorted(
        row.line for row in spark.read.json(f"{tmp_path}/rejects").collect()
    )
    assert rejected == ["(2,"] * 40 + ["(2,9)"] * 40


def test_read_model_infers_k_from_most_common_length_preferring_shortest(
    spark, tmp_path
):
    write_lines(tmp_path / "W" / "part-0", ["(1,1,1,1)", "(2,2,2)", "(3,3)"])
    write_lines(tmp_path / "H" / "part-0", ["(-1,1,1,1)", "(-2,2,2)"])
    assert text.read_model(spark, f"{tmp_path}/", rejects=f"{tmp_path}/rejects").k == 2
    with pytest.raises(ValueError, match=r"not a vector of 2 values: \[\("):
        text.read_model(spark, f"{tmp_path}/")
