"""Tests for the file-based jobs: CLI options, input validation, and resuming interrupted runs."""

import gzip
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from rankfactor import cli
from rankfactor.jobs.evaluation import export_product
from rankfactor.jobs.promotion import retrain_and_promote
from rankfactor.jobs.ranking import (
    RankingReport,
    rank_link_files,
    rank_resumably,
    refresh_scores,
)
from rankfactor.jobs.training import ResumeReport, continue_training, extend_model
from rankfactor.sources import text
from rankfactor.sources.models import load_model
from rankfactor.sources.snapshots import SnapshotStore
from tests import brute_force
from tests.support import (
    collect_by_id,
    edge_table,
    make_model,
    read_output_lines,
    score_table,
    write_lines,
)

ENTRIES = [(1, -1, 0.8), (1, -2, 1.0), (2, -1, 0.2)]


@pytest.fixture
def link_file(tmp_path):
    # The second line is intentionally malformed.
    return write_lines(tmp_path / "links", ["1\t2", "one two"])


@pytest.fixture
def matrix_file(tmp_path):
    return write_lines(
        tmp_path / "matrix", [" ".join(map(str, entry)) for entry in ENTRIES]
    )


@pytest.fixture
def commits(monkeypatch):
    """Record committed snapshot numbers and fail the first attempt to commit snapshot 3."""
    committed = []
    crashed = []
    original_commit = SnapshotStore.commit

    def flaky_commit(self, number, **metadata):
        if number == 3 and not crashed:
            crashed.append(True)
            raise OSError("simulated crash")
        committed.append(number)
        return original_commit(self, number, **metadata)

    monkeypatch.setattr(SnapshotStore, "commit", flaky_commit)
    return committed


def test_cli_rank(spark, tmp_path, link_file, capsys):
    args = ["rank", "--input", link_file, "--output", f"{tmp_path}/ranks"]
    cli.main([*args, "--reset-prob", "0.25", "--max-iter", "1", "--partitions", "3"])
    assert read_output_lines(tmp_path / "ranks") == ["(2,0.8)", "(1,0.2)"]
    assert "steps taken: 1" in capsys.readouterr().out
    (rejected,) = spark.read.json(f"{tmp_path}/ranks.rejects").collect()
    assert rejected.line == "one two" and rejected.file.endswith("/links")
    with pytest.raises(SystemExit):
        cli.main(args)
    assert "already exists" in capsys.readouterr().err


def test_rerunning_completed_ranking_with_state_is_idempotent(
    spark, tmp_path, link_file, commits
):
    path_args = [
        "--input",
        link_file,
        "--output",
        f"{tmp_path}/ranks/",
        "--state",
        f"{tmp_path}/state",
    ]
    for _ in range(2):
        cli.main(["rank", *path_args, "--reset-prob", "0.25", "--max-iter", "1"])
    assert read_output_lines(tmp_path / "ranks") == ["(2,0.8)", "(1,0.2)"]
    assert commits == [0, 1]


def test_strict_mode_fails_without_writing_output(spark, tmp_path, link_file, capsys):
    with pytest.raises(SparkRuntimeException, match="one two"):
        rank_link_files(spark, link_file, f"{tmp_path}/ranks", strict=True)
    with pytest.raises(SystemExit):
        cli.main(
            ["rank", "--input", link_file, "--output", f"{tmp_path}/ranks", "--strict"]
        )
    assert "malformed line: [one two]" in capsys.readouterr().err
    assert not (tmp_path / "ranks").exists()


def test_cli_train_export_and_evaluate(spark, tmp_path, matrix_file, capsys):
    prefix = f"{tmp_path}/model"
    cli.main(
        [
            "train",
            "--input",
            matrix_file,
            "--output",
            prefix,
            "--k",
            "8",
            "--max-iter",
            "2",
        ]
    )
    assert "training time" in capsys.readouterr().out
    cli.main(["export", "--model", prefix, "--output", prefix])
    assert len(read_output_lines(f"{prefix}product")) == 4
    cli.main(["evaluate", "--model", prefix, "--test", f"{prefix}product", "--strict"])
    (report,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|test")
    )
    assert [float(cell) for cell in report.split("|")[2:5]] == pytest.approx([4, 0, 0])


@pytest.mark.parametrize(
    "option", ["--k", "--max-iter", "--learn-rate", "--reg", "--partitions"]
)
def test_cli_train_rejects_zero_valued_option(
    spark, tmp_path, matrix_file, option, capsys
):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "train",
                "--input",
                matrix_file,
                "--output",
                f"{tmp_path}/model",
                option,
                "0",
            ]
        )
    assert "must be above 0" in capsys.readouterr().err


def test_ranking_resumes_after_crash_and_halt(spark, tmp_path, commits):
    output_dir = tmp_path / "ranks"
    run = partial(
        rank_resumably,
        edge_table(spark, [(1, 2)]),
        f"{tmp_path}/state",
        str(output_dir),
    )
    with pytest.raises(OSError, match="simulated crash"):
        run()
    write_lines(
        tmp_path / "state" / "commits" / "0" / "3.json.draft-0", ['{"run": {"res']
    )
    assert run(halt_after=6) == RankingReport(6, finished=False)
    assert not output_dir.exists()
    with pytest.raises(ValueError, match="holds a run with"):
        run(reset_prob=0.5)
    with pytest.raises(ValueError, match="holds a run with"):
        rank_resumably(
            edge_table(spark, [(2, 1)]), f"{tmp_path}/state", str(output_dir)
        )

    assert run() == RankingReport(11)
    output_files = sorted(output_dir.iterdir())
    assert run() == RankingReport(11)
    assert sorted(output_dir.iterdir()) == output_files
    assert commits == list(range(12))
    scores = collect_by_id(text.read_ranks(spark, str(output_dir)), "score")
    assert scores == pytest.approx({1: 0.221331143, 2: 0.778668857}, abs=1e-9)


def test_training_resumes_after_crash_and_halt(spark, tmp_path, matrix_file, commits):
    rows = {1: [1, 0.5], 2: [0.5, 1], 3: [7, 7]}
    columns = {-1: [1, 0], -2: [0.5, 0.5]}
    text.write_factors(make_model(spark, rows, columns), f"{tmp_path}/old")
    old_lines = read_output_lines(tmp_path / "oldW")
    paths = (f"{tmp_path}/old", matrix_file, f"{tmp_path}/new", f"{tmp_path}/state")
    run = partial(continue_training, spark, *paths, max_iter=5)
    with pytest.raises(OSError, match="simulated crash"):
        run()
    assert run(halt_after=4) == ResumeReport(4, finished=False)
    assert not Path(f"{tmp_path}/newW").exists()

    assert run() == run() == ResumeReport(5, finished=True)
    assert commits == list(range(6))
    assert read_output_lines(tmp_path / "oldW") == old_lines
    brute_force.gradient_descent(ENTRIES, rows, columns, 5)
    saved = collect_by_id(text.read_factors(spark, f"{tmp_path}/new"), "factors")
    assert saved == {
        key: pytest.approx(vector) for key, vector in (rows | columns).items()
    }


def test_refresh_scores_covers_exactly_the_current_vertices(spark, tmp_path):
    stored_scores = score_table(spark, {1: 4.0, 9: 1.0})
    refresh_scores(
        edge_table(spark, [(1, 2)]), stored_scores, f"{tmp_path}/scores", max_iter=1
    )
    assert collect_by_id(spark.read.parquet(f"{tmp_path}/scores"), "warm") == {
        1: True,
        2: False,
    }


def test_extend_model_preserves_existing_vectors(spark, tmp_path):
    model = make_model(spark, {1: [2], 5: [3]}, {-1: [1]})
    extend_model(edge_table(spark, ENTRIES), model, f"{tmp_path}/model")
    extended, settings = load_model(spark, f"{tmp_path}/model")
    assert settings == {"k": 1, "reg": 0.1}
    assert collect_by_id(extended.rows, "factors") == {
        1: [2],
        5: [3],
        2: pytest.approx([0.2 / 1.1]),
    }
    assert collect_by_id(extended.columns, "factors") == {
        -1: [1],
        -2: pytest.approx([2 / 4.1]),
    }


def test_candidate_with_higher_error_is_not_promoted(spark, tmp_path, matrix_file):
    write_lines(tmp_path / "oldW" / "part-0", ["(1,1.0)", "(7,1.0)"])
    write_lines(tmp_path / "oldH" / "part-0", ["(-1,0.8)", "(-2,1.0)"])
    held_out = ["1 -1 0.8", "7 -1 1", "2 -1 1", "2 -2 1"]
    splits = {"validation": write_lines(tmp_path / "held", held_out)}
    old, candidate, published = (
        f"{tmp_path}/{name}" for name in ("old", "candidate", "published")
    )
    (row,) = retrain_and_promote(
        spark, old, matrix_file, splits, candidate, published, k=3
    ).collect()
    assert row[:7] == ("validation", 1, 3, 1, 1, 2, 0.0) and not row.promoted
    assert (
        read_output_lines(f"{published}W")
        == read_output_lines(f"{old}W")
        == ["(1,1.0)", "(7,1.0)"]
    )


def test_compressed_export_matches_uncompressed_at_under_half_the_size(spark, tmp_path):
    ids = range(10**9, 10**9 + 60)
    model = make_model(
        spark, {key: [key % 97 / 7] for key in ids}, {-key: [1 / key] for key in ids}
    )
    plain_path = export_product(model, f"{tmp_path}/plain/")
    gzip_path = export_product(model, f"{tmp_path}/packed/", compress=True)
    parts = [part.read_bytes() for part in Path(gzip_path).glob("part-*")]
    decompressed = b"".join(map(gzip.decompress, parts))
    assert sorted(decompressed.decode().splitlines()) == sorted(
        read_output_lines(plain_path)
    )
    assert sum(map(len, parts)) < len(decompressed) / 2
    assert (
        text.read_weighted_edges(spark, gzip_path).filter("well_formed").count()
        == 60 * 60
    )
