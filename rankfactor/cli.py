"""Run the file-to-file jobs: ``python -m rankfactor <job> --help`` lists each job's options."""

import argparse
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import SparkSession

from rankfactor.jobs.evaluation import evaluate_saved_model, export_product
from rankfactor.jobs.promotion import retrain_and_promote
from rankfactor.jobs.ranking import rank_link_files
from rankfactor.jobs.training import continue_training, train_from_files
from rankfactor.model import DEFAULT_K
from rankfactor.operators.matrix import REG
from rankfactor.operators.nmf import ITERATIONS, LEARN_RATE, SEED
from rankfactor.operators.pagerank import MAX_ITER, RESET_PROB, TOLERANCE
from rankfactor.plans.lineage import temporary_tables
from rankfactor.sources import text


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the active Spark session, or in a new one."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    run = options.pop("run")
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        run(SparkSession.builder.getOrCreate(), **options)
    except (ValueError, FileExistsError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")
    except (AnalysisException, SparkRuntimeException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_rank(spark: SparkSession, **options: Any) -> None:
    print(f"steps taken: {rank_link_files(spark, **options).steps}")


def _train(spark: SparkSession, **options: Any) -> None:
    print(f"training time: {train_from_files(spark, **options).seconds:.1f} s")


def _run_resume(spark: SparkSession, **options: Any) -> None:
    report = continue_training(spark, **options)
    print(
        f"{'finished' if report.finished else 'halted'} after iteration {report.iterations}"
    )


def _run_evaluate(
    spark: SparkSession, validation: str | None, test: str | None, **options: Any
) -> None:
    eval_sets = {
        name: path
        for name, path in (("validation", validation), ("test", test))
        if path
    }
    if not eval_sets:
        raise ValueError("give --validation, --test or both")
    evaluate_saved_model(spark, sets=eval_sets, **options).show(truncate=False)


def _run_promote(
    spark: SparkSession, validation: str, test: str | None, **options: Any
) -> None:
    eval_sets = {"validation": validation} | ({"test": test} if test else {})
    retrain_and_promote(spark, sets=eval_sets, **options).show(truncate=False)


def _run_export(
    spark: SparkSession,
    model: str,
    prefix: str,
    k: int | None,
    strict: bool,
    rejects: str | None,
) -> None:
    rejects = None if strict else rejects or text.default_rejects_path(prefix)
    with temporary_tables(spark):
        print(
            f"written: {export_product(text.read_model(spark, model, k, rejects), prefix)}"
        )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )
    common.add_argument(
        "--rejects", help="folder in which malformed lines are set aside"
    )

    model_args = argparse.ArgumentParser(add_help=False, parents=[common])
    model_args.add_argument(
        "--k", type=int, help="values per vector; by default the model's own"
    )

    fit_args = argparse.ArgumentParser(add_help=False)
    fit_args.add_argument(
        "--input", dest="source", required=True, help="'src dst weight' lines"
    )
    fit_args.add_argument(
        "--output", dest="prefix", required=True, help="prefix of folders W and H"
    )
    fit_args.add_argument("--max-iter", type=int, default=ITERATIONS, help="iterations")
    fit_args.add_argument(
        "--learn-rate", type=float, default=LEARN_RATE, help="step size"
    )
    fit_args.add_argument("--reg", type=float, default=REG, help="regularisation")

    parser = argparse.ArgumentParser(prog="rankfactor", description=__doc__)
    jobs = parser.add_subparsers(required=True)

    rank = jobs.add_parser(
        "rank", parents=[common], help="rank the vertices of a link list"
    )
    rank.add_argument("--input", dest="source", required=True, help="'src dst' lines")
    rank.add_argument(
        "--output", required=True, help="new folder for '(id,score)' lines"
    )
    rank.add_argument(
        "--reset-prob", type=float, default=RESET_PROB, help="chance of a jump"
    )
    rank.add_argument(
        "--tol", type=float, default=TOLERANCE, help="summed change at which to stop"
    )
    rank.add_argument("--max-iter", type=int, default=MAX_ITER, help="step limit")
    rank.add_argument("--partitions", type=int, help="at least this many")
    rank.add_argument(
        "--state", help="folder that keeps finished steps, for a later restart"
    )
    rank.set_defaults(run=_run_rank)

    train = jobs.add_parser(
        "train", parents=[common, fit_args], help="factorise a matrix"
    )
    train.add_argument("--k", type=int, default=DEFAULT_K, help="values per vector")
    train.add_argument(
        "--seed", type=int, default=SEED, help="seed of the random start"
    )
    train.add_argument("--partitions", type=int, help="at least this many")
    train.set_defaults(run=_train)

    resume = jobs.add_parser(
        "resume", parents=[model_args, fit_args], help="train a model further"
    )
    resume.add_argument(
        "--model", dest="model_prefix", required=True, help="prefix of the model"
    )
    resume.add_argument(
        "--state", required=True, help="folder that keeps finished iterations"
    )
    resume.add_argument("--halt-after", type=int, help="stop after this iteration")
    resume.set_defaults(run=_run_resume)

    evaluate = jobs.add_parser(
        "evaluate", parents=[model_args], help="score a saved model"
    )
    evaluate.add_argument(
        "--model", dest="prefix", required=True, help="prefix of the model"
    )
    evaluate.add_argument("--validation", help="'src dst weight' lines")
    evaluate.add_argument("--test", help="'src dst weight' lines")
    evaluate.set_defaults(run=_run_evaluate)

    promote = jobs.add_parser(
        "promote", parents=[common], help="retrain, and publish the better"
    )
    promote.add_argument(
        "--model", dest="current_prefix", required=True, help="the current model"
    )
    promote.add_argument(
        "--input", dest="source", required=True, help="'src dst weight' lines"
    )
    promote.add_argument("--validation", required=True, help="the lines that decide")
    promote.add_argument("--test", help="more lines on which to report both models")
    promote.add_argument(
        "--candidate", dest="candidate_prefix", required=True, help="new prefix"
    )
    promote.add_argument(
        "--output", dest="prefix", required=True, help="prefix for the winner"
    )
    promote.add_argument(
        "--k", type=int, required=True, help="values per vector of the candidate"
    )
    promote.add_argument("--partitions", type=int, help="at least this many")
    promote.set_defaults(run=_run_promote)

    export = jobs.add_parser(
        "export", parents=[model_args], help="predict every cell of the matrix"
    )
    export.add_argument("--model", required=True, help="prefix of the model")
    export.add_argument(
        "--output", dest="prefix", required=True, help="prefix of folder 'product'"
    )
    export.set_defaults(run=_run_export)
    return parser
