"""Command-line entry point: ``python -m quire`` or ``spark-submit quire/__main__.py``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quire.models.hosted import get_configured_model
from quire.operators.chain import Chain
from quire.plans import (
    answers,
    chunks,
    end_to_end,
    evaluations,
    hosted,
    indexes,
    request_log,
    searches,
    streams,
    word_files,
)
from quire.session import build_session
from quire.workflow import Settings, Workflow

_JOB_MODULES = (
    word_files,
    chunks,
    indexes,
    searches,
    answers,
    end_to_end,
    hosted,
    streams,
    evaluations,
    request_log,
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in jobs, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_settings(spark: SparkSession, path: str, dry_run: bool = False) -> Settings:
    """Load settings from a JSON file. Models are resolved from the session's ``spark.quire.*`` configuration."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    roles = {"embedder": "embedding", "chat_model": "chat"}
    models = {
        field: get_configured_model(spark, role, dry_run=dry_run)
        for field, role in roles.items()
    }
    return Settings(**{**config, "chain": Chain(**config.get("chain", {}), **models)})


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(
        prog="quire", description="Word files in, sourced answers out."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the ready-made jobs")
    job_parser = subparsers.add_parser("job", help="run one ready-made job")
    job_parser.add_argument("name", choices=jobs, metavar="name")
    job_parser.add_argument("data_dir", help="the folder of input tables")
    workflow_parser = subparsers.add_parser(
        "workflow", help="ingest, index and answer from one settings file"
    )
    workflow_parser.add_argument("settings", help="a JSON file")
    workflow_parser.add_argument(
        "questions", help="a Parquet table with question_id and question"
    )
    workflow_parser.add_argument(
        "--dry-run",
        action="store_true",
        help="use offline models where none is configured",
    )
    for subparser in (job_parser, workflow_parser):
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; by default it is previewed",
        )
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name, job in jobs.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    spark = build_session()
    if args.command == "job":
        result = jobs[args.name](spark, args.data_dir)
    else:
        settings = load_settings(spark, args.settings, args.dry_run)
        result = Workflow(spark, settings).run(spark.read.parquet(args.questions))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("quire").setLevel(logging.INFO)
    main()
