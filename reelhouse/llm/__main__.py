"""Command-line interface for the corpus jobs: ``python -m reelhouse.llm JOB --data FOLDER [--save FOLDER]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm import queries
from reelhouse.session import build_session


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``queries``, keyed by name."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == queries.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show or save its result."""
    jobs = discover_jobs()
    job_help = "\n".join(
        f"{name:22}{inspect.getdoc(job)}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "reelhouse.llm", epilog=job_help, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the documents, embeddings and pages tables",
    )
    parser.add_argument("--save", help="write the result as Parquet to this new folder")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    arguments = parser.parse_args(argv)

    result_df = jobs[arguments.job](
        SparkSession.getActiveSession() or build_session(arguments.master),
        arguments.data,
    )
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
