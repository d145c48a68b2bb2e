"""Command-line interface for the corpus operators: ``python -m loadloom.llm``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadloom.llm import jobs
from loadloom.llm.fixity import audit_replicas
from loadloom.session import build_session

JOBS = (
    jobs.shard_documents,
    jobs.winnow_fingerprints,
    jobs.mix_sources,
    jobs.score_toxicity,
    jobs.count_tokens,
    jobs.simhash_components,
    jobs.remove_repeated_passages,
    jobs.nearest_neighbours,
    jobs.bpe_round_trip,
)


def audit(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Find records that differ between replicas of a web archive."""
    return audit_replicas(spark, dict(zip(folders, folders)))


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result as Parquet, or show the first rows."""
    parser = argparse.ArgumentParser("loadloom.llm")
    subparsers = parser.add_subparsers(required=True)
    for job in (*JOBS, audit):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--output", help="a new folder for the result")
        if job is audit:
            subparser.add_argument("source", nargs="+", metavar="REPLICA")
        else:
            subparser.add_argument(
                "source", metavar="DATA", help="the folder of tables"
            )
    arguments = parser.parse_args(argv)
    result = arguments.job(
        SparkSession.getActiveSession() or build_session(), arguments.source
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
