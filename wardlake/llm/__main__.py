"""``python -m wardlake.llm JOB --data FOLDER --output FOLDER``: run one corpus job and write its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wardlake.llm import queries
from wardlake.session import start_session

JOBS = (
    queries.main_texts,
    queries.quality_scores,
    queries.near_duplicate_documents,
    queries.repeated_passages,
    queries.near_duplicate_embeddings,
    queries.nearest_embeddings,
    queries.section_token_counts,
    queries.source_mix,
    queries.packed_sequences,
    queries.token_matrices,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="wardlake.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="name", required=True)
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--data", required=True, help="the folder of the corpus tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="a new Parquet folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or start_session(f"wardlake {args.name}")
    if args.job is queries.token_matrices:
        queries.token_matrices(spark, args.data, args.output)
    else:
        args.job(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
