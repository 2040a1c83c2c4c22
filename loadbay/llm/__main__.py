"""CLI for corpus jobs: ``python -m loadbay.llm JOB --corpus FOLDER --output FOLDER``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from loadbay.llm import queries
from loadbay.scratch import temporary_work
from loadbay.session import build_session

JOBS = (
    queries.grade_toxicity,
    queries.segment_n_best,
    queries.group_near_duplicates,
    queries.count_tokens,
    queries.pack_documents,
    queries.shard_documents,
    queries.search_neighbours,
    queries.find_secrets,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its full result as Parquet."""
    parser = ArgumentParser(
        prog="python -m loadbay.llm", description="Examine a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(job.__name__.replace("_", "-"), help=summary)
        subparser.add_argument(
            "--corpus", required=True, help="the folder of the corpus's tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session()
    with temporary_work(spark):
        args.job(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
