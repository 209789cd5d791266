"""Command-line interface for the corpus jobs: ``python -m hearthmark.llm <job> <folder> [--out <table>]``."""

import argparse
import inspect
from collections.abc import Sequence

from hearthmark.llm import queries
from hearthmark.llm.warc_scan import scan_archives
from hearthmark.session import build_session

JOBS = (
    scan_archives,
    queries.archive_round_trip,
    queries.page_texts,
    queries.document_languages,
    queries.document_toxicity,
    queries.document_quality,
    queries.document_likelihoods,
    queries.near_duplicate_groups,
    queries.nearest_embeddings,
    queries.token_round_trip,
    queries.packed_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "python -m hearthmark.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.add_argument("folder", help="the folder of the input")
        subparser.add_argument(
            "--out",
            help="a new Parquet table for the result; without it, the first rows are shown",
        )
        subparser.set_defaults(job=job)
    arguments = parser.parse_args(argv)
    result = arguments.job(build_session(), arguments.folder)
    if arguments.out:
        result.write.parquet(arguments.out)
    else:
        result.show()


if __name__ == "__main__":
    main()
