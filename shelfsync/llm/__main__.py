"""`python -m shelfsync.llm QUERY TABLES OUTPUT`: run one corpus query and write its full result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfsync.llm import queries
from shelfsync.session import build_session

_REPORTS = (
    queries.language_predictions,
    queries.quality_scores,
    queries.exact_dedup,
    queries.near_duplicate_classes,
    queries.repeated_span_removal,
    queries.benchmark_contamination,
    queries.token_counts,
    queries.pattern_packing,
)
_WRITERS = (queries.token_shards, queries.warc_round_trip)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="shelfsync.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in (*_REPORTS, *_WRITERS):
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data_dir",
            metavar="TABLES",
            help="the folder of the input tables, NAME.parquet each",
        )
        subparser.add_argument(
            "output", metavar="OUTPUT", help="a new folder for the result"
        )
        if query in _WRITERS:
            subparser.add_argument(
                "--folder", required=True, help="a new folder for the files"
            )
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output = options.pop("output")
    query(SparkSession.getActiveSession() or build_session(), **options).write.parquet(
        output
    )


if __name__ == "__main__":
    main()
