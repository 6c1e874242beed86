"""Run a corpus query on a folder of Parquet tables, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from airshed.llm import queries
from airshed.session import build_session
from airshed.sources.scratch import scratch_scope

_QUERIES = (
    queries.quality_verdicts,
    queries.quality_ablations,
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.similar_documents,
    queries.repeated_passages,
    queries.surrogate_texts,
    queries.source_mix,
    queries.token_counts,
    queries.encoded_documents,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query specified on the command line."""
    parser = ArgumentParser(prog="python -m airshed.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("folder", help="a folder of Parquet tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    with scratch_scope():
        args.query(spark or build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
