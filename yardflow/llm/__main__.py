"""Run a corpus query over a folder of Parquet tables."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from yardflow.llm import queries
from yardflow.session import create_session

COMMANDS = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.document_languages,
    queries.language_model_scores,
    queries.secret_findings,
    queries.simhash_duplicates,
    queries.embedding_duplicates,
    queries.nearest_by_inner_product,
    queries.source_mix,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result as Parquet, reusing the active Spark session if there is one."""
    parser = ArgumentParser(prog="yardflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__,
            help=inspect.getdoc(query),
            description=inspect.getdoc(query),
        )
        subparser.add_argument(
            "data_dir",
            help="folder with documents.parquet, labels.parquet or embeddings.parquet",
        )
        subparser.add_argument("output", help="a new folder to write Parquet to")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        SparkSession.getActiveSession() or create_session(), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
