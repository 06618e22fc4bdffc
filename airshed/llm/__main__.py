"""Run one corpus operator from Parquet or archive files to a new folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from airshed.llm import queries
from airshed.llm.arc import read_arc
from airshed.llm.archive_files import read_files
from airshed.llm.warc import convert_arc, write_warc
from airshed.session import build_session

QUERIES = {
    "piece-ids": queries.piece_ids,
    "main-texts": queries.main_texts,
    "quality-scores": queries.quality_scores,
    "token-counts": queries.token_counts,
    "rule-verdicts": queries.rule_verdicts,
    "exact-copies": queries.exact_copies,
    "chat-examples": queries.chat_examples,
    "near-copies": queries.near_copies,
    "packing-plan": queries.packing_plan,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the selected command in the active Spark session or a new one."""
    parser = argparse.ArgumentParser(prog="python -m airshed.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    descriptions = {name: query.__doc__ for name, query in QUERIES.items()}
    for name, description in {
        **descriptions,
        "convert-arc": "ARC files as WARC files.",
    }.items():
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("source", help="folder of the input tables or files")
        subparser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(f"corpus {args.command}")
    if args.command in QUERIES:
        QUERIES[args.command](spark, args.source).write.parquet(args.output)
    else:
        write_warc(convert_arc(read_arc(read_files(spark, args.source))), args.output)


if __name__ == "__main__":
    main()
