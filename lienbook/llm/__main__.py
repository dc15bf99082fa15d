"""Prepare a text corpus for training a language model, one operator at a time."""

import argparse
import logging
from collections.abc import Sequence

from lienbook.llm import queries
from lienbook.llm.warc import convert_arc, read_warc
from lienbook.session import build_session

# Commands that read a directory and write their result as Parquet.
_TABLE_COMMANDS = {
    "count-tokens": queries.token_counts,
    "mix": queries.source_mix,
    "toxicity": queries.toxicity_scores,
    "replace-personal-data": queries.surrogate_texts,
    "score": queries.language_model_scores,
    "near-duplicates": queries.near_duplicates,
    "exact-duplicates": queries.exact_duplicates,
    "format-chats": queries.chat_texts,
    "find-leaks": queries.benchmark_leaks,
    "read-warc": read_warc,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command that reads from a source directory and writes to a target directory."""
    parser = argparse.ArgumentParser(prog="python -m lienbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="command")
    for name, handler in {**_TABLE_COMMANDS, "convert-arc": convert_arc}.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__.splitlines()[0], description=handler.__doc__
        )
        subparser.add_argument("source", help="the folder with the tables or archives")
        subparser.add_argument("target", help="a new folder for the result")
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lienbook").setLevel(logging.INFO)

    spark = build_session()
    if options.command == "convert-arc":
        convert_arc(spark, options.source, options.target).groupBy().sum().show()
    else:
        _TABLE_COMMANDS[options.command](spark, options.source).write.parquet(
            options.target
        )


if __name__ == "__main__":
    main()
