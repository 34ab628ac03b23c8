"""Build labelled image sets and train classifiers across data shards."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from shardlearn.cli import datasets, learning, reports, streams


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="shardlearn", description=__doc__)
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for module in (datasets, learning, streams, reports):
        module.register(subparsers)
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shardlearn").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")
