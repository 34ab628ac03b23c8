"""Commands that list and run the built-in queries."""

from __future__ import annotations

from argparse import Namespace

from shardlearn.cli.options import add_command
from shardlearn.queries.catalog import all_queries
from shardlearn.runtime import get_session
from shardlearn.sources.versioned import publish


def register(subparsers) -> None:
    """Register the query subcommands."""
    add_command(subparsers, list_queries)
    add_command(subparsers, query, "name", "tables", "output")


def list_queries(arguments: Namespace) -> None:
    """Print the name and summary of every built-in query."""
    for name, query_fn in all_queries().items():
        print(f"{name:28} {query_fn.__doc__.splitlines()[0].replace('``', '')}")


def query(arguments: Namespace) -> None:
    """Run a built-in query, write its result and print the first rows."""
    query_fn = all_queries().get(arguments.name)
    if query_fn is None:
        raise ValueError(
            f"There is no query named {arguments.name!r}; see list-queries"
        )
    publish(query_fn(get_session(), arguments.tables), arguments.output).show()
