"""Command-line arguments shared by several commands."""

from __future__ import annotations

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable
from functools import partial

from shardlearn.functions.images import IMAGE_FORMATS, RESIZE_METHODS
from shardlearn.operators.resizing import ImageTarget
from shardlearn.runtime import get_session
from shardlearn.sources.fetchers import (
    TIMEOUT,
    Fetcher,
    RecordedFetcher,
    UrlFetcher,
    http_get,
)

_PATH_ARGUMENT_HELP = {
    "index": "a CSV file of id,url,landmark_id, a folder of them, or a .parquet table",
    "store": "the store of a build, a .parquet table of path and content, or a tree of image files",
    "data": "a folder with x_train, y_train, x_test and y_test as .parquet tables or .npy files",
    "exports": "a folder whose subfolders hold x.npy and y.npy",
    "backbone": "a Parquet table with the tensors of thirteen pretrained convolutions",
    "model": "the folder of a saved model",
    "name": "one of the names that list-queries prints",
    "tables": "a folder with the input tables as NAME.parquet",
    "landing": "the folder in which the input lands as Parquet files",
    "label_landing": "the folder in which the one-hot labels land",
    "runs": "a Parquet table of run settings",
    "output": "the folder to write to",
}


def add_command(
    subparsers, handler: Callable[[Namespace], None], *arg_names: str
) -> ArgumentParser:
    """Add a subcommand with the given positional arguments, taking its name and help text from ``handler``."""
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name,
        help=handler.__doc__,
        description=handler.__doc__,
        formatter_class=ArgumentDefaultsHelpFormatter,
    )
    for arg_name in arg_names:
        parser.add_argument(arg_name, help=_PATH_ARGUMENT_HELP[arg_name])
    parser.set_defaults(run=handler)
    return parser


def add_target_options(parser: ArgumentParser, default: ImageTarget) -> None:
    """Add the image resize options used by ``target``."""
    size = (default.width, default.height)
    parser.add_argument(
        "--size",
        type=int,
        nargs=2,
        default=size,
        metavar=("WIDTH", "HEIGHT"),
        help="in pixels",
    )
    parser.add_argument(
        "--filter", choices=RESIZE_METHODS, default=default.method, help="how to resize"
    )
    parser.add_argument(
        "--format",
        choices=IMAGE_FORMATS,
        help="of written images; None keeps that of the source",
    )


def target(arguments: Namespace) -> ImageTarget:
    """Build the resize target (size, method and format) from the parsed arguments."""
    return ImageTarget(*arguments.size, arguments.filter, arguments.format)


def add_fetcher_options(parser: ArgumentParser) -> None:
    """Add the download options used by ``fetcher``."""
    parser.add_argument(
        "--responses",
        help="a Parquet table of url, status and body to use instead of the network",
    )
    parser.add_argument(
        "--threads",
        type=int,
        default=UrlFetcher.threads,
        help="simultaneous requests per task",
    )
    parser.add_argument(
        "--timeout",
        type=float,
        default=TIMEOUT,
        help="seconds for which a server may be silent",
    )


def fetcher(arguments: Namespace) -> Fetcher:
    """Build an HTTP fetcher, or one that replays recorded responses if ``--responses`` is set."""
    if arguments.responses is None:
        return UrlFetcher(
            partial(http_get, timeout=arguments.timeout), arguments.threads
        )
    return RecordedFetcher(get_session().read.parquet(arguments.responses))
