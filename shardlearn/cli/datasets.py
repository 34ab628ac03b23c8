"""Commands that build and maintain image datasets."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame

from shardlearn.cli.options import (
    add_command,
    add_fetcher_options,
    add_target_options,
    fetcher,
    target,
)
from shardlearn.functions.paths import SPLITS, TRAIN
from shardlearn.operators import store_checks
from shardlearn.operators.resizing import TEST_TARGET, TRAIN_TARGET
from shardlearn.operators.sampling import (
    DEFAULT_CLASS_COUNT,
    TEST_QUOTAS,
    TRAIN_QUOTAS,
    Quotas,
)
from shardlearn.plans import curation, ingest, stores
from shardlearn.runtime import get_session
from shardlearn.sources import image_store, npy
from shardlearn.sources.files import subpath
from shardlearn.sources.versioned import publish


def register(subparsers) -> None:
    """Register the dataset subcommands."""
    train_parser = add_command(subparsers, build_train_set, "index", "output")
    train_parser.add_argument(
        "--classes",
        type=int,
        default=DEFAULT_CLASS_COUNT,
        help="how many classes to draw",
    )
    test_parser = add_command(subparsers, build_test_set, "index", "store", "output")
    for parser, quotas, image_target in (
        (train_parser, TRAIN_QUOTAS, TRAIN_TARGET),
        (test_parser, TEST_QUOTAS, TEST_TARGET),
    ):
        parser.add_argument(
            "--min-quota", type=int, default=quotas.low, help="fewest images per class"
        )
        parser.add_argument(
            "--max-quota", type=int, default=quotas.high, help="most images per class"
        )
        parser.add_argument(
            "--seed", type=int, default=quotas.seed, help="decides every draw"
        )
        add_target_options(parser, image_target)
        add_fetcher_options(parser)
    add_fetcher_options(add_command(subparsers, fetch, "index", "output"))
    import_parser = add_command(subparsers, import_store, "store", "output")
    import_parser.add_argument(
        "--split",
        choices=SPLITS,
        default=TRAIN,
        help="of class folders at the top of the tree",
    )
    add_command(subparsers, export_store, "store", "output")
    add_command(subparsers, verify, "store", "output")
    add_command(subparsers, audit, "index", "store", "output")
    add_target_options(add_command(subparsers, resize, "store", "output"), TRAIN_TARGET)
    add_target_options(
        add_command(subparsers, make_tensors, "store", "output"), TRAIN_TARGET
    )
    add_command(subparsers, import_exports, "exports", "output")


def build_train_set(arguments: Namespace) -> None:
    """Build a class-balanced training set in OUTPUT/store, or resume an existing build."""
    quotas = _build_quotas(arguments, TRAIN_QUOTAS)
    image_target = target(arguments)
    index = _load_index(arguments)
    image_fetcher = fetcher(arguments)
    train_df = curation.build_train_set(
        index, image_fetcher, arguments.output, quotas, arguments.classes, image_target
    )
    _show_counts(train_df, "role", "origin")


def build_test_set(arguments: Namespace) -> None:
    """Build a test set in OUTPUT/store, using the classes of a training store and excluding its images."""
    quotas = _build_quotas(arguments, TEST_QUOTAS)
    image_target = target(arguments)
    index = _load_index(arguments)
    image_fetcher = fetcher(arguments)
    _show_counts(
        curation.build_test_set(
            index,
            _store(arguments),
            image_fetcher,
            arguments.output,
            quotas,
            image_target,
        ),
        "role",
    )


def fetch(arguments: Namespace) -> None:
    """Download every URL in the index and record the outcome for each row."""
    _show_counts(
        ingest.fetch_index(
            _load_index(arguments), fetcher(arguments), arguments.output
        ),
        "outcome",
    )


def import_store(arguments: Namespace) -> None:
    """Import existing image files into OUTPUT/store so that a build can reuse them."""
    store = image_store.ImageStore(
        get_session(), curation.store_folder(arguments.output)
    )
    store.append(image_store.read_store(store.spark, arguments.store, arguments.split))
    _show_counts(store.read(), "split")


def export_store(arguments: Namespace) -> None:
    """Export a store as a directory tree of SPLIT/CLASS/ID.jpg files and print its root path."""
    print(image_store.write_loose_files(_store(arguments), arguments.output))


def verify(arguments: Namespace) -> None:
    """Decode every stored file and quarantine corrupt or invalid images."""
    _show_counts(stores.verify_store(_store(arguments), arguments.output), "verdict")


def audit(arguments: Namespace) -> None:
    """Report invalid paths, train/test overlap, test-only classes and images missing from the index."""
    findings = store_checks.audit_files(_store(arguments), _load_index(arguments))
    _show_counts(publish(findings, subpath(arguments.output, "audit")), "finding")


def resize(arguments: Namespace) -> None:
    """Resize all images in a store and write them to OUTPUT/store."""
    targets = dict.fromkeys(SPLITS, target(arguments))
    print(
        stores.resize_store(_store(arguments), targets, arguments.output).count(),
        "images resized",
    )


def make_tensors(arguments: Namespace) -> None:
    """Convert a store to pixel and label tensors for training."""
    image_target = target(arguments)
    _show_counts(
        stores.write_tensors(
            _store(arguments), image_target, arguments.output
        ).examples,
        "split",
    )


def import_exports(arguments: Namespace) -> None:
    """Combine exported image and label files into one table of examples."""
    examples = ingest.import_exports(
        npy.list_files(get_session(), arguments.exports), arguments.output
    )
    print(examples.count(), "examples imported")


def _build_quotas(arguments: Namespace, kind: Quotas) -> Quotas:
    return replace(
        kind, low=arguments.min_quota, high=arguments.max_quota, seed=arguments.seed
    )


def _load_index(arguments: Namespace) -> DataFrame:
    return ingest.load_index(get_session(), arguments.index, arguments.output)


def _store(arguments: Namespace) -> DataFrame:
    return image_store.read_store(get_session(), arguments.store)


def _show_counts(rows: DataFrame, *columns: str) -> None:
    rows.groupBy(*columns).count().orderBy(*columns).show()
