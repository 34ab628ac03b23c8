"""Entry point for ``python -m shardlearn``; this file can also be passed to ``spark-submit``."""

from shardlearn.cli import main

main()
