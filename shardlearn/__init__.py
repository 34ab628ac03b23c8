"""Build labelled image sets and train classifiers across data shards on Apache Spark."""

__version__ = "0.1.0"
