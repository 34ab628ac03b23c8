"""Weighted source mixing, with a schedule in which every prefix approximates the target mix.

Each source's documents are shuffled and concatenated once per epoch, then split into blocks of a fixed word count.
Slot ``i`` of the schedule is assigned to the source whose cumulative weight interval contains the ``i``-th van der
Corput point, and a source's ``k``-th slot gets its ``k``-th block. Only ids and sizes are shuffled, range
partitioning distributes each source across tasks, and the sources are never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardlearn.functions.hashing import DEFAULT_SEED
from shardlearn.llm.texts import ASCII_WHITESPACE, word_count
from shardlearn.operators.skew import skew_aware_join, broadcast_if_small, number_rows
from shardlearn.runtime import materialize, parallelism

_GRID_BITS = 16


@dataclass(frozen=True)
class MixSettings:
    """Mix configuration. ``budget`` is a multiple of the corpus word count; ``max_epochs`` caps passes per source."""

    budget: float = 1.5
    max_epochs: int = 2
    block_words: int = 2048
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class Mix:
    """A scheduled mix. ``targets`` has each ``source`` with its ``source_size`` and ``target``, in words.

    ``pieces`` is the schedule. Each row assigns ``n_words`` of ``doc_id``, starting at ``first_word``, to the block
    in ``slot`` at word offset ``position``, and includes the ``source`` and ``epoch``. Slots ascend but have gaps.
    """

    targets: DataFrame
    pieces: DataFrame


def document_sizes(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and ``size`` in words (0 for null or blank text).

    Duplicate rows count once. Rows with a null id cannot be scheduled and are dropped.
    """
    sizes = documents.select(
        F.col(id_col).cast("bigint"), source_col, word_count(text_col)
    )
    return materialize(
        sizes.toDF("doc_id", "source", "size")
        .filter(F.col("doc_id").isNotNull())
        .distinct()
    )


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    ranked = number_rows(
        materialize(sizes.select("source").distinct()),
        [F.col("source").isNull(), "source"],
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[(F.col("position") % len(cycle)).cast("int")].alias("weight")
    )


def mix_sources(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> Mix:
    """Build a schedule from the output of ``document_sizes`` and a table with one ``weight`` per ``source``.

    The budget is allocated by weight. Each target is capped at ``max_epochs`` times the source size, and the excess
    is redistributed until no source exceeds its cap. Each source then contributes exactly its target, rounded to a
    whole word. At most one document per source is truncated, and long documents span multiple blocks.

    Null is treated as a regular source. A source with no words or no positive weight has target 0, and empty input
    produces an empty mix. The order depends only on the seed and the ids, so it is deterministic.
    """
    sizes = sizes.withColumn("key", _source_key())
    targets = materialize(_targets(sizes, weights, settings))
    quotas = targets.select(
        "key", F.round("target").cast("bigint").alias("quota")
    ).filter("quota > 0")
    blocks = _split_into_blocks(sizes, quotas, settings)
    slots = _rank_slots(quotas, settings.block_words)
    pieces = blocks.join(slots.hint("merge"), ["key", "block"])
    return Mix(
        targets.select("key.source", "source_size", "target"),
        pieces.select(
            "slot", "position", "key.source", "doc_id", "epoch", "first_word", "n_words"
        ),
    )


def with_words_taken(sizes: DataFrame, mix: Mix) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` (words sampled across all epochs) to each row of ``sizes``."""
    words_taken = mix.pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    targets = mix.targets.select(_source_key(), "source_size", "target")
    report = skew_aware_join(
        sizes.withColumn("key", _source_key()), targets, ["key"], salt_by="doc_id"
    ).drop("key")
    return report.join(words_taken.hint("merge"), "doc_id", "left").fillna({"taken": 0})


def mixed_documents(
    documents: DataFrame, mix: Mix, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each document once per epoch that samples it, with its text truncated after the last sampled word."""
    words_per_epoch = mix.pieces.groupBy("doc_id", "epoch").agg(
        F.sum("n_words").alias("taken")
    )
    counts_by_doc = words_per_epoch.groupBy("doc_id").agg(
        F.collect_list("taken").alias("takes")
    )
    packed = documents.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.struct("*").alias("row")
    )
    sampled = packed.join(counts_by_doc.hint("merge"), "doc_id").dropDuplicates(
        ["doc_id"]
    )
    text = F.col("row")[text_col]
    first_words = F.regexp_substr(
        text,
        F.format_string(
            f"^(?:[{ASCII_WHITESPACE}]*+[^{ASCII_WHITESPACE}]++){{%d}}+", "taken"
        ),
    )
    truncated_text = F.when(F.col("taken") < word_count(text), first_words).otherwise(
        text
    )
    exploded = sampled.select("row", F.explode("takes").alias("taken"))
    return exploded.select(
        F.col("row").withField(text_col, truncated_text).alias("row")
    ).select("row.*")


def _source_key() -> Column:
    # Null struct fields compare equal, so wrapping the source in a struct gives a null-safe join key.
    return F.struct("source").alias("key")


def _targets(sizes: DataFrame, weights: DataFrame, settings: MixSettings) -> DataFrame:
    source_sizes = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(
            broadcast_if_small(weights.select(_source_key(), "weight")), "key", "left"
        ).withColumns(
            {
                "weight": F.greatest("weight", F.lit(0.0)),
                "limit": F.col("source_size") * settings.max_epochs,
            }
        )
    )
    # Water-filling: sources hit their limits in ``full_at`` order as words per unit of weight increase. Assuming only
    # the preceding sources are capped gives a lower bound on that level, exact for one source, so take the maximum.
    weighted_sources = sources.filter("weight > 0").withColumn(
        "full_at", F.col("limit") / F.col("weight")
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    prefix_sums = _with_prefix_sums(
        weighted_sources, ["limit", "weight"], order=["full_at", "key"]
    )
    remaining_words = F.lit(total_words) * settings.budget - F.col("limit_before")
    words_per_weight = prefix_sums.agg(
        F.max(
            remaining_words
            / F.greatest(F.lit(total_weight) - F.col("weight_before"), "weight")
        )
    ).first()[0]
    return sources.withColumn(
        "target", F.least("limit", F.col("weight") * (words_per_weight or 0.0))
    )


def _split_into_blocks(
    sizes: DataFrame, quotas: DataFrame, settings: MixSettings
) -> DataFrame:
    doc_epochs = (
        skew_aware_join(sizes.filter("size > 0"), quotas, ["key"], salt_by="doc_id")
        .select(
            "key",
            "quota",
            "doc_id",
            "size",
            F.explode(F.lit(list(range(settings.max_epochs)))).alias("epoch"),
        )
        .withColumn("draw", F.xxhash64(F.lit(settings.seed), "epoch", "doc_id"))
    )
    with_offsets = _with_prefix_sums(
        doc_epochs, ["size"], order=["epoch", "draw", "doc_id"], within=["key"]
    )
    block_words = settings.block_words
    doc_start = F.col("size_before")
    spans = with_offsets.filter(doc_start < F.col("quota")).withColumn(
        "end", F.least(doc_start + F.col("size"), "quota")
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest(doc_start, block_start)
    return spans.withColumn(
        "block",
        F.explode(
            F.sequence(
                _div(doc_start, block_words), _div(F.col("end") - 1, block_words)
            )
        ),
    ).select(
        "key",
        "block",
        "doc_id",
        "epoch",
        (piece_start - block_start).alias("position"),
        (piece_start - doc_start).alias("first_word"),
        (F.least("end", block_start + block_words) - piece_start).alias("n_words"),
    )


def _rank_slots(quotas: DataFrame, block_words: int) -> DataFrame:
    """Assign slots to sources, returning ``key``, ``slot`` and the slot's rank within its source as ``block``.

    The first 2^m van der Corput points are exactly the multiples of 2^-m, and are represented here as integers.
    A source's interval length equals its block count, so it gets one slot per block; points beyond the last
    interval are skipped. Binning into grid cells turns the point-in-interval range join into an equi-join.
    """
    block_counts = quotas.select(
        "key", _div(F.col("quota") + block_words - 1, block_words).alias("blocks")
    )
    n_blocks = block_counts.agg(F.sum("blocks")).first()[0] or 0
    bits = max(1, n_blocks.bit_length())
    cell_bits = max(0, bits - _GRID_BITS)
    low = F.col("blocks_before")
    high = F.col("blocks_before") + F.col("blocks") - 1
    intervals = _with_prefix_sums(block_counts, ["blocks"], order=["key"]).withColumn(
        "cell",
        F.explode(
            F.sequence(F.shiftright(low, cell_bits), F.shiftright(high, cell_bits))
        ),
    )
    point = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("bigint")
    points = quotas.sparkSession.range(1 << bits).select(
        F.col("id").alias("slot"), point.alias("point")
    )
    candidates = points.withColumn("cell", F.shiftright("point", cell_bits)).join(
        broadcast_if_small(intervals), "cell"
    )
    slots = candidates.filter(F.col("point").between(low, high)).select("key", "slot")
    return number_rows(slots, ["slot"], within=["key"]).select(
        "key", "slot", F.col("position").alias("block")
    )


def _with_prefix_sums(
    df: DataFrame,
    value_cols: Sequence[str],
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each group's exclusive prefix sums as ``<column>_before``, without forcing a group into a single task."""
    repartitioned = df.repartitionByRange(parallelism(df.sparkSession), *within, *order)
    with_partition_ids = materialize(
        repartitioned.withColumns(
            {"_group": F.struct(F.lit(0), *within), "_part": F.spark_partition_id()}
        )
    )

    def sum_preceding(
        value_col: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value_col).over(window), F.lit(0))

    partition_keys = ["_group", "_part"]
    partition_totals = with_partition_ids.groupBy(*partition_keys).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    partition_offsets = partition_totals.select(
        *partition_keys,
        *[
            sum_preceding(name, ["_group"], ["_part"]).alias(f"_{name}")
            for name in value_cols
        ],
    )
    prefix_sums = [
        (F.col(f"_{name}") + sum_preceding(name, partition_keys, order)).alias(
            f"{name}_before"
        )
        for name in value_cols
    ]
    return with_partition_ids.join(
        broadcast_if_small(partition_offsets), partition_keys
    ).select(*df.columns, *prefix_sums)


def _div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
