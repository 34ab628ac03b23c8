"""Ranking and join operators that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DataType, NumericType

from shardlearn.runtime import materialize, parallelism

BROADCAST_BYTES = 32 << 20
SALTED_KEYS = 1000
# Bloom filter size in 64-bit words, stored one word per row.
FILTER_WORDS = 1 << 20

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, zero-based ``position`` and a ``group_size``, per group or over all rows.

    A ranking window would process an entire group in one task. Instead, range partitioning splits large groups,
    each task numbers its own partition, and the window runs only over the partition counts. The sorted
    partitions are checkpointed because range bounds are sampled and would change on recomputation.

    The ``order`` values sort ascending and must be unique within a group.
    """
    sort_keys = {
        f"_order{i}": F.col(key) if isinstance(key, str) else key
        for i, key in enumerate(order)
    }
    sorted_df = materialize(
        rows.withColumns(sort_keys)
        .repartitionByRange(parallelism(rows.sparkSession), *within, *sort_keys)
        .sortWithinPartitions(*within, *sort_keys)
        .select(
            *rows.columns,
            F.struct(F.lit(0), *within).alias("_group"),
            F.spark_partition_id().alias("_piece"),
            F.monotonically_increasing_id().alias("_serial"),
        )
    )
    group_window = Window.partitionBy("_group")
    rows_before = F.sum("n").over(group_window.orderBy("_piece")) - F.col("n")
    offsets = (
        sorted_df.groupBy("_group", "_piece")
        .agg(F.count("*").alias("n"), F.min("_serial").alias("first_serial"))
        .select(
            "_group",
            "_piece",
            (rows_before - F.col("first_serial")).alias("_offset"),
            F.sum("n").over(group_window).alias("group_size"),
        )
    )
    position = (F.col("_serial") + F.col("_offset")).alias("position")
    return sorted_df.join(broadcast_if_small(offsets), ["_group", "_piece"]).select(
        *rows.columns, position, "group_size"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and hint a broadcast join if it is small, else a sort-merge join. Assumes no key skew."""
    df = materialize(df)
    return df.hint("broadcast" if _is_broadcastable(df) else "merge")


def top_k_per_group(
    rows: DataFrame, within: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their one-based ``rank``.

    For a small ``k``, Spark limits each group to ``k`` rows per task before the shuffle. That optimization does
    not apply to a larger ``k``, so a salted pass reduces the groups first.
    """
    spark = rows.sparkSession

    def take_top_k(df: DataFrame, *keys: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn("rank", rank).filter(F.col("rank") <= k)

    if k > int(spark.conf.get(_GROUP_LIMIT_SETTING)):
        rows = take_top_k(
            rows, *within, F.pmod(F.xxhash64(*order), F.lit(parallelism(spark)))
        )
    return take_top_k(rows, *within)


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one row per join key.

    The lookup table is measured and broadcast if it is small. Otherwise the hot keys are salted using the
    ``salt_by`` column, which must vary within each key; any other key accounts for at most one in
    ``SALTED_KEYS`` rows. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    lookup_df = materialize(lookup_df)
    if _is_broadcastable(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(on), how)
    return _salted_join(rows, lookup_df, list(on), salt_by, how)


def prefilter_by_keys(
    large_df: DataFrame, keys_df: DataFrame, on: Sequence[str], or_bloom: bool = False
) -> DataFrame:
    """Prefilter a large table before joining it to ``keys_df``, to avoid shuffling unmatched rows.

    Matching rows are always kept. If the key hashes are too large to broadcast, the table is returned unfiltered,
    unless ``or_bloom`` is set, in which case a fixed-size Bloom filter is applied.
    """
    hashes = materialize(keys_df.select(F.xxhash64(*on).alias("_wanted")))
    if not _is_broadcastable(hashes):
        return (
            _apply_bloom_filter(large_df, F.xxhash64(*on), hashes)
            if or_bloom
            else large_df
        )
    return large_df.join(
        F.broadcast(hashes), F.xxhash64(*on) == F.col("_wanted"), "left_semi"
    )


def _apply_bloom_filter(
    rows: DataFrame, row_hash: Column, hashes: DataFrame
) -> DataFrame:
    """Filter rows with a blocked Bloom filter that maps each hash to two bits in a single word."""

    def word_index(hash_col: Column) -> Column:
        return F.shiftrightunsigned(hash_col, 12) % FILTER_WORDS

    def bit_mask(hash_col: Column) -> Column:
        bit_offsets = (
            F.shiftright(hash_col, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
        )
        low, high = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
            for offset in bit_offsets
        )
        return low.bitwiseOR(high)

    key_hash = F.col("_wanted")
    words = materialize(
        hashes.groupBy(word_index(key_hash).alias("_word")).agg(
            F.bit_or(bit_mask(key_hash)).alias("_bits")
        )
    )
    is_set = F.col("_bits").bitwiseAND(bit_mask(row_hash)) == bit_mask(row_hash)
    return rows.join(
        F.broadcast(words),
        (word_index(row_hash) == F.col("_word")) & is_set,
        "left_semi",
    )


def _is_broadcastable(df: DataFrame) -> bool:
    row_bytes = sum(
        (
            _estimate_value_bytes(F.col(field.name), field.dataType)
            for field in df.schema
        ),
        F.lit(8),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (NumericType, BooleanType)):
        return F.lit(8)
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, item: acc + _estimate_value_bytes(item, element_type),
        )
    else:
        payload_bytes = F.octet_length(
            value if isinstance(data_type, BinaryType) else value.cast("string")
        )
    return 16 + F.coalesce(payload_bytes, F.lit(0))


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: list[str], salt_by: str, how: str
) -> DataFrame:
    n_salts = parallelism(rows.sparkSession)
    # Struct equality treats null fields as equal, so a hot null key is salted too.
    join_key = F.struct(*on)
    top_key_counts = (
        rows.groupBy(join_key.alias("_hot"))
        .count()
        .orderBy(F.desc("count"))
        .limit(SALTED_KEYS)
    )
    hot_keys = F.broadcast(materialize(top_key_counts.select("_hot")))
    is_hot = F.col("_hot").isNotNull()

    def flag_hot_keys(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, join_key == F.col("_hot"), "left")

    row_salt = F.when(is_hot, F.pmod(F.hash(salt_by), F.lit(n_salts))).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    left = flag_hot_keys(rows).withColumn("_salt", row_salt).drop("_hot")
    right = flag_hot_keys(lookup_df).withColumn("_salt", exploded_salts).drop("_hot")
    # Without the hint, Spark could still broadcast a table whose size it underestimates.
    return left.join(right.hint("merge"), [*on, "_salt"], how).drop("_salt")
