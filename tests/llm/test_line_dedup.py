"""Test that incremental line deduplication matches a full recomputation after inserts and deletes."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardlearn.llm.cuckoo import CuckooFilter, ShardedFilter
from shardlearn.llm.line_dedup import LineIndex, restored_text
from shardlearn.operators import skew
from tests.llm.support import make_documents_df, in_order, random_text
from tests.support import create_df, collect_sorted_rows

FOOTER = "Footer " + "é" * 33
MENU = "menu " * 12
RARE = "rare " * 12


def reference_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(normalize(line)) >= 40 and doc_id is not None:
                docs_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        return (
            doc_id is None
            or len(docs_by_line[normalize(line)]) < 5
            or doc_id == max(docs_by_line[normalize(line)])
        )

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    return in_order(
        (i, "\n".join(line for line in lines if should_keep(i, line)), len(lines))
        for i, lines in doc_lines
    )


def run_line_dedup(spark, index, rows):
    return collect_sorted_rows(
        index.dedup(make_documents_df(spark, rows)), "doc_id", "text", "n_lines"
    )


def test_cuckoo_filter_membership_false_positive_rate_and_removal():
    keys, absent_keys = np.random.default_rng(1).integers(-(2**63), 2**63, (2, 15_000))
    cuckoo_filter = CuckooFilter()
    assert cuckoo_filter.add(keys) and cuckoo_filter.contains(keys).all()
    assert cuckoo_filter.contains(absent_keys).mean() < 0.001
    cuckoo_filter.remove(keys[:7000])
    assert (
        cuckoo_filter.contains(keys[7000:]).all()
        and cuckoo_filter.contains(keys[:7000]).mean() < 0.001
    )
    assert not cuckoo_filter.add(absent_keys)


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_sharded_filter_probe_with_broadcast_or_shuffle(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    keys_df = spark.range(80_000).select(
        "id", F.xxhash64("id").alias("high"), F.xxhash64("id", "id").alias("low")
    )
    sharded_filter = ShardedFilter.of(keys_df.filter("id < 20000"))
    matched_ids = set(
        sharded_filter.probe(keys_df, salt_by="id").toArrow()["id"].to_pylist()
    )
    assert (
        sharded_filter.n_shards == 3
        and set(range(20_000)) <= matched_ids
        and len(matched_ids) < 20_030
    )
    assert (
        sharded_filter.changed(
            keys_df.filter("id >= 20000").withColumn("added", F.lit(True))
        )
        is None
    )


def test_deduplicates_and_restores_edge_case_rows(spark):
    short_line = "é" * 39
    rows = [
        (i, f"{random_text(i, 9)}\n \t{FOOTER}\r\n{short_line}\n") for i in range(5)
    ]
    rows += [(i, RARE) for i in (10, 11, 12, 13, 13)]
    rows += [
        (20, None),
        (21, ""),
        (None, FOOTER),
        (22, FOOTER.upper()),
        (23, FOOTER.lower()),
    ]
    rows += [(24, f"{FOOTER}\nown\n" * 20_000), (25, f"{FOOTER}\n{FOOTER}")]
    df = make_documents_df(spark, rows)
    result_df = LineIndex.build(df).dedup(df)
    assert result_df.columns == [*df.columns, "n_lines", "dropped"]
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_lines"
    ) == reference_line_dedup(rows)
    assert collect_sorted_rows(result_df, "doc_id", restored_text()) == in_order(
        (i, text or "") for i, text in rows
    )


def test_inserts_and_deletes_across_save_and_load(spark, output):
    initial_rows = [(i, f"{FOOTER}\n{i}\n{MENU}") for i in range(4)]
    inserted_rows = [initial_rows[0], (4, MENU), (5, FOOTER), (6, FOOTER)]
    LineIndex.build(make_documents_df(spark, initial_rows)).insert(
        make_documents_df(spark, inserted_rows)
    ).save(output)
    loaded_index = LineIndex.load(spark, output)
    assert run_line_dedup(
        spark, loaded_index, initial_rows + inserted_rows
    ) == reference_line_dedup(initial_rows + inserted_rows)

    updated_index = loaded_index.delete(
        create_df(spark, [(4,), (6,), (6,), (99,), (None,)], "doc_id bigint")
    )
    remaining_rows = [*initial_rows, (5, FOOTER)]
    assert run_line_dedup(spark, updated_index, remaining_rows) == reference_line_dedup(
        remaining_rows
    )
    assert [
        np.count_nonzero(CuckooFilter(row.slots).slots)
        for row in updated_index.filters.shards.collect()
    ] == [1]


def test_handles_empty_input(spark):
    assert (
        run_line_dedup(spark, LineIndex.build(make_documents_df(spark, [])), []) == []
    )
