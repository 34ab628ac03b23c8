"""Tests for source mixing: targets respect weights and caps, blocks are full, and schedule prefixes are balanced."""

from collections import Counter

import pytest

from shardlearn.llm.mixing import (
    MixSettings,
    cyclic_weights,
    document_sizes,
    mix_sources,
    mixed_documents,
    with_words_taken,
)
from shardlearn.llm.queries import source_mix
from tests.llm.support import make_documents_df, random_text, read_stored_rows
from tests.support import create_df, collect_sorted_rows


def reference_mixing_targets(sizes, weights):
    targets, word_budget = {}, 1.5 * sum(sizes.values())
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in targets
        }
        shares = {
            source: word_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        capped_targets = {
            source: 2 * sizes[source]
            for source in uncapped_weights
            if shares[source] > 2 * sizes[source]
        }
        if not capped_targets:
            return targets | shares
        targets |= capped_targets
        word_budget -= sum(capped_targets.values())


def test_mixing_schedule_handles_edge_case_rows(spark):
    sources = ["hot", "hot", "hot", "b", None, "c"]
    rows = [(i, random_text(i, 20 + i % 37), sources[i % 6]) for i in range(120)]
    rows += [
        (200, None, "blank"),
        (201, " ", "blank"),
        (202, " x y", "tiny"),
        (203, random_text(0, 9000), "hot"),
    ]
    rows += [(204, "not weighed", "other")]
    weights = {"hot": 3.0, "b": 0.1, None: 0.2, "c": 0.2, "blank": 5.0, "tiny": 5.0}
    documents_df = make_documents_df(spark, [*rows, rows[0], (None, "no id", "b")])
    settings = MixSettings(block_words=16)
    weights_df = create_df(spark, weights.items(), "source string, weight double")
    mix = mix_sources(document_sizes(documents_df), weights_df, settings)

    words_by_doc = {doc_id: (text or "").split() for doc_id, text, _ in rows}
    sizes = {
        source: sum(len(words_by_doc[row[0]]) for row in rows if row[2] == source)
        for _, _, source in rows
    }
    targets = reference_mixing_targets(sizes, weights | {"other": 0.0})
    assert dict(mix.targets.select("source", "target").collect()) == pytest.approx(
        targets
    )

    pieces = collect_sorted_rows(mix.pieces)
    block_sizes = Counter()
    doc_offsets = Counter()
    words_per_source = Counter()
    for slot, position, source, doc_id, epoch, first_word, n_words in pieces:
        assert (position, first_word) == (
            block_sizes[slot, source],
            doc_offsets[doc_id, epoch],
        )
        block_sizes[slot, source] += n_words
        doc_offsets[doc_id, epoch] += n_words
        words_per_source[source] += n_words
    assert words_per_source == Counter(
        {source: round(target) for source, target in targets.items()}
    )
    assert len({slot for slot, _ in block_sizes}) == len(block_sizes)
    assert sum(n != 16 for n in block_sizes.values()) <= len(words_per_source)
    prefix_counts = Counter()
    block_counts = Counter(source for _, source in block_sizes)
    for n, (_, source) in enumerate(block_sizes, 1):
        prefix_counts[source] += 1
        assert all(
            abs(prefix_counts[other] - n * block_counts[other] / len(block_sizes)) < 5
            for other in block_counts
        )

    mixed_df = mixed_documents(documents_df, mix)
    assert mixed_df.columns == documents_df.columns
    texts = sorted(
        (doc_id, text.split())
        for doc_id, text in collect_sorted_rows(mixed_df, "doc_id", "text")
    )
    assert texts == sorted(
        (doc_id, words_by_doc[doc_id][:n]) for (doc_id, _), n in doc_offsets.items()
    )
    assert (
        collect_sorted_rows(
            mix_sources(
                document_sizes(documents_df.repartition(3)), weights_df, settings
            ).pieces
        )
        == pieces
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_mixing_handles_input_without_words(spark, rows):
    sizes_df = document_sizes(make_documents_df(spark, rows))
    report_df = with_words_taken(
        sizes_df, mix_sources(sizes_df, cyclic_weights(sizes_df, (1,)))
    )
    assert collect_sorted_rows(report_df, "size", "source_size", "target", "taken") == [
        (0, 0, 0.0, 0)
    ] * len(rows)


def test_source_mix_report_matches_reference(spark, small_tables):
    sizes, words_per_source = Counter(), Counter()
    for source, text in read_stored_rows(small_tables, "documents", "source", "text"):
        sizes[source] += len(text.encode().split())
    targets = reference_mixing_targets(
        sizes, {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    )
    for row in source_mix(spark, small_tables).collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        words_per_source[row.source] += row.taken
    assert words_per_source == pytest.approx(targets, abs=0.501)
