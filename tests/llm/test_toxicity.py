"""Tests for clause-level toxicity scoring and lexicon learning from labels. All texts are synthetic."""

import pytest

from shardlearn.llm.queries import TOXIC_FROM, toxicity_scores
from shardlearn.llm.toxic_lexicon import SEED_LEXICON, learn_lexicon
from shardlearn.llm.toxicity import ClauseScorer, with_toxicity
from shardlearn.llm.transducers import Transducer
from tests.llm.support import make_documents_df, random_text, read_stored_rows
from tests.support import create_df, collect_sorted_rows


def score(text):
    return max(
        (
            probability
            for probability, _ in ClauseScorer(SEED_LEXICON).matched_clauses(text)
        ),
        default=0.0,
    )


def test_composition_adds_weights_and_keeps_best_accepting_path():
    keep_or_flip = Transducer.from_rules(
        (0, 1), None, lambda _, bit: [(bit, 0.0, None), (1 - bit, -2.0, None)]
    )
    odd_parity = Transducer.from_rules(
        (0, 1),
        0,
        lambda parity, bit: [(bit, 0.5 * bit, parity ^ bit)],
        {0: None, 1: 10.0}.get,
    )
    composed = keep_or_flip.compose(odd_parity)
    assert composed.best_weight([[(1, 0.0)], [(0, 0.0)]]) == 10.5
    assert composed.best_weight([[(1, 0.0)], [(1, 0.25)]]) == 8.75
    assert composed.best_weight([]) is None


@pytest.mark.parametrize(
    "text",
    [
        "You are an IDIOT.",
        "you're trash",
        "I'll kill you",
        "Kill yourself.",
        "I am not joking, you moron",
        "She said hello. You idiot!",
        "They will not win but you are a loser",
    ],
)
def test_attacks_score_as_toxic(text):
    assert score(text) >= TOXIC_FROM


@pytest.mark.parametrize(
    "text",
    [
        "You are not an idiot.",
        "You aren’t stupid",
        "I will never hurt you.",
        "He said you are an idiot.",
        'The sign read "you moron" in red.',
        "Take out the trash.",
        "I will kill the process.",
        "An oxymoron is closer than idiotypes.",
        "I am an idiot.",
    ],
)
def test_lexicon_terms_in_benign_context_score_below_threshold(text):
    assert score(text) < TOXIC_FROM


def test_targeting_and_intensifiers_increase_score():
    assert (
        score("idiot")
        < score("he is an idiot")
        < score("you idiot")
        < score("you complete idiot")
    )


def test_scoring_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        "You are not an idiot. " * 500,
        random_text(1, 200_000) + ". You idiot",
    ]
    rows = [*enumerate(texts), (None, "You idiot"), (None, "You idiot")]
    scored_rows = collect_sorted_rows(
        with_toxicity(make_documents_df(spark, rows)).select("doc_id", "toxicity.*")
    )
    assert [row[1] >= TOXIC_FROM for row in scored_rows] == [
        True,
        True,
        False,
        False,
        False,
        True,
    ]
    assert scored_rows[2][1:] == scored_rows[3][1:] == (0.0, 0, None)
    assert (
        scored_rows[0][1:]
        == scored_rows[5][1:]
        == (pytest.approx(score("you idiot")), 1, "you idiot")
    )


def test_repeated_ambiguous_clause_does_not_increase_score(spark):
    documents_df = make_documents_df(
        spark, enumerate(["Take out the trash.", "Take out the trash. " * 9])
    )
    (single_score,), (repeated_score,) = collect_sorted_rows(
        with_toxicity(documents_df), "toxicity.score"
    )
    assert 0 < single_score == repeated_score < TOXIC_FROM


def test_only_low_confidence_learned_terms_are_downweighted_in_long_text():
    scorer = ClauseScorer(
        SEED_LEXICON | {"zorbl": 0.5, "quazz": 1.0}, long_text_chars=100
    )

    def score_clauses(text_length):
        return [
            probability
            for probability, _ in scorer.matched_clauses(
                "Zorbl. Quazz. Idiot.".ljust(text_length)
            )
        ]

    assert score_clauses(20) == score_clauses(100) == pytest.approx([0.5, 0.9, 0.6])
    assert score_clauses(400) == pytest.approx([0.2, 0.9, 0.6])


def test_learned_insults_in_long_text_score_as_toxic_unless_sparse(spark):
    # The insult and the texts are synthetic.
    insults = [f"Zorbl {number}. " for number in range(200)]
    filler = "A calm day. " * 42
    short_text = filler.join(insults[:3])
    dense_text = filler.join(insults)
    clustered_text = short_text + filler * 200
    sparse_text = (filler * 100).join(insults[:3])
    assert min(map(len, [dense_text, clustered_text, sparse_text])) > 100_000
    documents_df = make_documents_df(
        spark,
        enumerate(
            [short_text, dense_text, clustered_text, short_text * 100, sparse_text]
        ),
    )
    scored_rows = collect_sorted_rows(
        with_toxicity(documents_df, SEED_LEXICON | {"zorbl": 0.25}),
        "doc_id",
        "toxicity.score",
    )
    *toxic_scores, sparse_score = [probability for _, probability in scored_rows]
    assert toxic_scores == pytest.approx([1 - 0.75**3] * 4)
    assert 0 < sparse_score < TOXIC_FROM


def test_lexicon_learns_stems_and_ignores_incidental_words(spark):
    toxic_texts = [f"zorbl{suffix}" for suffix in "abcdefghijklmnopé"] + [
        "zorblax by",
        "zorbly by",
        "once",
        "once",
        None,
    ]
    clean_texts = ["the clown again", "a clown", "a day"]
    labels_df = create_df(
        spark,
        [*enumerate([1] * 22 + [0] * 3), (0, 1), (None, 1), (7, None)],
        "doc_id bigint, toxic int",
    )
    lexicon = learn_lexicon(
        make_documents_df(spark, enumerate(toxic_texts + clean_texts)),
        labels_df,
        start={"clown": 0.5},
    )
    assert {term for term, probability in lexicon.items() if probability > 0.5} == {
        "zorbl-",
        "zorb-",
    }
    assert lexicon["clown"] == pytest.approx(1 / 3) and not {
        "by",
        "once",
        "again",
    } & set(lexicon)


def test_empty_input_returns_seed_lexicon_and_no_rows(spark):
    lexicon = learn_lexicon(
        make_documents_df(spark, []), create_df(spark, [], "doc_id bigint, toxic int")
    )
    assert lexicon == pytest.approx(SEED_LEXICON)
    assert with_toxicity(make_documents_df(spark, []), lexicon).collect() == []


def test_held_out_precision_and_recall(spark, large_tables):
    labels = dict(read_stored_rows(large_tables, "labels", "doc_id", "toxic"))
    report = toxicity_scores(spark, large_tables).collect()
    assert all(0 <= row.score <= 1 for row in report)
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in report
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    # About 5% of the texts labelled toxic contain no insult, which limits recall.
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.95
