"""Weighted insult lexicon for the toxicity grammar: seed terms and lexicon expansion from labelled texts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shardlearn.operators.skew import skew_aware_join, top_k_per_group
from shardlearn.runtime import materialize

# Common English insults, and words that are insults only in some contexts.
INSULTS = (
    "asshole bastard bitch cretin dickhead dimwit douchebag dumbass halfwit idiot idiots imbecile jackass loser "
    "losers lowlife moron morons nitwit scum scumbag"
)
AMBIGUOUS_INSULTS = (
    "brainless clown coward creep disgusting dumb filth fool freak garbage jerk liar pathetic pig stupid trash ugly "
    "useless vermin vile worthless"
)
# A lexicon maps each term to the probability that it is used as an insult. A trailing hyphen marks a stem.
SEED_LEXICON = dict.fromkeys(INSULTS.split(), 0.6) | dict.fromkeys(
    AMBIGUOUS_INSULTS.split(), 0.12
)

STEM_LENGTHS = (4, 5)

# Strength of each term's prior, as a pseudo-count of labelled texts. New terms have a prior probability of 0.
_PRIOR_TEXTS = 4
# Probability that a text is labelled toxic even though it contains no insult.
_LEAK_PROBABILITY = 0.01
_FITTING_STEPS = 2


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    start: Mapping[str, float] = SEED_LEXICON,
    max_examples: int = 30_000,
    terms_per_text: int = 16,
    min_precision: float = 0.6,
    min_probability: float = 0.1,
) -> dict[str, float]:
    """Reweight the seed lexicon ``start`` and add words and stems, in any language, that reach ``min_probability``.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). At most
    ``max_examples`` labels are sampled by id hash. Null ids, labels and texts are ignored, and duplicate texts count
    once. If there are no examples, the result is the seed lexicon.

    A candidate term must occur in at least two toxic texts and have a precision of at least ``min_precision``. To
    bound the size of the training data, weights are fitted on only the ``terms_per_text`` best-supported candidates
    of each toxic example.
    """
    valid_labels = (
        labels.select("doc_id", (F.col("toxic") == 1).alias("toxic"))
        .dropna()
        .distinct()
    )
    sampled_labels = materialize(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(
            max_examples
        )
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        examples.groupBy("text").agg(
            F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
        )
    )

    n_toxic = F.col("n_toxic")
    n_texts = F.col("n_texts")
    is_candidate = (n_toxic >= 2) & (n_toxic >= min_precision * n_texts)
    is_seed = F.col("term").isin(list(start))
    counts = (
        _explode_terms(examples)
        .groupBy("term")
        .agg(F.count_if("toxic").alias("n_toxic"), F.count("*").alias("n_texts"))
    )
    counts = materialize(counts.filter(is_candidate | is_seed))

    candidates = skew_aware_join(
        _explode_terms(examples.filter("toxic")), counts, ["term"], salt_by="doc_id"
    )
    sort_keys = [~is_seed, -n_toxic * n_toxic / n_texts, -F.length("term"), "term"]
    occurrences = (
        top_k_per_group(candidates, ["doc_id"], sort_keys, terms_per_text)
        .select("doc_id", "term", "n_texts")
        .collect()
    )
    doc_freqs = dict.fromkeys(start, 0) | dict(
        counts.filter(is_seed).select("term", "n_texts").collect()
    )
    probs = _fit(
        sorted(occurrences), doc_freqs | {term: n for _, term, n in occurrences}, start
    )
    return {
        term: prob
        for term, prob in probs.items()
        if prob >= min_probability or term in start
    }


def word_to_terms(word: str) -> list[str]:
    """Return the terms that match a lowercase word: the word itself and its stems."""
    return [
        word,
        *[f"{word[:length]}-" for length in STEM_LENGTHS if len(word) >= length],
    ]


def _fit(
    occurrences: Sequence[Row], doc_freqs: Mapping[str, int], start: Mapping[str, float]
) -> dict[str, float]:
    """Fit a noisy-OR model, in which any single term can make a text toxic, by expectation maximisation.

    The terms in a toxic text share responsibility for its label, so a rare word that merely co-occurs with insults
    is down-weighted.
    """
    vocabulary = {term: i for i, term in enumerate(sorted(doc_freqs))}
    term_ids = np.array([vocabulary[row["term"]] for row in occurrences], np.int64)
    _, doc_indices = np.unique(
        [row["doc_id"] for row in occurrences], return_inverse=True
    )
    prior = _PRIOR_TEXTS * np.array([start.get(term, 0.0) for term in vocabulary])
    trials = _PRIOR_TEXTS + np.array([doc_freqs[term] for term in vocabulary])
    probs = (np.bincount(term_ids, minlength=len(vocabulary)) + prior) / trials
    for _ in range(_FITTING_STEPS):
        nontoxic_probs = np.full(len(doc_indices), 1 - _LEAK_PROBABILITY)
        np.multiply.at(nontoxic_probs, doc_indices, 1 - probs[term_ids])
        probs = (
            np.bincount(
                term_ids,
                probs[term_ids] / (1 - nontoxic_probs[doc_indices]),
                len(vocabulary),
            )
            + prior
        ) / trials
    return dict(zip(vocabulary, probs.tolist()))


def _explode_terms(examples: DataFrame) -> DataFrame:
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0))
    terms = F.concat(
        "words", *[_extract_stems("words", length) for length in STEM_LENGTHS]
    )
    return examples.withColumn("words", words).select(
        "doc_id", "toxic", F.explode(terms).alias("term")
    )


def _extract_stems(words_col: str, length: int) -> Column:
    eligible_words = F.filter(words_col, lambda word: F.length(word) >= length)
    return F.array_distinct(
        F.transform(
            eligible_words, lambda word: F.concat(word.substr(1, length), F.lit("-"))
        )
    )
