"""Toxicity scoring based on clauses matched by a weighted pattern grammar. Requires no shuffle."""

from __future__ import annotations

import heapq
import math
import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from shardlearn.llm.texts import Columns, measure_texts
from shardlearn.llm.toxic_grammar import ROLE_WORDS, Role, clause_grammar
from shardlearn.llm.toxic_lexicon import SEED_LEXICON, word_to_terms
from shardlearn.llm.transducers import Readings

# Score only the most toxic distinct clauses, so that length and repetition do not inflate the score.
TOP_K_CLAUSES = 3
# Texts longer than this may contain a rare term by coincidence.
LONG_TEXT_CHARS = 4000

# Cap each word's odds at 9 to 1 so that negation and quotation can always outweigh it.
_MAX_LOG_ODDS = math.log(9)
_CLAUSE_END = re.compile(r"[.!?;\n]+")
_TOKEN = re.compile(r'[^\W\d_]+|["“”«»,:]')
_CONTRACTIONS = {"’": "'", "won't": "will not", "n't": " not", "'ll": " will"}
_PLAIN_WORD = ((Role.WORD, 0.0),)


def with_toxicity(
    documents: DataFrame,
    lexicon: Mapping[str, float] = SEED_LEXICON,
    text_col: str = "text",
    output_col: str = "toxicity",
    long_text_chars: int = LONG_TEXT_CHARS,
) -> DataFrame:
    """Add a struct column with ``score`` (0 to 1), the match count ``n_clauses`` and the lowercased ``worst_clause``.

    The score is the probability that at least one of the three highest-scoring clauses is toxic. Long texts are
    never truncated. Texts with no match, including null and empty ones, score 0 and have a null ``worst_clause``.
    The score depends only on the text, so duplicate rows score the same. An existing ``output_col`` is overwritten.

    Longer texts contain more benign uses of a word, so learned terms are discounted where they are sparse: if a text
    has n times ``long_text_chars`` characters per distinct clause that depends on a learned term, the odds of those
    terms are divided by n. Three such clauses within ``long_text_chars`` are unlikely to be a coincidence and disable
    the discount for the whole text, regardless of its length. Seed lexicon terms are never discounted.
    """
    scorer = ClauseScorer(lexicon, long_text_chars)

    def score_texts(texts: pa.BinaryArray) -> Columns:
        matches = [
            list(scorer.matched_clauses(text.as_py().decode(errors="replace")))
            for text in texts
        ]
        top_clauses = [
            heapq.nlargest(TOP_K_CLAUSES, set(clauses)) for clauses in matches
        ]
        return {
            "score": [
                1.0 - math.prod(1 - prob for prob, _ in clauses)
                for clauses in top_clauses
            ],
            "n_clauses": [len(clauses) for clauses in matches],
            "worst_clause": [
                clauses[0][1] if clauses else None for clauses in top_clauses
            ],
        }

    schema = "score double, n_clauses bigint, worst_clause string"
    return documents.withColumn(
        output_col, measure_texts(documents.sparkSession, text_col, score_texts, schema)
    )


class ClauseScorer:
    """Scores the clauses of a text with the pattern grammar, treating lexicon terms as insults."""

    def __init__(
        self, lexicon: Mapping[str, float], long_text_chars: int = LONG_TEXT_CHARS
    ) -> None:
        self._long_text_chars = long_text_chars
        self._log_odds = {
            term: _log_odds(prob) for term, prob in lexicon.items() if prob > 0
        }
        self._roles = {
            word: ((role, 0.0),)
            for role, words in ROLE_WORDS.items()
            for word in words.split()
        }
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in [*self._log_odds, *ROLE_WORDS[Role.VIOLENCE].split()]:
            self._triggers.add_word(term.removesuffix("-"))
        self._triggers.make_automaton()

    def matched_clauses(self, text: str) -> Iterator[tuple[float, str]]:
        """Return a ``(toxicity probability, clause)`` pair for each clause the grammar accepts."""
        candidates = self._triggered_clauses(text.lower())
        probs = {
            clause: self._chance(clause)
            for clause in {clause for _, clause in candidates}
        }
        matches = [
            (start, clause) for start, clause in candidates if probs[clause] is not None
        ]
        n_passages = len(text) / self._long_text_chars
        if n_passages > 1:
            distinct_clauses = {clause for _, clause in matches}
            discountable = {
                clause
                for clause in distinct_clauses
                if self._chance(clause, n_passages) < probs[clause]
            }
            occurrences = [
                (start, clause) for start, clause in matches if clause in discountable
            ]
            if len(discountable) < n_passages and not self._has_dense_passage(
                occurrences
            ):
                probs |= {
                    clause: self._chance(clause, n_passages / len(discountable))
                    for clause in discountable
                }
        return ((probs[clause], clause) for _, clause in matches)

    def _chance(self, clause: str, odds_divisor: float = 1.0) -> float | None:
        for contraction, expansion in _CONTRACTIONS.items():
            clause = clause.replace(contraction, expansion)
        get_readings = partial(self._readings, discount=math.log(odds_divisor))
        log_odds = clause_grammar().best_weight(
            map(get_readings, _TOKEN.findall(clause))
        )
        return None if log_odds is None else 1 / (1 + math.exp(-log_odds))

    def _has_dense_passage(self, occurrences: Sequence[tuple[int, str]]) -> bool:
        window = {}
        for start, clause in occurrences:
            window = {
                other: pos
                for other, pos in window.items()
                if start - pos < self._long_text_chars
            } | {clause: start}
            if len(window) >= TOP_K_CLAUSES:
                return True
        return False

    def _triggered_clauses(self, text: str) -> list[tuple[int, str]]:
        # The grammar only accepts clauses containing an insult or a violent verb, so skip parsing the rest.
        starts = (
            end_index + 1 - length for end_index, length in self._triggers.iter(text)
        )
        hits = [start for start in starts if not text[start - 1 : start].isalpha()]
        if not hits:
            return []
        bounds = [
            0,
            *[delimiter.end() for delimiter in _CLAUSE_END.finditer(text)],
            len(text),
        ]
        clause_indices = sorted({bisect_right(bounds, hit) for hit in hits})
        return [
            (bounds[i - 1], text[bounds[i - 1] : bounds[i]].strip())
            for i in clause_indices
        ]

    def _readings(self, token: str, discount: float) -> Readings:
        base_readings = self._roles.get(token, _PLAIN_WORD)
        terms = [term for term in word_to_terms(token) if term in self._log_odds]
        if not terms:
            return base_readings
        weight = max(
            self._log_odds[term] - (0 if term in SEED_LEXICON else discount)
            for term in terms
        )
        return (*base_readings, (Role.INSULT, min(weight, _MAX_LOG_ODDS)))


def _log_odds(prob: float) -> float:
    return math.log(prob / (1 - prob)) if prob < 1 else math.inf
