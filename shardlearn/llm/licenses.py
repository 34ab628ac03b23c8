"""License detection by sentence matching (German, Manabe and Inoue, 2010), using shuffle-free Spark expressions.

Text is split into sentences, each sentence is normalised and mapped to the id of a known license sentence, and the
resulting id sequence is matched against ordered rules.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    DENIAL_PATTERN,
    GRANT_PATTERN,
    NAMED_LICENSES,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# Maximum number of unknown sentences, such as list numbering, allowed between two sentences of a rule.
MAX_GAP = 2

_UNKNOWN = "?"
# Sentences in notices wrap across lines and comment markers, so a line break only ends a sentence if the next line
# has no words or starts with a word that usually opens a notice.
_SENTENCE_END = (
    r"[.!?](?<!\b[vV]\.)[\"')]*\s|:(?=\r?\n)|"
    r"\n(?=[^\p{L}\p{N}\n]*+(?:\n|©|Copyright\b|Licen[sc]ed\b|Permission\b|Released\b|SPDX-|This\b))"
)
# A prefix such as "(c) 2020" only contains a keyword after normalisation, so the keyword prefilter would miss it.
_COPYRIGHT_MARK = r"^[^\p{L}\p{N}+]*+[cC][^\p{L}\p{N}+]++[0-9]"


def with_licenses(
    documents: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    text_col: str = "text",
    output: str = "licensing",
) -> DataFrame:
    """Add a struct column with the detected ``licenses``, in rule order, and their most restrictive ``category``.

    The ``sentences`` field lists known sentence ids in text order, which exposes notices that match no full rule.
    Passing mentions and negated grants are ignored, as is "All rights reserved" directly before a grant. Custom
    sentence patterns need a prefilter keyword in ``cues``; see ``LICENSE_KEYWORDS``.

    Text is never truncated. Text with no license, including null or empty text, yields empty lists and the
    category ``unknown``. Only the text column is read, so duplicate rows get the same result. The struct replaces
    any existing column of the same name.
    """

    def classify_sentence(sentence: Column) -> Column:
        has_keyword = _let(
            F.lower(sentence),
            lambda lowered: reduce(operator.or_, map(lowered.contains, cues)),
        )
        known_ids = _let(
            _normalise(sentence),
            lambda normalised: _match_sentence_ids(normalised, sentence_patterns),
        )
        return F.coalesce(
            F.when(has_keyword | sentence.rlike(_COPYRIGHT_MARK), known_ids),
            F.lit(_UNKNOWN),
        )

    def build_summary(id_sequence: Column) -> Column:
        known_ids = F.regexp_extract_all(id_sequence, F.lit(f"[^ {_UNKNOWN}]+"), 0)
        matches = F.when(
            id_sequence.rlike(f"[^ {_UNKNOWN}]"), _match_rules(id_sequence, rules)
        ).otherwise(F.array())
        return _let(matches, _summarise_licenses).withField("sentences", known_ids)

    sentence_ids = F.transform(
        F.split(F.coalesce(text_col, F.lit("")), _SENTENCE_END), classify_sentence
    )
    return documents.withColumn(
        output,
        _let(F.concat(F.lit(" "), F.array_join(sentence_ids, " ")), build_summary),
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once regardless of how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _normalise(sentence: Column) -> Column:
    text = F.replace(
        F.replace(F.lower(sentence), F.lit("licenc"), F.lit("licens")),
        F.lit("©"),
        F.lit("(c)"),
    )
    return F.regexp_replace(
        F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}+]+", " ")),
        "^c (?=[0-9])",
        "copyright ",
    )


def _match_sentence_ids(
    normalised: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the first matching sentence id followed by one id per license granted by name, or null if none match."""

    def matches(pattern: str) -> Column:
        return normalised.rlike(rf"\b(?:{pattern})\b")

    def get_grant_id(name: Column) -> Column:
        cases = [
            F.when(name.rlike(f"^(?:{_strip_lookbehinds(pattern)})$"), f"grants_{spdx}")
            for spdx, _, pattern in NAMED_LICENSES
        ]
        return F.coalesce(*cases)

    names = F.regexp_extract_all(
        normalised,
        F.lit(rf"\b(?:{'|'.join(pattern for _, _, pattern in NAMED_LICENSES)})\b"),
        0,
    )
    grant_ids = F.when(
        matches(GRANT_PATTERN) & ~matches(DENIAL_PATTERN),
        F.array_distinct(F.transform(names, get_grant_id)),
    )
    first_match = F.coalesce(
        *[
            F.when(matches(pattern), sentence_id)
            for sentence_id, pattern in sentence_patterns.items()
        ]
    )
    return _let(
        F.concat_ws(" ", first_match, grant_ids),
        lambda joined: F.when(joined != "", joined),
    )


def _strip_lookbehinds(pattern: str) -> str:
    # An extracted license name has no preceding context, so positive lookbehinds would never match.
    return re.sub(r"\(\?<=[^)]*\)", "", pattern)


def _match_rules(id_sequence: Column, rules: Sequence[LicenseRule]) -> Column:
    gap = f"(?: {re.escape(_UNKNOWN)}){{0,{MAX_GAP}}}"

    def compile_rule(rule: LicenseRule) -> Column:
        pattern = f"(?: rights_reserved{gap})?" + gap.join(
            f" {re.escape(name)}(?![^ ])" for name in rule.sentences
        )
        result = F.struct(
            F.lit(CATEGORIES.index(rule.category)).alias("rank"),
            F.lit(rule.license).alias("license"),
        )
        return F.struct(F.lit(pattern).alias("pattern"), result.alias("found"))

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = F.regexp_replace(state["rest"], rule["pattern"], F.lit(" used"))
        next_state = F.struct(
            remaining.alias("rest"),
            F.array_append(state["found"], rule["found"]).alias("found"),
        )
        return F.when(
            F.regexp_like(state["rest"], rule["pattern"]), next_state
        ).otherwise(state)

    empty_matches = F.array().cast("array<struct<rank int, license string>>")
    initial_state = F.struct(id_sequence.alias("rest"), empty_matches.alias("found"))
    typed_state = initial_state.cast(
        "struct<rest string, found array<struct<rank int, license string>>>"
    )
    return F.aggregate(F.array(*map(compile_rule, rules)), typed_state, apply_rule)[
        "found"
    ]


def _summarise_licenses(found: Column) -> Column:
    category = F.coalesce(
        F.get(F.lit(list(CATEGORIES)), F.array_min(found["rank"])), F.lit("unknown")
    )
    return F.struct(
        F.array_distinct(found["license"]).alias("licenses"), category.alias("category")
    )
