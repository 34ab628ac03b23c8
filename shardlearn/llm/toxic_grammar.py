"""Pattern grammar for toxic clauses, built from five composed transducers over token roles.

The first two tag insults and threats as attacks. The next two down-weight attacks that are negated or occur in
reported speech. The last weights the clause by its target and accepts it only if it contains an attack.
"""

from __future__ import annotations

from collections.abc import Iterator
from enum import IntEnum, auto
from functools import cache, reduce

from shardlearn.llm.transducers import Arc, Transducer


class Role(IntEnum):
    """The role of a word or punctuation mark in a clause. ``ATTACK`` is only emitted by the grammar itself."""

    WORD = auto()
    INSULT = auto()
    INTENSIFIER = auto()
    VIOLENCE = auto()
    INTENT = auto()
    SPEAKER = auto()
    OTHERS = auto()
    LISTENER = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    ATTACK = auto()


# English function words, verbs and punctuation for each role. Insults come from a weighted lexicon instead.
ROLE_WORDS = {
    Role.INTENSIFIER: "absolute bloody complete completely damn fucking really such total totally utter utterly",
    Role.VIOLENCE: "beat burn choke destroy hang hurt kill lynch murder punch rape shoot stab strangle torture",
    Role.INTENT: "going gonna let must shall should wanna want will",
    Role.SPEAKER: "i me myself",
    Role.OTHERS: "he her him his people she their them they",
    Role.LISTENER: "you your yours yourself yourselves",
    Role.NEGATION: "cannot hardly neither never nobody nor not",
    Role.REPORT: "alleged called claimed claims quoted reported said says shouted told tweeted wrote yelled",
    Role.QUOTE: '" “ ” « »',
    Role.PAUSE: ", : although because but however yet",
}

# Each pattern's contribution to the log-odds that a clause is toxic.
INTENSIFIER_WEIGHT = 0.7
THREAT_WEIGHT = -1.5
THREAT_WITH_INTENT_WEIGHT = 1.5
NEGATION_WEIGHT = -7.0
REPORTED_SPEECH_WEIGHT = -6.0
TARGET_WEIGHTS = {None: 0.0, Role.SPEAKER: -1.5, Role.OTHERS: 0.7, Role.LISTENER: 1.5}

# Number of following tokens that a negation or intent word applies to.
SCOPE = 4


@cache
def clause_grammar() -> Transducer:
    """Build the composed grammar. Its best path weight over a clause's readings is the log-odds of toxicity."""
    return reduce(
        Transducer.compose,
        [
            Transducer.from_rules(Role, False, _insult_arcs),
            Transducer.from_rules(
                Role, (0, False), _threat_arcs, lambda state: None if state[1] else 0.0
            ),
            Transducer.from_rules(Role, 0, _negation_arcs),
            Transducer.from_rules(Role, (False, False), _reported_speech_arcs),
            Transducer.from_rules(
                Role,
                (None, False),
                _target_arcs,
                lambda state: TARGET_WEIGHTS[state[0]] if state[1] else None,
            ),
        ],
    )


def _insult_arcs(intensified: bool, role: Role) -> Iterator[Arc]:
    if role == Role.INSULT:
        yield Role.ATTACK, INTENSIFIER_WEIGHT * intensified, False
    else:
        yield role, 0.0, role == Role.INTENSIFIER


def _threat_arcs(state: tuple[int, bool], role: Role) -> Iterator[Arc]:
    """Tag a violent verb as a threat only if a person follows it: "kill you", but not "kill the process"."""
    intent_scope, expects_target = state
    if expects_target and role not in (Role.LISTENER, Role.OTHERS):
        return
    if role == Role.VIOLENCE:
        yield Role.ATTACK, (
            THREAT_WITH_INTENT_WEIGHT if intent_scope else THREAT_WEIGHT
        ), (0, True)
    yield role, 0.0, (SCOPE if role == Role.INTENT else max(0, intent_scope - 1), False)


def _negation_arcs(scope: int, role: Role) -> Iterator[Arc]:
    next_scope = {Role.NEGATION: SCOPE, Role.PAUSE: 0}.get(role, max(0, scope - 1))
    yield role, NEGATION_WEIGHT if scope and role == Role.ATTACK else 0.0, next_scope


def _reported_speech_arcs(state: tuple[bool, bool], role: Role) -> Iterator[Arc]:
    in_quotes, after_reporting_verb = state
    next_state = in_quotes != (role == Role.QUOTE), role == Role.REPORT or (
        after_reporting_verb and role != Role.PAUSE
    )
    yield role, (
        REPORTED_SPEECH_WEIGHT if any(state) and role == Role.ATTACK else 0.0
    ), next_state


def _target_arcs(state: tuple[Role | None, bool], role: Role) -> Iterator[Arc]:
    target, has_attack = state
    if role in TARGET_WEIGHTS and (
        target is None or TARGET_WEIGHTS[role] > TARGET_WEIGHTS[target]
    ):
        target = role
    yield role, 0.0, (target, has_attack or role == Role.ATTACK)
