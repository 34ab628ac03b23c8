r"""Vectorized, regex-free pre-tokenization: split texts into the pieces that byte-level BPE encodes separately.

The pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is classified with two characters of lookahead. Each class defines a transition function of a small
finite automaton. Function composition is associative, so a prefix scan computes the state at every position at once.
The state and class together determine whether a piece starts at that position.
"""

from __future__ import annotations

import sys
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shardlearn.llm.texts import split_bytes

# Contraction suffixes that form a separate piece with the preceding apostrophe.
_SHORT_CONTRACTIONS = (b"s", b"t", b"m", b"d")
_LONG_CONTRACTIONS = (b"re", b"ve", b"ll")
# Arrow treats these four control characters as whitespace, but Unicode does not.
_INFORMATION_SEPARATORS = slice(0x1C, 0x20)


class CharClass(IntEnum):
    """Character class of a code point. The ``LAST_`` classes mark whitespace followed by non-whitespace."""

    OTHER = 0
    LETTER = 1
    NUMBER = 2
    WHITE = 3
    LAST_SPACE = 4
    LAST_WHITE = 5
    SHORT_APOSTROPHE = 6
    LONG_APOSTROPHE = 7


class State(IntEnum):
    """Automaton state, which determines the characters that can extend the current piece."""

    CLOSED = 0
    OTHERS = 1
    LETTERS = 2
    NUMBERS = 3
    WHITE = 4
    AFTER_SPACE = 5
    ONE_MORE = 6
    TWO_MORE = 7


_STATE_OF_NEW_PIECE = {
    CharClass.OTHER: State.OTHERS,
    CharClass.LETTER: State.LETTERS,
    CharClass.NUMBER: State.NUMBERS,
    CharClass.WHITE: State.WHITE,
    CharClass.LAST_SPACE: State.AFTER_SPACE,
    CharClass.LAST_WHITE: State.CLOSED,
    CharClass.SHORT_APOSTROPHE: State.ONE_MORE,
    CharClass.LONG_APOSTROPHE: State.TWO_MORE,
}


class _Automaton(NamedTuple):
    """Lookup tables. A symbol is a character class, offset by ``len(CharClass)`` at a text's first code point."""

    function_of_symbol: np.ndarray
    composed: np.ndarray
    state_after: np.ndarray
    begins_piece: np.ndarray


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each piece in concatenated UTF-8 texts delimited by ``bounds``."""
    is_char_start = np.append(data & 0xC0 != 0x80, False)
    is_char_start[bounds] = True
    offsets = np.flatnonzero(is_char_start[:-1])
    is_text_start = np.zeros(len(offsets) + 2, bool)
    is_text_start[np.searchsorted(offsets, bounds)] = True
    symbols = _classify_chars(data, offsets, is_text_start) + is_text_start[
        :-2
    ] * np.uint8(len(CharClass))

    automaton = _build_automaton()
    prefixes = _scan(automaton.function_of_symbol.take(symbols), automaton.composed)
    states_before = np.roll(automaton.state_after.take(prefixes), 1)
    return offsets.compress(_look_up(automaton.begins_piece, states_before, symbols))


def _classify_chars(
    data: np.ndarray, offsets: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    lead_bytes = data.take(offsets)
    classes = _build_char_class_table().take(lead_bytes)
    multibyte = np.flatnonzero(lead_bytes >= 0x80)
    classes[multibyte] = _build_char_class_table().take(
        _decode_code_points(data, offsets[multibyte]), mode="clip"
    )

    is_whitespace = classes == np.uint8(CharClass.WHITE)
    last_whitespace = np.flatnonzero(
        is_whitespace & ~np.roll(is_whitespace, -1) & ~is_text_start[1:-1]
    )
    classes[last_whitespace] = np.where(
        lead_bytes[last_whitespace] == ord(" "),
        CharClass.LAST_SPACE,
        CharClass.LAST_WHITE,
    )

    apostrophes = np.flatnonzero(lead_bytes == ord("'"))
    for suffixes, char_class in (
        (_SHORT_CONTRACTIONS, CharClass.SHORT_APOSTROPHE),
        (_LONG_CONTRACTIONS, CharClass.LONG_APOSTROPHE),
    ):
        lookahead_indices = apostrophes[:, np.newaxis] + 1 + np.arange(len(suffixes[0]))
        lookahead_bytes = np.where(
            is_text_start[lookahead_indices],
            0,
            lead_bytes.take(lookahead_indices, mode="clip"),
        )
        classes[
            apostrophes[
                np.isin(lookahead_bytes.view(f"S{len(suffixes[0])}").ravel(), suffixes)
            ]
        ] = char_class
    return classes


def _decode_code_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the 2- to 4-byte UTF-8 sequences that start at ``offsets``."""
    lead_bytes = data[offsets].astype(np.int32)
    n_continuation_bytes = 1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x3F >> n_continuation_bytes)
    for i in (1, 2, 3):
        code_points = np.where(
            i <= n_continuation_bytes,
            code_points << 6 | data.take(offsets + i, mode="clip") & 0x3F,
            code_points,
        )
    return code_points


def _scan(transitions: np.ndarray, composition_table: np.ndarray) -> np.ndarray:
    """Compose every prefix of ``transitions``: combine adjacent pairs, scan them recursively, then fill in the rest."""
    if len(transitions) < 2:
        return transitions
    prefixes = transitions.copy()
    prefixes[1::2] = _scan(
        _look_up(composition_table, transitions[:-1:2], transitions[1::2]),
        composition_table,
    )
    prefixes[2::2] = _look_up(composition_table, prefixes[1:-1:2], transitions[2::2])
    return prefixes


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows * np.intp(table.shape[1]) + columns)


def _step(state: State, symbol: int) -> tuple[State, bool]:
    """Return the next state and whether the symbol starts a new piece."""
    is_text_start = symbol >= len(CharClass)
    char_class = CharClass(symbol % len(CharClass))
    if is_text_start:
        return _STATE_OF_NEW_PIECE[char_class], True
    if state in (State.ONE_MORE, State.TWO_MORE):
        return State.ONE_MORE if state == State.TWO_MORE else State.CLOSED, False
    # Inside a piece, an apostrophe is treated as ordinary punctuation.
    run_state = (
        State.OTHERS
        if char_class in (CharClass.SHORT_APOSTROPHE, CharClass.LONG_APOSTROPHE)
        else _STATE_OF_NEW_PIECE[char_class]
    )
    if state == State.AFTER_SPACE or state == run_state != State.CLOSED:
        return run_state, False
    return _STATE_OF_NEW_PIECE[char_class], True


@cache
def _build_automaton() -> _Automaton:
    symbols = range(2 * len(CharClass))
    symbol_transitions = [
        tuple(_step(state, symbol)[0] for state in State) for symbol in symbols
    ]

    def compose(
        first: tuple[State, ...], second: tuple[State, ...]
    ) -> tuple[State, ...]:
        return tuple(second[state] for state in first)

    # Compute the closure under composition: the list grows during iteration until it covers every symbol sequence.
    transitions = list(dict.fromkeys(symbol_transitions))
    for first in transitions:
        transitions.extend(
            sorted(
                {compose(first, second) for second in symbol_transitions}
                - set(transitions)
            )
        )
    transition_ids = {transition: i for i, transition in enumerate(transitions)}
    return _Automaton(
        np.array(
            [transition_ids[transition] for transition in symbol_transitions], np.uint16
        ),
        np.array(
            [
                [transition_ids[compose(first, second)] for second in transitions]
                for first in transitions
            ],
            np.uint16,
        ),
        np.array([transition[State.CLOSED] for transition in transitions], np.uint8),
        np.array([[_step(state, symbol)[1] for symbol in symbols] for state in State]),
    )


@cache
def _build_char_class_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    encoded = np.frombuffer(
        code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    characters = split_bytes(
        encoded, np.flatnonzero(np.append(encoded & 0xC0 != 0x80, True))
    ).cast(pa.string())
    classes = np.zeros(len(code_points), np.uint8)
    predicates = {
        CharClass.LETTER: pc.utf8_is_alpha,
        CharClass.NUMBER: pc.utf8_is_numeric,
        CharClass.WHITE: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    classes[_INFORMATION_SEPARATORS] = CharClass.OTHER
    return classes
