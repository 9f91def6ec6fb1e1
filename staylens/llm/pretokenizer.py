r"""Pre-tokenize texts into the pieces within which BPE merges apply, without running a regular expression.

The pieces are the matches of the standard byte-level BPE split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character class maps to a state transition function of a finite automaton. Function
composition is associative, so a prefix scan computes the state after every character in a few
dozen array operations. The previous, current and next states determine whether a piece starts.

Letters and numbers are classified by the Unicode version of the executors' Python.
"""

import unicodedata
from itertools import product

import numpy as np

from staylens.distributed.tasks import register_pickle_by_value
from staylens.llm.arrays import Ragged, classify_characters, is_continuation_byte

register_pickle_by_value(__name__)

_CHAR_CLASSES = (
    _SPACE,
    _BLANK,
    _APOSTROPHE,
    _DIGIT,
    _SYMBOL,
    _S_T_M_D,
    _R_V,
    _E,
    _L,
    _LETTER,
) = range(10)
_SPECIAL_CHAR_CLASSES = {
    " ": _SPACE,
    "'": _APOSTROPHE,
    "e": _E,
    "l": _L,
    "r": _R_V,
    "v": _R_V,
} | dict.fromkeys("stmd", _S_T_M_D)

# States describe the input just read. _EDGE marks either text boundary; _QUOTE may start a contraction.
_STATES = (
    _EDGE,
    _IN_SPACE,
    _IN_BLANK,
    _IN_NUMBER,
    _IN_SYMBOLS,
    _IN_WORD,
    _QUOTE,
    _QUOTE_R_V,
    _QUOTE_L,
    _CONTRACTED,
) = range(10)


def find_piece_starts(texts: Ragged) -> np.ndarray:
    """Return the byte offset of every piece. A piece ends where the next starts, and each text starts a new one."""
    is_start = ~is_continuation_byte(texts.items)
    first_bytes = texts.bounds[:-1][texts.lengths > 0]
    is_start[first_bytes] = True
    first_chars = first_bytes - np.searchsorted(np.flatnonzero(~is_start), first_bytes)

    transitions = classify_characters(
        texts.items,
        lambda character: _FUNCTION_OF_CLASS[_classify_character(character)],
    )[is_start]
    transitions[first_chars] = _COMPOSED[transitions[first_chars], _EDGE]
    states = _prefix_scan(transitions)

    prev_states = np.roll(states, 1)
    next_states = np.roll(states, -1)
    prev_states[first_chars] = next_states[first_chars - 1] = _EDGE
    context = (prev_states * np.uint8(len(_STATES)) + states).astype(
        np.uint16
    ) * np.uint16(len(_STATES)) + next_states
    is_start[is_start.copy()] = _STARTS_PIECE.take(context)
    return np.flatnonzero(is_start)


def _prefix_scan(transitions: np.ndarray) -> np.ndarray:
    """Compute an inclusive prefix scan: compose adjacent transitions, scan the pairs, and fill in the rest.

    Each text's first transition is a constant function, so every result is constant and its id equals the state.
    """
    if len(transitions) < 2:
        return transitions
    scanned = transitions.copy()
    scanned[1::2] = _prefix_scan(_compose(transitions[:-1:2], transitions[1::2]))
    scanned[2::2] = _compose(scanned[1:-1:2], transitions[2::2])
    return scanned


def _compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _COMPOSED.take(second.astype(np.uint16) * np.uint16(len(_COMPOSED)) + first)


def _classify_character(character: str) -> int:
    if character in _SPECIAL_CHAR_CLASSES:
        return _SPECIAL_CHAR_CLASSES[character]
    if character in "\t\n\v\f\r\x85":
        return _BLANK
    return {"L": _LETTER, "N": _DIGIT, "Z": _BLANK}.get(
        unicodedata.category(character)[0], _SYMBOL
    )


def _next_state(state: int, char_class: int) -> int:
    if char_class == _APOSTROPHE:
        return _IN_SYMBOLS if state in (_IN_SPACE, _IN_SYMBOLS, _QUOTE) else _QUOTE
    contractions = {
        (_QUOTE, _S_T_M_D): _CONTRACTED,
        (_QUOTE, _R_V): _QUOTE_R_V,
        (_QUOTE, _L): _QUOTE_L,
        (_QUOTE_R_V, _E): _CONTRACTED,
        (_QUOTE_L, _L): _CONTRACTED,
    }
    default = {
        _SPACE: _IN_SPACE,
        _BLANK: _IN_BLANK,
        _DIGIT: _IN_NUMBER,
        _SYMBOL: _IN_SYMBOLS,
    }.get(char_class, _IN_WORD)
    return contractions.get((state, char_class), default)


def _starts_piece(prev_state: int, state: int, next_state: int) -> bool:
    whitespace_states = (_IN_SPACE, _IN_BLANK)
    if state in whitespace_states:
        return prev_state not in whitespace_states or next_state not in (
            *whitespace_states,
            _EDGE,
        )
    if prev_state == _IN_SPACE or state == _CONTRACTED:
        return False
    if state in (_QUOTE_R_V, _QUOTE_L):
        return next_state != _CONTRACTED
    continues_from = {
        _IN_WORD: (_IN_WORD, _QUOTE_R_V, _QUOTE_L),
        _IN_NUMBER: (_IN_NUMBER,),
        _IN_SYMBOLS: (_IN_SYMBOLS, _QUOTE),
    }
    return prev_state not in continues_from.get(state, ())


def _build_transition_monoid() -> tuple[list[int], np.ndarray]:
    """Enumerate all transition functions that strings can induce, with the constant functions first.

    Returns the function id of each character class, and the composition table indexed by ``[second, first]``.
    """
    generators = [
        tuple(_next_state(state, char_class) for state in _STATES)
        for char_class in _CHAR_CLASSES
    ]
    functions = list(
        dict.fromkeys([(state,) * len(_STATES) for state in _STATES] + generators)
    )
    for first in functions:
        compositions = dict.fromkeys(
            tuple(second[state] for state in first) for second in generators
        )
        functions += [
            function for function in compositions if function not in functions
        ]
    table = [
        [
            functions.index(tuple(second[state] for state in first))
            for first in functions
        ]
        for second in functions
    ]
    return [functions.index(function) for function in generators], np.array(
        table, np.uint8
    )


_FUNCTION_OF_CLASS, _COMPOSED = _build_transition_monoid()
_STARTS_PIECE = np.array(
    [_starts_piece(*context) for context in product(_STATES, repeat=3)]
)
