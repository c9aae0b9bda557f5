"""A weighted finite-state grammar for detecting abusive clauses.

Five transducers each rewrite a clause's symbols and attach named weights to their matches. The
composed transducer scans a clause in one pass, and its path weight is the sum of the named weights.
An insult therefore scores higher when it targets someone, and lower when it is negated or quoted.
A harm verb scores only when it follows an expression of intent.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from enum import IntEnum
from functools import cache, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np

Symbol = IntEnum(
    "Symbol",
    "WORD INSULT INTENT HARM TARGET NEGATION REPORT QUOTE PAUSE END ATTACK",
    start=0,
)

# Each pattern's contribution to the toxicity log-odds, before training on labeled data.
PRIOR_WEIGHTS = {
    "insult": 3.0,
    "further_insult": 2.0,
    "threat": 3.0,
    "negated": -3.0,
    "reported": -2.0,
    "targeted": 2.0,
}

# The grammar's closed word classes in English, German, French and Spanish, plus punctuation.
_WORDS_BY_SYMBOL = {
    Symbol.INTENT: """will i'll we'll gonna going shall should deserve deserves
        werde werden sollte vais allons voy vamos""",
    Symbol.HARM: """kill killed hurt shoot shot stab strangle murder punch hang destroy
        töten umbringen erschießen verprügeln tuer frapper égorger
        matar matarte golpear apuñalar""",
    Symbol.TARGET: """you your you're yourself u he she they him her them
        du dich dir dein ihr euch tu toi te vous tú usted eres""",
    Symbol.NEGATION: """not no never nobody isn't aren't wasn't weren't don't doesn't didn't won't
        wouldn't nicht kein keine nie niemals pas jamais nunca jamás ni""",
    Symbol.REPORT: """said says wrote writes called claimed shouted yelled quoted
        sagte schrieb nannte dit écrit traité dijo escribió llamó""",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", : but aber sondern mais pero sino",
}
WORD_CLASSES = {
    word: symbol for symbol, words in _WORDS_BY_SYMBOL.items() for word in words.split()
}

_MAX_INTENT_DISTANCE = 4
_MAX_NEGATION_DISTANCE = 3

Arc = tuple[Hashable, Symbol, tuple[str, ...]]
"""A transition's next state, output symbol and weight names."""


class Transducer(NamedTuple):
    """A deterministic transducer that resets to its ``start`` state after every ``END``."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]


def _insult_transition(has_one: bool, symbol: Symbol) -> Arc:
    if symbol == Symbol.INSULT:
        return True, Symbol.ATTACK, ("further_insult" if has_one else "insult",)
    return has_one and symbol != Symbol.END, symbol, ()


def _build_proximity_transducer(
    trigger: Symbol,
    max_distance: int,
    input_symbol: Symbol,
    output_symbol: Symbol,
    weight_name: str,
) -> Transducer:
    """Build a transducer that rewrites ``input_symbol`` to ``output_symbol`` after ``trigger``.

    The match must be within ``max_distance`` words of the trigger, with no pause in between.
    """

    def step(remaining: int, symbol: Symbol) -> Arc:
        if symbol == trigger:
            return max_distance, symbol, ()
        if symbol == input_symbol and remaining:
            return remaining - 1, output_symbol, (weight_name,)
        return (
            0 if symbol in (Symbol.PAUSE, Symbol.END) else max(remaining - 1, 0),
            symbol,
            (),
        )

    return Transducer(0, step)


def _reported_speech_transition(voice: str, symbol: Symbol) -> Arc:
    if symbol == Symbol.ATTACK and voice != "own":
        return voice, Symbol.WORD, ("reported",)
    if symbol == Symbol.QUOTE:
        voice = "own" if voice == "quoted" else "quoted"
    elif symbol == Symbol.END or (symbol == Symbol.PAUSE and voice == "indirect"):
        voice = "own"
    elif symbol == Symbol.REPORT and voice == "own":
        voice = "indirect"
    return voice, symbol, ()


def _target_transition(seen: frozenset, symbol: Symbol) -> Arc:
    required = frozenset({Symbol.TARGET, Symbol.ATTACK})
    if symbol == Symbol.END:
        return frozenset(), symbol, ("targeted",) if seen == required else ()
    return seen | (required & {symbol}), symbol, ()


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` to ``second`` and adding weights."""

    def step(states: tuple[Hashable, Hashable], symbol: Symbol) -> Arc:
        first_state, first_output, first_weights = first.step(states[0], symbol)
        second_state, second_output, second_weights = second.step(
            states[1], first_output
        )
        return (
            (first_state, second_state),
            second_output,
            first_weights + second_weights,
        )

    return Transducer((first.start, second.start), step)


CASCADE = (
    Transducer(False, _insult_transition),
    _build_proximity_transducer(
        Symbol.INTENT, _MAX_INTENT_DISTANCE, Symbol.HARM, Symbol.ATTACK, "threat"
    ),
    _build_proximity_transducer(
        Symbol.NEGATION, _MAX_NEGATION_DISTANCE, Symbol.ATTACK, Symbol.WORD, "negated"
    ),
    Transducer("own", _reported_speech_transition),
    Transducer(frozenset(), _target_transition),
)


@cache
def _build_transition_tables() -> tuple[list[list[int]], np.ndarray]:
    """Build the grammar's next-state and weight-count tables, by reachable state and symbol."""
    grammar = reduce(compose, CASCADE)
    states = [grammar.start]
    state_ids = {grammar.start: 0}
    transitions = []
    weight_counts = []
    for state in states:
        arcs = [grammar.step(state, symbol) for symbol in Symbol]
        for next_state, _, _ in arcs:
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
        transitions.append([state_ids[next_state] for next_state, _, _ in arcs])
        weight_counts.append(
            [[names.count(name) for name in PRIOR_WEIGHTS] for _, _, names in arcs]
        )
    return transitions, np.array(weight_counts, np.int8)


def match_clauses(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run the grammar over a sequence of ``END``-terminated clauses.

    Returns each matched clause's end index and its match count per pattern in ``PRIOR_WEIGHTS``.
    Clauses without an insult or a harm verb cannot match and are skipped.
    """
    transitions, weight_counts = _build_transition_tables()
    is_end = symbols == Symbol.END
    clause_ids = np.cumsum(is_end) - is_end
    is_candidate = np.zeros(is_end.sum(), bool)
    is_candidate[clause_ids[(symbols == Symbol.INSULT) | (symbols == Symbol.HARM)]] = (
        True
    )
    candidate_symbols = symbols[is_candidate[clause_ids]]
    state_path = accumulate(
        candidate_symbols.tolist(),
        lambda state, symbol: transitions[state][symbol],
        initial=0,
    )
    cumulative_counts = np.cumsum(
        weight_counts[np.fromiter(state_path, np.int64)[:-1], candidate_symbols],
        axis=0,
        dtype=np.int32,
    )
    clause_counts = np.diff(
        cumulative_counts[candidate_symbols == Symbol.END], axis=0, prepend=0
    )
    is_matched = clause_counts.any(axis=1)
    return np.flatnonzero(is_end)[is_candidate][is_matched], clause_counts[is_matched]
