"""A weighted finite-state grammar for scoring abusive clauses.

A lexicon maps tokens to symbols, and five transducers process each clause in sequence. The first two
optionally tag an insult or threat as a *hit*. The others weight that hit according to whether it is
targeted, negated, or reported speech. Each accepting path through their composition tags exactly one
hit, so a clause's weight is the sum over its insults and threats, each scored in its own context.
"""

from collections.abc import Iterable, Mapping
from enum import IntEnum
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyline.llm.transducers import Arc, Transducer
from tallyline.llm.words import Words


class Symbol(IntEnum):
    """Token categories used by the grammar."""

    WORD = 0
    INSULT = 1
    VIOLENCE = 2
    INTENT = 3
    TARGET = 4
    NEGATION = 5
    REPORT = 6
    QUOTE = 7
    PAUSE = 8
    END = 9
    HIT = 10


# Built-in vocabulary that requires no training. Entries ending in * are stems.
SEED_WORDS = {
    Symbol.INSULT: """
        asshole* bastard* bitch* clown clowns cretin* disgusting dumb dumbass* fool fools idiot*
        imbecile* jerk jerks loser losers moron* pathetic scum scumbag* stupid trash vermin
        worthless
    """,
    Symbol.VIOLENCE: "beat burn choke destroy hang hurt kill murder punch shoot stab strangle",
    Symbol.INTENT: "go going gonna ll must shall should want will",
    Symbol.TARGET: "he her him she them they u you your yourself yourselves",
    Symbol.NEGATION: "hardly neither never no nobody nor not",
    Symbol.REPORT: "alleged called claimed claims quoted reported said says shouted told wrote",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", : but however yet",
    Symbol.END: ".",
}

# Supported stem lengths, in characters.
STEM_LENGTHS = range(4, 9)

# Maximum number of tokens between two parts of a pattern.
MAX_TRIGGER_DISTANCE = 3

# Context-dependent multipliers applied to a hit's weight.
STATED_INTENT_WEIGHT = 2.0
BARE_VIOLENCE_WEIGHT = 0.25
TARGETED_WEIGHT = 2.0
NEGATED_WEIGHT = 0.05
REPORTED_SPEECH_WEIGHT = 0.1

_IDLE = -1


def build_clause_grammar() -> Transducer:
    """Compose the five transducers into a single clause grammar."""
    return reduce(
        Transducer.compose, [insults(), threats(), targets(), negations(), reports()]
    )


def insults() -> Transducer:
    """Build a transducer that optionally tags one insult as the hit."""

    def transitions(has_hit: bool, symbol: int) -> Iterable[Arc]:
        yield has_hit, symbol, 1.0
        if symbol == Symbol.INSULT and not has_hit:
            yield True, Symbol.HIT, 1.0

    return Transducer.explore(len(Symbol), False, transitions)


def threats() -> Transducer:
    """Build a transducer that optionally tags a violence token as the hit.

    A target must follow immediately. Stated intent increases the weight.
    """

    def transitions(state: int | str, symbol: int) -> Iterable[Arc]:
        if state == "victim":
            if symbol == Symbol.TARGET:
                yield _IDLE, symbol, 1.0
            return
        yield _update_trigger_distance(Symbol.INTENT, state, symbol), symbol, 1.0
        if symbol == Symbol.VIOLENCE:
            yield "victim", Symbol.HIT, (
                BARE_VIOLENCE_WEIGHT if state == _IDLE else STATED_INTENT_WEIGHT
            )

    return Transducer.explore(
        len(Symbol), _IDLE, transitions, lambda state: state != "victim"
    )


def targets() -> Transducer:
    """Build a transducer that accepts exactly one hit and upweights it if it is targeted.

    A hit is targeted if a person is mentioned shortly before or immediately after it.
    """

    def transitions(state: int | str, symbol: int) -> Iterable[Arc]:
        if state in ("unaimed", "done"):
            if symbol != Symbol.HIT:
                yield "done", symbol, (
                    TARGETED_WEIGHT
                    if (state, symbol) == ("unaimed", Symbol.TARGET)
                    else 1
                )
        elif symbol != Symbol.HIT:
            yield _update_trigger_distance(Symbol.TARGET, state, symbol), symbol, 1.0
        else:
            yield (
                ("unaimed", symbol, 1.0)
                if state == _IDLE
                else ("done", symbol, TARGETED_WEIGHT)
            )

    return Transducer.explore(
        len(Symbol), _IDLE, transitions, lambda state: state in ("unaimed", "done")
    )


def negations() -> Transducer:
    """Build a transducer that downweights a hit shortly after a negation."""

    def transitions(distance: int, symbol: int) -> Iterable[Arc]:
        is_negated = symbol == Symbol.HIT and distance != _IDLE
        yield _update_trigger_distance(Symbol.NEGATION, distance, symbol), symbol, (
            NEGATED_WEIGHT if is_negated else 1.0
        )

    return Transducer.explore(len(Symbol), _IDLE, transitions)


def reports() -> Transducer:
    """Build a transducer that downweights a hit in quoted or reported speech.

    Reported speech runs from a reporting verb to the next pause.
    """
    next_states = {
        ("own", Symbol.REPORT): "reported",
        ("own", Symbol.QUOTE): "quoted",
        ("reported", Symbol.QUOTE): "quoted",
        ("reported", Symbol.PAUSE): "own",
        ("quoted", Symbol.QUOTE): "own",
    }

    def transitions(state: str, symbol: int) -> Iterable[Arc]:
        is_reported = symbol == Symbol.HIT and state != "own"
        yield next_states.get((state, symbol), state), symbol, (
            REPORTED_SPEECH_WEIGHT if is_reported else 1.0
        )

    return Transducer.explore(len(Symbol), "own", transitions)


def tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words, quotes and pauses, normalizing clause endings to "."."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), "n['’]t", " not")
    texts = pc.replace_substring_regex(texts, r'[^\pL\pN\pM .!?;\n"“”„«»,:]+', " ")
    texts = pc.replace_substring_regex(texts, r'[.!?;]+["”»]*|\n', " . ")
    return Words.split(pc.replace_substring_regex(texts, '["“”„«»,:]', r" \0 "))


class Lexicon:
    """Maps words to symbols and weights, using the seed words and additional weighted insults."""

    def __init__(self, extra_insults: Mapping[str, float]):
        entries = {
            entry: (Symbol.INSULT, weight) for entry, weight in extra_insults.items()
        }
        for symbol, words in SEED_WORDS.items():
            entries |= dict.fromkeys(words.split(), (symbol, 1.0))
        self._entries = pa.array(list(entries))
        # The last index is reserved for out-of-vocabulary words.
        self._symbols = np.array(
            [*(symbol for symbol, _ in entries.values()), Symbol.WORD], "i1"
        )
        self._weights = np.array([*(weight for _, weight in entries.values()), 0.0])

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and weight, preferring an exact match, then the longest stem."""
        indices = pc.index_in(words, self._entries)
        for length in reversed(STEM_LENGTHS):
            stems = pc.utf8_replace_slice(words, length, 2**31 - 1, "*")
            indices = pc.coalesce(indices, pc.index_in(stems, self._entries))
        indices = indices.fill_null(len(self._entries)).to_numpy()
        return self._symbols[indices], self._weights[indices]


def score_clauses(
    texts: pa.Array, lexicon: Lexicon, grammar: Transducer
) -> dict[str, np.ndarray]:
    """Return each text's clause count, matched clause count, and total and maximum clause weight."""
    tokens = tokenize(texts)
    symbols, token_weights = (
        values[tokens.codes] for values in lexicon.look_up(tokens.distinct)
    )
    clause_offsets = np.unique(
        np.concatenate([tokens.offsets, np.flatnonzero(symbols == Symbol.END) + 1])
    )

    # Skip clauses without an insult or violence token, since they have no accepting path.
    candidate_positions = np.flatnonzero(
        (symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)
    )
    candidate_clauses = np.unique(
        np.searchsorted(clause_offsets, candidate_positions, "right") - 1
    )
    clause_weights = np.array(
        [
            grammar.total_weight(
                symbols[span].tolist(), token_weights[span].tolist(), int(Symbol.HIT)
            )
            for span in map(
                slice,
                clause_offsets[candidate_clauses],
                clause_offsets[candidate_clauses + 1],
            )
        ]
    )

    text_indices = np.searchsorted(tokens.offsets, clause_offsets[:-1], "right") - 1
    is_nonempty = symbols[clause_offsets[:-1]] != Symbol.END
    total_weights = np.zeros(len(texts))
    max_weights = np.zeros(len(texts))
    np.add.at(total_weights, text_indices[candidate_clauses], clause_weights)
    np.maximum.at(max_weights, text_indices[candidate_clauses], clause_weights)
    return {
        "n_clauses": np.bincount(text_indices[is_nonempty], minlength=len(texts)),
        "n_matched": np.bincount(
            text_indices[candidate_clauses[clause_weights > 0]], minlength=len(texts)
        ),
        "total_weight": total_weights,
        "worst_weight": max_weights,
    }


def _update_trigger_distance(trigger: int, distance: int, symbol: int) -> int:
    """Return the number of tokens since `trigger` after consuming `symbol`.

    Reset to `_IDLE` after a pause or when the distance exceeds `MAX_TRIGGER_DISTANCE`.
    """
    if symbol == trigger:
        return 0
    return (
        _IDLE
        if distance in (_IDLE, MAX_TRIGGER_DISTANCE) or symbol == Symbol.PAUSE
        else distance + 1
    )
