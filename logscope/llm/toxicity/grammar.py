"""Grammar of abusive clauses, composed from five small transducers over word classes.

The first two detect insults and threats. The others weight each match for negation and reported
speech, and the whole clause by whether it targets a person.
"""

from collections.abc import Iterator, Sequence
from enum import IntEnum, auto
from functools import cache, reduce

from logscope.llm.toxicity.transducer import Arc, Transducer


class Symbol(IntEnum):
    """Word and punctuation classes, plus the two output symbols emitted for matches."""

    WORD = 0
    SLUR = auto()
    DEGREE = auto()
    INTENT = auto()
    HARM = auto()
    HARM_AFTER_OBJECT = auto()
    HARM_WITH_OBJECT = auto()
    PERSON = auto()
    SPEAKER = auto()
    NEGATOR = auto()
    SAYING = auto()
    QUOTE = auto()
    PAUSE = auto()
    END = auto()
    INSULT = auto()
    THREAT = auto()


MATCH_SYMBOLS = (Symbol.INSULT, Symbol.THREAT)
BREAK_SYMBOLS = (Symbol.PAUSE, Symbol.END)
MAX_WORD_DISTANCE = 4

THREAT_PATTERNS = (
    (Symbol.INTENT, Symbol.HARM, Symbol.PERSON),
    (Symbol.INTENT, Symbol.PERSON, Symbol.HARM, Symbol.PERSON),
    (Symbol.INTENT, Symbol.PERSON, Symbol.HARM_AFTER_OBJECT),
    (Symbol.PERSON, Symbol.INTENT, Symbol.HARM_AFTER_OBJECT),
    (Symbol.INTENT, Symbol.HARM_WITH_OBJECT),
)
THREAT_PREFIXES = {
    pattern[:length] for pattern in THREAT_PATTERNS for length in range(1, len(pattern))
}
THREAT_FINAL_SYMBOLS = [pattern[-1] for pattern in THREAT_PATTERNS]
# A clause can only match if it contains one of these symbols.
CUES = (Symbol.SLUR, Symbol.HARM, Symbol.HARM_AFTER_OBJECT, Symbol.HARM_WITH_OBJECT)

# Default factor values before fitting on labelled examples.
PRIOR_FACTORS = {"stressed": 1.5, "aimed": 2.0, "negated": 0.1, "reported": 0.3}


def _insult_transition(is_stressed: bool, symbol: int) -> Arc:
    """Emit INSULT for the pattern DEGREE? SLUR."""
    if symbol == Symbol.SLUR:
        return Arc(False, Symbol.INSULT, ("stressed",) if is_stressed else ())
    return Arc(symbol == Symbol.DEGREE, symbol)


def _threat_transition(state: tuple[tuple[int, ...], int], symbol: int) -> Arc:
    """Emit THREAT for any of THREAT_PATTERNS, limiting the word distance between its symbols."""
    prefix, words_left = state
    idle = (), 0
    for start in range(len(prefix) + 1):
        candidate = *prefix[start:], symbol
        if candidate in THREAT_PATTERNS:
            return Arc(idle, Symbol.THREAT)
        if candidate in THREAT_PREFIXES:
            return Arc(
                (
                    candidate,
                    (
                        MAX_WORD_DISTANCE - 1
                        if symbol == Symbol.HARM
                        else MAX_WORD_DISTANCE
                    ),
                ),
                symbol,
            )
    return Arc(
        (
            idle
            if symbol in BREAK_SYMBOLS or words_left <= 1
            else (prefix, words_left - 1)
        ),
        symbol,
    )


def _target_transition(has_person: bool, symbol: int) -> Arc:
    """Apply the "aimed" factor at the end of a clause that mentions a person at any position."""
    if symbol == Symbol.END:
        return Arc(False, symbol, ("aimed",) if has_person else ())
    return Arc(has_person or symbol in (Symbol.PERSON, Symbol.THREAT), symbol)


def _negation_transition(words_left: int, symbol: int) -> Arc:
    """Mark matches shortly after a negator as negated. A pause or clause end closes the scope."""
    if symbol == Symbol.NEGATOR:
        return Arc(MAX_WORD_DISTANCE, symbol)
    factors = ("negated",) if words_left and symbol in MATCH_SYMBOLS else ()
    return Arc(
        0 if symbol in BREAK_SYMBOLS else max(words_left - 1, 0), symbol, factors
    )


def _reported_speech_transition(state: tuple[bool, bool, bool], symbol: int) -> Arc:
    """Mark matches inside quotes, or after a reporting verb in the same clause, as reported.

    Quotes can span multiple clauses. First-person verbs ("I said") do not count as reporting.
    """
    follows_speaker, is_reported, is_quoted = state
    if symbol == Symbol.END:
        return Arc((False, False, is_quoted), symbol)
    factors = (
        ("reported",) if (is_reported or is_quoted) and symbol in MATCH_SYMBOLS else ()
    )
    is_reported = is_reported or symbol == Symbol.SAYING and not follows_speaker
    state = symbol == Symbol.SPEAKER, is_reported, is_quoted != (symbol == Symbol.QUOTE)
    return Arc(state, symbol, factors)


CASCADE = (
    Transducer(False, _insult_transition),
    Transducer(((), 0), _threat_transition),
    Transducer(False, _target_transition),
    Transducer(0, _negation_transition),
    Transducer((False, False, False), _reported_speech_transition),
)


@cache
def composed_table() -> list[list[Arc]]:
    """Build the cascade's transition table. Outside quotes, END returns to the start state."""
    return reduce(Transducer.compose, CASCADE).table(Symbol)


def find_weighted_matches(
    symbols: Sequence[int],
) -> Iterator[tuple[int, tuple[str, ...]]]:
    """Yield the position and path factors of each match. Every clause must terminate with END."""
    table, state, clause_matches = composed_table(), 0, []
    for position, symbol in enumerate(symbols):
        state, output, factors = table[state][symbol]
        if output in MATCH_SYMBOLS:
            clause_matches.append((position, factors))
        elif output == Symbol.END:
            yield from (
                (index, match_factors + factors)
                for index, match_factors in clause_matches
            )
            clause_matches = []
