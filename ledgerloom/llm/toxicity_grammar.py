"""A weighted finite-state grammar for abusive clauses, composed from five small transducers.

The transducers operate on word classes rather than words. Each rewrites some symbols for the next and assigns a weight
to each arc; composition multiplies the weights. A clause's score is summed over arcs whose final output is ``ATTACK``.
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import cache, reduce
from typing import NamedTuple, Self


class Symbol(IntEnum):
    """Input word classes, followed by the symbols that the transducers derive from them."""

    WORD = 0
    FILLER = auto()
    INTENSIFIER = auto()
    ABUSE = auto()
    INTENT = auto()
    HARM = auto()
    PERSON = auto()
    OBJECT = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    CLAUSE_END = auto()
    INSULT = auto()
    THREAT = auto()
    ATTACK = auto()


# Scope of a cue, in words. Fillers, such as articles and forms of "be", are not counted.
_CUE_SCOPE = 3
_PILED_ON = 1.5
_TARGETED = 2.0
_THREATENING = 3.0
_NEGATED = 0.1
_REPORTED = 0.2


class Arc(NamedTuple):
    """A transition with its target state, output symbol and weight."""

    target: Hashable
    output: Symbol
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer, stored as arcs indexed by state and symbol. The initial state is 0."""

    arcs: tuple[tuple[Arc, ...], ...]

    @classmethod
    def explore(
        cls, initial_state: Hashable, transition: Callable[[Hashable, Symbol], Arc]
    ) -> Self:
        """Build the transition table for all states reachable from ``initial_state``."""
        states = [initial_state]
        state_ids = {initial_state: 0}
        table = []
        for state in states:
            arcs = [transition(state, symbol) for symbol in Symbol]
            for arc in arcs:
                if state_ids.setdefault(arc.target, len(states)) == len(states):
                    states.append(arc.target)
            table.append(
                tuple(arc._replace(target=state_ids[arc.target]) for arc in arcs)
            )
        return cls(tuple(table))

    def compose(self, other: Self) -> Self:
        """Return a transducer that feeds this transducer's output into ``other``."""

        def transition(states: tuple[int, int], symbol: Symbol) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.target, second.target),
                second.output,
                first.weight * second.weight,
            )

        return self.explore((0, 0), transition)

    def score(self, symbols: Iterable[int], weights: Iterable[float]) -> float:
        """Sum a clause's attack weights, each multiplied by the weight of the word that completes the attack."""
        state, total = 0, 0.0
        for symbol, word_weight in zip(symbols, weights):
            state, output, weight = self.arcs[state][symbol]
            if output is Symbol.ATTACK:
                total += weight * word_weight
        return total


def _update_scope(reach: int, symbol: Symbol, cue: Symbol) -> int:
    if symbol is cue:
        return _CUE_SCOPE
    return (
        reach
        if symbol in (Symbol.FILLER, Symbol.INTENSIFIER, Symbol.INTENT)
        else max(reach - 1, 0)
    )


def _insult_transition(is_primed: bool, symbol: Symbol) -> Arc:
    """Tag an abusive word as an insult, with a higher weight after an intensifier or another abusive word."""
    if symbol is Symbol.ABUSE:
        return Arc(True, Symbol.INSULT, _PILED_ON if is_primed else 1.0)
    return Arc(symbol is Symbol.INTENSIFIER, symbol)


def _threat_transition(reach: int, symbol: Symbol) -> Arc:
    """Tag a harm verb as a threat if it follows an intent word or is a clause-initial imperative."""
    output = Symbol.THREAT if reach and symbol is Symbol.HARM else symbol
    return Arc(_update_scope(reach, symbol, Symbol.INTENT), output)


def _target_transition(state: tuple[int, int, bool], symbol: Symbol) -> Arc:
    """Emit an attack for every insult (weighted higher after a person word) and for threats that target a person.

    A threat's target follows the verb, or is an object pronoun just before it, as in German, French and Spanish.
    """
    person_scope, threat_scope, has_object = state
    object_pending = symbol is Symbol.OBJECT or (
        has_object and symbol in (Symbol.FILLER, Symbol.INTENT, Symbol.NEGATION)
    )
    symbol = Symbol.PERSON if symbol is Symbol.OBJECT else symbol
    next_state = (
        _update_scope(person_scope, symbol, Symbol.PERSON),
        _update_scope(threat_scope, symbol, Symbol.THREAT),
        object_pending,
    )
    if symbol is Symbol.INSULT:
        return Arc(next_state, Symbol.ATTACK, _TARGETED if person_scope else 1.0)
    if (symbol is Symbol.PERSON and threat_scope) or (
        symbol is Symbol.THREAT and has_object
    ):
        return Arc((_CUE_SCOPE, 0, False), Symbol.ATTACK, _THREATENING)
    return Arc(next_state, symbol)


def _negation_transition(is_open: bool, symbol: Symbol) -> Arc:
    """Heavily downweight attacks within a negation's scope, which ends at the next ordinary word."""
    stays_open = symbol is Symbol.NEGATION or (is_open and symbol is not Symbol.WORD)
    return Arc(
        stays_open, symbol, _NEGATED if is_open and symbol is Symbol.ATTACK else 1.0
    )


def _reported_speech_transition(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Downweight attacks after a reporting verb or inside quotation marks."""
    is_reported, is_quoted = state
    next_state = is_reported or symbol is Symbol.REPORT, is_quoted != (
        symbol is Symbol.QUOTE
    )
    return Arc(
        next_state, symbol, _REPORTED if any(state) and symbol is Symbol.ATTACK else 1.0
    )


@cache
def clause_grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported-speech transducers."""
    initial_states = {
        _insult_transition: False,
        _threat_transition: 1,
        _target_transition: (0, 0, False),
        _negation_transition: False,
        _reported_speech_transition: (False, False),
    }
    return reduce(
        Transducer.compose,
        (
            Transducer.explore(state, transition)
            for transition, state in initial_states.items()
        ),
    )


# Closed word classes for English, German, French and Spanish, one line each. Most abusive words are learned from labels.
_WORDS_BY_CLASS = {
    Symbol.FILLER: """a an the is are am was were be to such so
        ein eine einen ist bist sind seid
        un une le la es est êtes sont
        una el eres sois son""",
    Symbol.INTENSIFIER: """very really total complete absolute utter bloody damn
        sehr totaler verdammter
        très vraiment sale
        muy maldito""",
    Symbol.ABUSE: """idiot idiots moron morons imbecile bastard scumbag asshole
        arschloch vollidiot dummkopf
        connard crétin abruti
        idiota imbécil gilipollas""",
    Symbol.INTENT: """will shall gonna going i'll we'll should must
        werde werden sollte
        vais allons
        voy vamos""",
    Symbol.HARM: """kill hurt murder stab shoot strangle hang punch
        töten umbringen erschießen
        tuer frapper
        matar golpear""",
    Symbol.PERSON: """you you're yourself he she him her they them
        du dir
        tu toi
        tú usted ustedes""",
    Symbol.OBJECT: """
        dich euch ihn
        te vous
        te os""",
    Symbol.NEGATION: """not no never nobody don't doesn't isn't aren't wasn't won't wouldn't
        nicht kein keine nie niemals
        pas jamais
        nunca jamás""",
    Symbol.REPORT: """said says wrote writes called calls claimed quoted told shouted
        sagte schrieb nannte
        dit écrit traité
        dijo escribió llamó""",
}
WORD_CLASSES = {
    word: symbol for symbol, words in _WORDS_BY_CLASS.items() for word in words.split()
}
WORD_CLASSES |= dict.fromkeys(".!?;", Symbol.CLAUSE_END) | dict.fromkeys(
    '"“”„«»', Symbol.QUOTE
)
