"""A weighted finite-state grammar for detecting abusive clauses.

A lexicon maps words to symbols. Two transducers detect threats and insults, and three more weight each match by its
context: target, negation and reported speech. All five are composed into a single transducer.
Weights are hazards, which are summed over clauses: a total of ``h`` gives a probability of ``1 − exp(−h)``.
"""

import math
import re
from collections.abc import Iterator, Mapping
from functools import reduce

import ahocorasick

from lienbook.llm.transducers import Arc, Transducer

# The grammar's function words in English, German, French and Spanish, keyed by symbol.
FUNCTION_WORDS = {
    "target": "you your yourself he him she her they them du dich euch tu toi vous usted eres",
    "speaker": "i me myself we ich je yo soy",
    "link": "a an the is are am was were be to 're 'm 's ein eine bist ist un une una es est",
    "intensifier": "so such very really total totally complete absolute utter fucking sehr très muy",
    "intent": "will 'll shall gonna going want should werde vais voy",
    "violence": "kill murder stab shoot strangle lynch hurt töten umbringen tuer matar",
    "negation": "not never no 't nicht kein keine nie pas jamais nunca",
    "report": "said says wrote writes called calls told claimed sagte nannte dit dijo",
}

# Seed insults that need no labelled data, and the probability that one alone makes an unmodified clause abusive.
SEED_INSULTS = (
    "asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron morons scum scumbag stupid "
    "vermin worthless arschloch dummkopf trottel abruti connard crétin salaud estúpido gilipollas idiota imbécil"
).split()
SEED_STRENGTH = 0.5
THREAT_STRENGTH = 0.5

# Hazard multipliers for each clause context.
WITHOUT_INTENT = 0.3
INTENSIFIED = 1.5
TARGETED = 2.5
SELF_DIRECTED = 0.3
NEGATED = 0.05
REPORTED = 0.15

# Trailing wildcard that makes a lexicon entry a prefix match.
STEM_MARK = "*"

_PUNCTUATION = dict.fromkeys(".!?;", "stop") | dict.fromkeys('"“”„«»', "quote")
_TOKEN = re.compile(rf"'(?:t|re|m|s|ll)\b|[^\W\d_]+|[,{''.join(_PUNCTUATION)}]")
_MATCHES = ("insult", "threat")
_ALPHABET = (*FUNCTION_WORDS, "slur", "word", "stop", "quote", *_MATCHES)


def _threat_transition(state: frozenset, symbol: str) -> Arc:
    """Emit a threat for a violence term followed by a target, or preceded by an intent and a target."""
    if symbol == "stop":
        return frozenset(), symbol, 1.0
    if (symbol == "target" and "violence" in state) or (
        symbol == "violence" and "target" in state
    ):
        return frozenset(), "threat", 1.0 if "intent" in state else WITHOUT_INTENT
    if symbol in ("intent", "violence") or (symbol == "target" and "intent" in state):
        return state | {symbol}, symbol, 1.0
    return (
        state if symbol in ("link", "intensifier") else state & {"intent"},
        symbol,
        1.0,
    )


def _insult_transition(intensified: bool, symbol: str) -> Arc:
    """Emit an insult for a lexicon match, with a higher weight after an intensifier."""
    if symbol == "slur":
        return False, "insult", INTENSIFIED if intensified else 1.0
    return symbol == "intensifier" or (intensified and symbol == "link"), symbol, 1.0


def _target_transition(person: str | None, symbol: str) -> Arc:
    """Weight a match by its target, taken to be the last person mentioned in the clause."""
    if symbol in _MATCHES:
        referent = "target" if symbol == "threat" else person
        return (
            referent,
            symbol,
            {"target": TARGETED, "speaker": SELF_DIRECTED, None: 1.0}[referent],
        )
    if symbol in ("target", "speaker"):
        return symbol, symbol, 1.0
    return (
        (
            None
            if symbol == "stop" or (symbol == "word" and person == "speaker")
            else person
        ),
        symbol,
        1.0,
    )


def _negation_transition(negated: bool, symbol: str) -> Arc:
    """Down-weight negated matches. Negation scope spans function words and matches, up to the next ordinary word."""
    weight = NEGATED if negated and symbol in _MATCHES else 1.0
    return (
        symbol == "negation" or (negated and symbol not in ("word", "stop")),
        symbol,
        weight,
    )


def _reported_speech_transition(state: str, symbol: str) -> Arc:
    """Down-weight matches inside quotation marks or between a reporting verb and the end of its clause."""
    if symbol == "quote":
        return "own" if state == "quoted" else "quoted", symbol, 1.0
    if state != "quoted" and symbol in ("report", "stop"):
        return "told" if symbol == "report" else "own", symbol, 1.0
    return state, symbol, REPORTED if state != "own" and symbol in _MATCHES else 1.0


def build_grammar() -> Transducer:
    """Compose the five transducers into one."""
    rules = [
        (frozenset(), _threat_transition),
        (False, _insult_transition),
        (None, _target_transition),
        (False, _negation_transition),
        ("own", _reported_speech_transition),
    ]
    return reduce(
        Transducer.compose,
        [Transducer.from_rule(_ALPHABET, start, rule) for start, rule in rules],
    )


class ClauseScorer:
    """Scores texts with the grammar. ``insults`` maps each insulting word or stem to a strength below 1."""

    def __init__(self, insults: Mapping[str, float]):
        self._grammar = build_grammar()
        self._symbols = _PUNCTUATION | {
            word: kind
            for kind, words in FUNCTION_WORDS.items()
            for word in words.split()
        }
        self._hazards = {
            entry: -math.log1p(-strength) for entry, strength in insults.items()
        }
        self._stem_lengths = sorted(
            {len(entry) - 1 for entry in insults if entry.endswith(STEM_MARK)}
        )
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for entry in [*insults, *FUNCTION_WORDS["violence"].split()]:
            self._triggers.add_word(entry.removesuffix(STEM_MARK))
        self._triggers.make_automaton()

    def score(self, text: str) -> dict:
        """Return the ``score`` and matched ``clauses`` for ``text``, which must already be lowercase."""
        matches = [
            clause
            for start, end in self._lines_to_read(text)
            for clause in self._read(text, start, end)
        ]
        clauses = [
            (start, end, kind, -math.expm1(-hazard))
            for start, end, kind, hazard in matches
        ]
        return {
            "score": 1 - math.exp(-sum(hazard for *_, hazard in matches)),
            "clauses": clauses,
        }

    def _lines_to_read(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans of lines where a word starts with an insult or violence term. No other line can match."""
        line_end = -1
        for last_idx, length in self._triggers.iter(text):
            first_idx = last_idx - length + 1
            if (
                first_idx > line_end
                and not text[max(first_idx - 1, 0) : first_idx].isalpha()
            ):
                line_end = text.find("\n", last_idx) % (len(text) + 1)
                yield text.rfind("\n", 0, first_idx) + 1, line_end

    def _read(
        self, text: str, start: int, end: int
    ) -> Iterator[tuple[int, int, str, float]]:
        """Yield ``(start, end, kind, hazard)`` for each matched clause in a line."""
        tokens = list(_TOKEN.finditer(text[start:end].replace("’", "'") + "."))
        entries = [self._look_up(token[0]) for token in tokens]
        outputs = self._grammar.run(symbol for symbol, _ in entries)
        first_token, kind, hazard = None, None, 0.0
        for token, (_, word_hazard), (symbol, weight) in zip(
            tokens, entries, outputs, strict=True
        ):
            first_token = first_token or token
            if symbol == "threat":
                kind = symbol
                hazard = hazard - weight * math.log1p(-THREAT_STRENGTH)
            elif symbol == "insult":
                kind = kind or symbol
                hazard = hazard + weight * word_hazard
            elif symbol == "stop":
                if kind:
                    yield start + first_token.start(), start + token.start(), kind, hazard
                first_token, kind, hazard = None, None, 0.0

    def _look_up(self, word: str) -> tuple[str, float]:
        if word in self._symbols:
            return self._symbols[word], 0.0
        stems = [
            word[:length] + STEM_MARK
            for length in self._stem_lengths
            if length <= len(word)
        ]
        hazard = max([self._hazards.get(entry, 0.0) for entry in (word, *stems)])
        return "slur" if hazard else "word", hazard
