"""A weighted finite-state grammar for detecting toxic clauses.

A lexicon maps tokens to symbols, which are fed to a composition of five transducers. The first
three tag symbols as reported, negated or targeted; the last two detect insults and threats. A path
weight is a sequence of (clause type, amount) findings, and a clause's score is their weighted sum.
For example, "you idiot" scores higher than "what an idiot", which in turn scores higher than
"you are no idiot" or "they called me an idiot".
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from functools import cache, reduce
from operator import itemgetter
from typing import NamedTuple

from siteledger.llm.transducers import Arc, Transducer

#: Default weight of each clause type, used until weights are learned from labels.
CLAUSE_WEIGHTS = {
    "insult": 1.0,
    "aimed insult": 2.0,
    "threat": 4.0,
    "incitement": 4.0,
    "negated": 0.1,
    "reported": 0.3,
}

#: English cue words and punctuation, keyed by symbol kind.
CUES = {
    "speaker": "i we i'm we're i've we've",
    "vow": "i'll we'll i'd imma",
    "anyone": "someone somebody",
    "intent": "will shall gonna going wanna want must",
    "urging": "should go please",
    "wish": "hope wish",
    "target": "you yours you're you'll you've ya him her them",
    "self": "yourself yourselves",
    "possessive": "your",
    "victim": "family wife husband kids children mother father mom dad son daughter dog house home"
    " face head skull throat neck teeth legs arms bones",
    "violence": "kill murder stab strangle choke hurt punch lynch torture hang drown slit rape",
    "violence or giving": "shoot burn",
    "violence or contest": "beat kick smash break",
    "severity": "up senseless unconscious bloody death",
    "death": "die rot",
    "determiner": "a an the some my our this that these those another over",
    "negation": "not no never neither nor hardly isn't aren't wasn't weren't ain't don't doesn't"
    " didn't won't wouldn't can't cannot couldn't shouldn't",
    "report": "said says told wrote writes called calls claimed claims shouted yelled posted"
    " tweeted quoted reported alleged",
    "filler": "to am are have just really already definitely personally fucking",
    "quote": '" “ ” „ « »',
    "pause": "; but however although whereas",
    "stop": ". ! ?",
}

#: Common English insults. They start with a strong prior that labeled data can override.
SEED_INSULTS = (
    "asshole bastard bitch cretin dumbass fool idiot idiots imbecile jerk moron morons scumbag"
    " stupid"
).split()

#: A lexicon entry such as "idio-" is a stem of one of these lengths. It matches longer words with
#: that prefix that have no entry of their own.
STEM_LENGTHS, STEM_MARK = (6, 5, 4, 3), "-"

#: Insult strength is quantized to this many levels to keep the alphabet finite.
_N_GRADES = 8

#: Scope of a negation, in words.
_NEGATION_WINDOW = 4

_VERBS = ("violence", "violence or giving", "violence or contest")

_TOKEN = re.compile(r"\w+(?:['’]\w+)*|[.!?;\n\"“”„«»]")

#: A quote opens a quotation only if it does not directly follow a word and closes on the same line.
_OPENING_QUOTE = re.compile(r"(?<!\w)[\"“„«»][^\n\"“”„«»]*[\"“”«»]")


class Symbol(NamedTuple):
    """A token's grammar category, with the tags added by upstream transducers."""

    kind: str
    strength: float = 0.0
    marks: frozenset[str] = frozenset()

    def marked(self, mark: str, condition: bool) -> "Symbol":
        return self._replace(marks=self.marks | {mark}) if condition else self

    @property
    def ends_clause(self) -> bool:
        return self.kind in ("pause", "stop", "line")

    @property
    def excuse(self) -> str | None:
        """The mitigating tag, if any, indicating that the author does not assert this word."""
        return next(
            (mark for mark in ("negated", "reported") if mark in self.marks), None
        )


class ClauseMatch(NamedTuple):
    """A clause with a positive score. ``start`` and ``stop`` are zero-based code point offsets."""

    start: int
    stop: int
    score: float


class ParsedText(NamedTuple):
    """The parse result for a text: token count, matched clauses and totals per clause type."""

    n_tokens: int
    matches: list[ClauseMatch]
    amounts: dict[str, float]


def _make_finding(clause_type: str, amount: float, mitigation: str | None) -> tuple:
    """Build a finding. If mitigated, count it under that tag, scaled by its default weight."""
    return (
        (
            (mitigation, amount * CLAUSE_WEIGHTS[clause_type])
            if mitigation
            else (clause_type, amount)
        ),
    )


def _mark_reported_speech(state: str, symbol: Symbol) -> Arc:
    """Tag symbols inside quotes or after a reporting verb, unless the speaker is the author."""
    kind = symbol.kind
    is_self_report = state == "restating"
    if state in ("quoted", "self-quoted"):
        state = "own" if kind in ("quote", "opening quote", "line") else state
    elif kind == "opening quote":
        state = "self-quoted" if is_self_report else "quoted"
    elif symbol.ends_clause:
        state = "own"
    elif state in ("own", "after speaker") and kind != "filler":
        report_state = "indirect" if state == "own" else "restating"
        state = {"speaker": "after speaker", "report": report_state}.get(kind, "own")
    return Arc(state, symbol.marked("reported", state in ("quoted", "indirect")))


def _mark_negation(reach: int, symbol: Symbol) -> Arc:
    """Tag symbols within the negation window. A second negation cancels the first."""
    if symbol.kind == "negation":
        return Arc(0 if reach else _NEGATION_WINDOW, symbol)
    ends_scope = symbol.ends_clause or symbol.kind in ("target", "vow")
    return Arc(
        0 if ends_scope else max(reach - 1, 0), symbol.marked("negated", reach > 0)
    )


def _mark_target(seen: bool, symbol: Symbol) -> Arc:
    """Tag the final symbol of a clause that targets a person."""
    if symbol.ends_clause:
        return Arc(False, symbol.marked("aimed", seen))
    return Arc(seen or symbol.kind in ("target", "self", "possessive"), symbol)


def _detect_insult(asserted: bool, symbol: Symbol) -> Arc:
    """Detect each insult, and clauses that target someone with a strong, unmitigated one."""
    if symbol.ends_clause:
        is_targeted = asserted and "aimed" in symbol.marks
        return Arc(
            False,
            symbol,
            _make_finding("aimed insult", 1.0, None) if is_targeted else (),
        )
    if not symbol.strength:
        return Arc(asserted, symbol)
    is_explicit = symbol.strength > 0.5 and not symbol.excuse
    return Arc(
        asserted or is_explicit,
        symbol,
        _make_finding("insult", symbol.strength, symbol.excuse),
    )


#: Threat transitions: state -> symbol kind -> next state or detected clause type.
#: "*" matches any other kind. A missing entry or None restarts matching at the current symbol.
_THREAT_TRANSITIONS: dict[str, dict[str, str | None]] = {
    # "I will", "someone should": the author states an intent or calls for an action.
    "after speaker": {
        "intent": "vowed",
        "wish": "wishing",
        "negation": "after speaker",
    },
    "after anyone": {"urging": "vowed", "intent": "vowed"},
    "vowed": {
        **{verb: verb for verb in _VERBS},
        "speaker": None,
        "determiner": None,
        "*": "vowed",
    },
    # "kill you", "break your legs", but not "kill your battery".
    "violence": {"target": "threat", "possessive": "owned"},
    "violence or giving": {"target": "unless given", "possessive": "owned"},
    "violence or contest": {"target": "if severe", "possessive": "owned"},
    "owned": {"victim": "threat", "word": "owned, described", "insult": "owned"},
    "owned, described": {"victim": "threat"},
    # "shoot you", but not "shoot you an email"; "beat you up", but not "beat you at chess".
    "unless given": {"determiner": None, "*": "threat"},
    "if severe": {"severity": "threat"},
    # "go kill yourself", "I hope you die".
    "ordering": dict.fromkeys(_VERBS[:2], "ordered"),
    "urged": {**dict.fromkeys(_VERBS[:2], "ordered"), "death": "incitement"},
    "ordered": {"self": "incitement"},
    "wishing": {"target": "urged", "determiner": "wishing"},
    "none": {},
}

_THREAT_START_STATES = {
    "speaker": "after speaker",
    "vow": "vowed",
    "anyone": "after anyone",
    "urging": "urged",
    "wish": "wishing",
    **dict.fromkeys(("insult", "opening quote", "pause", "stop", "line"), "ordering"),
}


def _detect_threat(state: tuple[str, str | None], symbol: Symbol) -> Arc:
    """Detect threats of violence against a person and incitement to harm."""
    stage, mitigation = state
    if symbol.kind == "filler":
        return Arc(state, symbol)
    transitions = _THREAT_TRANSITIONS[stage]
    restart_state = (_THREAT_START_STATES.get(symbol.kind, "none"), None)
    next_stage = transitions.get(symbol.kind, transitions.get("*"))
    if symbol.kind in (*_VERBS, "death") and stage != "unless given":
        mitigation = symbol.excuse
    if next_stage in CLAUSE_WEIGHTS:
        return Arc(restart_state, symbol, _make_finding(next_stage, 1.0, mitigation))
    return Arc(
        (
            (next_stage, mitigation)
            if next_stage and not symbol.ends_clause
            else restart_state
        ),
        symbol,
    )


TRANSDUCERS = (
    Transducer("own", _mark_reported_speech),
    Transducer(0, _mark_negation),
    Transducer(False, _mark_target),
    Transducer(False, _detect_insult),
    Transducer(("ordering", None), _detect_threat),
)

#: The input alphabet. A symbol's code is its index here; unknown words have code 0.
ALPHABET = (
    *map(Symbol, ("word", "line", "opening quote", *CUES)),
    *(Symbol("insult", grade / _N_GRADES) for grade in range(1, _N_GRADES + 1)),
)

_SYMBOL_CODES = {symbol: code for code, symbol in enumerate(ALPHABET)}
_QUOTE = _SYMBOL_CODES[Symbol("quote")]
_OPENS = _SYMBOL_CODES[Symbol("opening quote")]
_ENDS_CLAUSE = [symbol.ends_clause for symbol in ALPHABET]


@cache
def _build_transition_table() -> list[list[tuple[int, tuple]]]:
    return reduce(Transducer.compose, TRANSDUCERS).tabulate(ALPHABET)


def extract_tokens(text: str) -> list[str]:
    """Tokenize text into lowercase words, clause delimiters and quotation marks."""
    return _TOKEN.findall(_folded(text))


def get_lexicon_keys(word: str) -> list[str]:
    """Return a word's lexicon lookup keys: the word itself, then its stems, longest first."""
    return [
        word,
        *(word[:length] + STEM_MARK for length in STEM_LENGTHS if length < len(word)),
    ]


class ClauseGrammar:
    """Table-driven matcher for `TRANSDUCERS`. ``insults`` maps words to strengths of up to 1."""

    def __init__(
        self,
        insults: Mapping[str, float],
        weights: Mapping[str, float] = CLAUSE_WEIGHTS,
        cues: Mapping[str, str] = CUES,
    ):
        symbols = {
            word: Symbol("insult", grade / _N_GRADES)
            for word, strength in insults.items()
            if (grade := round(strength * _N_GRADES))
        }
        symbols |= {
            word: Symbol(kind) for kind, words in cues.items() for word in words.split()
        }
        symbols["\n"] = Symbol("line")
        self._table = _build_transition_table()
        self._weights = dict(weights)
        self._codes = {word: _SYMBOL_CODES[symbol] for word, symbol in symbols.items()}
        self._weighty = {
            w for w in symbols if symbols[w].kind in ("insult", "death", *_VERBS)
        }
        self._stems = {
            word.removesuffix(STEM_MARK) for word in symbols if word.endswith(STEM_MARK)
        }
        self._stem_cuts = [
            itemgetter(slice(length)) for length in set(map(len, self._stems))
        ]

    def read(self, text: str) -> ParsedText:
        """Parse a text and score its clauses."""
        tokens = extract_tokens(text)
        words = set(tokens)
        parsed = ParsedText(len(tokens), [], dict.fromkeys(CLAUSE_WEIGHTS, 0.0))
        stem_matches = self._inflected(words)
        # Skip texts without a trigger word, since they cannot produce a finding.
        if stem_matches or not self._weighty.isdisjoint(words):
            self._run(self._coded(text, stem_matches), parsed)
        return parsed

    def symbols(self, text: str) -> list[Symbol]:
        """Return the transducer's input symbols for a text, to help debug its score."""
        encoded_tokens = self._coded(text, self._inflected(set(extract_tokens(text))))
        return [ALPHABET[code] for _, code in encoded_tokens]

    def _inflected(self, words: set[str]) -> dict[str, int]:
        """Map each word that starts with a stem to the code of its most specific lexicon entry."""
        prefix_getters = [
            get_prefix
            for get_prefix in self._stem_cuts
            if not self._stems.isdisjoint(map(get_prefix, words))
        ]
        return {
            word: next(filter(None, map(self._codes.get, get_lexicon_keys(word))), 0)
            for get_prefix in prefix_getters
            for word in words
            if get_prefix(word) in self._stems
        }

    def _coded(
        self, text: str, stem_matches: Mapping[str, int]
    ) -> Iterator[tuple[int, int]]:
        text = _folded(text) + "\n"
        for token in _TOKEN.finditer(text):
            offset = token.start()
            code = self._codes.get(token[0]) or stem_matches.get(token[0], 0)
            yield offset, (
                _OPENS
                if code == _QUOTE and _OPENING_QUOTE.match(text, offset)
                else code
            )

    def _run(
        self, encoded_tokens: Iterable[tuple[int, int]], parsed: ParsedText
    ) -> None:
        state, start, score = 0, None, 0.0
        for offset, code in encoded_tokens:
            state, findings = self._table[state][code]
            start = offset if start is None else start
            for clause_type, amount in findings:
                parsed.amounts[clause_type] += amount
                score += amount * self._weights[clause_type]
            if _ENDS_CLAUSE[code]:
                if score:
                    parsed.matches.append(ClauseMatch(start, offset, score))
                start, score = None, 0.0


def _folded(text: str) -> str:
    """Normalize case and apostrophes, preserving length (only the dotted capital I would grow)."""
    return text.replace("İ", "i").replace("’", "'").lower()
