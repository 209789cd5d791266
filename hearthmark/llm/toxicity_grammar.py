"""A grammar of abusive clauses, composed of five small weighted transducers.

A lexicon maps words to symbols. The *insult* transducer weights insults, *threat* distinguishes threats from other uses
of violent verbs, *target* checks whether either is aimed at someone, and *negation* and *reported speech* down-weight
negated or quoted matches. A clause's score is the weight of its highest-weighted match.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthmark.llm.transducers import Arc, Transducer
from hearthmark.llm.words import Words

# Built-in words for each symbol, in English, German, French and Spanish. Additional insults are learned from labels.
WORDS = {
    "insult": """asshole bastard bitch clown cretin disgusting dumb dumbass idiot idiots imbecile jerk loser losers
        moron morons pathetic scum scumbag stupid trash vermin worthless
        abschaum arschloch dummkopf trottel versager abruti connard crétin imbécile salaud
        cabrón estúpido gilipollas idiota imbécil""",
    "harm": """choke hurt kill murder punch rape shoot stab strangle
        erschießen töten umbringen égorger frapper tuer apuñalar matar""",
    "doom": "die rot sterben verrecken crever morir",
    "intent": "deserve deserves going gonna hope must shall should will solltest werde devrais vais deberías voy",
    "target": "you your yourself yourselves dich dir du euch te toi tu vous eres tú usted",
    "writer": "i we ich wir je nous nosotros yo",
    "negation": "never no nobody not kein keine nicht niemals jamais ne pas nunca",
    "report": """according called claimed claims quoted reported said says shouted told wrote
        nannte sagte schrieb disait dit selon dijo escribió según""",
    "quote": '" “ ” „ « »',
    "pause": ", but aber mais pero",
    "stop": ". ! ? ;",
}
SYMBOLS = ("other", *WORDS, "threat", "abuse", "hedged")
STEM_LENGTHS = (4, 5, 6, 7)

_CLAUSE_PUNCTUATION = '.!?;,"“”„«»'
# Digits substituted for similar-looking letters to evade word lists.
_LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}


def _insult_transition(seen: bool, symbol: str) -> Arc:
    """Double the weight of every insult after the first in a clause, since repetition suggests intent."""
    return (
        Arc(True, symbol, 2.0 if seen else 1.0)
        if symbol == "insult"
        else Arc(seen, symbol)
    )


def _threat_transition(scope: int, symbol: str) -> Arc:
    """Relabel ``harm`` or ``doom`` as ``threat`` within three words after an ``intent`` symbol."""
    is_threat = scope and symbol in ("harm", "doom")
    return Arc(
        3 if symbol == "intent" else max(scope - 1, 0),
        "threat" if is_threat else symbol,
    )


def _target_transition(state: tuple[int, float, int], symbol: str) -> Arc:
    """Double the weight of a targeted insult, and count harm and threats only when they have a target.

    The target may be up to four words before the match or up to two words after it, depending on the symbol.
    """
    target_scope, pending_weight, lookahead = state
    if symbol == "target":
        return (
            Arc((4, 0.0, 0), "abuse", pending_weight)
            if lookahead
            else Arc((4, 0.0, 0), symbol)
        )
    next_scope = max(target_scope - 1, 0)
    if symbol == "insult":
        return Arc((next_scope, 2.0, 1), "abuse", 2.0 if target_scope else 1.0)
    if symbol == "threat":
        return (
            Arc((next_scope, 0.0, 0), "abuse", 3.0)
            if target_scope
            else Arc((next_scope, 3.0, 2), symbol)
        )
    if symbol == "harm":
        return Arc((next_scope, 1.0, 1), symbol)
    return Arc(
        (
            (next_scope, pending_weight, lookahead - 1)
            if lookahead > 1
            else (next_scope, 0.0, 0)
        ),
        symbol,
    )


def _negation_transition(scope: int, symbol: str) -> Arc:
    """Down-weight negated abuse. The negation scope ends after five words, at a pause or at a second negation."""
    if symbol in ("negation", "pause"):
        return Arc(5 if symbol == "negation" and not scope else 0, symbol)
    return (
        Arc(scope - 1, "hedged", 0.1)
        if symbol == "abuse" and scope
        else Arc(max(scope - 1, 0), symbol)
    )


def _reported_speech_transition(voice: str, symbol: str) -> Arc:
    """Down-weight abuse inside quotation marks, or after a reporting verb without a first-person subject."""
    if symbol == "quote":
        return Arc("own" if voice == "quoted" else "quoted", symbol)
    if voice in ("own", "writer"):
        starts_report = symbol == "report" and voice == "own"
        return Arc(
            "reported" if starts_report else "writer" if symbol == "writer" else "own",
            symbol,
        )
    if symbol == "pause" and voice == "reported":
        return Arc("own", symbol)
    return (
        Arc(voice, "hedged", 0.2)
        if symbol in ("abuse", "hedged")
        else Arc(voice, symbol)
    )


@cache
def grammar() -> Transducer:
    stages = (
        (False, _insult_transition),
        (0, _threat_transition),
        ((0, 0.0, 0), _target_transition),
        (0, _negation_transition),
        ("own", _reported_speech_transition),
    )
    return reduce(
        Transducer.then, (Transducer.explore(SYMBOLS, *stage) for stage in stages)
    )


def tokenize_clauses(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase words and clause punctuation, treating a line break as a full stop."""
    raw_tokens = Words.of(pc.replace_substring(texts, "\n", " . "))
    lowercased = pc.utf8_lower(raw_tokens.distinct)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
    normalized = lowercased.filter(has_non_alpha)
    for pattern, replacement in (
        (r"n['’]t\b", " not"),
        (r"['’]ll\b", " will"),
        (rf"[^\pL\pM\pN{_CLAUSE_PUNCTUATION}]+|([{_CLAUSE_PUNCTUATION}])", r" \1 "),
    ):
        normalized = pc.replace_substring_regex(normalized, pattern, replacement)
    words = raw_tokens.split_further(
        pc.ascii_split_whitespace(
            pc.replace_with_mask(lowercased, has_non_alpha, normalized)
        )
    )
    return Words(words.numbers, _normalize_leetspeak(words.distinct))


def _normalize_leetspeak(words: pa.Array) -> pa.Array:
    """Replace digits with letters in words that mix both, such as "1d10t"."""
    is_mixed = pc.invert(pc.or_(pc.utf8_is_alpha(words), pc.utf8_is_numeric(words)))
    normalized = words.filter(is_mixed)
    for digit, letter in _LEETSPEAK_MAP.items():
        normalized = pc.replace_substring(normalized, digit, letter)
    return pc.replace_with_mask(words, is_mixed, normalized)


def expand_terms(words: pa.Array) -> list[pa.Array]:
    """Return the lexicon lookup keys for each word: the word itself and its stems, which end in an asterisk."""
    stems = (
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, length), "*", "")
        for length in STEM_LENGTHS
    )
    length_masks = (
        pc.greater_equal(pc.utf8_length(words), length) for length in STEM_LENGTHS
    )
    return [
        words,
        *(
            pc.if_else(mask, stem, None)
            for mask, stem in zip(length_masks, stems, strict=True)
        ),
    ]


@dataclass(frozen=True)
class Lexicon:
    """The built-in words plus ``learned`` insult words and stems, each with a weight of at most 1."""

    learned: Mapping[str, float] = field(default_factory=dict)

    def read(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol code and weight of each word."""
        terms = pa.array(list(self.learned), pa.string())
        term_weights = np.array([*self.learned.values(), 0.0])
        term_ids = [
            pc.index_in(candidates, terms).fill_null(-1).to_numpy()
            for candidates in expand_terms(words)
        ]
        weights = term_weights[term_ids].max(axis=0)
        codes = np.where(weights > 0, SYMBOLS.index("insult"), 0).astype(np.uint8)
        for symbol, builtin_words in WORDS.items():
            match_indices = pc.indices_nonzero(
                pc.is_in(words, pa.array(builtin_words.split()))
            )
            codes[match_indices], weights[match_indices] = SYMBOLS.index(symbol), 1.0
        return codes, weights


def score_clauses(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return the total abusive clause score, total hedged clause score and word count of each text."""
    words = tokenize_clauses(texts)
    word_ids = words.numbers.values
    offsets = words.numbers.offsets
    vocab_codes, vocab_weights = lexicon.read(words.distinct)
    codes = vocab_codes[word_ids]
    boundaries = np.union1d(offsets, np.flatnonzero(codes == SYMBOLS.index("stop")))
    # Every match contains one of these symbols, so the transducer can skip all other clauses.
    triggers = np.flatnonzero(
        np.isin(
            codes, [SYMBOLS.index(symbol) for symbol in ("insult", "harm", "intent")]
        )
    )
    clause_indices = np.unique(np.searchsorted(boundaries, triggers, "right"))
    starts = boundaries[clause_indices - 1]
    ends = boundaries[clause_indices]

    totals = np.column_stack([np.zeros((len(texts), 2)), words.numbers.lengths])
    for text_index, start, end in zip(
        np.searchsorted(offsets, starts, "right") - 1, starts, ends, strict=True
    ):
        arcs = list(grammar().run(map(SYMBOLS.__getitem__, codes[start:end].tolist())))
        weights = vocab_weights[word_ids[start:end]] * [arc.weight for arc in arcs]
        for column, output_symbol in enumerate(("abuse", "hedged")):
            totals[text_index, column] += weights[
                [arc.output == output_symbol for arc in arcs]
            ].max(initial=0.0)
    return totals
