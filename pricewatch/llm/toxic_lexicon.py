"""Weighted lexicon matching for text that may use obfuscated spelling."""

import re
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick
import pyarrow as pa

from pricewatch.llm.batches import struct_array
from pricewatch.llm.words import fold_texts, plain_character

# Abusive English terms grouped by weight. A trailing * matches any word with that prefix.
_TERMS_BY_WEIGHT = {
    1.0: "asshole*, bitch*, cunt*, dickhead*, dumbass*, fuck*, motherfuck*, scumbag*, shithead*,"
    " drop dead, go to hell, i will kill you, kill yourself, piece of shit, you should die",
    0.8: "bastard*, cretin*, douchebag*, idiot*, imbecile*, jackass, moron*, scum, slut*, twat*,"
    " wanker*, whore*, i hate you, nobody likes you, screw you, waste of space",
    0.5: "bullshit, dumb, jerk, loser, losers, pathetic, shit, shitty, stupid, worthless, shut up",
    0.3: "clown, crap, disgusting, freak, garbage, trash, ugly",
}
SEED_TERMS = {
    term.strip(): weight
    for weight, terms in _TERMS_BY_WEIGHT.items()
    for term in terms.split(",")
}

# Allowlist of benign phrases. Terms matched inside them are ignored.
EXCEPTION_PHRASES = (
    "bastard file",
    "bastard sword",
    "circus clown",
    "clown fish",
    "cretinism",
    "dumb terminal*",
    "dumb waiter*",
    "freak accident*",
    "freak wave*",
    "garbage bag*",
    "garbage can*",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "idiotyp*",
    "jerk chicken",
    "knee jerk",
    "moroni",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can*",
    "trash folder*",
    "ugly duckling",
    "winners and losers",
)

# Cyrillic and Greek homoglyphs of Latin letters, plus leetspeak digits.
# 1 can mean either i or l, so both letters normalize to i.
_HOMOGLYPHS = {
    "a": "аα4",
    "b": "вβ8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ9",
    "h": "нһ",
    "i": "іιıӏl1",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# These symbols count as letters only at the start of or inside a word, otherwise as punctuation.
_SYMBOLS = {b"$": b"s", b"@": b"a", b"!": b"i"}
_SYMBOL_IN_WORD = re.compile(rb"[$@!](?=[$@]?[a-z0-9])")

MATCHES_SCHEMA = "struct<weight: double, n_words: long, terms: array<string>>"


def normalize_texts(texts: list[bytes]) -> list[bytes]:
    """Normalize each text to canonically spelled words separated by single spaces.

    Normalizes case, character width, homoglyphs and leetspeak, and removes invisible characters.
    Accents are preserved because they distinguish words in most languages.
    """
    substituted = [
        _SYMBOL_IN_WORD.sub(lambda match: _SYMBOLS[match[0]], text) for text in texts
    ]
    return fold_texts(substituted, _normalize_character)


class Lexicon:
    """An Aho-Corasick matcher for weighted terms and exception phrases."""

    def __init__(
        self, weights: Mapping[str, float], exceptions: Iterable[str] = ()
    ) -> None:
        """Build the automaton. If terms normalize to the same pattern, the last one is used."""
        self.weights = dict(weights)
        self.automaton = ahocorasick.Automaton()
        entries = [*weights.items(), *((phrase, None) for phrase in exceptions)]
        normalized_terms = normalize_texts([term.encode() for term, _ in entries])
        for (term, weight), normalized in zip(entries, normalized_terms, strict=True):
            pattern = (
                f" {normalized.decode().strip()}{'' if term.endswith('*') else ' '}"
            )
            self.automaton.add_word(pattern, (len(pattern), term, weight))
        self.automaton.make_automaton()

    def match(self, texts: list[bytes]) -> pa.Array:
        """Return each text's total match ``weight``, ``n_words`` and distinct matched ``terms``."""
        texts = [text.strip() for text in normalize_texts(texts)]
        matches = [self._matches(f" {text.decode()} ") for text in texts]
        return struct_array(
            weight=[
                sum((self.weights[term] for term in terms), 0.0) for terms in matches
            ],
            n_words=[text.count(b" ") + bool(text) for text in texts],
            terms=pa.array(
                [sorted(set(terms)) for terms in matches], pa.list_(pa.string())
            ),
        )

    def _matches(self, text: str) -> list[str]:
        """Return matched terms that are not contained in a longer term or an exception phrase."""
        hits = self.automaton.iter(text) if len(self.automaton) else ()
        spans = sorted(
            (end - length, -end, term, weight) for end, (length, term, weight) in hits
        )
        terms, max_end = [], 0
        for _, negated_end, term, weight in spans:
            if -negated_end > max_end:
                max_end = -negated_end
                if weight is not None:
                    terms.append(term)
        return terms


def _normalize_character(character: str) -> str:
    nfkc = unicodedata.normalize("NFKC", character)
    normalized = plain_character(nfkc if len(nfkc) == 1 else character)
    return _HOMOGLYPH_TO_LATIN.get(normalized, normalized)
