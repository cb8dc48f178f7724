"""A weighted lexicon of offensive terms and a matcher that detects them in obfuscated text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import ahocorasick
import numpy as np

from wattledger.llm.folding import DROPPED, SPACE, fold, plain_characters

# Cyrillic, Greek and Latin homoglyphs, paired with the ASCII letters they resemble.
_HOMOGLYPHS = (
    ("авсԁеһніјкӏморԛѕтԝху", "abcdehhijklmopqstwxy"),
    ("αβεικηορτυνωχγ", "abeiknoptuvwxy"),
    ("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "abehikmnoptxyz"),
    ("ɑđɡıłø", "adgilo"),
)
# Leetspeak digits and symbols, paired with the letters they replace.
_SUBSTITUTES = "01345789@$!"
_SUBSTITUTED = "oieastbgasi"
_LEET_SYMBOLS = "@$!"

# Benign English phrases that contain a word often used as an insult.
ALLOWLISTED_PHRASES = (
    "class clown",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "trash bag",
    "trash can",
)

_EXCEPTION = -1
_SUBSTITUTE_RUN = re.compile(f"[{re.escape(_SUBSTITUTES)}]+")
_TO_LETTERS = str.maketrans(_SUBSTITUTES, _SUBSTITUTED)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases, a bias (the log-odds for text with no matches), and allowlisted phrases."""

    weights: Mapping[str, float]
    bias: float = -3.0
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES


def build_term_matcher(
    terms: Sequence[str] = (), allowlist: Sequence[str] = ()
) -> TermMatcher:
    """Build a matcher that normalizes case, homoglyphs, leetspeak and added accents."""
    tables = [plain_characters(keep_accents=True).copy(), plain_characters().copy()]
    for homoglyphs, letters in (*_HOMOGLYPHS, (_LEET_SYMBOLS, _LEET_SYMBOLS)):
        for homoglyph, letter in zip(
            map(ord, homoglyphs), map(ord, letters), strict=True
        ):
            for table in tables:
                table[table == homoglyph] = table[homoglyph] = letter
    return TermMatcher(terms, allowlist, *tables)


@dataclass(frozen=True, eq=False)
class TermMatcher:
    """Finds all terms and allowlisted phrases in a text in a single Aho-Corasick pass.

    Accents can distinguish words, so an accented term requires exactly those accents. An unaccented term also
    matches any accented variant.
    """

    terms: Sequence[str]
    exceptions: Sequence[str]
    accented_letters: np.ndarray
    bare_letters: np.ndarray

    def fold(self, text: str) -> str:
        """Normalize text to lowercase words with exactly one space before, between and after them."""
        folded = fold(unicodedata.normalize("NFC", f" {text} "), self.accented_letters)
        folded = folded[folded != DROPPED]
        keep_mask = folded != SPACE
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[0] = True
        normalized, n_subs = _SUBSTITUTE_RUN.subn(
            _decode_leetspeak, folded[keep_mask].tobytes().decode("utf-32-le")
        )
        while n_subs and "  " in normalized:
            normalized = normalized.replace("  ", " ")
        return normalized

    def count(self, text: str) -> tuple[Counter[int], int]:
        """Return whole-word match counts by term index, excluding allowlisted phrases, and the total word count."""
        folded = self.fold(text)
        matches, allowed_spans = [], []
        for end, (unaccented, variants) in (
            self._automaton.iter(self._bare(folded)) if len(self._automaton) else ()
        ):
            start = end + 1 - len(unaccented)
            if (
                term_id := variants.get(
                    folded[start : end + 1], variants.get(unaccented)
                )
            ) is not None:
                (allowed_spans if term_id == _EXCEPTION else matches).append(
                    (start, end, term_id)
                )
        if matches and allowed_spans:
            starts, ends, _ = zip(*sorted(allowed_spans))
            max_ends = [-1, *accumulate(ends, max)]
            matches = [
                (start, end, term_id)
                for start, end, term_id in matches
                if max_ends[bisect_right(starts, start)] < end
            ]
        return Counter(term_id for _, _, term_id in matches), folded.count(" ") - 1

    def _bare(self, folded: str) -> str:
        if folded.isascii():
            return folded
        return fold(folded, self.bare_letters).tobytes().decode("utf-32-le")

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """The automaton mapping each unaccented phrase to its spelling variants and their term ids."""
        term_ids = {self.fold(term): term_id for term_id, term in enumerate(self.terms)}
        leet_variants = {
            phrase.replace("l", "i"): term_id for phrase, term_id in term_ids.items()
        }
        allowlist = dict.fromkeys(map(self.fold, self.exceptions), _EXCEPTION)
        automaton = ahocorasick.Automaton()
        variants = defaultdict(dict)
        for phrase, term_id in (leet_variants | term_ids | allowlist).items():
            if (unaccented := self._bare(phrase)).strip():
                variants[unaccented][phrase] = term_id
                automaton.add_word(unaccented, (unaccented, variants[unaccented]))
        automaton.make_automaton()
        return automaton


def _decode_leetspeak(run: re.Match[str]) -> str:
    """Decode digits and symbols only when adjacent to a letter, treating trailing symbols as punctuation."""
    if run.string[run.end()].isalpha():
        return run[0].translate(_TO_LETTERS)
    if run.string[run.start() - 1].isalpha():
        return run[0].rstrip(_LEET_SYMBOLS).translate(_TO_LETTERS).ljust(len(run[0]))
    return run[0].translate(dict.fromkeys(map(ord, _LEET_SYMBOLS), " "))
