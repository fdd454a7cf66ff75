"""Match a weighted lexicon against text normalized to undo obfuscated spellings."""

import re
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import ahocorasick
import numpy as np

# Cyrillic and Greek homoglyphs of each Latin letter, followed by its leetspeak digits and symbols.
HOMOGLYPHS = {
    "a": "аАαΑ4@",
    "b": "вВβΒ8",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ3",
    "g": "9",
    "h": "нНһΗ",
    "i": "іІιΙı1",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ0",
    "p": "рРρΡ",
    "s": "ѕЅ5$",
    "t": "тТτΤ7",
    "u": "υ",
    "v": "ν",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
HOMOGLYPH_TO_LETTER = {
    homoglyph: letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
# Ambiguous symbols that can also be ordinary punctuation, as in "@name" or "cheap$$$".
SIGNS = re.compile("[@$]")
# Combining marks left over after composition, and invisible characters such as the zero-width space.
IGNORED_CATEGORIES = ("Mn", "Me", "Cf")
SEPARATOR, SILENT, UNSEEN = 0, 1, 2
STEM_WILDCARD = "*"


def normalize_texts(texts: Sequence[str]) -> list[str]:
    """Normalize each text to plain lowercase, with a single space before, between and after its words.

    Leftover combining marks and invisible characters are removed, homoglyphs map to the letters they resemble,
    and other non-alphanumeric characters separate words. "l" maps to "i" because "1" can stand for either.
    Accents are preserved because they distinguish words in most languages.
    """
    joined = unicodedata.normalize(
        "NFC", "\0".join(f" {text} ".replace("\0", " ") for text in texts)
    )
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    table = _get_normalization_table()
    normalized = table.take(code_points)
    if len(unseen := np.unique(code_points[normalized == UNSEEN])):
        table[unseen] = [_normalize_character(chr(code_point)) for code_point in unseen]
        normalized = table.take(code_points)
    normalized = normalized[normalized != SILENT]
    is_extra_space = normalized == ord(" ")
    is_extra_space[1:] &= is_extra_space[:-1].copy()
    is_extra_space[:1] = False
    return (
        normalized[~is_extra_space]
        .tobytes()
        .decode("utf-32-le")
        .split("\0")[: len(texts)]
    )


@dataclass(frozen=True)
class Lexicon:
    """Words and phrases with their ``weights``, and allowlisted phrases inside which matches are ignored.

    Entries match whole words after normalization. An entry ending in ``*`` matches a word prefix.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()

    def rates(self, texts: Sequence[str], padding_words: int) -> np.ndarray:
        """Return each text's match weight per word, with ``padding_words`` added to its word count.

        A text containing ``SIGNS`` is scored twice, treating them as letters and as spaces, and gets the higher rate.
        """

        def compute_rates(batch: Sequence[str]) -> np.ndarray:
            return np.array(
                [
                    self.evidence(text) / (text.count(" ") - 1 + padding_words)
                    for text in normalize_texts(batch)
                ]
            )

        rates = compute_rates(texts)
        ambiguous = [i for i, text in enumerate(texts) if SIGNS.search(text)]
        rates[ambiguous] = np.maximum(
            rates[ambiguous],
            compute_rates([SIGNS.sub(" ", texts[i]) for i in ambiguous]),
        )
        return rates

    def evidence(self, normalized_text: str) -> float:
        """Sum the match weights in a normalized text, counting only the highest weight at each start offset."""
        max_weights: dict[int, float] = {}
        for start, entry in self.matches(normalized_text):
            max_weights[start] = max(max_weights.get(start, 0.0), self.weights[entry])
        return sum(max_weights.values(), 0.0)

    def matches(self, normalized_text: str) -> Iterator[tuple[int, str]]:
        """Yield ``(offset of the preceding space, entry)`` for each match not contained in an exception."""
        if not len(self._automaton):
            return
        hits = [
            (end - size + 1, -end, entry)
            for end, (size, entry) in self._automaton.iter(normalized_text)
        ]
        exception_end = -1
        for start, negative_end, entry in sorted(hits):
            if entry is None:
                exception_end = max(exception_end, -negative_end)
            elif -negative_end > exception_end:
                yield start, entry

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        entries = sorted(self.weights, key=self.weights.get)
        # Phrases with the same normalized form overwrite earlier ones: exceptions take priority, then higher weights.
        phrases = [*entries, *self.exceptions]
        payloads = [*entries, *[None] * len(self.exceptions)]
        for phrase, pattern, entry in zip(phrases, normalize_texts(phrases), payloads):
            if not pattern.isspace():
                pattern = (
                    pattern.rstrip() if phrase.endswith(STEM_WILDCARD) else pattern
                )
                automaton.add_word(pattern, (len(pattern), entry))
        automaton.make_automaton()
        return automaton


@cache
def _get_normalization_table() -> np.ndarray:
    """Return the lazily populated lookup table that maps each code point to its normalized form."""
    table = np.full(0x110000, UNSEEN, "<u4")
    table[0] = SEPARATOR
    return table


def _normalize_character(character: str) -> int:
    category = unicodedata.category(character)
    if category in IGNORED_CATEGORIES:
        return SILENT
    normalized = unicodedata.normalize("NFKC", character)[0]
    letter = HOMOGLYPH_TO_LETTER.get(normalized, normalized.lower()[0]).replace(
        "l", "i"
    )
    return ord(letter if letter.isalnum() or category == "Mc" else " ")
