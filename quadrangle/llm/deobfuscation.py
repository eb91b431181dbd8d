"""Normalise obfuscated addresses and numbers while tracking character offsets into the source text.

Homoglyphs are replaced one-to-one, which preserves offsets. A chain of transducers then rewrites spans of the
text, and each step records an offset map from its output to its input. A span of the normalised text is mapped
back to the source by applying those offset maps in reverse. No rewrite spans a line break.
"""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain

Rewrite = tuple[int, int, str]

# Cyrillic letters, Greek letters and punctuation, paired with the ASCII characters they resemble.
CONFUSABLES = (
    ("асԁеһіјорԛѕԝху", "acdehijopqswxy"),
    ("АВСЕНІЈКМОРЅТХ", "ABCEHIJKMOPSTX"),
    ("αικορυν", "aikopuv"),
    ("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "ABEHIKMNOPTXYZ"),
    ("‐‑‒–−。", "-----."),
)

# The soft hyphen, the zero-width space, non-joiner and joiner, the word joiner and the byte order mark.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

# Bidirectional text controls: marks, embeddings, overrides and isolates.
BIDI_CONTROLS = "\u200e\u200f\u202a\u202b\u202c\u202d\u202e\u2066\u2067\u2068\u2069"

# Combining underlines, strokes and the keycap, plus the text and emoji variation selectors.
COMBINING_MARKS = "\u0332\u0333\u0335\u0336\u0337\u0338\u20e3\ufe0e\ufe0f"

# The digits from 0 to 9 in English, German, Spanish and French.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
)
AT_NAMES = "at|arroba|arobase"
DOT_NAMES = "dot|punkt|punto"

# Words that give the repeat count of the following digit.
REPEAT_COUNTS = {"double": 2, "doble": 2, "triple": 3}

# Anti-spam filler that a human reader is expected to remove from an address.
ANTISPAM_FILLERS = "no[ _-]?spam|remove(?:[ _-]?(?:this|me))?"


def _build_homoglyph_map() -> dict[int, str]:
    """Map confusables, digits of other scripts, and fullwidth, circled and mathematical forms to ASCII."""
    table = {
        ord(homoglyph): replacement
        for pair in CONFUSABLES
        for homoglyph, replacement in zip(*pair, strict=True)
    }
    for code in chain(
        range(0x80, 0x3100),
        range(0xA620, 0xAC00),
        range(0xFE00, 0x10000),
        range(0x1D400, 0x1D800),
    ):
        replacement = str(
            unicodedata.decimal(chr(code), unicodedata.normalize("NFKC", chr(code)))
        )
        if len(replacement) == 1 and replacement.isascii():
            table[code] = replacement
    return table


HOMOGLYPHS = _build_homoglyph_map()

_DIGITS_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_NAME = f"(?:{'|'.join(sorted(_DIGITS_BY_NAME, key=len, reverse=True))})"
_DIGIT_SEPARATOR = "[ ,.()-]{1,3}"
_IGNORABLE_CHARS = INVISIBLE_CHARS + BIDI_CONTROLS + COMBINING_MARKS
_SUSPICIOUS_CHAR = f"[{''.join(map(chr, HOMOGLYPHS))}{_IGNORABLE_CHARS}]"
_HTML_ENTITY = "&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|[a-z]{2,16});"
_HEX_ESCAPE = r"(?:%|\\x|\\u00)[0-7][0-9a-f]"


def _bracketed_pattern(alternatives: str) -> str:
    return rf" ?[\[({{<] ?(?:{alternatives}) ?[\])}}>] ?"


_BRACKETED_AT = _bracketed_pattern(f"{AT_NAMES}|@")
_BRACKETED_DOT = _bracketed_pattern(rf"{DOT_NAMES}|point|\.")
_OBFUSCATED_DOT = f"{_BRACKETED_DOT}| (?:{DOT_NAMES}) |_(?:{DOT_NAMES})_"
_INSERTION = rf"{_bracketed_pattern(ANTISPAM_FILLERS)}|<!--[^<>\n]*-->"
_REPEAT = f"({'|'.join(REPEAT_COUNTS)})[ -]({_DIGIT_NAME}|[0-9])"
_SPELLED_NUMBER_HINT = f"(?:{_DIGIT_NAME}|[0-9]){_DIGIT_SEPARATOR}{_DIGIT_NAME}|plus (?:{_DIGIT_NAME}|[0-9])"
_OBFUSCATION_HINTS = (
    _HTML_ENTITY,
    _HEX_ESCAPE,
    _INSERTION,
    _BRACKETED_AT,
    " @ ",
    _OBFUSCATED_DOT,
    _REPEAT,
    _SPELLED_NUMBER_HINT,
)

OBFUSCATION_PATTERN = f"{_SUSPICIOUS_CHAR}|(?i:{'|'.join(_OBFUSCATION_HINTS)})"
"""Text that does not match this pattern needs no normalisation. Compatible with both ``re`` and RE2."""

_ESCAPE = re.compile(f"({_HTML_ENTITY})|{_HEX_ESCAPE}", re.IGNORECASE)
_INVISIBLE_RUN = re.compile(f"[{_IGNORABLE_CHARS}]+")
_INSERTION_RE = re.compile(_INSERTION, re.IGNORECASE)
_SPACED_OUT = re.compile(r"(?<![\w'’@.+-])\w(?: [\w@.+-](?!\w)){4,}+")
# A bare "at" is ordinary prose, as in "look at example.org", unless the domain after it is also obfuscated.
_AT = re.compile(
    rf"{_BRACKETED_AT}| @ |[ _](?:{AT_NAMES})[ _](?=[a-z0-9.-]+(?:{_OBFUSCATED_DOT}))",
    re.IGNORECASE,
)
_DOT = re.compile(_OBFUSCATED_DOT, re.IGNORECASE)
_REPEATED_DIGIT = re.compile(rf"\b{_REPEAT}\b", re.IGNORECASE)
_NUMBER_PART = rf"(?:{_DIGIT_NAME}|[0-9]+)\b"
_SPELLED_NUMBER = re.compile(
    rf"\b(plus )?({_NUMBER_PART}(?:{_DIGIT_SEPARATOR}{_NUMBER_PART})+)", re.IGNORECASE
)
_SPELLED_DIGIT = re.compile(r"([^\W\d]+)([ ,-]+(?=[^\W\d]))?")


def _decode_escapes(text: str) -> Iterator[Rewrite]:
    """Decode HTML character references, and ASCII hex escapes as used in URLs and string literals."""
    for match in _ESCAPE.finditer(text):
        decoded = html.unescape(match[1]) if match[1] else chr(int(match[0][-2:], 16))
        if len(decoded) == 1:
            yield *match.span(), decoded.translate(HOMOGLYPHS)


def _remove_invisible_chars(text: str) -> Iterator[Rewrite]:
    return ((*match.span(), "") for match in _INVISIBLE_RUN.finditer(text))


def _remove_insertions(text: str) -> Iterator[Rewrite]:
    """Remove anti-spam filler and HTML comments, keeping surrounding spaces unless next to an at sign or before a dot."""
    for match in _INSERTION_RE.finditer(text):
        start, end = match.span()
        if text[end : end + 1] not in ("@", ".") and text[start - 1 : start] != "@":
            start = start + match[0].startswith(" ")
            end = end - match[0].endswith(" ")
        yield start, end, ""


def _collapse_spaced_letters(text: str) -> Iterator[Rewrite]:
    """Collapse spaced-out characters, but only around an at sign, since tables and formulas look similar."""
    for match in _SPACED_OUT.finditer(text) if " @ " in text else ():
        if " @ " in match[0]:
            yield from (
                (pos, pos + 1, "") for pos in range(match.start() + 1, match.end(), 2)
            )


def _restore_at_signs(text: str) -> Iterator[Rewrite]:
    return ((*match.span(), "@") for match in _AT.finditer(text))


def _restore_dots(text: str) -> Iterator[Rewrite]:
    return ((*match.span(), ".") for match in _DOT.finditer(text))


def _expand_repeated_digits(text: str) -> Iterator[Rewrite]:
    """Expand repeat words, so that "double five" becomes "five five"."""
    for match in _REPEATED_DIGIT.finditer(text):
        digit_token = match[2] if match[2].isdigit() else f"{match[2]} "
        if repeat_count := REPEAT_COUNTS.get(match[1].casefold()):
            yield match.start(), match.start(2), digit_token * (repeat_count - 1)


def _convert_spelled_digits(text: str) -> Iterator[Rewrite]:
    """Convert digit names to numerals, except a lone one at either end of a number ("call 555-0100 one evening")."""
    for number in _SPELLED_NUMBER.finditer(text):
        if number[1]:
            yield *number.span(1), "+"
        words = list(_SPELLED_DIGIT.finditer(text, *number.span(2)))
        if len(words) == 1 and (
            words[0].start() == number.start(2) or words[0].end() == number.end()
        ):
            continue
        for word in words:
            yield *word.span(1), _DIGITS_BY_NAME.get(word[1].casefold(), word[1])
            if word[2]:
                yield *word.span(2), ""


TRANSDUCERS = (
    _decode_escapes,
    _remove_invisible_chars,
    _remove_insertions,
    _collapse_spaced_letters,
    _restore_at_signs,
    _restore_dots,
    _expand_repeated_digits,
    _convert_spelled_digits,
)


class _OffsetMap:
    """Applies sorted, non-overlapping rewrites to a text and maps output offsets back to the source."""

    def __init__(self, source: str, rewrites: Iterable[Rewrite]):
        segments = []
        self._output_starts = [0]
        self._rewritten = [(0, 0, 0)]
        for start, end, replacement in rewrites:
            output_pos, _, source_pos = self._rewritten[-1]
            segments += [source[source_pos:start], replacement]
            self._output_starts.append(output_pos + start - source_pos)
            self._rewritten.append(
                (self._output_starts[-1] + len(replacement), start, end)
            )
        self.output = "".join([*segments, source[self._rewritten[-1][2] :]])

    def origin(self, position: int) -> tuple[int, int]:
        """Return the source span that produced the output character at ``position``."""
        output_end, start, end = self._rewritten[
            bisect_right(self._output_starts, position) - 1
        ]
        source_pos = end + position - output_end
        return (start, end) if position < output_end else (source_pos, source_pos + 1)


class NormalisedText:
    """The deobfuscated form of a source text, exposed as ``text``."""

    def __init__(self, source: str):
        self.text = source if source.isascii() else source.translate(HOMOGLYPHS)
        self._alignments = []
        for transducer in TRANSDUCERS:
            self._alignments.append(_OffsetMap(self.text, transducer(self.text)))
            self.text = self._alignments[-1].output

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of ``text`` to the corresponding span of the source."""
        for offset_map in reversed(self._alignments):
            start = offset_map.origin(start)[0]
            end = offset_map.origin(end - 1)[1]
        return start, end
