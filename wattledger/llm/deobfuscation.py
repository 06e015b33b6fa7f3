"""Transducers that normalise commonly obfuscated identifiers while tracking source offsets."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

# Maps Cyrillic and Greek letters, dashes and full stops to the ASCII characters they resemble.
_HOMOGLYPHS = str.maketrans(
    "аеорсухіјѕԁһАВЕКМНОРСТХІЈЅ" "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‑‒–−。",
    "aeopcyxijsdhABEKMHOPCTXIJS" "aikvopuABEZHIKMNOPTYX" "-----.",
)
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
# Top-level domains, used to distinguish a domain name from prose such as "look at the dot product".
_TLD_PATTERN = (
    "com|org|net|edu|gov|info|biz|io|co|eu|uk|ca|au|de|fr|es|nl|ch|ru|cn|jp|br"
)


class Edit(NamedTuple):
    """A span of the rewritten text and the source span it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """A regex rewrite rule. If `cues` is set, texts containing none of them are skipped."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]
    cues: tuple[str, ...] = ()

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that changed its length."""
        edits: list[Edit] = []

        def replace(match: re.Match) -> str:
            replacement = self.rewrite(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, text), edits


class DeobfuscatedText(NamedTuple):
    """Deobfuscated text, with the edits made by each transducer that changed it."""

    text: str
    steps: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of this text back to its span in the original text."""
        for edits in reversed(self.steps):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    num_preceding = bisect_right(edits, position, key=lambda edit: edit.start)
    edit = edits[num_preceding - 1] if num_preceding else Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = position - edit.end + edit.source_end
    return source_position, source_position + 1


def _build_ascii_mapping() -> dict[int, int]:
    """Map homoglyphs, digits of all scripts, and full-width, circled or styled forms to ASCII."""
    mapping = {}
    for code_point in range(0x80, 0x20000):
        digit = unicodedata.decimal(chr(code_point), None)
        normalized = (
            unicodedata.normalize("NFKC", chr(code_point))
            if digit is None
            else str(digit)
        )
        if len(normalized) == 1 and normalized.isascii():
            mapping[code_point] = ord(normalized)
    return mapping | _HOMOGLYPHS


def _build_transducers() -> tuple[Transducer, ...]:
    def wrap_in_brackets(pattern: str) -> str:
        return rf" ?[\[({{<] ?(?:{pattern}) ?[\])}}>] ?"

    ascii_mapping = _build_ascii_mapping()
    digit = rf"(?ai:{'|'.join(_DIGIT_NAMES)})\b"
    label = "[A-Za-z0-9-]{1,63}"
    dot = "(?ai:" + wrap_in_brackets(r"dot|\.") + "| dot |_dot_)"
    domain = rf"(?=(?:{label}(?:\.|{dot})){{1,8}}(?ai:{_TLD_PATTERN})\b)"
    # A bare "at" is common in prose, so only match it before a domain that is also obfuscated.
    bare_at = rf"(?ai: at )(?=(?:{label}\.){{0,8}}{label}{dot})"
    at = rf"(?ai:{wrap_in_brackets('at|@')})|(?:{bare_at}| @ |(?ai:_at_)){domain}"
    return (
        Transducer(re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]+"), lambda _: ""),
        Transducer(
            re.compile("[^\x00-\x7f\xc0-\u024f]+"),
            lambda match: match[0].translate(ascii_mapping),
        ),
        Transducer(
            re.compile(rf"\b({digit})(?:[ -](?={digit}))?"),
            lambda match: str(_DIGIT_NAMES.index(match[1].lower())),
            _DIGIT_NAMES,
        ),
        Transducer(re.compile(r"\b(?ai:plus) ?(?=[0-9])"), lambda _: "+", ("plus",)),
        Transducer(re.compile(at), lambda _: "@", (*"[({<@_", "dot")),
        Transducer(re.compile(dot), lambda _: ".", (*"[({<", "dot")),
    )


TRANSDUCERS = _build_transducers()


def deobfuscate(text: str) -> DeobfuscatedText:
    """Strip invisible characters; normalise homoglyphs, digit names, "plus", "at" and "dot"."""
    steps, lowercased = [], text.lower()
    for transducer in TRANSDUCERS:
        if transducer.cues and not any(cue in lowercased for cue in transducer.cues):
            continue
        rewritten, edits = transducer.apply(text)
        if rewritten != text:
            steps.append(edits)
            text, lowercased = rewritten, rewritten.lower()
    return DeobfuscatedText(text, steps)
