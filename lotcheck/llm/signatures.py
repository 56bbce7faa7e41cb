"""Licence signature format: a word-level regular expression with one marked keyword."""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import Enum

KEYWORD_MARKER = "@"
MAX_GAP_WORDS = 8

_GAP_MARKER = " ~"
_KEYWORD_RE = re.compile(r"@(?:(\w+)|\(([\w|]+)\))(?=$| |\(+ )")
_INNERMOST_GROUP_RE = re.compile(r"\([^()]*\)")
# Regex syntax that could repeat or match the space between two words.
_UNBOUNDED_SYNTAX_RE = re.compile(r"[) ][*+{]|[.\\]|\[\^|\[[^]]* ")


class EvidenceKind(Enum):
    """The type of evidence a signature provides. The value is its confidence score."""

    DENIAL = 0.0
    TAG = 1.0
    TEXT = 0.95
    NOTICE = 0.9
    LINK = 0.8
    NAME = 0.6
    PHRASE = 0.5
    HINT = 0.3


@dataclass(frozen=True)
class Signature:
    """A pattern that matches whole lowercase words separated by single spaces.

    ``@`` marks the keyword, or a group of literal alternatives, that every match must contain; the
    rarest word works best. ``~`` matches up to eight words. Only letters may be repeated, so the
    match length has a known upper bound. A signature without a label identifies no licence and only
    suppresses other matches contained within its own.
    """

    label: str | None
    kind: EvidenceKind
    pattern: str

    def __post_init__(self) -> None:
        re.compile(self.pattern)
        masked_pattern = self._outline
        has_keyword = self.pattern.count(KEYWORD_MARKER) == 1 and _KEYWORD_RE.search(
            self.pattern
        )
        if (
            not has_keyword
            or KEYWORD_MARKER not in masked_pattern
            or "|" in masked_pattern
        ):
            raise ValueError(
                f"every match must hold the one marked keyword: {self.pattern}"
            )
        if _UNBOUNDED_SYNTAX_RE.search(self.pattern):
            raise ValueError(
                f"a match could run over any number of words: {self.pattern}"
            )

    @property
    def keywords(self) -> list[str]:
        keyword, alternatives = _KEYWORD_RE.search(self.pattern).groups()
        return (keyword or alternatives).split("|")

    @property
    def fragments(self) -> list[str]:
        """Literal substrings present in every match, for use as a cheap prefilter."""
        return re.findall(
            r"\w{3,}", re.sub(r"\[[^]]*]|.[?*]|.\{[^}]*}", "#", self._outline)
        )

    @property
    def most_words(self) -> int:
        return (
            1
            + self.pattern.count(" ")
            + MAX_GAP_WORDS * self.pattern.count(_GAP_MARKER)
        )

    @property
    def regex(self) -> str:
        """The regex for text with spaces around every word and the marker before one keyword."""
        return f"(?<= ){self.pattern.replace(_GAP_MARKER, f'( [^ @]+){{0,{MAX_GAP_WORDS}}}?')}(?= )"

    @property
    def _outline(self) -> str:
        """The pattern with each group replaced by ``#``."""
        masked_pattern, replaced = self.pattern, True
        while replaced:
            masked_pattern, replaced = _INNERMOST_GROUP_RE.subn("#", masked_pattern)
        return masked_pattern
