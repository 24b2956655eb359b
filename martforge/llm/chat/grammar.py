"""Chat template grammar, renderer and deterministic parser.

    chat    = turn*
    turn    = opening label separator body closing line-feed
    body    = (escape control | any character that does not begin an opening or a closing)*
    control = escape | opening | closing

An escape that is not followed by a control sequence is treated as a literal, so most text needs no escaping.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple
from urllib.parse import quote, unquote

# Prefix for roles with no configured label, followed by the percent-encoded role name.
_OTHER_ROLE = "@"


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn and the code point range ``[start, end)`` of its text in the rendered chat."""

    turn: Turn
    start: int
    end: int


class GrammarError(ValueError):
    """Raised when text cannot be parsed as a chat or a template cannot represent a turn."""


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters and role labels for a turn. The default format is ``### User: Hello</turn>`` plus a newline."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    escape: str = "\\"
    labels: Mapping[str, str] = field(
        default_factory=lambda: {
            "system": "System",
            "user": "User",
            "assistant": "Assistant",
        }
    )

    def render(self, turns: Iterable[Turn]) -> str:
        """Render turns as a chat, escaping each only as much as needed to round-trip."""
        return "".join(map(self._render_turn, turns))

    def parse(self, chat: str) -> list[ParsedTurn]:
        """Parse a rendered chat into turns in a single left-to-right pass."""
        turns, position = [], 0
        while position < len(chat):
            header = self._header.match(chat, position)
            marker = header and next(self._unescaped_markers(chat, header.end()), None)
            if not marker or not chat.startswith(self.closing + "\n", marker.start()):
                raise GrammarError(f"No well-formed turn at character {position}.")
            role = self._roles.get(
                header[1], unquote(header[1].removeprefix(_OTHER_ROLE))
            )
            text = self.unescape(chat[header.end() : marker.start()])
            turns.append(ParsedTurn(Turn(role, text), header.end(), marker.start()))
            position = marker.start() + len(self.closing) + 1
        return turns

    def unescape(self, body: str) -> str:
        """Recover the original text from a turn's rendered body."""
        return (
            self._token.sub(lambda token: token[1] or token[0], body)
            if self.escape in body
            else body
        )

    def _render_turn(self, turn: Turn) -> str:
        """Return the first rendering that round-trips: unescaped, markers escaped, then escape characters too."""
        label = self.labels.get(turn.role) or _OTHER_ROLE + quote(turn.role, safe="")
        for controls in (
            (),
            (self.opening, self.closing),
            (self.opening, self.closing, self.escape),
        ):
            rendered = f"{self.opening}{label}{self.separator}{self._escaped(turn.text, controls)}{self.closing}\n"
            try:
                if [parsed.turn for parsed in self.parse(rendered)] == [turn]:
                    return rendered
            except GrammarError:
                continue
        raise GrammarError(
            f"The template's markers overlap, so it cannot express a turn of role {turn.role!r}."
        )

    def _escaped(self, text: str, controls: Sequence[str]) -> str:
        return (
            re.sub(
                _build_alternation(controls), lambda match: self.escape + match[0], text
            )
            if controls
            else text
        )

    def _unescaped_markers(self, chat: str, position: int) -> Iterator[re.Match]:
        return (
            token for token in self._token.finditer(chat, position) if token[1] is None
        )

    @cached_property
    def _roles(self) -> dict[str, str]:
        return {label: role for role, label in self.labels.items()}

    @cached_property
    def _header(self) -> re.Pattern:
        labels = "|".join(
            [*map(re.escape, self._roles), _OTHER_ROLE + r"[A-Za-z0-9_.~%-]*"]
        )
        return re.compile(
            f"{re.escape(self.opening)}({labels}){re.escape(self.separator)}"
        )

    @cached_property
    def _token(self) -> re.Pattern:
        markers = [self.opening, self.closing]
        return re.compile(
            f"{re.escape(self.escape)}({_build_alternation([*markers, self.escape])})|{_build_alternation(markers)}"
        )


def _build_alternation(literals: Sequence[str]) -> str:
    return "|".join(map(re.escape, sorted(literals, key=len, reverse=True)))
