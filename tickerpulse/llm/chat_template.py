"""A chat template grammar with a deterministic parser and a renderer that validates output by round-tripping it.

conversation = turn*
turn         = opening field separator field closing line-feed
field        = (escape character | character that does not start a control string)*
"""

import re
from contextlib import suppress
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


class RenderedTurn(NamedTuple):
    """A formatted turn with the start and end offsets of its text."""

    formatted: str
    start: int
    end: int


class ChatSyntaxError(ValueError):
    """The text is no conversation in this template."""


class ChatTemplate:
    def __init__(
        self,
        opening: str = "### ",
        separator: str = ": ",
        closing: str = "</turn>",
        escape: str = "\\",
    ):
        if len(escape) != 1 or any(
            not marker or escape in marker
            for marker in (opening, separator, closing, "\n")
        ):
            raise ValueError(
                "the escape must be one character, and the marks must be non-empty and free of it"
            )
        self.opening = opening
        self.separator = separator
        self.closing = closing
        self.escape = escape
        self._escaped = re.compile(f"{re.escape(escape)}(.)", re.DOTALL)
        self._text_tokens = self._tokens(opening, closing)
        self._role_tokens = self._tokens(opening, closing, separator)

    def render(self, turn: Turn) -> RenderedTurn:
        """Render a turn, escaping one more control string per attempt until it round-trips through the parser.

        Text without conflicts is left unchanged. If a control string spans a field boundary, which cannot happen
        with the default markers, every character is escaped.
        """
        pending_controls = [self.escape, self.opening, self.closing, self.separator]
        role, text = turn
        while True:
            header = f"{self.opening}{role}{self.separator}"
            formatted = f"{header}{text}{self.closing}\n"
            with suppress(ChatSyntaxError):
                if self.parse(formatted) == [turn]:
                    return RenderedTurn(formatted, len(header), len(header) + len(text))
            if pending_controls:
                control = pending_controls.pop(0)
                escaped = f"{control[:-1]}{self.escape}{control[-1]}"
                role = role.replace(control, escaped)
                text = (
                    text
                    if control == self.separator
                    else text.replace(control, escaped)
                )
            elif (role, text) != (
                fully_escaped := tuple(
                    "".join(self.escape + char for char in field) for field in turn
                )
            ):
                role, text = fully_escaped
            else:
                raise ChatSyntaxError("the template's marks cannot be told apart")

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a formatted conversation into turns in a single left-to-right pass."""
        turns, pos = [], 0
        while pos < len(formatted):
            role, pos = self._field(
                formatted,
                _consume_marker(formatted, pos, self.opening),
                self._role_tokens,
                self.separator,
            )
            text, pos = self._field(formatted, pos, self._text_tokens, self.closing)
            pos = _consume_marker(formatted, pos, "\n")
            turns.append(Turn(role, text))
        return turns

    def unescape(self, field: str) -> str:
        return self._escaped.sub(r"\1", field) if self.escape in field else field

    def _tokens(self, *controls: str) -> re.Pattern:
        longest_first = sorted(controls, key=len, reverse=True)
        return re.compile(
            "|".join([self._escaped.pattern, *map(re.escape, longest_first)]), re.DOTALL
        )

    def _field(
        self, formatted: str, pos: int, token_pattern: re.Pattern, terminator: str
    ) -> tuple[str, int]:
        control = next(
            (
                token
                for token in token_pattern.finditer(formatted, pos)
                if token[1] is None
            ),
            None,
        )
        if not control or control[0] != terminator:
            raise ChatSyntaxError(f"expected {terminator!r} after position {pos}")
        return self.unescape(formatted[pos : control.start()]), control.end()


def _consume_marker(formatted: str, pos: int, marker: str) -> int:
    if not formatted.startswith(marker, pos):
        raise ChatSyntaxError(f"expected {marker!r} at position {pos}")
    return pos + len(marker)
