"""Serialize conversations as delimited turns, escaping content so it can't be mistaken for a delimiter."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

# Control tokens of common tokenizers and chat formats, also escaped to prevent injection through message text.
FOREIGN_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|startoftext|>",
    "<|endoftext|>",
)

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


class ChatTemplate:
    """Renders each turn as ``begin``, role, ``separator``, text, ``end`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each control
    token. Control tokens therefore appear only where the template emits them, and unescaping is lossless.
    """

    def __init__(
        self,
        begin: str = "<|im_start|>",
        separator: str = "<|im_sep|>",
        end: str = "<|im_end|>",
        reserved_tokens: Sequence[str] = FOREIGN_CONTROL_TOKENS,
        trained_roles: Sequence[str] = ("assistant",),
    ) -> None:
        delimiters = (begin, separator, end)
        if any(
            len(token) < 2 or "\\" in token for token in (*delimiters, *reserved_tokens)
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        if any(
            delimiter.startswith(delimiter[i:])
            for delimiter in delimiters
            for i in range(1, len(delimiter))
        ):
            raise ValueError(
                "a mark that ends as it begins could be completed by the text beside it"
            )
        self.begin, self.separator, self.end = delimiters
        self.trained_roles = frozenset(trained_roles)
        prefix_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in (*delimiters, *reserved_tokens)
        )
        self._unsafe = re.compile("|".join([r"\\", *prefix_patterns]))
        self._turn = re.compile(
            "(.*?)".join(map(re.escape, delimiters)) + "\n", re.DOTALL
        )

    def escape(self, text: str) -> str:
        return self._unsafe.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def render(
        self, messages: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and its loss spans: the (start, end) code point offsets of each training target."""
        segments, spans, offset = [], [], 0
        for role, text in messages:
            header = self.begin + self.escape(role) + self.separator
            body = self.escape(text)
            footer = self.end + "\n"
            if role in self.trained_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            segments += header, body, footer
            offset += len(header) + len(body) + len(footer)
        return "".join(segments), spans

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse text produced by :meth:`render` back into (role, text) pairs."""
        position = 0
        while position < len(formatted):
            turn_match = self._turn.match(formatted, position)
            if turn_match is None:
                raise ValueError(f"no turn begins at character {position}")
            yield self.unescape(turn_match[1]), self.unescape(turn_match[2])
            position = turn_match.end()
