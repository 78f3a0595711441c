r"""A grammar-based chat template whose renderer validates its output with a round-trip parse.

    conversation = turn*
    turn         = OPEN label SEPARATOR body CLOSE GAP
    label, body  = (ESCAPE any character | a character at which no control string begins)*

A control string inside a label or body is escaped before its last character, as in `</turn\>`,
so that a tokenizer cannot match it as a special token either.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from logscope.errors import InputError

DEFAULT_ROLE_LABELS = {"system": "System", "user": "User", "assistant": "Assistant"}


class GrammarError(InputError):
    """Raised when a text does not match the template's grammar."""


class ParsedTurn(NamedTuple):
    """A turn's original role and text, with its body's code point span in the rendered text."""

    role: str
    text: str
    start: int
    end: int


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and role labels. A role with no configured label uses its own name."""

    open: str = "### "
    separator: str = ": "
    close: str = "</turn>"
    gap: str = "\n"
    escape: str = "\\"
    labels: Mapping[str, str] = field(default_factory=DEFAULT_ROLE_LABELS.copy)

    def __post_init__(self):
        delims = self.open, self.separator, self.close
        if (
            len(self.escape) != 1
            or not all(delims)
            or any(self.escape in d for d in delims)
        ):
            raise InputError(
                "the marks must not be empty or hold the escape, a single character"
            )

    def render(self, role: str, text: str) -> tuple[str, ParsedTurn]:
        """Render one turn and return it with its parsed form, which has the same role and text.

        The label or body is escaped progressively until both round-trip unchanged. The parser
        never reads past the end of a turn, so rendered turns can be concatenated in any order.
        """
        label_candidates = self._spellings(
            role, (self.escape, self.open, self.separator, self.close)
        )
        body_candidates = self._spellings(text, (self.escape, self.open, self.close))
        label = self.labels.get(role) or next(label_candidates)
        body = next(body_candidates)
        while True:
            header = self.open + label + self.separator
            rendered = header + body + self.close + self.gap
            if turn := self._recovered(rendered, role, text):
                return rendered, turn
            if self._recovered(header + self.close + self.gap, role, ""):
                body = next(body_candidates)
            else:
                label = next(label_candidates)

    def parse(self, rendered: str) -> Iterator[ParsedTurn]:
        """Parse turns in a single left-to-right pass. Raises GrammarError on malformed input."""
        position = 0
        while position < len(rendered):
            position = self._skip(rendered, position, self.open)
            label_end = self._label_pattern.match(rendered, position).end()
            label = rendered[position:label_end]
            start = self._skip(rendered, label_end, self.separator)
            end = self._body_pattern.match(rendered, start).end()
            position = self._skip(rendered, end, self.close + self.gap)
            role = self._role_of_label.get(label, self.unescape(label))
            yield ParsedTurn(role, self.unescape(rendered[start:end]), start, end)

    def unescape(self, content: str) -> str:
        """Return a label or body with its escape sequences resolved."""
        if self.escape not in content:
            return content
        return re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", content)

    def _recovered(self, rendered: str, role: str, text: str) -> ParsedTurn | None:
        try:
            first, *rest = self.parse(rendered)
        except GrammarError:
            return None
        return first if not rest and (first.role, first.text) == (role, text) else None

    def _spellings(self, content: str, controls: tuple[str, ...]) -> Iterator[str]:
        """Yield the content unchanged, then with one more control string escaped each time.

        The final fallback escapes every character, which is unambiguous in any template.
        """
        yield content
        escape_positions: set[int] = set()
        for control in controls:
            if starts := [
                m.start() for m in re.finditer(f"(?={re.escape(control)})", content)
            ]:
                escape_positions.update(start + len(control) - 1 for start in starts)
                bounds = [0, *sorted(escape_positions), len(content)]
                yield self.escape.join(content[a:b] for a, b in zip(bounds, bounds[1:]))
        yield "".join(self.escape + character for character in content)
        raise InputError(f"the template cannot express {content[:80]!r}")

    def _skip(self, rendered: str, position: int, delim: str) -> int:
        if not rendered.startswith(delim, position):
            raise GrammarError(f"expected {delim!r} at character {position}")
        return position + len(delim)

    def _content_until(self, *delims: str) -> re.Pattern:
        first_chars = re.escape(self.escape + "".join(delim[0] for delim in delims))
        controls = "|".join(map(re.escape, (self.escape, *delims)))
        return re.compile(
            f"(?s)(?:[^{first_chars}]++|{re.escape(self.escape)}.|(?!{controls}).)*+"
        )

    @cached_property
    def _label_pattern(self) -> re.Pattern:
        return self._content_until(self.open, self.separator, self.close)

    @cached_property
    def _body_pattern(self) -> re.Pattern:
        return self._content_until(self.open, self.close)

    @cached_property
    def _role_of_label(self) -> dict[str, str]:
        return {label: role for role, label in self.labels.items()}
