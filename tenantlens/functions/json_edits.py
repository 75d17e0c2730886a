"""Edit parts of a JSON document while preserving all other text exactly.

Parsing and reserializing would round long numbers, turn `1.0` into `1`, normalize escape sequences
and reorder keys. This module instead locates values by offset and splices in the new text.
"""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

_PUNCTUATION = re.compile(r"[ \t\r\n,:]*")


class TextEdit(NamedTuple):
    """Replacement `text` for the character range from `start` to `end` (exclusive)."""

    start: int
    end: int
    text: str


class Node:
    """A value and its offsets in a valid JSON document. Defaults to the root value."""

    def __init__(
        self, text: str, start: int = 0, decoder: json.JSONDecoder | None = None
    ):
        self._text = text
        # Parse numbers with `len` to avoid digit limits and overflow; their values are unused.
        self._decoder = decoder or json.JSONDecoder(parse_float=len, parse_int=len)
        self._members: dict[str, Node] | None = None
        self.start = _PUNCTUATION.match(text, start).end()
        value, self.end = self._decoder.raw_decode(text, self.start)
        self.string = value if isinstance(value, str) else None

    def member(self, name: str) -> "Node | None":
        """Return the object member `name`, or None. Duplicate keys resolve to the last value."""
        if self._members is None:
            nodes = self._inside("{")
            self._members = {
                key.string: value for key, value in zip(nodes, nodes, strict=True)
            }
        return self._members.get(name)

    def entries(self, name: str) -> "list[Node]":
        """Return the elements of member `name`, or an empty list if it is not an array."""
        member = self.member(name)
        return list(member._inside("[")) if member else []

    def setting(self, name: str, value: object) -> TextEdit:
        """Return an edit that sets member `name` to `value`, adding the member if missing."""
        if member := self.member(name):
            return TextEdit(member.start, member.end, _serialize_json(value))
        return self._extended("{", _serialize_json({name: value}))

    def appending(self, name: str, values: Sequence[object]) -> TextEdit:
        """Return an edit that appends `values` to the array `name`, creating it if needed."""
        member = self.member(name)
        if member and self._text[member.start] == "[":
            return member._extended("[", _serialize_json(values))
        return self.setting(name, values)

    def _inside(self, bracket: str) -> "Iterator[Node]":
        """Yield the direct child keys and values if this value starts with `bracket`."""
        offset = self.start + 1
        if self._text[self.start] == bracket:
            while _PUNCTUATION.match(self._text, offset).end() < self.end - 1:
                yield (child := Node(self._text, offset, self._decoder))
                offset = child.end

    def _extended(self, bracket: str, new_json: str) -> TextEdit:
        offset = max(
            (child.end for child in self._inside(bracket)), default=self.start + 1
        )
        return TextEdit(
            offset, offset, (", " if offset > self.start + 1 else "") + new_json[1:-1]
        )


def apply_edits(text: str, edits: Iterable[TextEdit]) -> str:
    """Apply `edits` to `text`. The edits must not overlap."""
    segments, offset = [], 0
    for edit in sorted(edits):
        segments += [text[offset : edit.start], edit.text]
        offset = edit.end
    return "".join([*segments, text[offset:]])


def _serialize_json(value: object) -> str:
    return json.dumps(value, ensure_ascii=False)
