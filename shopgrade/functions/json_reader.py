"""Streaming reader for a JSON document that a task receives in chunks, buffering only a sliding window.

It accepts the same input as Spark's parser and raises ValueError for anything else. It only locates value boundaries
and returns the raw text, leaving Spark to parse the values.
"""

import json
import re
from collections.abc import Iterator
from contextlib import suppress

# Limits of Spark's JSON parser. `parse_document` consumes one nesting level.
_MAX_DEPTH = 999
_MAX_NUMBER_DIGITS = 1_000
_MAX_KEY_LENGTH = 50_000

# Large enough for the longest key, even if every character is escaped.
_LOOKAHEAD = 2**19

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_COMMA = re.compile(r"[ \t\r\n]*,[ \t\r\n]*")
_STRING_CONTENT = re.compile(r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+')


def _raise_invalid_json(text: str) -> None:
    raise ValueError(f"Not valid JSON at {text[:20]!r}")


def _check_number_length(text: str) -> None:
    if (
        len(text) > _MAX_NUMBER_DIGITS
        and sum(map(str.isdigit, text)) > _MAX_NUMBER_DIGITS
    ):
        _raise_invalid_json(text)


_scan = json.JSONDecoder(
    parse_int=_check_number_length,
    parse_float=_check_number_length,
    parse_constant=_raise_invalid_json,
).raw_decode


class JsonReader:
    """Forward-only cursor over UTF-8 JSON. The buffer is decoded as Latin-1, so it holds one character per byte."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._chunks, self._window = chunks, ""
        self._at = self._dropped = self._depth = 0
        self._kept: list[str] | None = None

    @property
    def position(self) -> int:
        """The number of bytes consumed so far."""
        return self._dropped + self._at

    def _fill(self) -> bool:
        if (
            len(self._window) - self._at >= _LOOKAHEAD
            or (chunk := next(self._chunks, None)) is None
        ):
            return False
        if self._kept is not None:
            self._kept.append(self._window[: self._at])
        self._window, self._dropped, self._at = (
            self._window[self._at :] + chunk.decode("latin-1"),
            self.position,
            0,
        )
        return True

    def _pass(self, pattern: re.Pattern) -> str:
        self._at = pattern.match(self._window, self._at).end()
        while self._fill():
            self._at = pattern.match(self._window, self._at).end()
        return self._window[self._at : self._at + 1]

    def _expect(self, *expected_tokens: str, after: re.Pattern = _WHITESPACE) -> str:
        if (token := self._pass(after)) not in expected_tokens:
            _raise_invalid_json(token)
        self._at += 1
        return token

    def _key(self) -> str:
        self._expect('"')
        raw_key = _STRING_CONTENT.match(self._window, self._at)[0]
        self._expect('"', after=_STRING_CONTENT)
        self._expect(":")
        key = json.loads(f'"{raw_key}"'.encode("latin-1").decode(errors="replace"))
        if len(encode_utf16(key)) > 2 * _MAX_KEY_LENGTH:
            _raise_invalid_json(key)
        return key

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or an empty string at end of input."""
        return self._pass(_WHITESPACE)

    def children(self) -> Iterator[str | None]:
        """Yield each key of an object, or None for each element of an array. The caller must consume each value."""
        closing_token = "]" if self._expect("[", "{") == "[" else "}"
        self._depth += 1
        if self._depth > _MAX_DEPTH:
            _raise_invalid_json(closing_token)
        token = self._expect(closing_token) if self.peek() == closing_token else ","
        while token == ",":
            yield self._key() if closing_token == "}" else None
            token = self._expect(",", closing_token)
        self._depth -= 1

    def take(self, max_bytes: int = _MAX_KEY_LENGTH, several: bool = False) -> bytes:
        """Consume the next value, if it fits in `max_bytes`, and return its raw text.

        With `several`, consume as many comma-separated elements as fit. No value is consumed if the first one is
        malformed, or is too long or too deeply nested to validate in a single scan.
        """
        self.peek()
        window = self._window
        start = self._at
        offset = self._at
        limit = start + min(max_bytes, _MAX_KEY_LENGTH)
        remaining_depth = _MAX_DEPTH - self._depth
        with suppress(ValueError, RecursionError):
            while (end := _scan(window, offset)[1]) <= limit:
                if (
                    end - offset > remaining_depth
                    and window.count("[", offset, end) + window.count("{", offset, end)
                    > remaining_depth
                ):
                    break
                self._at = end
                if not (several and (comma := _COMMA.match(window, end))):
                    break
                offset = comma.end()
        return window[start : self._at].encode("latin-1")

    def skip(self) -> None:
        """Skip the next value, regardless of its size."""
        stack = [iter([""])]
        while stack:
            if (key := next(stack[-1], False)) is False:
                stack.pop()
            elif self.take(several=key is None):
                continue
            elif self.peek() == '"':
                self._expect('"')
                self._expect('"', after=_STRING_CONTENT)
            else:
                stack.append(self.children())

    def value(self) -> bytes:
        """Consume the next value, regardless of its size, and return its raw text."""
        if small_value := self.take():
            return small_value
        start, self._kept = self._at, []
        self.skip()
        consumed, self._kept = "".join([*self._kept, self._window[: self._at]]), None
        return consumed[start:].encode("latin-1")


def encode_utf16(key: str) -> bytes:
    """Encode a key as UTF-16 to match how Spark measures and sorts keys."""
    return key.encode("utf-16-be", "surrogatepass")
