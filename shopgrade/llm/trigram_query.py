"""Derive the trigrams that a text must contain to match a regular expression.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index", 2012. It is conservative, allowing false
positives but no false negatives: unsupported constructs are treated as matching any text. Trigrams are lowercase and
ASCII-only, so one index supports both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser as parser

# The set of strings that a subpattern can match is tracked only up to this size.
_MAX_STRING_SET_SIZE = 16
_MAX_CHAR_CLASS_SIZE = 8

# Three consecutive repetitions produce every trigram that further repetitions would.
_MAX_UNROLLED_REPEATS = 3

# Syntax that Python and Spark's Java regex engine interpret differently: nested character classes, class intersection,
# the \v escape, and the Unicode case and comments flags.
_AMBIGUOUS_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*\[|&&|\\v|\(\?[a-z-]*[ux]")


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean query: the AND of its terms if `all` is true, otherwise the OR. A term is a trigram or a subquery."""

    all: bool
    terms: frozenset["str | Query"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *[
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            ]
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *[query.terms if query.all else {query} for query in queries]
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(queries)
    return (
        MATCH_ALL
        if MATCH_ALL in terms
        else _all_of(terms) if len(terms) == 1 else TrigramQuery(False, terms)
    )


def _contains_any(strings: Iterable[str]) -> TrigramQuery:
    return _any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in strings
    )


@dataclass(frozen=True)
class _Part:
    """The analysis result for a subpattern.

    Every match has a prefix in `starts` and a suffix in `ends`, and satisfies `query`. If `exact` is true, every match
    is itself a member of `starts`.
    """

    starts: frozenset[str] = frozenset({""})
    ends: frozenset[str] = frozenset({""})
    query: TrigramQuery = MATCH_ALL
    exact: bool = False

    def settled(self) -> "_Part":
        """Move complete trigrams into the query and trim each affix to the two characters that can form new ones."""
        query = _all_of(
            [self.query, _contains_any(self.starts), _contains_any(self.ends)]
        )
        affix_sets = frozenset(text[:2] for text in self.starts), frozenset(
            text[-2:] for text in self.ends
        )
        return _Part(
            *[
                affixes if len(affixes) <= _MAX_STRING_SET_SIZE else frozenset({""})
                for affixes in affix_sets
            ],
            query,
        )


def _exact_strings(strings: Iterable[str]) -> _Part:
    string_set = frozenset(strings)
    return _Part(string_set, string_set, exact=True)


def _concatenate(left: _Part, right: _Part) -> _Part:
    if len(left.ends) * len(right.starts) > _MAX_STRING_SET_SIZE:
        left, right = left.settled(), right.settled()
    joined = frozenset(
        suffix + prefix for suffix in left.ends for prefix in right.starts
    )
    if left.exact and right.exact:
        return _exact_strings(joined)
    query = _all_of([left.query, right.query, _contains_any(joined)])
    return _Part(
        joined if left.exact else left.starts,
        joined if right.exact else right.ends,
        query,
    ).settled()


def _alternate(parts: list[_Part]) -> _Part:
    if all(part.exact for part in parts):
        return _exact_strings(frozenset().union(*[part.starts for part in parts]))
    parts = [part.settled() for part in parts]
    prefixes = frozenset().union(*[p.starts for p in parts])
    suffixes = frozenset().union(*[p.ends for p in parts])
    return _Part(prefixes, suffixes, _any_of(part.query for part in parts))


def _analyze_char_class(members: list[tuple]) -> _Part:
    code_points: list[int] = []
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return _Part()
        code_points += (
            [value] if opcode is syntax.LITERAL else range(value[0], value[1] + 1)
        )
    is_expandable = len(code_points) <= _MAX_CHAR_CLASS_SIZE and all(
        chr(code).isascii() for code in code_points
    )
    return (
        _exact_strings(chr(code).lower() for code in code_points)
        if is_expandable
        else _Part()
    )


def _analyze_repeat(part: _Part, min_repeats: int, max_repeats: int) -> _Part:
    if min_repeats == 0:
        return _alternate([part, _exact_strings([""])]) if max_repeats == 1 else _Part()
    unrolled = reduce(_concatenate, [part] * min(min_repeats, _MAX_UNROLLED_REPEATS))
    return (
        unrolled
        if min_repeats == max_repeats <= _MAX_UNROLLED_REPEATS
        else unrolled.settled()
    )


def _analyze_element(opcode: object, value) -> _Part:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([(opcode, value)])
        case syntax.IN:
            return _analyze_char_class(value)
        case syntax.BRANCH:
            return _alternate([_analyze_sequence(branch) for branch in value[1]])
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.ATOMIC_GROUP:
            return _analyze_sequence(value)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            return _analyze_repeat(_analyze_sequence(value[2]), value[0], value[1])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _exact_strings([""])
    return _Part()


def _analyze_sequence(elements: Iterable[tuple]) -> _Part:
    return reduce(
        _concatenate,
        [_analyze_element(*element) for element in elements],
        _exact_strings([""]),
    )


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a trigram query that is satisfied by every text containing a match for `pattern`.

    Returns `MATCH_ALL` if no trigram is required, or if the pattern uses syntax that Java and Python do not share.
    """
    if _AMBIGUOUS_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        elements = parser.parse(pattern)
    except re.error:
        return MATCH_ALL
    return _analyze_sequence(elements).settled().query
