"""Extract the trigrams that a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase
ASCII. Unsupported constructs add no constraints, so a query has no false negatives.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

_MAX_CHARACTERS = 8
_MAX_STRINGS = 16

# Spark uses Java's regex engine, which interprets these differently from Python: nested character
# classes, class intersections, and the vertical whitespace escape.
_JAVA_ONLY = re.compile(r"\[(?:\\.|[^\]\\])*\[|&&|\\v")


@dataclass(frozen=True)
class Query:
    """Boolean trigram query: the AND of its terms if ``needs_all`` is true, otherwise the OR."""

    needs_all: bool
    terms: frozenset["str | Query"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )


MATCH_ALL = Query(needs_all=True, terms=frozenset())


def required_trigrams(pattern: str) -> Query:
    """Return a query that all matching texts satisfy, or ``MATCH_ALL`` if no trigram is required."""
    if _JAVA_ONLY.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="ignore", category=FutureWarning):
            parsed = syntax.parse(pattern)
    except re.error:
        return MATCH_ALL
    return (
        _as_query(_analyze_sequence(parsed))
        if not re.search(r"\(\?\w*u", pattern)
        else MATCH_ALL
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    """Return the set of possible matches if it is small, or else a query every match satisfies."""
    required_parts, strings = [], {""}
    for part in (_analyze_node(*node) for node in nodes):
        if isinstance(part, Query):
            required_parts += [strings, part]
            strings = {""}
        elif len(strings) * len(part) > _MAX_STRINGS:
            required_parts.append(strings)
            strings = part
        else:
            strings = {left + right for left in strings for right in part}
    return (
        _all_of(map(_as_query, [*required_parts, strings]))
        if required_parts
        else strings
    )


def _analyze_node(opcode: int, operand) -> set[str] | Query:
    match opcode:
        case syntax.LITERAL:
            return _analyze_character_class([(opcode, operand)])
        case syntax.IN:
            return _analyze_character_class(operand)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _analyze_sequence(operand[-1])
        case syntax.BRANCH:
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in operand[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = operand
            if (min_count, max_count) == (0, 1):
                return _merge_alternatives([{""}, _analyze_sequence(body)])
            prefix = _analyze_sequence(list(body) * min(min_count, 3))
            return prefix if min_count == max_count <= 3 else _as_query(prefix)
    return MATCH_ALL


def _analyze_character_class(members: Iterable[tuple]) -> set[str] | Query:
    characters = set()
    for opcode, operand in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        first, last = operand if opcode == syntax.RANGE else (operand, operand)
        if last > 127:
            return MATCH_ALL
        characters.update(
            chr(code_point).lower() for code_point in range(first, last + 1)
        )
    return characters if len(characters) <= _MAX_CHARACTERS else MATCH_ALL


def _merge_alternatives(parts: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(part, set) for part in parts):
        return set().union(*parts)
    return _any_of(map(_as_query, parts))


def _as_query(part: set[str] | Query) -> Query:
    if isinstance(part, Query):
        return part
    return _any_of(_all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in part)


def _all_of(terms: Iterable[str | Query]) -> Query:
    return Query(needs_all=True, terms=frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else Query(needs_all=False, terms=terms)
