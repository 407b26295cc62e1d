"""Matching semantics: a ``take`` is a Java regex that accepts a ``give`` if it matches anywhere in it."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    length,
    lit,
    rlike,
    try_reflect,
    when,
)

from swapmeet.functions.hazards import may_hang
from swapmeet.functions.syntax import is_literal, remove_redundant_wildcards

_JAVA_PATTERN = "java.util.regex.Pattern"
# Only repeated groups, grapheme constructs or many quantifiers risk deep recursion or catastrophic backtracking.
_NEEDS_GUARD = r"\)[*+{]|\\[XR]|\\b\{|\A(?:[^*+?{]*+[*+?{]){5}"
# Wrapping a pattern in these turns a full match into a substring search. The newline ends any (?x) comment.
_BEFORE, _AFTER = "(?s:.*?)(?:", "(?x)\n)(?s:.*)"

# Defines the SQL function accepts(take, give). It returns false on stack overflow but does not skip slow searches.
ACCEPTS_FUNCTION = rf"""
    CREATE OR REPLACE TEMPORARY FUNCTION accepts(take STRING, give STRING) RETURNS BOOLEAN
    RETURN CASE
        WHEN take IS NULL OR give IS NULL THEN false
        WHEN try_reflect('{_JAVA_PATTERN}', 'compile', take) IS NULL THEN false
        WHEN take NOT RLIKE r'{_NEEDS_GUARD}' THEN give RLIKE take
        ELSE 'true' <=> try_reflect(
            '{_JAVA_PATTERN}',
            'matches',
            '{_BEFORE}' || coalesce(try_reflect('{_JAVA_PATTERN}', 'compile', take || r'\E'), take) || '{_AFTER}',
            give
        )
    END
"""


def is_valid(pattern: Column) -> Column:
    """Return whether the pattern compiles as a Java regex; false for null."""
    compiled = try_reflect(lit(_JAVA_PATTERN), lit("compile"), pattern)
    return (
        when(pattern.isNull(), False)
        .when(is_literal(pattern), True)
        .otherwise(compiled.isNotNull())
    )


def is_invalid(pattern: Column) -> Column:
    """Return whether the pattern is non-null and fails to compile."""
    return pattern.isNotNull() & ~is_valid(pattern)


def needs_guard(pattern: Column) -> Column:
    """Return whether the pattern must be evaluated with ``is_found`` rather than directly with ``rlike``."""
    return pattern.rlike(_NEEDS_GUARD)


def is_found(pattern: Column, text: Column) -> Column:
    """Return whether an already validated pattern matches anywhere in the text. Literals skip regex compilation.

    Returns null if the search overflows the JVM stack or is skipped because it might hang.
    """
    simplified = remove_redundant_wildcards(pattern)
    return (
        when(is_literal(pattern), contains(text, pattern))
        .when(~needs_guard(pattern), rlike(text, pattern))
        .when(~may_hang(simplified, length(text)), _is_found_guarded(simplified, text))
    )


def accepts(take: Column, give: Column) -> Column:
    """Return whether ``take`` matches in ``give``; false for nulls, invalid patterns and inconclusive searches."""
    return coalesce(
        when(give.isNotNull() & is_valid(take), is_found(take, give)), lit(False)
    )


def is_found_ignoring_case(pattern: Column, text: Column) -> Column:
    """Like ``is_found``, but with Unicode-aware case-insensitive matching."""
    return is_found(concat(lit("(?iu)"), pattern), text)


def _is_found_guarded(pattern: Column, text: Column) -> Column:
    """Search via ``try_reflect``, which returns null on error.

    Reflection only offers a full match, so the pattern is wrapped. An unterminated quote must be closed first.
    """
    terminated = concat(pattern, lit(r"\E"))
    inner = when(pattern.contains(r"\Q") & is_valid(terminated), terminated).otherwise(
        pattern
    )
    wrapped = concat(lit(_BEFORE), inner, lit(_AFTER))
    return try_reflect(lit(_JAVA_PATTERN), lit("matches"), wrapped, text) == "true"
