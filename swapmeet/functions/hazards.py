"""Detect valid patterns that risk catastrophic backtracking (ReDoS) in Java's regex engine.

A running match cannot be interrupted, so patterns are analyzed statically and never executed.
The checks are heuristics, not a guarantee: they cover the common hazards and favor false positives.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    exists,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from swapmeet.functions.syntax import is_literal
from swapmeet.functions.text import Rewrite, apply_rewrites

# A repeated alternation of literals where none is a prefix of another, so input can match in only one way.
_UNAMBIGUOUS_ALTERNATION = (
    r"(?iu)\((?:\?:)?+(?=[\p{L}\p{N} ,|-]++\)[*+{])"
    r"(?![^()]*?(?<=[(|:])([^()|]++)[^()]*?\|\1)(?![^()]*?(?<=[(|:])([^()|]+)[^()]*?\|\2[|)])[^()]++\)"
)
# A pattern's shape uses "a" for a literal letter or digit, "-" for a literal separator, "w" for an alphanumeric
# character class, "." for a broader class and "*" for a long repetition. Groups and "|" are preserved.
_TO_LONG_REPEATS = [
    (r"(?s)\\Q.*?(?:\\E|\z)|\\[^\p{Alnum}]|\\[shtnr]|~", "-"),
    (r"\\[bBAzZG]|(?<!\[)\^|\(\?[a-zA-Z-]*+\)", ""),
    (r"\(\?(?:[a-zA-Z-]*+:|<?[=!]|<\w++>|>)", "("),
    (r"\[(?:[\p{L}\d]-[\p{L}\d]|[\p{L}\d_]|\\[wd])++\]|\\d", r"\\w"),
    (r"\[\^?+\]?+[^\]]*+\]|\\[pP]\{[^}]*+\}|\\[^w]", "."),
    (r"(?:[*+]|\{\d++,\}|\{(?:\d++,)?(?:\d\d++|(?<=\)\{|\)\{\d,)[4-9])\})[?+]?", "*"),
]
_IGNORING_SHORT_REPEATS = [
    (r"[^\p{L}\p{N})*}](?:\?|\{0,\d\})", ".")
]  # an optional separator is no reliable boundary
_OPTIONAL_SEPARATOR = (
    r"(?<=[*+])(?:\\[^\p{Alnum}]|\\[sh]|[ ,;:/-])\*\??(?=\\[wd]|\[)"  # e.g. \w*\s*\w*
)
_MARKING_SHORT_REPEATS = [(r"(?:\{\d++,\d++\}|(?<!\})\?)[?+]?", "~")]
_TO_SHAPE = [
    (r"\{[\d,]++\}|\?", ""),
    (r"(?<!\\)[\p{L}\p{N}_]", "a"),
    (r"\\w", "w"),
    (r"[^aw.*~()|]", "-"),
    (
        r"\((?:-++[aw]++[*~][aw]*+|[aw]++[*~][aw]*+-++)\)\*",
        ".*",
    ),  # a separator makes the repetitions unambiguous
]
# Java limits backtracking by memoizing failed positions of greedy, unbounded, outermost groups. These forms bypass it.
_UNOPTIMIZED_BACKTRACKING = r"(?s)\)\{|\)[*+]\?|\\[1-9k]|\)[*+].*\)[*+?]"
# Matches from a position inside a repeated group, possibly within a nested group, to the repeated group's end.
_TO_END_OF_REPEATED_GROUP = r"(?:(?:[^()]|\((?:[^()]|\([^()]*+\))*+\))*+\)){1,4}\*"
# In repetitive input, assume an n-character literal recurs every 8**n positions, and at least every 64.
_CHARACTER_CHOICES = 8
_MAX_SPACING = 64
_MAX_STEPS = 1e30
_STEPS_PER_MINUTE = 1e10
# Even an exponential-time search takes only milliseconds on input this short.
_MAX_SAFE_LENGTH = 20


def detect_hazard(pattern: Column) -> Column:
    """Return the name of a construct that makes a valid pattern unsafe on typical-length input, or null.

    ``nested_repeat``, e.g. ``(a+)+`` or ``(.{1,3}){1,50}``, can cause exponential backtracking. So can
    ``repeated_choice``, e.g. ``(a|aa)+``, unless the alternation is unambiguous, as in ``(saw|axe)+``.
    ``many_options`` doubles the work with each ``a?``. ``grapheme_boundary`` can crash the regex engine.
    """

    def classify_shape(shape: Column) -> Column:
        is_nested, has_alternation = (
            shape.rlike(token + _TO_END_OF_REPEATED_GROUP) for token in ("[*~]", r"\|")
        )
        return when(is_nested, "nested_repeat").when(has_alternation, "repeated_choice")

    shape = _pattern_shape(
        regexp_replace(pattern, _UNAMBIGUOUS_ALTERNATION, "(.)"), _MARKING_SHORT_REPEATS
    )
    return (
        when(is_literal(pattern), None)
        .when(pattern.rlike(r"(?:\\?[^?]\?){20}|\?\)\{\d\d"), "many_options")
        .when(pattern.contains(r"\b{g}"), "grapheme_boundary")
        .otherwise(transform(array(shape), classify_shape)[0])
    )


def may_hang(pattern: Column, text_length: Column) -> Column:
    """Return whether a search on input of this length may hang and must be skipped. Narrower than ``detect_hazard``."""

    def is_unmitigated(hazard: Column) -> Column:
        return hazard.isNotNull() & (
            (hazard == "many_options") | pattern.rlike(_UNOPTIMIZED_BACKTRACKING)
        )

    is_exponential = (text_length > _MAX_SAFE_LENGTH) & exists(
        array(detect_hazard(pattern)), is_unmitigated
    )
    return is_exponential | (worst_case_steps(pattern, text_length) > _STEPS_PER_MINUTE)


def worst_case_steps(pattern: Column, text_length: Column | int) -> Column:
    """Estimate the worst-case step count of a valid pattern's sequential quantifiers on repetitive input.

    The match can start, and each repetition but the last can end, wherever the following literal occurs.
    These position counts multiply, and the last repetition scans the input once per combination.
    """
    scan_steps = lit(text_length).cast("double")

    def estimate_hits(literal: Column) -> Column:
        literal_length = length(regexp_replace(literal, "[^a-]", ""))
        return text_length / least(
            F.pow(lit(_CHARACTER_CHOICES), literal_length), lit(_MAX_SPACING)
        )

    def estimate_steps(chain: Column) -> Column:
        prefixes = regexp_extract_all(chain, lit(r"([^*]*?).\*"), 1)
        factors = transform(
            prefixes,
            lambda prefix, i: greatest(estimate_hits(prefix) / (i + 1), lit(1.0)),
        )
        return aggregate(
            factors,
            scan_steps,
            lambda acc, factor: least(acc * factor, lit(_MAX_STEPS)),
        )

    # Costs add rather than multiply across alternatives and delimited repetitions. A trailing repetition cannot fail.
    shape = _pattern_shape(
        regexp_replace(pattern, _OPTIONAL_SEPARATOR, ""), _IGNORING_SHORT_REPEATS
    )
    chains = split(shape, r"\*?\|(?![^()]*+\))|\*\z|(?<=[aw]\*)-\*?|(?<=a)-\*(?=[aw])")
    return when(is_literal(pattern), scan_steps).otherwise(
        array_max(transform(chains, estimate_steps))
    )


def _pattern_shape(pattern: Column, short_repeat_rewrites: list[Rewrite]) -> Column:
    return apply_rewrites(
        pattern, [*_TO_LONG_REPEATS, *short_repeat_rewrites, *_TO_SHAPE]
    )
