"""Extract the literal substrings that a regex requires in order to match.

An *outline* is one alternative of a pattern with every optional or non-literal part replaced by a
dot. ``^(new|mint) acme.*saws?`` has two: ``.NEW ACME.SAW.`` and ``.MINT ACME.SAW.``. After case folding,
any matching text contains all the *pieces* (the literal substrings between the dots) of at least one
outline.

The rewrites below only relax constraints and never add any, so prefiltering on these substrings
produces no false negatives. Unsupported syntax yields an outline of a single dot, which imposes
no constraint.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    btrim,
    flatten,
    lit,
    lower,
    overlay,
    position,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    upper,
    when,
)

from swapmeet.functions.syntax import SPECIAL_CHARACTERS, is_literal
from swapmeet.functions.text import Rewrite, apply_rewrites

GAP = "."

_ESCAPE = r"\\(?:[pPxNb]\{[^}]*+\}|[pP].|x..|u....|k<\w++>|\d++|.)"
_CHARACTER_CLASS = r"\[\^?+\]?+(?:[^\[\]\\]++|\\.)*+\]"
_FLAGS = r"\(\?[a-zA-Z-]*+\)"
_OPTIONAL_CHARACTER = r"[^()|\[{}*?](?=[*?{])"
_QUANTIFIER = r"(?:[*?+]|\{[\d,]++\})"
_NON_LITERAL = rf"(?s)(?:[.^$+]|{_ESCAPE}|{_CHARACTER_CLASS}|{_FLAGS}|{_OPTIONAL_CHARACTER}){_QUANTIFIER}*+"
_FLAT_GROUP = r"\([^()]*+\)"


def _replace_with_gap_if(regex: str) -> Rewrite:
    return rf"(?s)\A.*?(?:{regex}).*", GAP


# Quoted sections, control escapes and flags that change how the rest of the pattern is parsed.
_UNSUPPORTED_SYNTAX = r"\\[Qc]|\(\?[a-zA-Z-]*[xc]"
_TO_COMMON_SYNTAX = [
    (
        r"(?<!\\c)\\\\",
        GAP,
    ),  # an escaped backslash, so that every remaining backslash starts an escape
    (rf"\\Q([^{SPECIAL_CHARACTERS}]*+)\\E", "$1"),  # quoted literal text
    _replace_with_gap_if(_UNSUPPORTED_SYNTAX),
]

# Special, optional or nested groups, and any other syntax that earlier rewrites did not handle.
_NOT_FLAT = r"[\[*?{]|\([^()]*+\("
_REMOVE_ONE_LEVEL = [
    (rf"{_FLAT_GROUP}\?", GAP),  # an optional group
    (r"\(([^()|]*+)\)(?!\?)", "$1"),  # a group without alternation
    (
        rf"{_FLAT_GROUP}\??+(?=(?:[^()]++|{_FLAT_GROUP})*+\))",
        GAP,
    ),  # an alternation nested in another group
]
_TO_FLAT_GROUPS = [
    (r"\(\?<?[=!]", "(|"),  # lookarounds are zero-width
    (r"\(\?(?:[a-zA-Z-]*+:|<\w++>|>)", "("),  # named, atomic and non-capturing groups
    (rf"{_QUANTIFIER}++", "?"),  # a quantified group may match zero times
    _replace_with_gap_if(r"\(\?"),  # a group that starts with a quantifier
    *_REMOVE_ONE_LEVEL * 3,
    _replace_with_gap_if(_NOT_FLAT),
]


def fold_case(text: Column) -> Column:
    """Case-fold text so that characters equal under Java's case-insensitive matching become identical."""
    # Lowercasing the Turkish dotted capital I adds a combining dot that Java's comparison does not produce.
    return upper(replace(lower(text), lit("\N{COMBINING DOT ABOVE}"), lit("")))


def extract_literal_outlines(pattern: Column) -> Column:
    """Return an array of the case-folded outlines of a valid pattern, one per alternative."""
    simplified = _apply_rewrites_if(pattern, _UNSUPPORTED_SYNTAX, _TO_COMMON_SYNTAX)
    simplified = regexp_replace(simplified, _NON_LITERAL, GAP)
    simplified = _apply_rewrites_if(simplified, _NOT_FLAT, _TO_FLAT_GROUPS)
    alternatives = split(fold_case(simplified), r"\|(?![^()]*+\))")
    outlines = flatten(transform(alternatives, _expand_longest_group))
    return when(is_literal(pattern), array(fold_case(pattern))).otherwise(outlines)


def pieces(outline: Column, min_bytes: int) -> Column:
    """Return the outline's literal substrings of at least ``min_bytes`` bytes, encoded as UTF-8."""
    return F.filter(
        split(outline, r"\.").cast("array<binary>"),
        lambda literal: F.length(literal) >= min_bytes,
    )


def _apply_rewrites_if(text: Column, regex: str, rewrites: list[Rewrite]) -> Column:
    """Rewrite only the few values that match ``regex``. The array wrapper ensures ``text`` is evaluated once."""
    return transform(
        array(text),
        lambda x: when(x.rlike(regex), apply_rewrites(x, rewrites)).otherwise(x),
    )[0]


def _expand_longest_group(alternative: Column) -> Column:
    """Expand the longest group: ``A(B|C)D`` -> ``[ABD, ACD]``. Others become gaps to avoid combinatorial growth."""
    groups = regexp_extract_all(alternative, lit(_FLAT_GROUP), 0)
    longest = array_max(
        transform(groups, lambda group: struct(F.length(group), group.alias("text")))
    )["text"]

    def expand_group(group: Column) -> Column:
        start = position(group, alternative)
        length = F.length(group)
        branches = split(btrim(group, lit("()")), r"\|")
        return transform(
            branches,
            lambda branch: regexp_replace(
                overlay(alternative, branch, start, length), _FLAT_GROUP, GAP
            ),
        )

    outlines = flatten(transform(array(longest), expand_group))
    return when(alternative.contains("("), outlines).otherwise(array(alternative))
