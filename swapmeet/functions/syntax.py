"""Syntactic analysis and simplification of regex patterns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
)

SPECIAL_CHARACTERS = r"\\\[\](){}.*+?^$|"

# An alternative and its trailing "|", provided it has only simple character classes and groups.
_ALTERNATIVE = (
    r"(?s)\G((?:[^|\\()\[]++|\\.|\[(?!\^\])[^\[\]\\]++\]|\([^()\[\\]*+\))*+)\|"
)
# Flags, quoted sections and backreferences, which let one alternative affect another.
_CROSSES_ALTERNATIVES = r"\(\?(?!:)|\\[1-9kQc]"
# All but the last ".*" in a consecutive run, and the escapes that can make such a run literal.
_REDUNDANT_WILDCARD = r"(?<!\\)\.\*(?=\.\*(?![+?*{\s#]))"
_QUOTES = r"\\[Qc]"


def is_literal(pattern: Column) -> Column:
    """Return whether the pattern contains no regex metacharacters."""
    return ~pattern.rlike(f"[{SPECIAL_CHARACTERS}]")


def remove_redundant_wildcards(pattern: Column) -> Column:
    """Collapse ``.*.*`` to ``.*`` in a valid pattern, which matches the same input with far less backtracking."""
    return when(pattern.rlike(_QUOTES), pattern).otherwise(
        regexp_replace(pattern, _REDUNDANT_WILDCARD, "")
    )


def split_alternatives(pattern: Column) -> Column:
    """Split a valid pattern into distinct top-level alternatives, or return ``[pattern]`` if splitting is unsafe."""
    alternatives = regexp_extract_all(concat(pattern, lit("|")), lit(_ALTERNATIVE), 1)
    is_splittable = ~pattern.rlike(_CROSSES_ALTERNATIVES) & (
        array_join(alternatives, "|") == pattern
    )
    return when(is_splittable, array_distinct(alternatives)).otherwise(array(pattern))
