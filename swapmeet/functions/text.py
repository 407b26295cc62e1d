"""Normalization of free text and email addresses."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    substring_index,
    trim,
    when,
)

# A regular expression and its replacement.
Rewrite = tuple[str, str]


def apply_rewrites(text: Column, rewrites: Iterable[Rewrite]) -> Column:
    """Apply each regex replacement to the text, in order."""
    for pattern, replacement in rewrites:
        text = regexp_replace(text, pattern, replacement)
    return text


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"\s+", " "))


def distinct_words(text: Column) -> Column:
    """Return the text's distinct lowercase alphanumeric tokens, sorted."""
    return sort_array(
        array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}0-9]+"), 0))
    )


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an email address; return null if the result is empty."""
    return nullif(lower(trim(email)), lit(""))


def mail_domain(email: Column) -> Column:
    """Return the trimmed, lowercase domain after the last "@", or an empty string if there is no "@"."""
    return when(
        email.contains("@"), lower(trim(substring_index(email, "@", -1)))
    ).otherwise("")
