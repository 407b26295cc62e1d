"""Add users' contact details to offers and matches.

These are plain left joins, so an unknown user yields nulls and a duplicate user id duplicates the row.
The users table grows with the data, so it has no broadcast hint; adaptive query execution broadcasts it
when its runtime size allows, and otherwise splits the skewed partition of a hot user.
"""

from pyspark.sql import DataFrame

from swapmeet.schemas import CONTACT, SIDES


def contact_columns(side: str) -> list[str]:
    """Return the contact column names for one side of a match, such as ``dbEmail``."""
    return [side + name.capitalize() for name in CONTACT.names]


def with_owner_contact(offers: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``email``, ``fname`` and ``lname`` for each offer's ``userId``."""
    return _join_users(offers, users, "userId", CONTACT.names)


def with_both_contacts(matches: DataFrame, users: DataFrame) -> DataFrame:
    """Add the contact columns for both sides of each match."""
    for side in SIDES:
        matches = _join_users(matches, users, f"{side}UserId", contact_columns(side))
    return matches


def _join_users(
    df: DataFrame, users: DataFrame, join_key: str, new_columns: list[str]
) -> DataFrame:
    contacts = users.select("user_id", *CONTACT.names).toDF(join_key, *new_columns)
    return df.join(contacts, join_key, "left").select(*df.columns, *new_columns)
