"""Email notifications for matches, one for each side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, format_string, inline, lit, struct, when

from swapmeet.schemas import SIDES

# Email templates. The placeholders are, in order: the recipient's first and last name, the partner's
# first and last name, the recipient's give and take, the partner's give and take.
SUBJECT = "New match"
BODY_TEMPLATES = {
    "stream": "Hello %s %s, the offer you just proposed was matched with %s %s ! you proposed %s for %s. Your match propose %s for %s",
    "db": "Hello %s %s,  %s %s matched an offer that matches your offer ! you proposed %s for %s. Your match propose %s for %s",
}

MAIL_SCHEMA = "streamOfferGuid string, dbOfferGuid string, side string, recipient string, subject string, body string"


def explode_sides(matches: DataFrame, **fields: str) -> DataFrame:
    """Explode each match into two rows, adding ``side`` and the given fields resolved for that side.

    Each field is a column name template in which ``{own}`` and ``{other}`` stand for the sides, as in
    ``explode_sides(matches, recipient="{own}Email", offered="{other}Give")``.
    """

    def build_side_struct(side: str) -> Column:
        columns = [
            col(template.format(own=side, other=SIDES[side])).alias(name)
            for name, template in fields.items()
        ]
        return struct(lit(side).alias("side"), *columns)

    return matches.select("*", inline(array(*map(build_side_struct, SIDES))))


def render_mails(matches: DataFrame) -> DataFrame:
    """Return two rows per match, each with the fields of one email. A missing name or text renders as "null"."""
    body = when(col("side") == "stream", _render_body("stream")).otherwise(
        _render_body("db")
    )
    mails = explode_sides(
        matches,
        recipient="{own}Email",
        own_guid="{own}OfferGuid",
        partner_guid="{other}OfferGuid",
    )
    return mails.withColumns({"subject": lit(SUBJECT), "body": body})


def _render_body(side: str) -> Column:
    parties = (side, SIDES[side])
    name_columns = [party + field for party in parties for field in ("Fname", "Lname")]
    text_columns = [party + field for party in parties for field in ("Give", "Take")]
    return format_string(BODY_TEMPLATES[side], *name_columns, *text_columns)
