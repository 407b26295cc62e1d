"""Explicit schemas for messages and stored tables. Schemas are never inferred on read."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_ID = LongType()
_TIME = TimestampType()


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, for jobs that decode just part of a message."""
    return StructType([schema[name] for name in names])


def extend_schema(schema: StructType, **fields: str) -> StructType:
    """Return a copy of the schema with additional fields, given as ``name="type"`` keyword arguments."""
    extended = StructType(list(schema))
    for name, data_type in fields.items():
        extended.add(name, data_type)
    return extended


# Messages. In a match, "stream" is the incoming offer and "db" is the stored offer it matched.
OFFER = _build_schema(offerGuid=_TEXT, userId=_ID, give=_TEXT, take=_TEXT)
CONTACT = _build_schema(email=_TEXT, fname=_TEXT, lname=_TEXT)
OFFER_WITH_CONTACT = StructType(OFFER.fields + CONTACT.fields)
PLAIN_MATCH = _build_schema(
    streamOfferGuid=_TEXT,
    streamUserId=_ID,
    streamGive=_TEXT,
    streamTake=_TEXT,
    dbOfferGuid=_TEXT,
    dbUserId=_ID,
    dbGive=_TEXT,
    dbTake=_TEXT,
)
MATCH_CONTACTS = _build_schema(
    streamEmail=_TEXT,
    streamFname=_TEXT,
    streamLname=_TEXT,
    dbEmail=_TEXT,
    dbFname=_TEXT,
    dbLname=_TEXT,
)
MATCH = StructType(PLAIN_MATCH.fields + MATCH_CONTACTS.fields)
MATCH_GUIDS = select_fields(MATCH, "streamOfferGuid", "dbOfferGuid")
MATCH_USERS = select_fields(MATCH, "streamUserId", "dbUserId")

# Maps each side of a match to the opposite side.
SIDES = {"stream": "db", "db": "stream"}

# Topics. A record is identified by its partition and offset; redeliveries appear as identical rows.
TOPIC_ROW = _build_schema(
    msg_partition=_ID, msg_offset=_ID, ts=_TIME, payload=BinaryType()
)
RECORD_KEY = ["msg_partition", "msg_offset"]
RECORD_ORDER = ["ts", "msg_partition", "msg_offset"]

# Stored tables. Two offer fields have different names in the store and in messages.
MESSAGE_FIELD_NAMES = {"offer_guid": "offerGuid", "user_id": "userId"}
STORED_OFFER = _build_schema(
    doc_id=_ID, offer_guid=_TEXT, user_id=_ID, give=_TEXT, take=_TEXT, updated_at=_TIME
)
STORED_USER = _build_schema(
    doc_id=_ID, user_id=_ID, email=_TEXT, fname=_TEXT, lname=_TEXT, updated_at=_TIME
)
USER_CHANGE = _build_schema(
    change_id=_ID,
    op=_TEXT,
    doc_id=_ID,
    user_id=_ID,
    email=_TEXT,
    fname=_TEXT,
    lname=_TEXT,
    changed_at=_TIME,
)
ARCHIVE_LINE = _build_schema(
    file_name=_TEXT, line_no=_ID, written_at=_TIME, line_text=_TEXT
)
MAIL_ATTEMPT = _build_schema(
    attempt_id=_ID,
    msg_partition=_ID,
    msg_offset=_ID,
    side=_TEXT,
    recipient=_TEXT,
    attempted_at=_TIME,
    sent=BooleanType(),
    reply_code=IntegerType(),
)
LEGACY_DOCUMENT = _build_schema(doc_id=_ID, doc_kind=_TEXT, doc_json=_TEXT)
EVENT = _build_schema(event_id=_ID, ts=_TIME)
