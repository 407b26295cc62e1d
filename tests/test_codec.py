"""Tests for message encoding and decoding. The malformed payloads are synthetic."""

from pyspark.sql.functions import inline, lit

from swapmeet.functions.codec import decode_json, encode_json, top_level_fields
from swapmeet.schemas import OFFER

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"plain text",
    b"null",
    b"12",
    b'"text"',
    b'""',
    b"[]",
    b'[{"give":"a"}]',
    b'{"give":"a"',
    b'{"give":"a",}',
    b"{'give':'a'}",
    b'{"give":NaN}',
    b'{"give":"a\tb"}',
    b'{"give":"\xff"}',
    b'{"other":"\\q","give":"a"}',
    b'{"userId":01}',
    b'{"userId":"x","give":"a"',
    b'{"give":"a"} tail',
    b'{"give":"a"}{"give":"b"}',
    b'{"give":"a"},{"give":"b"}',
    b'{"give":"a"}]',
    b'{"give":"a"},{"_seal":"1"}]',
]
VALID_PAYLOADS = {
    b'{"offerGuid":"g","userId":1,"give":"a","take":"b"}': ("g", 1, "a", "b"),
    b' {\n "take" : "" , "extra": {"give": 1} } \n': (None, None, None, ""),
    b"{}": (None, None, None, None),
    b'{"Give":"a","userid":1,"take":null}': (None, None, None, None),
    b'{"userId":"12","give":"a"}': (None, None, "a", None),
    b'{"userId":1.0,"give":"a"}': (None, None, "a", None),
    b'{"userId":1e2,"give":"a"}': (None, None, "a", None),
    b'{"userId":true,"give":"a"}': (None, None, "a", None),
    b'{"userId":[1,{"give":"x"}],"give":"a"}': (None, None, "a", None),
    b'{"userId":{"k":1,"k":2},"give":"a"}': (None, None, "a", None),
    b'{"userId":9223372036854775808,"give":"a"}': (None, None, "a", None),
    b'{"userId":-9223372036854775808}': (None, -(2**63), None, None),
    b'{"userId":1,"userId":"x","give":"a","give":"b","take":"c","take":null}': (
        None,
        None,
        "b",
        None,
    ),
    b'{"userId":"x","userId":2}': (None, 2, None, None),
    b'{"offerGuid":7,"give":{"a": [1, "x"]},"take":false}': (
        "7",
        None,
        '{"a":[1,"x"]}',
        "false",
    ),
    b'{"gi\\u0076e":"\\ud83d\\ude00\\n","_seal":[]}': (None, None, "😀\n", None),
}


def decode_payloads(spark, payloads):
    df = spark.createDataFrame([(payload,) for payload in payloads], "payload binary")
    return [tuple(row) for row in decode_json(df, "payload", OFFER).collect()]


def test_decoding_requires_exactly_one_valid_json_object(spark):
    assert decode_payloads(spark, MALFORMED_PAYLOADS) == [
        (payload, None, None, None, None, False) for payload in MALFORMED_PAYLOADS
    ]


def test_decodes_fields_independently(spark):
    assert decode_payloads(spark, VALID_PAYLOADS) == [
        (payload, *fields, True) for payload, fields in VALID_PAYLOADS.items()
    ]


def test_encoding_is_compact_and_round_trips(spark):
    offers = [("g", 2**40, 'é "x" \\ /\t\x1f\x7f😀', ""), (None, None, None, None)]
    encoded_df = spark.createDataFrame(offers, OFFER).select(
        encode_json(OFFER).alias("text")
    )
    assert [row.text for row in encoded_df.collect()] == [
        '{"offerGuid":"g","userId":1099511627776,"give":"é \\"x\\" \\\\ /\\t\\u001F\x7f😀","take":""}',
        "{}",
    ]
    assert (
        decode_json(encoded_df, "text", OFFER).select(*OFFER.names).collect() == offers
    )


def test_top_level_fields_returns_names_and_json_types(spark):
    text = r'{"a":"12","a":12,"":"","t":"true","b":true,"n":null,"l":["\""],"o":{"k":1,"k":2},"\\":-1e999}'
    assert spark.range(1).select(inline(top_level_fields(lit(text)))).collect() == [
        ("a", "string"),
        ("a", "number"),
        ("", "string"),
        ("t", "string"),
        ("b", "boolean"),
        ("n", "null"),
        ("l", "array"),
        ("o", "object"),
        ("\\", "number"),
    ]
