"""Strict JSON decoding and compact JSON encoding of messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def decode_json(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Parse the JSON in ``json_col``, adding a column per schema field and a ``readable`` flag.

    A value is readable if it is exactly one complete UTF-8 JSON object; otherwise all its fields
    are null. ID fields accept only JSON integers that fit in 64 bits, and an invalid ID does not
    affect the other fields. A non-string value in a string field is returned as JSON text. For
    duplicate keys, the last value is used. Malformed input never fails the job.

    ``from_json`` ignores trailing content after the first value. To detect it, the payload is parsed
    as the first element of an array whose second element is a sentinel holding the payload's hash.
    The sentinel ends up in that position only if the parser consumed the whole payload as one value.
    """
    payload = try_validate_utf8(col(json_col).cast("string"))
    payload_hash = xxhash64(json_col).cast("string")
    wrapped = concat(lit("["), payload, lit(',{"_seal":"'), payload_hash, lit('"}]'))
    wire_fields = [
        StructField(f.name, VariantType() if _is_id(f) else StringType())
        for f in schema
    ]
    wire_schema = ArrayType(
        StructType([*wire_fields, StructField("_seal", StringType())])
    )

    # The generator blocks predicate pushdown, so each payload is parsed once regardless of downstream operations.
    parsed_df = df.select(
        "*",
        explode(array(from_json(wrapped, wire_schema, _STANDARD_JSON))).alias("_list"),
    )
    is_well_formed = (size("_list") == 2) & (get("_list", 1)["_seal"] == payload_hash)
    document = col("_document")
    return parsed_df.withColumn(
        "_document", when(is_well_formed, get("_list", 0))
    ).select(
        *df.columns,
        *[
            (_integer(document[f.name]) if _is_id(f) else document[f.name]).alias(
                f.name
            )
            for f in schema
        ],
        document.isNotNull().alias("readable"),
    )


def encode_json(schema: StructType) -> Column:
    """Serialize the schema's columns as a compact JSON object, omitting null fields."""
    return to_json(struct(*schema.names), {"ignoreNullFields": "true"})


def top_level_fields(text: Column) -> Column:
    """Return the ``field_name`` and ``json_type`` of each top-level JSON field, in order, including duplicates."""
    # Parsed as strings, "12" and 12 are indistinguishable, so prefix every JSON string with a marker first.
    entries = map_entries(
        from_json(regexp_replace(text, _JSON_STRING, '"s$1"'), "map<string,string>")
    )

    def describe_field(entry: Column) -> Column:
        first_char = substring(entry["value"], 1, 1)
        json_type = (
            when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(
            substr(entry["key"], lit(2)).alias("field_name"),
            json_type.alias("json_type"),
        )

    return transform(entries, describe_field)


def _is_id(field: StructField) -> bool:
    return field.dataType == LongType()


def _integer(value: Column) -> Column:
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
