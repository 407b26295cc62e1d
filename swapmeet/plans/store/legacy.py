"""Jobs for the legacy store, whose raw JSON documents use the field names ``offer_guid`` and ``user_id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from swapmeet.functions.codec import decode_json
from swapmeet.operators.joins import join_summary
from swapmeet.operators.offers import OFFER_FIELDS, is_storable
from swapmeet.schemas import (
    CONTACT,
    LEGACY_DOCUMENT,
    MESSAGE_FIELD_NAMES,
    OFFER,
    STORED_OFFER,
    extend_schema,
    select_fields,
)
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.sources.outputs import AppendTable, replace_table
from swapmeet.workspace import materialize, resolve_output_folder, run_concurrently

_TEXT_SCHEMAS = {
    "offer": select_fields(STORED_OFFER, "offer_guid", "give", "take"),
    "user": CONTACT,
}
_LEGACY_OFFER_SCHEMA = extend_schema(OFFER, offer_guid="string", user_id="long")
_MERGED_OFFER_SCHEMA = extend_schema(STORED_OFFER, legacy_doc_id="long")


def scan_legacy_documents(
    spark: SparkSession, inputs: Inputs, id_field: str = "user_id"
) -> DataFrame:
    """Read offers and users from the legacy store.

    Returns the documents whose ``id_field`` is a positive integer. Text fields that do not apply to
    a document's ``doc_kind`` are null.
    """
    text_schema = StructType(
        [field for fields in _TEXT_SCHEMAS.values() for field in fields]
    )
    schema = extend_schema(text_schema, **{id_field: "long"})
    documents = decode_json(
        Dataset(spark, inputs).legacy_documents(), "doc_json", schema
    )
    text_cols = [
        when(col("doc_kind") == doc_kind, col(name)).alias(name)
        for doc_kind, fields in _TEXT_SCHEMAS.items()
        for name in fields.names
    ]
    return documents.filter(col(id_field) > 0).select(
        "doc_id", "doc_kind", col(id_field).alias("user_id"), *text_cols
    )


def migrate_legacy_offers(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Migrate legacy offers into a copy of the current collection using an insert-only merge.

    Returns each legacy offer with its ``outcome``: "rejected" if it lacks a guid or a valid user id, "present"
    if its guid is already stored, "superseded" if a later document has the same guid, otherwise "inserted".
    Inserted offers are appended to the ``offers`` table with a null ``doc_id`` and their original id in
    ``legacy_doc_id``. Rejected offers are written to ``quarantine`` with their raw JSON.
    """
    data = Dataset(spark, inputs)
    output = resolve_output_folder(spark, output)
    stored_offers = data.offers.read(spark)
    target = AppendTable(spark, f"{output}/offers", _MERGED_OFFER_SCHEMA)
    classified, _ = run_concurrently(
        spark,
        lambda: materialize(
            _classify_legacy_offers(data.legacy_documents(), stored_offers)
        ),
        lambda: target.append(stored_offers.to(_MERGED_OFFER_SCHEMA), batch_id=0),
    )

    inserts = classified.filter(col("outcome") == "inserted").withColumnRenamed(
        "doc_id", "legacy_doc_id"
    )
    already_migrated = target.read().dropna(subset="legacy_doc_id")
    rejected = classified.filter(col("outcome") == "rejected").select(
        *LEGACY_DOCUMENT.names
    )
    run_concurrently(
        spark,
        lambda: target.append(
            inserts.join(already_migrated, "offer_guid", "anti").to(
                _MERGED_OFFER_SCHEMA
            )
        ),
        lambda: replace_table(rejected, f"{output}/quarantine"),
    )
    return classified.select("doc_id", *OFFER_FIELDS, "outcome")


def _classify_legacy_offers(
    documents: DataFrame, stored_offers: DataFrame
) -> DataFrame:
    """Return legacy offers with their migration ``outcome``, keeping the raw JSON only for rejected offers."""
    coalesced_cols = {
        legacy: coalesce(current, legacy)
        for legacy, current in MESSAGE_FIELD_NAMES.items()
    }
    raw_offers = documents.filter(col("doc_kind") == "offer")
    offers = decode_json(raw_offers, "doc_json", _LEGACY_OFFER_SCHEMA).withColumns(
        coalesced_cols
    )

    candidates = offers.filter(is_storable()).select(
        "offer_guid", "doc_id", lit(False).alias("in_store")
    )
    guid_summary = (
        candidates.union(stored_offers.select("offer_guid", lit(None), lit(True)))
        .groupBy("offer_guid")
        .agg(F.max("doc_id").alias("last_doc_id"), F.max("in_store").alias("in_store"))
        .dropna(subset="last_doc_id")
    )
    outcome = (
        when(~is_storable(), "rejected")
        .when(col("in_store"), "present")
        .when(col("doc_id") < col("last_doc_id"), "superseded")
        .otherwise("inserted")
    )
    raw_json = when(~is_storable(), col("doc_json")).alias("doc_json")
    joined = join_summary(offers, guid_summary, ["offer_guid"], "left")
    return joined.select(
        "doc_id", "doc_kind", raw_json, *OFFER_FIELDS, outcome.alias("outcome")
    )
