"""Read the offer and user collections from any Spark data source."""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error
from pyspark.sql.types import StructField, StructType

from swapmeet.schemas import MESSAGE_FIELD_NAMES
from swapmeet.sources.addresses import parse_address
from swapmeet.workspace import materialize, run_concurrently

# Reads the state of a collection at call time.
Scan = Callable[[SparkSession], DataFrame]

_FIELD_NAME_MAPPINGS = {"snake": {}, "camel": MESSAGE_FIELD_NAMES}
_MISSING_KEY_MESSAGE = "this job needs an integer key in every document: name its field in the address, as in ?key=id"


@dataclass(frozen=True)
class Collection:
    """A document collection read with an explicit schema.

    ``format`` and ``options`` select the data source, such as ``parquet`` or ``json`` with a
    ``path``, or a document store's connector. ``spelling`` maps column names to source field names
    where the two differ. If ``needs_key`` is set, evaluating a null ``doc_id`` raises an error.
    """

    schema: StructType
    path: str | None = None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    spelling: dict[str, str] = field(default_factory=dict)
    needs_key: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents."""
        source_schema = StructType(
            [
                StructField(self.spelling.get(f.name, f.name), f.dataType)
                for f in self.schema
            ]
        )
        documents = spark.read.load(
            self.path, self.format, source_schema, **self.options
        )
        documents = documents.select(*source_schema.names).toDF(*self.schema.names)
        if self.needs_key:
            return documents.withColumn(
                "doc_id", coalesce("doc_id", raise_error(_MISSING_KEY_MESSAGE))
            )
        return documents

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read documents with a valid (positive) ``user_id``. The filter is pushed down to the source."""
        return self.read(spark).filter(col("user_id") > 0)


def open_collection(address: str, schema: StructType) -> Collection:
    """Return the collection at ``PATH?option=value&...``. The path can be omitted if the connector needs none.

    ``format`` selects the data source, Parquet by default. ``spelling=camel`` reads camelCase fields
    such as ``offerGuid`` and ``userId``, and ``key`` names the integer field to use as ``doc_id``.
    All other options are passed to the data source.
    """
    path, options = parse_address(address)
    case_style = options.pop("spelling", "snake")
    if case_style not in _FIELD_NAME_MAPPINGS:
        raise ValueError(
            f"spelling must be one of {', '.join(_FIELD_NAME_MAPPINGS)}, not {case_style!r}"
        )
    field_mapping = _FIELD_NAME_MAPPINGS[case_style] | (
        {"doc_id": options.pop("key")} if "key" in options else {}
    )
    return Collection(
        schema, path or None, options.pop("format", "parquet"), options, field_mapping
    )


def snapshot_documents(documents: DataFrame) -> DataFrame:
    """Return a snapshot for repeatable reads. File listings are already fixed; a live store is materialized."""
    return documents if documents.inputFiles() else materialize(documents)


@dataclass(frozen=True)
class Store:
    """The matcher's lookup tables. Without ``users``, matches have no contact details.

    ``blocked_takes`` is a blocklist whose ``take`` column holds patterns that must not be evaluated.
    """

    offers: Scan
    users: Scan | None = None
    blocked_takes: Scan | None = None

    def snapshot(self, spark: SparkSession) -> "Store":
        """Return a materialized snapshot of the store, isolated from later writes."""

        def materialize_scan(scan: Scan | None) -> Scan | None:
            if scan is None:
                return None
            df = materialize(scan(spark))
            return lambda _: df

        scans = (self.offers, self.users, self.blocked_takes)
        return Store(
            *run_concurrently(
                spark, *[partial(materialize_scan, scan) for scan in scans]
            )
        )
