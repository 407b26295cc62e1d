"""DataFrame transformations shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, struct, translate, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swapmeet.llm.arrays import CHUNK_BYTES, iter_chunks


def derive_columns(
    df: DataFrame,
    compute_fn: Callable[..., Mapping],
    schema: str,
    input_cols: Sequence[str] = ("text",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``. ``compute_fn`` takes a chunk of ``input_cols`` and returns values by column name."""
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def compute_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch.flatten(), chunk_bytes):
                outputs = compute_fn(*chunk)
                output_batch = pa.record_batch(
                    {field.name: outputs[field.name] for field in fields}
                )
                yield output_batch.cast(pa.schema(fields)).to_struct_array()
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    compute_udf = arrow_udf(compute_in_chunks, result_type).asNondeterministic()
    result_col = temp_column_name()
    with_result = df.withColumn(result_col, compute_udf(struct(*input_cols)))
    return with_result.withColumns(
        {name: col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def temp_column_name() -> str:
    """Return a unique column name that will not collide with any input column."""
    return f"c{uuid.uuid4().int}"


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` and return only the columns of ``docs``, protecting passthrough columns from name collisions."""
    aliases = [
        name if name in ("doc_id", "text") else temp_column_name()
        for name in docs.columns
    ]
    return operator(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def document_key() -> Column:
    """Return a composite key of id and text hash, which distinguishes documents with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join ``docs`` to ``findings``, which must have one row per ``document_key``."""
    join_key = temp_column_name()
    replaced_cols = [name for name in findings.columns if name != "document"]
    keyed_docs = docs.withColumn(join_key, document_key()).drop(*replaced_cols)
    return keyed_docs.join(
        findings.withColumnRenamed("document", join_key), join_key, how
    ).drop(join_key)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Return ``doc_id, text, label`` for at most ``sample_size`` ids labelled 0 or 1, sampled by id hash."""
    valid_labels = labels.where(col(label_col).isin(0, 1) & col("doc_id").isNotNull())
    binary_labels = valid_labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    )
    sampled_labels = binary_labels.orderBy(xxhash64("doc_id"), "label").limit(
        sample_size
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")


def with_running_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_col: str,
    block_col: str,
    order: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum of ``value`` within each group, ordered by ``block_col`` and then ``order``.

    Blocks are sorted independently and only their totals are combined, so this scales to groups of any size.
    """
    block_totals = df.groupBy(group_col, block_col).agg(F.sum(value).alias("total"))
    offset = F.sum("total").over(
        Window.partitionBy(group_col).orderBy(block_col)
    ) - col("total")
    block_window = (
        Window.partitionBy(group_col, block_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = df.join(
        block_totals.select(group_col, block_col, offset.alias(output_col)),
        [group_col, block_col],
    )
    return with_offsets.withColumn(
        output_col, col(output_col) + F.sum(value).over(block_window)
    )


def lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Embed ``rows`` in the plan as a local relation, which has a known size and needs no Python workers."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(row_type)), row_type
    )
