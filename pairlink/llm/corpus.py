"""Spark helpers shared by the corpus operators: table readers, Arrow UDFs and Parquet staging."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairlink.llm.batches import slices
from pairlink.operators.skew import lookup, repartition_small_input
from pairlink.workspace import stage_to_parquet

MEGABYTE = 2**20
BATCH_BYTES = 4 * MEGABYTE

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Keep row groups small even when a single row is several megabytes.
_STAGE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * MEGABYTE),
    "parquet.page.size.row.check.min": "1",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use every core."""
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by the empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_key() -> Column:
    """Build a document's join key from its id and a hash of its text.

    Rows with the same key are the same document. Unlike a plain id, the key also matches null ids.
    """
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(sanitized_text()).alias("text_hash"),
    )


def deterministic_uniform(purpose: str) -> Column:
    """Hash the document key, salted with ``purpose``, to a pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(purpose), document_key()), 11) / 2.0**53


def temp_column_name() -> str:
    """Generate a unique column name to avoid collisions with input columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def annotate(
    docs: DataFrame,
    batch_fn: Callable[..., Sequence],
    schema: str,
    *inputs: Column,
    part_bytes: int = MEGABYTE,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same names.

    ``batch_fn`` receives about ``part_bytes`` of whole texts, followed by the other ``inputs``, as
    Arrow arrays. It returns the values of each new column. Other columns stay in the JVM, and no
    shuffle is needed.
    """
    limit_arrow_batch_size(docs.sparkSession)
    fields = list(arrow_schema(schema))

    def process_chunks(columns: Sequence[pa.Array]) -> Iterator[pa.Array]:
        for chunk in slices(pc.binary_length(columns[0]).to_numpy(), part_bytes):
            results = batch_fn(*(column[chunk] for column in columns))
            arrays = [
                pa.array(values, field.type) for values, field in zip(results, fields)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(process_chunks(columns)))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    udf = arrow_udf(process_batch, schema).asNondeterministic()
    temp_col = temp_column_name()
    return (
        docs.withColumn(temp_col, udf(sanitized_text(), *inputs))
        .withColumns({field.name: col(temp_col)[field.name] for field in fields})
        .drop(temp_col)
    )


def with_lookup_column(
    rows: DataFrame, key: Column, table: DataFrame, name: str
) -> DataFrame:
    """Left join a two-column (unique key, value) table on ``key``, adding the value as ``name``.

    Struct keys also match on null fields. ``rows`` is shuffled only if the table is too large to
    broadcast, and its columns pass through regardless of their names.
    """
    temp_cols = [temp_column_name() for _ in rows.columns]
    keyed_df = rows.select("*", key).toDF(*temp_cols, "key")
    joined_df = lookup(keyed_df, table.toDF("key", "value"), "key", "left")
    return joined_df.select(*temp_cols, "value").toDF(*rows.columns, name)


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """Stage a result as Parquet in the shared directory and free its upstream shuffle files."""
    return stage_to_parquet(rows, purpose, **_STAGE_OPTIONS)
