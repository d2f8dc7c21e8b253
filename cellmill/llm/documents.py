"""Shared helpers for reading documents, building document keys and adding result columns.

A document has an integer ``doc_id`` and a ``text``. Other columns pass through unchanged, unless
a result column with the same name replaces them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from cellmill.operators.bloom import divide
from cellmill.operators.joins import MAX_FILTER_WORDS
from cellmill.sources.datasets import dataset_path

NULL_ID_SENTINEL = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus without enforcing a schema."""
    return spark.read.parquet(dataset_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def doc_key() -> Column:
    """Build the key that identifies and sorts documents: ``id`` (nulls last), then text ``digest``.

    Rows are treated as the same document only if both their ID and text match.
    """
    return struct(
        coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64(text_or_empty()).alias("digest"),
    )


def pack_rows(
    docs: DataFrame, result_names: Iterable[str], **temp_cols: Column
) -> DataFrame:
    """Pack each row into a ``row`` struct to avoid name collisions with the added ``temp_cols``.

    Input columns listed in ``result_names`` are dropped.
    """
    return docs.drop(*result_names).select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unpack_rows(rows: DataFrame, *result_cols: Column | str) -> DataFrame:
    """Reverse ``pack_rows`` and append ``result_cols``, computed from the temporary columns."""
    return rows.select("row", struct(*result_cols).alias("results")).select(
        "row.*", "results.*"
    )


def row_digest() -> Column:
    """Hash the packed row for use as a final sort tiebreaker. Supports columns of any type."""
    return xxhash64(col("row").cast("string"))


def split_by_bloom_filter(
    rows: DataFrame, doc_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``doc`` may be in ``doc_keys`` and those definitely absent.

    Uses a bounded-size Bloom filter, without a shuffle. A very large key set only adds false
    positives to the first DataFrame.
    """
    return divide(rows, doc_keys, xxhash64("doc"), MAX_FILTER_WORDS)


def apply_text_udf(func: Callable[[bytes], object], result_type: str) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each row's full text, using a batched Arrow UDF."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return arrow_udf(process_batch, spark_type)(text_or_empty().cast("binary"))


def with_text_results(
    docs: DataFrame, func: Callable[[bytes], tuple], result_schema: str
) -> DataFrame:
    """Apply ``func`` to each text and add its output as the columns in ``result_schema``."""
    result_names = StructType.fromDDL(result_schema).names
    return unpack_rows(
        pack_rows(docs, result_names, found=apply_text_udf(func, result_schema)),
        "found.*",
    )
