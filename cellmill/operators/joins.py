"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    lit,
    pmod,
    to_json,
    xxhash64,
)

from cellmill.functions.text import byte_size
from cellmill.operators.bloom import apply_bloom_filter
from cellmill.runtime.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 2**20
# Limits on the keys inlined in a query plan and on the rows in a broadcast Bloom filter.
MAX_PUSHED_KEYS = 1000
MAX_FILTER_WORDS = 2**20

# Per-row overhead of a broadcast hash table, excluding the row data.
_ENTRY_BYTES = 64


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str
) -> DataFrame:
    """Inner- or left-join a DataFrame with hot keys to one with few rows per key, using salting.

    Rows of ``skewed_df`` are salted with a hash of ``salt_by``. Each row of ``lookup_df`` is
    replicated only for the salts that occur with its key, so rare keys do not fan out.
    """
    num_salts = get_shuffle_partitions(skewed_df.sparkSession)
    salted_df = skewed_df.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def fits_broadcast(df: DataFrame, num_copies: int = 1) -> bool:
    """Scan ``df`` to estimate whether ``num_copies`` of it fit within the broadcast limit."""
    column_sizes = [
        coalesce(_value_bytes(name, kind), lit(0)) for name, kind in df.dtypes
    ]
    total_bytes = df.agg(F.sum(sum(column_sizes, lit(_ENTRY_BYTES)))).first()[0]
    return num_copies * (total_bytes or 0) <= MAX_BROADCAST_BYTES


def _value_bytes(name: str, kind: str) -> Column:
    if kind in ("string", "binary"):
        return byte_size(name)
    if kind.startswith(("array", "struct", "map")):
        # A nested number takes eight bytes in memory and at least two in JSON.
        return 4 * byte_size(to_json(name))
    return lit(8)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    uses: int = 1,
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small enough, and a salted join otherwise.

    In a loop, set ``uses`` to the number of joins with ``lookup_df`` so far, including this one.
    Each join broadcasts a new copy, so the broadcast limit then applies to their combined size.
    """
    if fits_broadcast(lookup_df, uses):
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, salt_by, how)


def row_key_in(keys: Iterable[str | bytes | None], kind: str = "string") -> Column:
    """Build an IN predicate on a ``row_key`` of type ``kind`` that supports Parquet pushdown."""
    non_null_keys = (key for key in keys if key is not None)
    encoded = {
        key.encode() if isinstance(key, str) else bytes(key) for key in non_null_keys
    }
    # A SQL string sends all keys to the JVM in one call instead of one call per key.
    sql_literals = ", ".join(f"{kind}(X'{key.hex()}')" for key in sorted(encoded))
    return expr(f"row_key IN ({sql_literals})") if encoded else lit(False)


def prefilter_by_keys(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop cells whose ``row_key`` is not in ``keys``, without shuffling ``cells``.

    Small key sets are pushed down to the scan to enable data skipping. Larger sets use a Bloom
    filter of bounded size. False-positive row keys pass through with all their cells, and the
    caller's own join must drop them.
    """
    keys = keys.select("row_key")
    collected_keys = keys.distinct().take(MAX_PUSHED_KEYS + 1)
    if len(collected_keys) <= MAX_PUSHED_KEYS:
        return cells.filter(
            row_key_in(
                (row.row_key for row in collected_keys), dict(cells.dtypes)["row_key"]
            )
        )
    return apply_bloom_filter(cells, keys, xxhash64("row_key"), MAX_FILTER_WORDS)
