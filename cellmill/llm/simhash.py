"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Text is read once and only fingerprints are shuffled. Fingerprints are deduplicated before they are
compared, so a heavily duplicated document costs no more than a unique one.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, nullif

from cellmill.llm.documents import (
    NULL_ID_SENTINEL,
    pack_rows,
    doc_key,
    apply_text_udf,
    row_digest,
    split_by_bloom_filter,
)
from cellmill.llm.pivot_join import find_close_pairs
from cellmill.operators.graphs import connected_components
from cellmill.operators.joins import salted_join
from cellmill.runtime.workspace import checkpoint

_SEED = 42
_HASH_BATCH_SIZE = 2**15


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    The text is split on ASCII whitespace, with A-Z lowercased. Text with fewer than
    ``shingle_words`` words forms a single shingle, and text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    hashes = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].ravel())
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def simhash_components(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected
    component is identified by its smallest id. Text is not truncated. Null or empty text has
    fingerprint zero, which is matched like any other. ``component_id`` is null only if every id in
    the component is null. Duplicate rows are preserved, other columns are ignored, and empty input
    returns an empty result.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    components = _link(fingerprints, max_distance)
    component_ids = salted_join(
        components.drop("doc"),
        _select_canonical_docs(components),
        "label",
        "fingerprint",
        "inner",
    )
    component_ids = component_ids.select(
        "fingerprint", nullif("doc.id", lit(NULL_ID_SENTINEL)).alias("component_id")
    )
    joined = salted_join(fingerprints, component_ids, "fingerprint", "doc", "inner")
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Drop near-duplicates, keeping one unmodified row per ``simhash_components`` component.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text and then
    of the whole row, so exact duplicates are removed too. Those are reduced map-side, before the
    shuffle.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    canonical_keys = _select_canonical_docs(_link(fingerprints, max_distance)).select(
        "doc"
    )
    duplicate_keys = fingerprints.groupBy("doc").count().filter("count > 1")
    possible_duplicates, unique_rows = split_by_bloom_filter(
        pack_rows(docs, [], doc=doc_key()), duplicate_keys
    )
    deduplicated = possible_duplicates.groupBy("doc").agg(
        min_by("row", row_digest()).alias("row")
    )
    distinct = unique_rows.select("doc", "row").union(deduplicated)
    return distinct.join(canonical_keys.hint("shuffle_hash"), "doc").select("row.*")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint = apply_text_udf(
        lambda text: simhash(text, shingle_words), "bigint"
    ).alias("fingerprint")
    return checkpoint(docs.select("doc_id", doc_key().alias("doc"), fingerprint))


def _link(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ``doc`` and component ``label``."""
    distinct = fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("doc"))
    labels = connected_components(find_close_pairs(distinct, max_distance)).toDF(
        "fingerprint", "label"
    )
    components = distinct.join(labels, "fingerprint", "left")
    return components.withColumn("label", coalesce("label", "fingerprint"))


def _select_canonical_docs(components: DataFrame) -> DataFrame:
    return components.groupBy("label").agg(F.min("doc").alias("doc"))
