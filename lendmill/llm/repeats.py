"""Pre- and post-processing for substring deduplication: distinct texts and their shared fingerprints.

A fingerprint (the ``mark`` column) is the hash of a winnowed k-mer. Texts that share a long enough substring also
share a fingerprint, so the search can skip all text around fingerprints that occur only once. Hash collisions only
reduce how much is skipped.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    monotonically_increasing_id,
    sha2,
    unhex,
    when,
    xxhash64,
)

from lendmill.llm import columns
from lendmill.llm.buckets import bucket_count, map_buckets, salt_hashes, to_buckets
from lendmill.llm.hashing import Minimizers
from lendmill.llm.texts import run_start_mask

_FINGERPRINT_MASK = 2**31 - 1
_FINGERPRINT_SCHEMA = "mark bigint, text_hash bigint, settled boolean"
_FINGERPRINT_RECORD_BYTES = 17


def text_digest() -> Column:
    """Return the first 128 bits of the text's SHA-256, used to identify exact duplicates."""
    return unhex(sha2(columns.text_or_empty(), 256).substr(1, 32))


def with_ordered_id(df: DataFrame, id_col: str, *order_by: Column | str) -> DataFrame:
    """Sort globally and add a monotonically increasing, non-consecutive id. Callers must pin the result."""
    return df.orderBy(*order_by).withColumn(id_col, monotonically_increasing_id())


def build_text_catalog(documents: DataFrame) -> DataFrame:
    """Return one row per distinct text: its ``digest``, smallest id (``first_id``), ``n_rows`` and ``place``.

    ``place`` increases with ``first_id``, with nulls last and ties broken by digest. ``n_ids`` is less than
    ``n_rows`` if the text occurs more than once under the same id.
    """
    by_digest = (
        documents.groupBy(text_digest().alias("digest"), "doc_id")
        .count()
        .groupBy("digest")
    )
    catalog = by_digest.agg(
        F.min("doc_id").alias("first_id"),
        F.sum("count").alias("n_rows"),
        count("*").alias("n_ids"),
    )
    return with_ordered_id(catalog, "place", col("first_id").asc_nulls_last(), "digest")


def find_shared_fingerprints(
    documents: DataFrame,
    minimizer_fn: Callable[[pa.Array], Minimizers],
    within_text: bool,
    expected_marks: int,
) -> DataFrame:
    """Return the fingerprints (``marks``) each ``text_hash`` shares with other texts, omitting texts with none.

    With ``within_text``, fingerprints repeated inside one text also count. Only hashes are shuffled, with the bucket
    count sized for about ``expected_marks`` of them. A fingerprint shared within a chunk is flagged ``settled``
    map-side, and only one of its records is co-located with those from other chunks.
    """

    def emit_fingerprints(texts: pa.Array, text_hashes: pa.Array) -> tuple:
        minimizers = minimizer_fn(texts)
        order = np.argsort(minimizers.marks, kind="stable")
        fingerprints = minimizers.marks[order]
        text_indices = minimizers.owners[order]
        run_starts = np.flatnonzero(run_start_mask(fingerprints, text_indices))
        is_repeated = np.diff(run_starts, append=len(fingerprints)) > 1
        fingerprints = fingerprints[run_starts]
        source_hashes = text_hashes.to_numpy()[text_indices[run_starts]]
        is_first = run_start_mask(fingerprints)
        shared_in_chunk = _is_shared(
            fingerprints, source_hashes, is_repeated & within_text
        )
        emit_mask = is_first | shared_in_chunk
        return (
            salt_hashes(fingerprints, ~is_first)[emit_mask],
            fingerprints[emit_mask],
            source_hashes[emit_mask],
            shared_in_chunk[emit_mask],
        )

    def filter_shared(*fields: pa.Array) -> tuple:
        order = np.argsort(fields[0].to_numpy())
        fingerprints, text_hashes, shared_in_chunk = (
            np.asarray(field)[order] for field in fields
        )
        shared_mask = _is_shared(fingerprints, text_hashes, shared_in_chunk)
        return text_hashes[shared_mask], (
            fingerprints[shared_mask] >> 16 & _FINGERPRINT_MASK
        ).astype(np.int32)

    n_buckets = bucket_count(
        documents.sparkSession, expected_marks * _FINGERPRINT_RECORD_BYTES
    )
    buckets = to_buckets(
        documents.select("text", xxhash64("text")),
        emit_fingerprints,
        _FINGERPRINT_SCHEMA,
        n_buckets,
    )
    shared_fingerprints = map_buckets(
        buckets, filter_shared, "text_hash bigint, mark int"
    )
    return shared_fingerprints.groupBy("text_hash").agg(
        collect_set("mark").alias("marks")
    )


def _is_shared(
    fingerprints: np.ndarray, text_hashes: np.ndarray, known_shared: np.ndarray
) -> np.ndarray:
    """Flag fingerprints that span several texts or have a ``known_shared`` record. Requires sorted fingerprints."""
    is_first = run_start_mask(fingerprints)
    group_ids = np.cumsum(is_first) - 1
    return (
        np.bincount(
            group_ids, known_shared | (text_hashes != text_hashes[is_first][group_ids])
        )[group_ids]
        > 0
    )


def in_shared_fingerprints(
    fingerprints: np.ndarray, shared_fingerprints: pa.Array
) -> np.ndarray:
    """Test membership in any ``find_shared_fingerprints`` list. These keep 31 bits, so false positives can occur."""
    return np.isin(
        fingerprints >> 16 & _FINGERPRINT_MASK, shared_fingerprints.flatten().to_numpy()
    )


def get_candidate_texts(
    documents: DataFrame, catalog: DataFrame, shared_fingerprints: DataFrame
) -> DataFrame:
    """Return each distinct ``text`` with shared fingerprints, with its first ``doc_id``, ``place`` and ``marks``."""
    texts = documents.select("doc_id", "text")
    joined = columns.add_lookup_fields(
        texts,
        xxhash64("text"),
        shared_fingerprints,
        lambda entry: {"marks": entry["marks"]},
    )
    return get_first_occurrences(joined.filter(col("marks").isNotNull()), catalog)


def get_first_occurrences(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicate by ``text``, keeping one row with the first ``doc_id``, and add its catalog ``place``."""
    has_duplicate_rows = col("n_ids") < col("n_rows")

    def get_catalog_fields(entry: Column) -> dict[str, Column]:
        is_first = col("doc_id").eqNullSafe(entry["first_id"])
        return {"place": when(is_first, entry["place"]), "repeated": entry["repeated"]}

    lookup = catalog.select(
        "digest", "first_id", "place", has_duplicate_rows.alias("repeated")
    )
    joined = columns.add_lookup_fields(df, text_digest(), lookup, get_catalog_fields)
    first_rows = joined.filter(col("place").isNotNull())
    if not catalog.filter(has_duplicate_rows).isEmpty():
        first_rows = first_rows.filter(~col("repeated")).union(
            first_rows.filter("repeated").dropDuplicates(["place"])
        )
    return first_rows.drop("repeated")


def findings_by_digest(catalog: DataFrame, findings: DataFrame) -> DataFrame:
    """Return ``digest``, ``first_id`` and ``found`` for texts with duplicates or ``findings`` (``place``, ``found``)."""
    joined = catalog.join(findings, "place", "left")
    return joined.filter((col("n_rows") > 1) | col("found").isNotNull()).select(
        "digest", "first_id", "found"
    )


def is_exact_duplicate(entry: Column) -> Column:
    """Return whether an earlier document has identical text, given this document's ``findings_by_digest`` row."""
    return entry.isNotNull() & ~col("doc_id").eqNullSafe(entry["first_id"])
