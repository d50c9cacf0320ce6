"""SimHash near-duplicate detection: find fingerprints within a Hamming radius by exact, tiled comparison.

Comparing all tiles would be quadratic in the corpus size. But if the 64 bits are split into blocks, two fingerprints
within the radius differ in at most that many blocks and match on the rest. So for each choice of blocks to exclude,
fingerprints are hash-partitioned into cells by their remaining bits, and tiles are compared only within a cell.
This misses no matches. A skewed cell just has more tiles, and its tile pairs are distributed across the cluster.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from lendmill.functions.sqltext import unique_column_name
from lendmill.llm import columns
from lendmill.llm.components import connected_components
from lendmill.llm.repeats import with_ordered_id
from lendmill.llm.texts import count_flags_per_run
from lendmill.operators.ordering import with_row_number
from lendmill.sources.workspace import Scratch

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
TILE_SIZE = 512
TILES_PER_CELL = 8


def add_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``fingerprint``, a bigint SimHash of the bits set in over half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. Repeated shingles count each time. A text with
    fewer words than a shingle forms one shingle; null text or text with no words has fingerprint 0.
    """

    def compute_simhash(hashes: pa.Array) -> pa.Array:
        offsets = hashes.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        hash_bytes = (
            hashes.flatten()
            .to_numpy()
            .astype("<i8", copy=False)
            .view(np.uint8)
            .reshape(-1, 8)
        )
        fingerprints = np.zeros(len(hashes), np.uint64)
        for byte in range(8):
            values = np.ascontiguousarray(hash_bytes[:, byte])
            for bit in range(8):
                is_majority = 2 * count_flags_per_run(
                    values & (1 << bit), offsets
                ) > np.diff(offsets)
                fingerprints |= is_majority.astype(np.uint64) << np.uint64(
                    8 * byte + bit
                )
        return pa.array(fingerprints.view(np.int64))

    words_col = unique_column_name("_words", documents.columns)
    tokenized = documents.withColumn(
        words_col, columns.extract_words(columns.lower_ascii(columns.text_or_empty()))
    )
    starts = columns.index_range(
        least(size(words_col), greatest(size(words_col) - shingle_words + 1, lit(1)))
    )
    hashes = transform(
        starts,
        lambda start: xxhash64(
            concat_ws(" ", F.slice(words_col, start + 1, shingle_words))
        ),
    )
    return tokenized.withColumn(
        "fingerprint", arrow_udf(compute_simhash, "bigint")(hashes)
    ).drop(words_col)


def group_near_duplicates(
    fingerprinted: DataFrame,
    radius: int = MAX_HAMMING_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component, to rows of ``doc_id`` and ``fingerprint``.

    Fingerprints are connected if they differ in at most ``radius`` bits. They are deduplicated first, so duplicates
    add no comparisons. Rows with a null id connect like any other, and a component of only such rows has a null id.
    Sharing an id does not connect rows; only fingerprints do. The input is read more than once, so pin it first.
    """
    with Scratch() as scratch:
        by_fingerprint = fingerprinted.groupBy("fingerprint")
        distinct = scratch.pin(
            by_fingerprint.agg(
                F.min("doc_id").alias("first_id"), count("*").alias("n_rows")
            )
        )
        roots = connected_components(
            find_near_duplicate_edges(distinct.select("fingerprint"), radius, tile_size)
        )
        with_roots = columns.add_lookup_fields(
            distinct,
            col("fingerprint"),
            roots,
            lambda entry: {"root": coalesce(entry["root"], "fingerprint")},
        )
        components = with_roots.groupBy("root").agg(
            F.min("first_id").alias("id"), F.sum("n_rows").alias("n_rows")
        )
        duplicate_groups = scratch.pin(
            components.filter(col("n_rows") > 1).select("root", "id")
        )
        members = columns.add_lookup_fields(
            with_roots, col("root"), duplicate_groups, lambda entry: {"id": entry["id"]}
        )
        lookup = scratch.keep(members.select("fingerprint", "id").dropna())
    return columns.add_lookup_fields(
        fingerprinted,
        col("fingerprint"),
        lookup,
        lambda entry: {"component_id": coalesce(entry["id"], "doc_id")},
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) from each group of near duplicates.

    Ties are broken by text hash, and only one copy of a duplicated row is kept. Texts are not shuffled unless the
    lookup table of documents with duplicates is too large to broadcast.
    """
    key = struct("doc_id", xxhash64("text").alias("text_hash"))
    with Scratch() as scratch:
        fingerprinted = scratch.pin(
            add_fingerprints(documents, shingle_words).select(
                key.alias("key"), "fingerprint"
            )
        )
        distinct = fingerprinted.groupBy("key").agg(
            F.min("fingerprint").alias("fingerprint"), count("*").alias("n_rows")
        )
        order_by = col("key.doc_id").asc_nulls_last(), "key.text_hash"
        # Use ordered surrogate ids because the original ids may be null or duplicated.
        indexed = scratch.pin(with_ordered_id(distinct, "doc_id", *order_by))
        grouped = group_near_duplicates(indexed, radius).withColumn(
            "stays", col("doc_id") == col("component_id")
        )
        keep_flags = scratch.keep(
            grouped.filter(~col("stays") | (col("n_rows") > 1)).select("key", "stays")
        )
    keep_col = unique_column_name("_stays", documents.columns)
    key_col = unique_column_name("_identity", documents.columns)
    flagged = columns.add_lookup_fields(
        documents,
        key,
        keep_flags,
        lambda entry: {keep_col: entry["stays"], key_col: key},
    )
    deduplicated = flagged.filter(col(keep_col).isNull())
    if not keep_flags.filter("stays").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter(col(keep_col)).dropDuplicates([key_col])
        )
    return deduplicated.drop(keep_col, key_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int = MAX_HAMMING_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (``low``, ``high``) giving distinct fingerprints the same components as all pairs in the radius."""
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31 bits")
    tiles = _build_tiles(fingerprints.dropna(), radius, tile_size)
    left_tiles = tiles.select(
        "cell",
        col("members").alias("left"),
        explode(sequence("tile", "reach")).alias("tile"),
    )
    pairs = left_tiles.join(tiles.hint("merge"), ["cell", "tile"]).select(
        "left", "members"
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_pairs = zip(batch.column(0), batch.column(1), strict=True)
            edges = [
                _compare_tiles(left.values.to_numpy(), right.values.to_numpy(), radius)
                for left, right in tile_pairs
            ]
            yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["low", "high"])

    return pairs.mapInArrow(compare_tiles, "low bigint, high bigint")


def block_masks(n_cells: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius are equal under at least one.

    Uses the fewest masks that each retain enough bits (a target capped at 32) to fill ``n_cells`` evenly.
    """
    required_bits = min(math.log2(16 * n_cells), 32)
    n_blocks = next(
        n for n in range(radius + 1, 65) if 64 * (n - radius) / n >= required_bits
    )
    blocks = [
        (1 << 64 * (i + 1) // n_blocks) - (1 << 64 * i // n_blocks)
        for i in range(n_blocks)
    ]
    return [
        sum(selected_blocks)
        for selected_blocks in combinations(blocks, n_blocks - radius)
    ]


def _build_tiles(fingerprints: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Sort each cell's fingerprints by popcount and split them into numbered tiles of ``members``.

    ``reach`` is the last tile in the cell with a popcount within the radius of one in this tile. Later tiles can be
    skipped because the difference in popcounts is a lower bound on the Hamming distance.
    """
    n_cells = max(1, fingerprints.count() // (TILES_PER_CELL * tile_size))
    masks = np.array(block_masks(n_cells, radius), np.uint64).view(np.int64).tolist()
    fingerprint = col("fingerprint")
    cells = [
        pmod(xxhash64(fingerprint.bitwiseAND(mask)), n_cells) + i * n_cells
        for i, mask in enumerate(masks)
    ]
    with Scratch() as scratch:
        entries = fingerprints.select(
            fingerprint,
            bit_count(fingerprint).alias("ones"),
            explode(array(*cells)).alias("cell"),
        )
        ranked = with_row_number(
            entries, "rank", ["ones", "fingerprint"], ["cell"], start=0
        )
        tiled = ranked.withColumn(
            "tile", columns.integer_divide(col("rank"), tile_size)
        )
        radius_window = (
            Window.partitionBy("cell").orderBy("ones").rangeBetween(0, radius)
        )
        tile_bounds = tiled.groupBy("cell", "ones").agg(
            F.max(F.max("tile")).over(radius_window).alias("reach")
        )
        tiles = tiled.groupBy("cell", "tile").agg(
            collect_list(fingerprint).alias("members"), F.max("ones").alias("ones")
        )
        # This join key can be skewed: many tiles in a large cell share the same maximum popcount.
        join_key = col("cell") * 65 + col("ones")
        tile_bounds = scratch.pin(tile_bounds.select(join_key.alias("key"), "reach"))
        return scratch.keep(
            columns.add_lookup_fields(
                tiles, join_key, tile_bounds, lambda entry: {"reach": entry["reach"]}
            )
        )


def _compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Compare two tiles and return a 2 x N edge array linking each fingerprint to its local component's minimum.

    This yields at most one edge per fingerprint, regardless of how many pairs are within the radius.
    """
    within_radius = (
        np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
        <= radius
    )
    left_indices, right_indices = np.divmod(np.flatnonzero(within_radius), len(right))
    is_distinct = left[left_indices] != right[right_indices]
    nodes, endpoints = np.unique(
        [left[left_indices[is_distinct]], right[right_indices[is_distinct]]],
        return_inverse=True,
    )
    src, dst = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    is_non_root = root != np.arange(len(nodes))
    return np.stack([nodes[root[is_non_root]], nodes[is_non_root]])
