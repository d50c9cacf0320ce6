"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters share the same hash functions and are
interleaved, so each slot is a bitmask over the languages, and the AND of an n-gram's slots gives all languages
that contain it. A text is assigned the language that matches the most of its n-grams, after correcting for each
filter's false positive rate.
"""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    col,
    desc,
    explode,
    lit,
    shiftrightunsigned,
)

from lendmill.llm import columns
from lendmill.llm.hashing import MULTIPLIER, mix64
from lendmill.llm.texts import (
    count_flags_per_run,
    map_chunks,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
    text_udf,
)
from lendmill.sources.workspace import Scratch

UNDETERMINED = "und"
ORDERS = (1, 4)
MIN_SHARE = 2e-6
MIN_RELATIVE_SHARE = 0.25
HASH_FUNCTIONS = 2
MAX_FILTER_BYTES = 64 * 2**20

_SPACE = ord(" ")
_TRAINING_CHUNK_BYTES = 2 * 2**20
_PREDICTION_CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class LanguageBloomFilters:
    """The trained model. Bit ``i`` of each ``slots`` row maps to ``languages[i]``, most frequent language first."""

    languages: Sequence[str]
    slots: np.ndarray
    orders: Sequence[int]

    def containing(self, ngrams: np.ndarray) -> np.ndarray:
        """Return, for each hashed n-gram, a bitmask of the languages whose filter contains it."""
        hashes = ngrams.view(np.uint32).reshape(-1, HASH_FUNCTIONS)
        first, second = (
            self.slots.take(hash32 & np.uint32(len(self.slots) - 1), axis=0)
            for hash32 in hashes.T
        )
        return first & second

    def hits(self, masks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the set bits per language in each run of bitmasks."""
        bit_slices = (
            masks[:, i // 8] & (1 << i % 8) for i in range(len(self.languages))
        )
        return np.stack(
            [count_flags_per_run(bits, offsets) for bits in bit_slices], axis=1
        )

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter from its fill ratio."""
        return (
            self.hits(self.slots, np.array([0, len(self.slots)]))[0] / len(self.slots)
        ) ** HASH_FUNCTIONS


def train_language_filters(
    examples: DataFrame,
    orders: Sequence[int] = ORDERS,
    min_share: float = MIN_SHARE,
    min_relative_share: float = MIN_RELATIVE_SHARE,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> LanguageBloomFilters:
    """Train on the full ``text`` of every row with a ``lang`` and at least one letter. Rows are not deduplicated.

    A language's filter includes an n-gram if its relative frequency is at least ``min_share`` and at least
    ``min_relative_share`` times its highest in any language. This caps each filter at ``1 / min_share`` n-grams,
    regardless of corpus size. With many languages, the slot count is reduced to stay within ``max_filter_bytes``.
    """

    def count_ngrams(texts: pa.Array, labels: pa.Array) -> tuple:
        languages = labels.unique()
        language_counts = []
        for language in languages:
            code_points, offsets, _ = _normalize_code_points(
                texts.filter(pc.equal(labels, language))
            )
            ngrams = [
                np.delete(*_ngram_hashes(code_points, offsets, order))
                for order in orders
            ]
            language_counts.append(
                np.unique(np.concatenate(ngrams), return_counts=True)
            )
        ngrams, counts = zip(*language_counts, strict=True)
        language_indices = np.repeat(
            np.arange(len(languages)), [len(part) for part in ngrams]
        )
        return (
            languages.take(language_indices),
            np.concatenate(ngrams).view(np.int64),
            np.concatenate(counts),
        )

    labelled = examples.select("text", "lang").dropna()
    with Scratch() as scratch:
        counts = map_chunks(
            labelled,
            count_ngrams,
            "lang string, gram bigint, n bigint",
            _TRAINING_CHUNK_BYTES,
        )
        counts = scratch.pin(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
        totals = scratch.pin(counts.groupBy("lang").agg(F.sum("n").alias("total")))
        languages = [
            row.lang for row in totals.orderBy(desc("total"), "lang").collect()
        ]
        slot_bytes = max(1, -(-len(languages) // 8))
        n_slots = 2 ** int(
            np.log2(max(1, min(4 / min_share, max_filter_bytes / slot_bytes)))
        )
        shares = columns.add_lookup_fields(
            counts, col("lang"), totals, lambda row: {"share": col("n") / row["total"]}
        )
        selected_ngrams = (
            shares.filter(col("share") >= min_share)
            .withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
            .filter(col("share") >= min_relative_share * col("highest"))
        )
        slot_indices = [
            shiftrightunsigned("gram", 32 * i).bitwiseAND(n_slots - 1)
            for i in range(HASH_FUNCTIONS)
        ]
        set_bits = selected_ngrams.select(
            "lang", explode(array(*slot_indices)).alias("slot")
        )
        return LanguageBloomFilters(
            languages,
            _interleave_filters(set_bits, languages, n_slots, slot_bytes),
            tuple(orders),
        )


def identify_languages(
    documents: DataFrame, filters: LanguageBloomFilters
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the estimated fraction of the text's n-grams found in the predicted language.

    Only ``text`` is read, without truncation. Ties go to the language with more training text. The result is ``und``
    with a score of 0 if the text is null or has no letters, or if the model has no languages.
    """
    if not filters.languages:
        return documents.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )
    fp_rates = filters.false_positive_rates()
    labels = pa.array([*filters.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> pa.Array:
        code_points, offsets, has_letter = _normalize_code_points(texts)
        hits, ngram_counts = 0, 0
        for order in filters.orders:
            ngrams, invalid_positions = _ngram_hashes(code_points, offsets, order)
            masks = filters.containing(ngrams)
            masks[invalid_positions] = 0
            hits = hits + filters.hits(masks, offsets)
            ngram_counts = ngram_counts + np.diff(
                offsets - np.searchsorted(invalid_positions, offsets)
            )
        # Correct for false positives: a true hit rate s is observed as s + (1 - s) * fp_rates.
        scores = (hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        scores = scores.clip(0, 1)
        best = np.where(has_letter, scores.argmax(axis=1), len(labels) - 1)
        return struct_array(
            lang_pred=labels.take(best),
            score=np.where(has_letter, scores.max(axis=1), 0.0),
        )

    prediction = text_udf(
        predict_batch, "lang_pred string, score double", _PREDICTION_CHUNK_BYTES
    )(col("text"))
    return columns.add_struct_fields(documents, prediction)


def _interleave_filters(
    set_bits: DataFrame, languages: Sequence[str], n_slots: int, slot_bytes: int
) -> np.ndarray:
    """Interleave the filters, collecting them as bitmaps whose total size does not exceed the result's."""
    position = col("slot") + 1
    bitmaps = set_bits.groupBy("lang", bitmap_bucket_number(position) - 1)
    slots = np.zeros((n_slots, slot_bytes), np.uint8)
    language_to_index = {language: index for index, language in enumerate(languages)}
    for language, bucket, bitmap in bitmaps.agg(
        bitmap_construct_agg(bitmap_bit_position(position))
    ).collect():
        bits = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
        byte, bit = divmod(language_to_index[language], 8)
        slots[bucket * len(bits) + np.flatnonzero(bits), byte] |= 1 << bit
    return slots


def _normalize_code_points(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased code points, the text offsets, and a mask of the texts that contain a letter.

    Each text is padded with a space at both ends, and characters other than letters and marks are replaced with
    spaces. A text with no letters becomes all spaces.
    """
    padded = [f" {text or ''} ".lower() for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    category_lookup = np.zeros(sys.maxunicode + 1, np.uint8)
    alphabet = [*range(128), *np.unique(code_points[code_points >= 128]).tolist()]
    category_lookup[alphabet] = [
        ord(unicodedata.category(chr(code_point))[0]) for code_point in alphabet
    ]
    categories = category_lookup.take(code_points)
    is_letter = categories == ord("L")
    has_letter = count_flags_per_run(is_letter, offsets) > 0
    in_word = is_letter | (categories == ord("M")) & np.repeat(
        has_letter, np.diff(offsets)
    )
    return np.where(in_word, code_points, _SPACE).astype(np.uint64), offsets, has_letter


def _ngram_hashes(
    code_points: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's n-gram hash, and the positions of n-grams that cross a text boundary or are all spaces."""
    padded = np.pad(code_points, (0, order), constant_values=_SPACE)
    hashes = np.full(len(code_points), order, np.uint64)
    is_invalid = np.ones(len(code_points), bool)
    is_space = padded == _SPACE
    for shift in range(order):
        hashes *= MULTIPLIER
        hashes += padded[shift : shift + len(code_points)]
        is_invalid &= is_space[shift : shift + len(code_points)]
    tail_lengths = np.minimum(np.diff(offsets), order - 1)
    is_invalid[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = True
    return mix64(hashes), np.flatnonzero(is_invalid)
